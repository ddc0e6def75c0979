"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each expression with its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def prevent_pushdown(expensive_expr: Column) -> Column:
    """Wrap an expression so downstream filters cannot re-evaluate it or push it below a join.

    Spark pushes a filter through a projection by inlining the expression into the predicate, but
    predicate pushdown stops at a generator.
    """
    return F.explode(F.array(expensive_expr))


def rows_digest(*columns: str) -> Column:
    """Aggregate a set of distinct rows into an order-independent 128-bit hex digest."""
    hashes = (F.bit_xor(F.xxhash64(F.lit(salt), *columns)) for salt in ("high", "low"))
    return F.format_string("%016x%016x", *map(F.zeroifnull, hashes))


def decode_file_path(file_path: Column | str) -> Column:
    """Percent-decode an input file path, preserving literal plus signs."""
    return F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))


def check_choice(option: str, value: str, *choices: str) -> None:
    """Fail fast with ``ValueError`` if ``value`` is not one of ``choices``."""
    if value not in choices:
        raise ValueError(f"{option} must be one of {', '.join(choices)}; got {value!r}")
