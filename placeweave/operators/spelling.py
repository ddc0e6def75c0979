"""Spelling suggestions for mistyped names, using the symmetric delete algorithm.

Two names within k edits become equal after deleting at most k characters from each. Both sides are
indexed by these deletion variants, so an equi-join finds every candidate without a cross join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.functions.columns import alias_columns
from placeweave.operators.joins import Lookup
from placeweave.operators.ordering import top_per_group
from placeweave.workspace import write_table

# Symmetric delete also works on fixed-length prefixes, which bounds the variants of a long name.
_INDEXED_CHARS = 16
_WHITESPACE = " \t\n\v\f\r"


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and trim ASCII whitespace; return null if the result is empty."""
    return F.nullif(F.lower(F.btrim(name, F.lit(_WHITESPACE))), F.lit(""))


def suggest_names(
    queries: DataFrame, known_names: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return the ``queries`` whose ``typed_name`` is not in ``known_names``, each with a suggestion.

    ``suggestion`` is the known ``name`` with the lowest ``n_edits`` (Levenshtein distance over code
    points). Of the ``n_candidates`` tied at that distance, the lexicographically smallest is used.
    If no name is within ``max_edits``, these columns are null, null and 0 respectively.
    """
    known_names = write_table(known_names.select("name").dropna().distinct()).frame
    unmatched = write_table(
        queries.join(known_names, F.expr("typed_name = name"), "left_anti")
    ).frame
    query_variants = Lookup(
        _generate_deletion_variants(unmatched, "typed_name", max_edits), "variant"
    )
    by_distance = (
        query_variants.join(_generate_deletion_variants(known_names, "name", max_edits))
        .filter(f"abs(length(name) - length(typed_name)) <= {max_edits}")
        .select(
            "typed_name", "name", F.levenshtein("typed_name", "name").alias("n_edits")
        )
        .filter(F.col("n_edits") <= max_edits)
        .groupBy("typed_name", "n_edits")
        .agg(
            *alias_columns(
                suggestion=F.min("name"), n_candidates=F.count_distinct("name")
            )
        )
    )
    best_matches = top_per_group(by_distance, "typed_name", ["n_edits"], 1)
    suggestions = unmatched.join(best_matches, "typed_name", "left").fillna(
        0, "n_candidates"
    )
    return suggestions.select(*queries.columns, "suggestion", "n_edits", "n_candidates")


def _generate_deletion_variants(
    names: DataFrame, column: str, max_edits: int
) -> DataFrame:
    """Pair each name with the hash of every variant of its prefix with up to ``max_edits`` deletions."""
    variants = names.selectExpr(
        column, f"left({column}, {_INDEXED_CHARS}) AS text", "1 AS cut"
    )
    for _ in range(max_edits):
        # Deleting left to right generates each combination once. A position past the end is a no-op.
        variants = variants.withColumn(
            "cut", F.expr("explode(sequence(cut, length(text) + 1))")
        )
        variants = variants.withColumn(
            "text", F.expr("left(text, cut - 1) || substr(text, cut + 1)")
        )
    return variants.select(column, F.xxhash64("text").alias("variant"))
