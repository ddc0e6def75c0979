"""Test helpers for building small DataFrames, comparing results and injecting job failures."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placeweave.sources.folders import is_write_complete
from placeweave.sources.keyed_table import KeyedTable
from placeweave.workspace import MaterializedTable


def frame(spark: SparkSession, schema: str, values: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples without starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in values],
        arrow_schema,
    )
    return spark.createDataFrame(table)


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result's rows as plain tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    actual, expected = rows(df), sorted(expected, key=_sort_key)
    differences = [
        (got, want)
        for got, want in zip(actual, expected)
        if not _values_equal(got, want)
    ]
    assert not differences, f"first difference (got, expected): {differences[0]}"
    assert len(actual) == len(expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_unreleased_tables(
    tables: Iterable[MaterializedTable],
) -> list[MaterializedTable]:
    """Return the scratch tables that have not been released."""
    return [
        table
        for table in tables
        if is_write_complete(table.frame.sparkSession, table.scratch.path)
    ]


@contextmanager
def stopped_at_commit(nth: int, after_writing: bool = False) -> Iterator[None]:
    """Inject a failure just before or after the ``nth`` table commit and expect the block to raise."""
    original_commit = KeyedTable.commit
    call_counter = count(1)

    def failing_commit(*args, **kwargs):
        should_fail = next(call_counter) == nth
        if after_writing or not should_fail:
            original_commit(*args, **kwargs)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="by the test"
    ):
        patch.setattr(KeyedTable, "commit", failing_commit)
        yield


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return left == right


def _sort_key(value):
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    return (0,) if value is None or value != value else (1, value)
