"""Materialized intermediate results that survive executor loss, and Spark tuning settings."""

import math
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from placeweave.functions.columns import alias_columns
from placeweave.sources.folders import (
    ManagedFolder,
    is_write_complete,
    safe_overwrite_writer,
)

CHECKPOINT_DIR = "spark.checkpoint.dir"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
BROADCAST_BYTES = "spark.placeweave.broadcastBytes"
ROWS_PER_TASK = "spark.placeweave.rowsPerTask"

# Below this many rows, task startup overhead outweighs the gain from extra parallelism.
_MIN_ROWS_PER_TASK = 75_000

_scratch_lists: ContextVar[tuple[list, ...]] = ContextVar("scratch_lists", default=())


@dataclass(frozen=True)
class MaterializedTable:
    """A DataFrame materialized in shared storage, with metrics collected during the write."""

    frame: DataFrame
    metrics: Mapping[str, Any]
    scratch: ManagedFolder | None = None

    @property
    def rows(self) -> int:
        return self.metrics["rows"]

    def release(self) -> None:
        """Delete a scratch table that no plan will read again. Tables at explicit paths are kept."""
        if self.scratch:
            self.scratch.remove()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 << 20)))


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a single key is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "500000"))


def choose_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Choose a partition count that bounds task size and balances parallelism against overhead."""
    useful_parallelism = min(
        math.ceil(n_rows / _MIN_ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    min_partitions = math.ceil(
        n_rows / max(8 * get_max_rows_per_task(spark), _MIN_ROWS_PER_TASK)
    )
    return max(2, useful_parallelism, min_partitions)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_DIR, None) or current_dir
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="placeweave-")
    if current_dir is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in the shared folder."""
    return ManagedFolder(spark, get_shared_folder(spark), label).path


def checkpoint(frame: DataFrame, **metrics: Column) -> MaterializedTable:
    """Checkpoint ``frame`` to the shared folder, collecting ``metrics`` in the same pass."""
    get_shared_folder(frame.sparkSession)
    observation = Observation()
    checkpointed_df = frame.observe(observation, *_with_row_count(metrics)).checkpoint()
    return MaterializedTable(checkpointed_df, observation.get)


def write_table(
    frame: DataFrame, path: str | None = None, **metrics: Column
) -> MaterializedTable:
    """Overwrite the Parquet table at ``path``, or write a scratch table in the shared folder.

    Use this instead of :func:`checkpoint` for iterative self-joins. A checkpoint inherits its
    plan's size estimate, and each self-join squares that estimate until query planning stalls.
    """
    spark = frame.sparkSession
    scratch = None if path else ManagedFolder(spark, get_shared_folder(spark), "table")
    path = path or scratch.path
    observation = Observation()
    safe_overwrite_writer(
        frame.observe(observation, *_with_row_count(metrics)), path
    ).parquet(path)
    table = MaterializedTable(
        spark.read.schema(frame.schema).parquet(path), observation.get, scratch
    )
    for tables in _scratch_lists.get() if scratch else ():
        tables.append(table)
    return table


@contextmanager
def scratch_tables() -> Iterator[list[MaterializedTable]]:
    """Track scratch tables written in a ``with`` block, for release once its result is stored."""
    tables = []
    token = _scratch_lists.set((*_scratch_lists.get(), tables))
    try:
        yield tables
    finally:
        _scratch_lists.reset(token)


def write_or_reuse_table(
    frame: DataFrame, path: str, **metrics: Column
) -> MaterializedTable:
    """Like :func:`write_table`, but reuse the table at ``path`` if an earlier run completed it."""
    spark = frame.sparkSession
    if not is_write_complete(spark, path):
        return write_table(frame, path, **metrics)
    existing_df = spark.read.schema(frame.schema).parquet(path)
    return MaterializedTable(
        existing_df, existing_df.agg(*_with_row_count(metrics)).first().asDict()
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, Any]) -> Iterator[None]:
    """Override session settings in a ``with`` block and restore the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 1 MiB, unless the session already sets a limit.

    By default a batch holds 10,000 text rows, and both the JVM and the Python worker keep off-heap
    buffers of that size. The setting is not restored because results are evaluated lazily.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, 1 << 20)


def fixed_shuffle_partitions(
    spark: SparkSession, n_rows: int
) -> AbstractContextManager[None]:
    """Disable AQE and size shuffle partitions for ``n_rows`` inside a ``with`` block."""
    n_partitions = choose_partition_count(spark, n_rows)
    overrides = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": n_partitions,
    }
    return settings(spark, overrides)


def _with_row_count(metrics: Mapping[str, Column]) -> list[Column]:
    return alias_columns(rows=F.count("*"), **metrics)
