"""Parquet tables partitioned by key hash, so looking up a few keys reads only a few buckets.

A key's *slot* is 16 bits of its hash. A table with 2^b buckets stores the key in ``bucket=N``, where
N is a 1 bit followed by the slot's lowest b bits. The folder names therefore encode the bucket
count, and the same set of slots can prune tables of any size.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.operators.joins import Lookup
from placeweave.sources.folders import list_child_names, safe_overwrite_writer
from placeweave.workspace import checkpoint, choose_partition_count

_SLOT_BITS = 16
_PARTITION_PREFIX = "bucket="
# Rows per bucket is roughly this value times the bucket count, so both grow with the table.
_ROWS_PER_SQUARED_BUCKET = 1000


class BucketedLookup(Lookup):
    """A :class:`Lookup` on one key column that also collects hash slots for bucket pruning."""

    def __init__(
        self, table: DataFrame, key: str, only: Column | None = None, **metrics: Column
    ):
        slot = _hash_slot(key) if only is None else F.when(only, _hash_slot(key))
        super().__init__(table, key, only=only, slots=F.collect_set(slot), **metrics)

    def folders(self, spark: SparkSession, path: str) -> list[str]:
        """Return the bucket folders of the table at ``path`` that may contain any of the keys."""
        names = [
            name
            for name in list_child_names(spark, path)
            if name.startswith(_PARTITION_PREFIX)
        ]
        existing_buckets = {int(name.removeprefix(_PARTITION_PREFIX)) for name in names}
        n_buckets = 1 << max(existing_buckets, default=1).bit_length() - 1
        key_buckets = {n_buckets + slot % n_buckets for slot in self.metrics["slots"]}
        return [
            f"{path}/{_PARTITION_PREFIX}{bucket}"
            for bucket in sorted(existing_buckets & key_buckets)
        ]


def write_buckets(df: DataFrame, key: str, path: str) -> None:
    """Overwrite the bucketed table at ``path``, spreading skewed keys across multiple tasks."""
    checkpointed = checkpoint(df)
    n_buckets = 1 << min(
        math.isqrt(checkpointed.rows // _ROWS_PER_SQUARED_BUCKET).bit_length(),
        _SLOT_BITS,
    )
    n_partitions = choose_partition_count(df.sparkSession, checkpointed.rows)
    partitioned = (
        checkpointed.frame.withColumn("bucket", n_buckets + _hash_slot(key) % n_buckets)
        .repartitionByRange(n_partitions, "bucket", key, F.xxhash64(*df.columns))
        .sortWithinPartitions("bucket", key)
    )
    writer = safe_overwrite_writer(partitioned, path).option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("bucket").parquet(path)


def _hash_slot(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(1 << _SLOT_BITS)).cast("int")
