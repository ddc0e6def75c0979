"""Joins that handle data skew by broadcasting small tables or salting hot keys."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    IntegralType,
    StringType,
    StructType,
)

from placeweave.functions.columns import check_choice
from placeweave.workspace import (
    MaterializedTable,
    get_broadcast_threshold,
    checkpoint,
    get_max_rows_per_task,
)

SALT_COLUMN = "_shard"

# A key is hot only above 1 / _MAX_HOT_KEYS of all rows, which bounds the number of hot keys.
_MAX_HOT_KEYS = 100_000
_BYTES_PER_FIELD = 16
# An integer array element takes at most eight bytes, plus a null bit.
_BYTES_PER_NUMBER = 9
# Size of a broadcast row holding one 64-bit Bloom filter word and its index.
_BYTES_PER_FILTER_WORD = 48
_KEYS_PER_FILTER_WORD = 4
# Above this load, the Bloom filter's false positive rate exceeds 50%.
_MAX_KEYS_PER_FILTER_WORD = 32


class HotKeys:
    """Detects and salts the keys of a table that have too many rows for one task.

    For a salted join, :meth:`scatter` the table, :meth:`replicate` the other side and add
    :attr:`columns` to the join keys. Without hot keys, all three are no-ops. If the table is joined
    more than once, e.g. on both endpoints of an edge, pass each list of join ``keys``; they are all
    counted in one pass. ``fan_out`` is the expected number of matches per row.
    """

    def __init__(
        self, table: MaterializedTable, *keys: Sequence[str], fan_out: int = 1
    ):
        self._table = table.frame
        self._keys = keys
        self._hot = None
        spark = table.frame.sparkSession
        threshold = max(
            get_max_rows_per_task(spark) // fan_out,
            table.rows * len(keys) // _MAX_HOT_KEYS,
            1,
        )
        if table.rows > threshold:
            key_values = table.frame.select(
                F.explode(F.array(*map(_key, keys))).alias("_key")
            )
            shards = F.ceil(F.count("*") / threshold).cast("int").alias("_shards")
            hot_keys = checkpoint(
                key_values.groupBy("_key").agg(shards).filter("_shards > 1")
            )
            if hot_keys.rows:
                self._hot = F.broadcast(hot_keys.frame)
                # The table is materialized, so row IDs are stable across task retries.
                salt_seed = F.hash(F.monotonically_increasing_id())
                self._table = table.frame.withColumn("_lot", salt_seed)
        self.columns = [] if self._hot is None else [SALT_COLUMN]

    def scatter(self) -> DataFrame:
        """Salt the table, distributing each hot key's rows across its shards."""
        return self._sharded(self._table, self._keys[0], _assign_salt).drop("_lot")

    def replicate(self, other: DataFrame) -> DataFrame:
        """Replicate each hot key's rows in ``other`` once per shard."""
        return self._sharded(other, self._keys[0], _explode_salts)

    def deal(self, other: DataFrame, salt_seed: Column) -> DataFrame:
        """Salt each hot key's rows in ``other`` with ``salt_seed`` modulo the key's shard count."""
        return self._sharded(
            other, self._keys[0], lambda shards: F.pmod(salt_seed, shards)
        )

    def join(self, others: Sequence[DataFrame], how: str) -> DataFrame:
        """Join the table to each of ``others`` on the corresponding list of join keys."""
        rows = self._table
        for keys, other in zip(self._keys, others, strict=True):
            rows = self._sharded(rows, keys, _assign_salt)
            rows = rows.join(
                self._sharded(other, keys, _explode_salts), [*keys, *self.columns], how
            )
            rows = rows.drop(SALT_COLUMN)
        return rows.drop("_lot")

    def _sharded(
        self, rows: DataFrame, keys: Sequence[str], shard: Callable[[Column], Column]
    ) -> DataFrame:
        if self._hot is None:
            return rows
        with_shard_counts = rows.join(self._hot, _key(keys) == F.col("_key"), "left")
        shards = F.coalesce("_shards", F.lit(1))
        return with_shard_counts.withColumn(SALT_COLUMN, shard(shards)).drop(
            "_key", "_shards"
        )


class Lookup:
    """A lookup table with few rows per key, materialized once and sized to choose a join strategy.

    It is broadcast if its estimated size allows. Otherwise a shuffle join is used, with the other
    side's hot keys salted. That side is checkpointed first, unless it is already a
    :class:`MaterializedTable`.

    If the predicate ``only`` is given, just the matching rows are sized and joined. The rest are
    materialized with them in :attr:`saved`, which saves iterative callers one job per iteration.
    """

    def __init__(
        self,
        table: DataFrame,
        *keys: str,
        save: Callable[..., MaterializedTable] = checkpoint,
        only: Column | None = None,
        **metrics: Column,
    ):
        row_bytes = _estimate_row_bytes(table.schema)
        if only is None:
            self.saved = save(table, bytes=F.sum(row_bytes), **metrics)
            self.frame, self.rows = self.saved.frame, self.saved.rows
        else:
            filtered_metrics = {
                "bytes": F.sum(F.when(only, row_bytes)),
                "chosen": F.count_if(only),
            }
            self.saved = save(table, **filtered_metrics, **metrics)
            self.frame, self.rows = (
                self.saved.frame.filter(only),
                self.saved.metrics["chosen"],
            )
        self.metrics = self.saved.metrics
        self.is_small = (self.metrics["bytes"] or 0) <= get_broadcast_threshold(
            table.sparkSession
        )
        self._keys = keys

    def join(
        self,
        rows: DataFrame | MaterializedTable,
        *on: str,
        how: str = "inner",
        prefix: str = "",
        skewed: bool = True,
    ) -> DataFrame:
        """Join ``rows`` to this table, adding ``prefix`` to this table's non-key columns.

        ``on`` names the join keys of ``rows`` if they differ from this table's. If ``rows`` cannot
        have hot keys, pass ``skewed=False`` to skip the checkpoint and hot key detection.
        """
        return self._join(rows, {prefix: list(on or self._keys)}, how, skewed)

    def join_ends(
        self, edges: DataFrame | MaterializedTable, how: str = "inner"
    ) -> DataFrame:
        """Join ``edges`` to this table on both endpoints, with prefixes ``src_`` and ``dst_``."""
        return self._join(edges, {"dst_": ["dst"], "src_": ["src"]}, how, skewed=True)

    def join_sparse(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Like :meth:`join`, for wide ``rows`` with no hot keys and a low match rate.

        If a shuffle join is needed, most unmatched rows bypass the shuffle. For join types that
        keep unmatched rows, this scans ``rows`` twice.
        """
        check_choice("how", how, "inner", "left_semi", "left", "left_anti")
        candidates, unmatched = self.sift(rows)
        joined = self.join(candidates, how=how, skewed=False)
        if unmatched is None or how in ("inner", "left_semi"):
            return joined
        return joined.unionByName(unmatched, allowMissingColumns=True)

    def sift(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``rows`` into possible matches and definite non-matches without shuffling them.

        Uses a Bloom filter that fits within the broadcast threshold. Returns ``(rows, None)`` if
        the table itself can be broadcast, or has too many keys for such a filter.
        """
        max_words = get_broadcast_threshold(rows.sparkSession) // _BYTES_PER_FILTER_WORD
        n_words = min(self.rows // _KEYS_PER_FILTER_WORD + 1, max_words)
        if self.is_small or self.rows > n_words * _MAX_KEYS_PER_FILTER_WORD:
            return rows, None
        # Cast the keys, since equal values must share a type to get the same hash.
        schema = self.frame.schema.toNullable()
        keys = [F.col(key).try_cast(schema[key].dataType) for key in self._keys]
        word_index = F.pmod(F.xxhash64(*keys), F.lit(n_words))
        mask = _bloom_filter_mask(F.hash(*keys))
        bloom = F.broadcast(
            self.frame.groupBy(word_index.alias("_word")).agg(
                F.bit_or(mask).alias("_bits")
            )
        )
        may_match = (word_index == F.col("_word")) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )
        return rows.join(bloom, may_match, "left_semi"), rows.join(
            bloom, may_match, "left_anti"
        )

    def _join(
        self,
        rows: DataFrame | MaterializedTable,
        places: Mapping[str, list[str]],
        how: str,
        skewed: bool,
    ) -> DataFrame:
        tables = [self._renamed(on, prefix) for prefix, on in places.items()]
        joined = rows.frame if isinstance(rows, MaterializedTable) else rows
        if skewed and not self.is_small and not joined.isStreaming:
            materialized = (
                rows if isinstance(rows, MaterializedTable) else checkpoint(rows)
            )
            return HotKeys(materialized, *places.values()).join(tables, how)
        for on, table in zip(places.values(), tables, strict=True):
            if self.is_small:
                joined = joined.join(F.broadcast(table), on, how)
            elif skewed:
                joined = _join_stream(joined, table, on, how)
            else:
                joined = joined.join(table, on, how)
        return joined

    def _renamed(self, on: Sequence[str], prefix: str) -> DataFrame:
        key_mapping = dict(zip(self._keys, on, strict=True))
        return self.frame.toDF(
            *(key_mapping.get(name, prefix + name) for name in self.frame.columns)
        )


def _join_stream(
    rows: DataFrame, table: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Join a stream to a static table, salting every key since hot keys cannot be counted up front.

    Each extra shard replicates the table once more but shortens a hot key's tasks. Scaling the
    shard count with the square root of the number of cores balances the two.
    """
    shards = F.lit(4 * math.isqrt(table.sparkSession.sparkContext.defaultParallelism))
    rows = rows.withColumn(SALT_COLUMN, F.pmod(F.hash(*rows.columns), shards))
    return rows.join(
        table.withColumn(SALT_COLUMN, _explode_salts(shards)), [*on, SALT_COLUMN], how
    ).drop(SALT_COLUMN)


def _bloom_filter_mask(key_hash: Column) -> Column:
    """Build a 64-bit mask from three bit positions, each taken from six bits of the hash."""
    one = F.lit(1).cast("bigint")
    first, second, third = (
        F.call_function("shiftleft", one, F.shiftright(key_hash, shift).bitwiseAND(63))
        for shift in (0, 6, 12)
    )
    return first.bitwiseOR(second).bitwiseOR(third)


def _key(columns: Sequence[str]) -> Column:
    return F.struct(
        *(F.col(name).alias(f"part{index}") for index, name in enumerate(columns))
    )


def _assign_salt(shards: Column) -> Column:
    return F.pmod("_lot", shards)


def _explode_salts(shards: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), shards - 1))


def _estimate_row_bytes(schema: StructType) -> Column:
    size = F.lit(_BYTES_PER_FIELD * (len(schema) + 1)).cast("bigint")
    for field in schema:
        data_type = field.dataType
        if isinstance(data_type, StringType | BinaryType):
            size += F.zeroifnull(F.octet_length(field.name))
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, IntegralType
        ):
            size += _BYTES_PER_NUMBER * F.zeroifnull(F.array_size(field.name)).cast(
                "bigint"
            )
        elif not isinstance(data_type, AtomicType):
            # Offsets and padding make a nested value a few times larger than its string form.
            size += 3 * F.zeroifnull(F.octet_length(F.col(field.name).cast("string")))
    return size
