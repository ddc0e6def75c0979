"""Pack, shuffle and shard token sequences in training order.

Documents are tokenized, concatenated and split into fixed-length sequences. A keyed Feistel
permutation with cycle-walking (Black and Rogaway, 2002) assigns each sequence its global *slot*,
without a sort or a lookup table. Ranges of slots are written as shards of fixed-stride records, so
a trainer reads files sequentially and needs only a slot number to resume.

    <folder>/shards/shard=N/part-*   records of little-endian ids, each terminated by a zero id
    <folder>/plan                    the layout and input digest, for resuming an interrupted run
    <folder>/manifest                the layout, as Parquet; written last

Shards use Spark's built-in writer and commit protocol, so they work on any file system and a
failed or retried task leaves no partial file. That writer appends a separator to every record,
which is the terminating zero id, and gives its files a ``.txt`` extension.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.functions.columns import alias_columns
from placeweave.llm.support import (
    SHUFFLE_CLEANUP_CONF,
    decode_texts,
    build_lookup,
    split_batches,
    store,
    encode_utf8,
)
from placeweave.llm.tokenization import Vocabulary
from placeweave.operators.joins import Lookup
from placeweave.operators.ordering import with_row_number, with_running_totals
from placeweave.sources.folders import (
    list_child_names,
    is_write_complete,
    list_files,
    read_text_file,
    write_text_atomically,
)
from placeweave.workspace import settings

_FEISTEL_ROUNDS = 8
# The multipliers of the SplitMix64 finaliser, which is the round function.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_RECORDS_PER_BATCH = 512


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read the shards. Sequence ``n`` is in slot ``permute(n, n_slots, key)``."""

    n_tokens: int
    sequence_length: int
    shard_slots: int
    token_bytes: int
    end_id: int
    key: str

    @property
    def n_slots(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_slots // self.shard_slots)

    @property
    def stride(self) -> int:
        """The record size in bytes, including the terminator."""
        return (self.sequence_length + 1) * self.token_bytes


def permute(indices: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map ``indices`` through the permutation of ``range(size)`` determined by ``key``.

    The Feistel network's domain is ``size`` rounded up to a power of four. Out-of-range outputs are
    permuted again until they are in range (cycle-walking), taking fewer than four passes on average.
    """
    if len(indices) and not 0 <= indices.min() <= indices.max() < size:
        raise ValueError(f"Only numbers from 0 to {size - 1} have an image")
    half_bits = ((size - 1).bit_length() + 1) // 2
    low_mask = np.uint64((1 << half_bits) - 1)
    round_keys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * _FEISTEL_ROUNDS), "<u8"
    )
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = permuted[pending] >> half_bits
        right = permuted[pending] & low_mask
        for round_key in round_keys:
            mixed = right + round_key
            mixed = (mixed ^ mixed >> 30) * _MIX_MULTIPLIERS[0]
            mixed = (mixed ^ mixed >> 27) * _MIX_MULTIPLIERS[1]
            left, right = right, left ^ (mixed ^ mixed >> 31) & low_mask
        permuted[pending] = left << half_bits | right
        pending = pending[permuted[pending] >= size]
    return permuted.astype(np.int64)


def write_training_order(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    shard_slots: int = 4096,
    key: str = "epoch-0",
    waves: int = 2,
) -> DataFrame:
    """Write ``(doc_id, text)`` rows as token shards in a new ``folder``, and return their index.

    The index lists each ``slot`` with its ``shard``, its ``byte_offset`` in that shard, its
    ``sequence`` number before permutation, its ``n_tokens`` and its ``doc_ids`` in order. Shards
    are written in ``waves`` passes, so shuffle files hold only one pass's tokens at a time.
    Rerunning the same call after a failure writes only the missing shards.

    Every row is written in full and followed by the EOS token, which also pads the last sequence. A
    null or empty text produces only the EOS token. Duplicate rows are all written, scattered across
    the output, and a null id is listed as null. Empty input produces a manifest and no shards. The
    output bytes depend on ``key``, but not on row order, partitioning or any other column. Each
    text is tokenized in one call regardless of length, which uses several times its size in memory.
    """
    spark = docs.sparkSession
    if min(sequence_length, shard_slots, waves) < 1:
        raise ValueError("sequence_length, shard_slots and waves must be at least 1")
    existing_names = list_child_names(spark, folder)
    if existing_names and (
        "plan" not in existing_names or is_write_complete(spark, f"{folder}/manifest")
    ):
        raise FileExistsError(f"{folder} is not empty")
    encoder = vocabulary.encoder()
    encoded = docs.select("doc_id", encode_utf8("text").alias("text")).mapInArrow(
        partial(_encode_documents, vocabulary=vocabulary),
        f"doc_id {docs.select('doc_id').dtypes[0][1]}, ids binary",
    )
    metadata_columns = {
        "size": F.expr(f"length(ids) div {encoder.dtype.itemsize}"),
        "content": F.xxhash64("doc_id", "ids"),
        "row": F.monotonically_increasing_id(),
    }
    digest = F.sum(F.col("content").cast("decimal(28, 0)")).cast("string")
    tokens = store(
        encoded.withColumns(metadata_columns), tokens=F.sum("size"), digest=digest
    )
    layout = ShardLayout(
        n_tokens=tokens.metrics["tokens"] or 0,
        sequence_length=sequence_length,
        shard_slots=shard_slots,
        token_bytes=encoder.dtype.itemsize,
        end_id=encoder.end_id,
        key=key,
    )
    spans = store(_assign_token_spans(tokens.frame.drop("ids"), layout)).frame
    unwritten_spans = _filter_unwritten_spans(
        spans, folder, plan=f"{layout} of {tokens.metrics['digest']}"
    )
    shards_per_wave = max(math.ceil(layout.n_shards / waves), 1)
    for first_shard in range(0, layout.n_shards, shards_per_wave):
        wave_spans = unwritten_spans.filter(
            F.col("shard").between(first_shard, first_shard + shards_per_wave - 1)
        )
        wave_spans = build_lookup(
            wave_spans.select("row", "slot", "position", "start", "length"), "row"
        )
        if wave_spans.rows:
            _write_shards(
                tokens.frame, wave_spans, layout, f"{folder}/shards", shards_per_wave
            )
    store(
        spark.createDataFrame(pa.Table.from_pylist([asdict(layout)])),
        f"{folder}/manifest",
    )
    return spans.groupBy("slot", "shard").agg(
        *alias_columns(
            byte_offset=F.col("slot") % shard_slots * layout.stride,
            sequence=F.min("sequence"),
            n_tokens=F.sum("length"),
            doc_ids=F.sort_array(F.collect_list(F.struct("position", "doc_id")))[
                "doc_id"
            ],
        )
    )


def read_training_order(
    spark: SparkSession, folder: str, first_slot: int = 0
) -> DataFrame:
    """Read each ``slot`` and its packed ``ids`` from ``first_slot`` on, pruning earlier shards."""
    layout = ShardLayout(**spark.read.parquet(f"{folder}/manifest").first().asDict())
    schema = "slot long, ids binary"
    if not layout.n_slots:
        return spark.createDataFrame([], schema)
    return (
        spark.read.load(f"{folder}/shards", "binaryFile")
        .filter(F.col("shard") >= first_slot // layout.shard_slots)
        .select("shard", "content")
        .mapInArrow(partial(_unpack_records, layout=layout), schema)
        .filter(F.col("slot") >= first_slot)
    )


def iterate_sequences(folder: str | Path, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield each slot's token ids from ``first_slot`` on, for a trainer with a local ``folder``."""
    layout = ShardLayout(**pq.read_table(Path(folder, "manifest")).to_pylist()[0])
    for shard in range(first_slot // layout.shard_slots, layout.n_shards):
        (path,) = Path(folder, "shards", f"shard={shard}").glob("part-*")
        with path.open("rb") as file:
            file.seek(max(first_slot - shard * layout.shard_slots, 0) * layout.stride)
            while record := file.read(layout.stride):
                yield np.frombuffer(
                    record, f"<u{layout.token_bytes}", layout.sequence_length
                )


def _assign_token_spans(doc_sizes: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split each ``row`` into ``(start, length)`` token spans with a ``slot`` and ``position``."""

    @F.arrow_udf("long")
    def assign_slot(sequences: pa.Array) -> pa.Array:
        return pa.array(permute(sequences.to_numpy(), layout.n_slots, layout.key))

    # Row numbers distinguish duplicate rows, and hashing them scatters the duplicates.
    numbered_docs = with_row_number(doc_sizes, ["content", "doc_id", "row"], "number")
    numbered_docs = numbered_docs.withColumn(
        "draw", F.xxhash64(F.lit(layout.key), "number")
    )
    length = layout.sequence_length
    return (
        with_running_totals(numbered_docs, ["draw", "number"], end=F.col("size"))
        .withColumn("begin", F.expr("end - size"))
        .selectExpr(
            "*",
            f"explode(sequence(begin div {length}, (end - 1) div {length})) sequence",
        )
        .withColumn("first", F.expr(f"greatest(begin, sequence * {length})"))
        .selectExpr(
            "row",
            "doc_id",
            "sequence",
            f"int(first % {length}) AS position",
            "int(first - begin) AS start",
            f"int(least(end, (sequence + 1) * {length}) - first) AS length",
        )
        .withColumn("slot", assign_slot("sequence"))
        .withColumn("shard", F.expr(f"slot div {layout.shard_slots}"))
    )


def _filter_unwritten_spans(cuts: DataFrame, folder: str, plan: str) -> DataFrame:
    """Return the spans of shards not yet written by an earlier run with the same ``plan``."""
    spark = cuts.sparkSession
    existing_names = list_child_names(cuts.sparkSession, folder)
    if not existing_names:
        write_text_atomically(spark, plan, f"{folder}/_plan", f"{folder}/plan")
    elif read_text_file(spark, f"{folder}/plan") != plan:
        raise FileExistsError(f"{folder} was begun with other rows or settings")
    if "shards" not in existing_names:
        return cuts
    if "_temporary" in list_child_names(spark, f"{folder}/shards"):
        raise FileExistsError(
            f"{folder}/shards/_temporary belongs to a running or killed job"
        )
    shard = (
        F.regexp_extract("file_path", r"shard=(\d+)/[^/]*$", 1)
        .cast("long")
        .alias("shard")
    )
    return cuts.join(
        list_files(spark, f"{folder}/shards").select(shard), "shard", "left_anti"
    )


def _write_shards(
    tokens: DataFrame, cuts: Lookup, layout: ShardLayout, folder: str, count: int
) -> None:
    """Write one shard in each of ``count`` tasks. Dense slots need no range-partition sampling."""
    token_bytes = layout.token_bytes
    records = (
        cuts.join(tokens.select("row", "ids"), skewed=False)
        .selectExpr(
            f"int(slot div {layout.shard_slots}) AS shard",
            "slot",
            "position",
            f"substring(ids, start * {token_bytes} + 1, length * {token_bytes}) AS ids",
        )
        .repartitionById(count, "shard")
        .groupBy("shard", "slot")
        .agg(_pack_record(layout).alias("record"))
        .sortWithinPartitions("shard", "slot")
        .select("shard", "record")
    )
    with settings(
        tokens.sparkSession,
        {**SHUFFLE_CLEANUP_CONF, "spark.sql.files.maxRecordsPerFile": 0},
    ):
        records.write.mode("append").partitionBy("shard").text(
            folder, "none", "\0" * token_bytes
        )


def _pack_record(layout: ShardLayout) -> Column:
    """Concatenate and pad a slot's spans. Casts between binary and string preserve the bytes."""
    spans = F.sort_array(F.collect_list(F.struct("position", "ids")))["ids"]
    joined = F.array_join(spans.cast("array<string>"), "").cast("binary")
    padding = F.lit(layout.end_id.to_bytes(layout.token_bytes, "little"))
    return F.rpad(
        joined, F.lit(layout.sequence_length * layout.token_bytes), padding
    ).cast("string")


def _encode_documents(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    encoder = vocabulary.encoder()
    for batch in split_batches(batches):
        ids = pa.array(map(encoder.document, decode_texts(batch["text"])), pa.binary())
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})


def _unpack_records(
    batches: Iterable[pa.RecordBatch], layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, content in zip(batch["shard"].to_pylist(), batch["content"]):
            records = np.frombuffer(content.as_buffer(), np.uint8).reshape(
                -1, layout.stride
            )
            for start in range(0, len(records), _RECORDS_PER_BATCH):
                sequences = records[
                    start : start + _RECORDS_PER_BATCH, : -layout.token_bytes
                ]
                slots = shard * layout.shard_slots + start + np.arange(len(sequences))
                yield pa.record_batch(
                    {"slot": slots, "ids": [ids.tobytes() for ids in sequences]}
                )
