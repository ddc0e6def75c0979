"""Shared operator utilities: intermediate tables, document keys and executor-side text helpers."""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from placeweave.functions.columns import alias_columns, prevent_pushdown
from placeweave.operators.joins import Lookup
from placeweave.workspace import (
    MaterializedTable,
    settings,
    limit_arrow_batch_size,
    write_table,
)

# A job's shuffle files are no longer needed once its result is written to shared storage.
SHUFFLE_CLEANUP_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}

# Any odd number with well-mixed bits works for hashing in NumPy; this is 2^64 / golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BATCH_BYTES = 1 << 20
_TEXT_CHUNK_BYTES = 1 << 17
_WHITESPACE_PATTERN = re.compile(rb"\s")


def store(
    frame: DataFrame, path: str | None = None, **metrics: Column
) -> MaterializedTable:
    """Write ``frame`` to shared storage so it survives executor loss, and read it back."""
    limit_arrow_batch_size(frame.sparkSession)
    with settings(
        frame.sparkSession,
        {**SHUFFLE_CLEANUP_CONF, "spark.sql.parquet.compression.codec": "zstd"},
    ):
        return write_table(frame, path, **metrics)


def build_lookup(frame: DataFrame, *keys: str, **metrics: Column) -> Lookup:
    """Materialize a lookup table that is broadcast in joins only if its measured size allows."""
    return Lookup(frame, *keys, save=store, **metrics)


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def digest(text: Column | str) -> Column:
    """Return a 128-bit digest of ``text``. Null and empty texts have the same digest."""
    return F.substring(F.unhex(F.sha2(encode_utf8(text), 256)), 1, 16)


def doc_key() -> Column:
    """Build a non-null join key for ``(doc_id, text)`` that sorts by id, null ids last."""
    doc_id = F.col("doc_id")
    return F.struct(
        *alias_columns(no_id=doc_id.isNull(), doc_id=doc_id, digest=digest("text"))
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns nested in ``row`` to avoid name collisions."""
    return docs.select(
        F.struct("*").alias("row"), prevent_pushdown(doc_key()).alias("key")
    )


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return each document's ``key`` and UTF-8 encoded ``text``."""
    return docs.select(
        prevent_pushdown(doc_key()).alias("key"), encode_utf8("text").alias("text")
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches after each row that brings a slice to 1 MiB, to bound task memory usage."""
    for batch in batches:
        byte_offsets = np.append(
            0, np.cumsum(sum(map(_estimate_row_bytes, batch.columns)))
        )
        start = 0
        while start < batch.num_rows:
            stop = np.searchsorted(byte_offsets, byte_offsets[start] + _BATCH_BYTES)
            yield batch.slice(start, stop - start)
            start = stop


def chunk_text(
    text: bytes, delimiter_pattern: re.Pattern = _WHITESPACE_PATTERN
) -> Iterator[bytes]:
    """Split ``text`` into chunks at delimiters, to avoid holding all its words in memory."""
    start = 0
    while delimiter := delimiter_pattern.search(text, start + _TEXT_CHUNK_BYTES):
        yield text[start : delimiter.end()]
        start = delimiter.end()
    yield text[start:]


def chunk_text_column(
    texts: pa.Array, delimiter_pattern: re.Pattern = _WHITESPACE_PATTERN
) -> Iterator[pa.RecordBatch]:
    """Apply :func:`chunk_text` to a binary column, yielding ``(row, text)`` batches of ~1 MiB."""
    chunks = pa.array(
        [list(chunk_text(text.as_py(), delimiter_pattern)) for text in texts],
        pa.list_(pa.binary()),
    )
    return split_batches(
        [
            pa.record_batch(
                {"row": chunks.value_parent_indices(), "text": chunks.flatten()}
            )
        ]
    )


def decode_texts(texts: pa.Array) -> Iterator[str]:
    """Lazily decode a binary column as UTF-8, replacing invalid bytes with U+FFFD."""
    return (text.as_py().decode(errors="replace") for text in texts)


def compute_word_hashes(words: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.frombuffer(b"".join(map(xxh3_64_digest, words)), "<u8")


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Iterable[int]
) -> pa.ListArray:
    """Build an Arrow list array from consecutive slices of ``values`` with the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(lengths.sum())


def _estimate_row_bytes(column: pa.Array) -> np.ndarray:
    if column.type in (pa.binary(), pa.string(), pa.large_binary(), pa.large_string()):
        return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    if pa.types.is_list(column.type):
        lengths = column.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        return lengths * (column.nbytes // max(lengths.sum(), 1))
    return np.full(len(column), 8)
