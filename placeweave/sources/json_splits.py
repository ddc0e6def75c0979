"""Split JSON files of any size or formatting into their second-level objects.

Files are read in chunks delimited by ``{``. Prefix sums over the preceding chunks give each chunk's
initial state (nesting depth and whether it is inside a string), so chunks can be split
independently. This module only counts quotes and braces; parsing and validation are left to Spark's
JSON reader.
"""

import re
import sys
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeweave.functions.columns import alias_columns
from placeweave.operators.joins import Lookup
from placeweave.sources.folders import recursive_reader
from placeweave.workspace import checkpoint

_CHUNK_BYTES = 1 << 20
_JSON_TOKEN_PATTERN = re.compile(rb'\\[\\"]|["{}]')
_CHUNK_KEYS = ["file_path", "split", "nth"]
_CHUNK_FIELDS = "file_path string, split long, nth long"

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_json_children(spark: SparkSession, path: str, files: Lookup) -> DataFrame:
    """Read the selected ``files`` as ``(file_path, value_no, child_no, child, gap)`` rows.

    Top-level objects (*values*) and the objects nested directly in them (*children*) are each
    numbered from 1 per file. ``gap`` is the text between a child and the next child or value.
    The leading text of a value, or of the file (value 0), is the gap after an empty ``child``.

    Files with unbalanced quotes or braces produce no rows.
    """
    fragments = recursive_reader(spark).text(path, lineSep="{")
    fragments = fragments.selectExpr(
        "_metadata.file_path", "_metadata.file_block_start", "binary(value)"
    )
    summary_fields = "text binary, n_quotes long, rise_outside long, rise_inside long"
    chunks = files.join(
        fragments.mapInArrow(_chunk_splits, f"{_CHUNK_FIELDS}, {summary_fields}")
    )
    chunks = checkpoint(chunks.withColumn("n_bytes", F.octet_length("text"))).frame
    chunks_with_state = Lookup(_entries(chunks), *_CHUNK_KEYS).join(
        chunks, skewed=False
    )
    parts = chunks_with_state.select(
        *_CHUNK_KEYS, "in_string", "depth", "text"
    ).mapInArrow(
        _parse_chunks,
        f"{_CHUNK_FIELDS}, value_no long, child_no long, child binary, gap binary",
    )
    return _merge_parts(checkpoint(parts).frame)


def _sum_before(column: Column | str) -> Column:
    file_window = Window.partitionBy("file_path").orderBy("split", "nth")
    return F.zeroifnull(
        F.sum(column).over(file_window.rowsBetween(Window.unboundedPreceding, -1))
    )


def _entries(chunks: DataFrame) -> DataFrame:
    """Return the initial ``in_string`` and ``depth`` of each chunk, skipping unbalanced files."""
    file_window = Window.partitionBy("file_path")
    depth_delta = F.expr("if(in_string, rise_inside, rise_outside)")
    # The text reader drops a byte order mark (harmless) and a trailing "{" (invalidates the file).
    missing_bytes = F.col("file_size") - F.sum("n_bytes").over(file_window)
    is_balanced = (F.sum("n_quotes").over(file_window) % 2 == 0) & (
        F.sum(depth_delta).over(file_window) == 0
    )
    return (
        chunks.withColumn("in_string", _sum_before("n_quotes") % 2 == 1)
        .withColumns(
            {
                "depth": _sum_before(depth_delta),
                "is_whole": is_balanced & missing_bytes.isin(0, 3),
            }
        )
        .filter("is_whole")
        .select(*_CHUNK_KEYS, "in_string", "depth")
    )


def _merge_parts(parts: DataFrame) -> DataFrame:
    """Assign file-level numbers to the parts and merge those that span chunk boundaries."""
    counter_cols = ("value_no", "child_no")
    counts = parts.groupBy(_CHUNK_KEYS).agg(
        *(F.max(name).alias(name) for name in counter_cols)
    )
    offsets = Lookup(
        counts.withColumns({name: _sum_before(name) for name in counter_cols}),
        *_CHUNK_KEYS,
    )
    numbered_parts = offsets.join(parts, prefix="earlier_", skewed=False).withColumns(
        {name: F.col(name) + F.col(f"earlier_{name}") for name in counter_cols}
    )
    text_cols = [
        F.make_valid_utf8(F.col(name).cast("string")).alias(name)
        for name in ("child", "gap")
    ]
    sorted_parts = F.sort_array(F.collect_list(F.struct("split", "nth", *text_cols)))
    merged_cols = {
        name: F.array_join(sorted_parts[name], "") for name in ("child", "gap")
    }
    return numbered_parts.groupBy("file_path", *counter_cols).agg(
        *alias_columns(**merged_cols)
    )


def _chunk_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's chunks, with depth deltas for starting outside and inside a string."""
    fragments = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (path, split), rows in groupby(fragments, itemgetter(0, 1)):
        for chunk_index, text in enumerate(_buffer_fragments(map(itemgetter(2), rows))):
            text = text if split or chunk_index else text[1:]
            n_quotes, depth_deltas = 0, [0, 0]
            for token in _JSON_TOKEN_PATTERN.findall(text):
                n_quotes += token == b'"'
                depth_deltas[n_quotes % 2] += (token == b"{") - (token == b"}")
            values = (path, split, chunk_index, text, n_quotes, *depth_deltas)
            names = [*_CHUNK_KEYS, "text", "n_quotes", "rise_outside", "rise_inside"]
            yield pa.record_batch([[value] for value in values], names)


def _buffer_fragments(fragments: Iterable[bytes]) -> Iterator[bytes]:
    buffer = bytearray()
    for fragment in fragments:
        if len(buffer) >= _CHUNK_BYTES:
            yield bytes(buffer)
            buffer.clear()
        buffer += b"{" + fragment
    yield bytes(buffer)


def _parse_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in zip(*batch.columns)):
        *chunk_key, in_string, depth, text = (value.as_py() for value in row)
        rows = [(*chunk_key, *part) for part in _split_chunk(text, in_string, depth)]
        names = [*_CHUNK_KEYS, "value_no", "child_no", "child", "gap"]
        yield pa.record_batch([list(column) for column in zip(*rows)], names)


def _split_chunk(
    text: bytes, in_string: bool, depth: int
) -> Iterator[tuple[int, int, bytes, bytes]]:
    """Yield ``(value_no, child_no, child, gap)`` tuples, numbered relative to the chunk."""
    n_values = n_children = child_start = gap_start = 0
    for match in _JSON_TOKEN_PATTERN.finditer(text):
        token, offset = match[0], match.start()
        in_string ^= token == b'"'
        if token == b"{" and not in_string:
            if depth < 2:
                yield n_values, n_children, text[child_start:gap_start], text[
                    gap_start:offset
                ]
                n_values = n_values + (depth < 1)
                n_children = n_children + (depth == 1)
                child_start = gap_start = offset
            depth += 1
        elif token == b"}" and not in_string:
            depth -= 1
            gap_start = match.end() if depth == 1 else gap_start
    gap_start = len(text) if depth > 1 else gap_start
    yield n_values, n_children, text[child_start:gap_start], text[gap_start:]
