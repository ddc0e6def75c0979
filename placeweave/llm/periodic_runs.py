"""Detect and collapse consecutively repeated passages, such as spam or looping model output.

A *run* of length L and period q matches itself shifted by q at L - q positions. Sampling every
L - q words therefore hits every run at least that long, using about n ln n sample points across all
periods. At each point, an exact longest common extension query on the text's :class:`Grammar` gives
the boundaries of the match.

Runs never span documents, so no shuffle is needed and a failed task is retried independently.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.llm.recompression import Grammar
from placeweave.llm.support import (
    to_list_array,
    split_batches,
    concat_ranges,
    limit_arrow_batch_size,
    encode_utf8,
)
from placeweave.llm.words import join_words, split_words

_RUN_FIELDS = ["start", "length", "period"]
_RUNS_SCHEMA = "array<struct<start: long, length: long, period: long>>"
_POINT_BATCH_SIZE = 1 << 16


def collapse_periodic_runs(
    docs: DataFrame, min_length: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Collapse the periodic runs in each ``(doc_id, text)`` row.

    Returns ``doc_id``, ``n_words``, ``n_dropped``, ``runs`` and the collapsed ``text``.

    Words are split on ASCII whitespace, indexed from 0 and compared without normalisation. A run
    ``(start, length, period)`` has at least ``min_length`` words, repeats its smallest period at
    least ``min_repeats`` times, and cannot be extended in either direction. Runs may overlap and are
    sorted by start, then period. A word is dropped if it falls in any run after that run's first
    period. The remaining words are joined with single spaces.

    Rows are processed independently, so duplicate rows and null ids get no special handling. Other
    columns are ignored, empty input returns no rows, and null text is treated as empty. Each text
    is parsed in full regardless of length, using about 150 bytes of memory per word.
    """
    if min_repeats < 2:
        raise ValueError(f"A run repeats its period at least twice; got {min_repeats}")
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select("doc_id", encode_utf8("text").alias("text"))
    collapsed = texts.mapInArrow(
        partial(_collapse_batches, min_length=min_length, min_repeats=min_repeats),
        f"doc_id {texts.dtypes[0][1]}, n_words long, n_dropped long, runs {_RUNS_SCHEMA}, text binary",
    )
    return collapsed.withColumn("text", F.col("text").cast("string"))


def most_repeated_run(runs: Column | str = "runs") -> Column:
    """Return the first run with the highest exact length/period ratio, or null if there are none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        has_higher_ratio = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_higher_ratio, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repeated)


def find_runs(
    word_ids: np.ndarray, doc_lengths: np.ndarray, min_length: int, min_repeats: int
) -> np.ndarray:
    """Return the starts, ends and periods of the runs in the documents' concatenated ``word_ids``."""
    # Unique sentinels before, between and after the documents stop extensions at their boundaries.
    doc_offsets = np.append(0, np.cumsum(doc_lengths))
    symbols = np.insert(
        word_ids + len(doc_offsets), doc_offsets, np.arange(len(doc_offsets))
    )
    grammar = Grammar(symbols)
    run_batches = [np.empty((3, 0), np.int64)]
    for row, offset, period in _grid_points(doc_lengths, min_length, min_repeats):
        pos = doc_offsets[row] + row + 1 + offset
        is_match = symbols[pos] == symbols[pos + period]
        row = row[is_match]
        pos = pos[is_match]
        period = period[is_match]
        start = pos - grammar.extension(pos, pos + period, backward=True) - row - 1
        end = pos + period + grammar.extension(pos, pos + period) - row - 1
        is_run = end - start >= np.maximum(min_length, min_repeats * period)
        run_batches.append(_deduplicate_runs(np.stack([start, end, period])[:, is_run]))
    runs = _deduplicate_runs(np.concatenate(run_batches, axis=1))
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _grid_points(
    doc_lengths: np.ndarray, min_length: int, min_repeats: int
) -> Iterator[tuple]:
    """Yield batches of sample points ``(rows, offsets, periods)`` that hit every run at least once."""
    n_periods = doc_lengths // min_repeats
    rows = np.repeat(np.arange(len(doc_lengths)), n_periods)
    periods = concat_ranges(np.ones_like(doc_lengths), n_periods)
    strides = np.maximum(min_length, min_repeats * periods) - periods
    grid_offsets = np.append(0, np.cumsum((doc_lengths[rows] - periods) // strides))
    for batch_start in range(0, grid_offsets[-1], _POINT_BATCH_SIZE):
        points = np.arange(
            batch_start, min(batch_start + _POINT_BATCH_SIZE, grid_offsets[-1])
        )
        grid = np.searchsorted(grid_offsets, points, "right") - 1
        yield rows[grid], (points - grid_offsets[grid] + 1) * strides[
            grid
        ] - 1, periods[grid]


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Keep the smallest period per ``(start, end)``, since multiples of it find the same span."""
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]


def _collapse_batches(
    batches: Iterable[pa.RecordBatch], min_length: int, min_repeats: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words, rows = split_words(batch["text"])
        count_per_row = partial(np.bincount, minlength=batch.num_rows)
        doc_lengths = count_per_row(rows)
        word_ids = words.dictionary_encode().indices.to_numpy()
        start, end, period = find_runs(word_ids, doc_lengths, min_length, min_repeats)
        n_starts, n_ends = (
            np.bincount(pos, minlength=len(words) + 1) for pos in (start + period, end)
        )
        keep_mask = np.cumsum(n_starts - n_ends)[:-1] == 0
        n_kept = count_per_row(rows[keep_mask])
        doc_offsets = np.cumsum(doc_lengths) - doc_lengths
        fields = [start - doc_offsets[rows[start]], end - start, period]
        runs = to_list_array(
            pa.StructArray.from_arrays(fields, _RUN_FIELDS), count_per_row(rows[start])
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": doc_lengths,
                "n_dropped": doc_lengths - n_kept,
                "runs": runs,
                "text": join_words(words.filter(keep_mask), n_kept),
            }
        )
