"""Exact substring deduplication across documents (based on Lee et al., 2022).

The first pass counts all sliding word windows in a count-min sketch. The second hashes only the
windows that the sketch flags as probable duplicates, and groups them by digest to find the first
document containing each. The sketch never underestimates, so there are no false negatives.

Each window is keyed in the sketch by its *minimizer* (the ``anchor`` column), the minimum hash of
its shorter word n-grams. Identical windows have identical minimizers, so the estimate remains an
upper bound. Adjacent windows usually share a minimizer and are counted as one run, which makes the
sketch size and the number of sketch accesses many times smaller than the number of windows.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from placeweave.functions.columns import alias_columns
from placeweave.llm.count_min import filter_probable_duplicates
from placeweave.llm.support import (
    HASH_MULTIPLIER,
    to_keyed_texts,
    to_list_array,
    build_lookup,
    split_batches,
    chunk_text,
    store,
    compute_word_hashes,
)

_WINDOW_BATCH_SIZE = 1 << 15


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, counters_per_run: float = 4.0
) -> DataFrame:
    """Remove passages that already appear in an earlier document.

    For each ``(doc_id, text)`` row, return ``n_words``, ``n_removed``, ``text`` (the remaining
    words joined by spaces) and ``removed`` (the removed ``[start, end)`` spans of word positions).

    Words are split on ASCII whitespace. A word is removed if it falls within ``window`` consecutive
    words that also appear in a document with a smaller id. Windows are taken from the original
    input and compared by 128-bit digest. ``counters_per_run`` trades sketch size against work in
    the second pass, and never changes the result.

    A null text has no words. Duplicates within a document are kept, and rows that share an id count
    as one document. Rows with a null id cannot be ordered, so they neither lose passages nor cause
    removals elsewhere. Other columns are ignored, and empty input returns no rows. Texts are never
    truncated: they are processed in chunks, using up to 70 bytes of memory per word.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1; got {window}")
    texts = to_keyed_texts(docs)
    key_ddl = f"key {texts.schema['key'].dataType.simpleString()}"
    doc_id_ddl = f"doc_id {docs.select('doc_id').dtypes[0][1]}"
    runs = texts.filter("NOT key.no_id").mapInArrow(
        partial(_find_minimizer_runs, window=window),
        f"{key_ddl}, runs array<struct<start: int, end: int, anchor: long>>",
    )
    candidate_runs = filter_probable_duplicates(
        store(runs.select("key", F.inline("runs"))), "anchor", counters_per_run
    )
    # Merge adjacent runs into a single range.
    starts = F.collect_set("start")
    ends = F.collect_set("end")
    bounds = F.sort_array(
        F.concat(F.array_except(starts, ends), F.array_except(ends, starts))
    )
    candidates = build_lookup(
        candidate_runs.groupBy("key").agg(bounds.alias("bounds")), "key"
    )

    first_occurrences = (
        candidates.join_sparse(texts)
        .select("key.doc_id", "text", "bounds")
        .mapInArrow(
            partial(_hash_candidate_windows, window=window),
            f"{doc_id_ddl}, high long, low long",
        )
        .groupBy("high", "low")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .agg(F.collect_list("high").alias("owned"))
    )
    dedup_metadata = candidates.frame.join(
        first_occurrences, F.col("key.doc_id") == F.col("doc_id"), "left"
    )
    return (
        texts.join(store(dedup_metadata.drop("doc_id")).frame, "key", "left")
        .select(
            "key.doc_id",
            "text",
            *alias_columns(
                bounds=_coalesce_empty_array("bounds"),
                owned=_coalesce_empty_array("owned"),
            ),
        )
        .mapInArrow(
            partial(_remove_duplicate_windows_in_batches, window=window),
            f"{doc_id_ddl}, n_words long, n_removed long, text binary, removed array<array<long>>",
        )
        .withColumn("text", F.col("text").cast("string"))
    )


def _coalesce_empty_array(column_name: str) -> Column:
    return F.coalesce(column_name, F.array())


def _hash_text_words(text: bytes) -> np.ndarray:
    return np.concatenate(
        [compute_word_hashes(chunk.split()) for chunk in chunk_text(text)]
    )


def _normalize_whitespace(text: bytes) -> bytes:
    """Return the words of ``text``, each followed by a single space."""
    return b"".join([b" ".join([*chunk.split(), b""]) for chunk in chunk_text(text)])


def _compute_minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return each window's minimum n-gram hash, where n is a quarter to half of ``window``."""
    ngram_size = 1
    while 4 * ngram_size <= window:
        left = hashes[:-ngram_size]
        hashes = (left ^ left >> 29) * HASH_MULTIPLIER + hashes[ngram_size:]
        ngram_size *= 2
    n_compared = 1
    ngrams_per_window = window - ngram_size + 1
    while step := min(n_compared, ngrams_per_window - n_compared):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_compared += step
    return hashes.view(np.int64)


def _find_minimizer_runs(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's ``[start, end)`` runs of windows sharing a minimizer, batch by batch."""
    for batch in split_batches(batches):
        word_hashes = [_hash_text_words(text.as_py()) for text in batch["text"]]
        n_words = np.array([len(hashes) for hashes in word_hashes])
        text_offsets = np.cumsum(n_words) - n_words
        n_windows = n_words - window + 1
        minimizers = _compute_minimizers(np.concatenate(word_hashes), window)
        is_run_start = np.append(True, minimizers[1:] != minimizers[:-1])
        is_run_start[text_offsets[n_windows > 0]] = True
        run_offsets = np.flatnonzero(is_run_start)
        rows = np.searchsorted(text_offsets, run_offsets, side="right") - 1
        starts = run_offsets - text_offsets[rows]
        ends = np.minimum(
            np.append(run_offsets[1:], len(minimizers)) - text_offsets[rows],
            n_windows[rows],
        )
        # Drop runs whose windows cross a boundary between texts.
        is_valid = starts < ends
        runs = pa.StructArray.from_arrays(
            [
                starts[is_valid].astype(np.int32),
                ends[is_valid].astype(np.int32),
                minimizers[run_offsets[is_valid]],
            ],
            ["start", "end", "anchor"],
        )
        run_counts = np.bincount(rows[is_valid], minlength=len(word_hashes))
        yield pa.record_batch(
            {"key": batch["key"], "runs": to_list_array(runs, run_counts)}
        )


class _WindowDigests:
    """Positions and 128-bit digests (as int64 pairs) of a text's windows within ``bounds``."""

    def __init__(self, text: bytes, bounds: list[int], window: int):
        self.spaced = normalized = _normalize_whitespace(text)
        # Word n starts just after the n-th space.
        self.offsets = offsets = np.flatnonzero(
            np.frombuffer(b" " + normalized, np.uint8) == ord(" ")
        )
        self.positions = np.concatenate(
            [np.arange(0), *starmap(np.arange, batched(bounds, 2))]
        )
        self.digests = np.empty((len(self.positions), 2), np.int64)
        for batch_start in range(0, len(self.positions), _WINDOW_BATCH_SIZE):
            batch_positions = self.positions[
                batch_start : batch_start + _WINDOW_BATCH_SIZE
            ]
            spans = zip(
                offsets[batch_positions].tolist(),
                offsets[batch_positions + window].tolist(),
            )
            digests = b"".join(
                [xxh3_128_digest(normalized[start:end]) for start, end in spans]
            )
            self.digests[batch_start : batch_start + len(batch_positions)] = (
                np.frombuffer(digests, "<i8").reshape(-1, 2)
            )


def _hash_candidate_windows(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        digests_by_row = [
            _WindowDigests(text.as_py(), bounds.as_py(), window).digests
            for text, bounds in zip(batch["text"], batch["bounds"])
        ]
        rows = np.repeat(
            np.arange(len(digests_by_row)), [len(digests) for digests in digests_by_row]
        )
        high, low = np.concatenate(digests_by_row).T
        yield pa.record_batch(
            {"doc_id": batch["doc_id"].take(rows), "high": high, "low": low}
        )


def _remove_duplicate_windows(
    text: bytes, bounds: list[int], owned_hashes: np.ndarray, window: int
) -> tuple:
    """Remove the candidate windows that first occur in another document."""
    if not bounds:
        normalized = _normalize_whitespace(text)
        return normalized.count(b" "), 0, normalized[:-1], []
    candidates = _WindowDigests(text, bounds, window)
    owned_hashes = np.sort(owned_hashes)
    high_bits = candidates.digests[:, 0]
    duplicate_positions = candidates.positions[
        owned_hashes.searchsorted(high_bits)
        == owned_hashes.searchsorted(high_bits, "right")
    ]
    gaps = np.flatnonzero(duplicate_positions[1:] > duplicate_positions[:-1] + window)
    starts = [
        *duplicate_positions[:1].tolist(),
        *duplicate_positions[gaps + 1].tolist(),
    ]
    ends = [
        last + window
        for last in (
            *duplicate_positions[gaps].tolist(),
            *duplicate_positions[-1:].tolist(),
        )
    ]
    offsets = candidates.offsets
    retained_segments = (
        candidates.spaced[offsets[start] : offsets[end]]
        for start, end in zip([0, *ends], [*starts, -1])
    )
    return (
        len(offsets) - 1,
        sum(ends) - sum(starts),
        b"".join(retained_segments)[:-1],
        list(zip(starts, ends)),
    )


def _remove_duplicate_windows_in_batches(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        results = [
            _remove_duplicate_windows(
                text.as_py(), bounds.as_py(), owned_hashes.values.to_numpy(), window
            )
            for text, bounds, owned_hashes in zip(
                batch["text"], batch["bounds"], batch["owned"]
            )
        ]
        n_words, n_removed, deduplicated_texts, removed_spans = zip(*results)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(n_removed, pa.int64()),
                "text": pa.array(deduplicated_texts, pa.binary()),
                "removed": pa.array(removed_spans, pa.list_(pa.list_(pa.int64()))),
            }
        )
