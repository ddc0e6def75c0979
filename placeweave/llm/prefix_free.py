"""Count frequent phrases exactly using prefix-free parsing (Boucher et al., 2019).

A *trigger* is a window of words whose hash is divisible by a modulus. Text is split into
content-defined chunks, each running from one trigger to the end of the next, so a repeated passage
is always chunked the same way. The distinct chunks and their frequencies form a dictionary that
replaces the corpus: duplicates and boilerplate are stored once, and the corpus is never rescanned.

Adjacent chunks overlap by a full trigger, which is one word shorter than the longest phrase. A
chunk *owns* the words before its closing trigger. Every phrase occurrence starts at a word owned
by exactly one chunk and ends inside that chunk, so it is counted exactly once.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.llm.bloom import build_bloom_filter, probe_bloom_filter
from placeweave.llm.support import (
    HASH_MULTIPLIER,
    split_batches,
    concat_ranges,
    chunk_text_column,
    store,
)
from placeweave.llm.words import hash_words, join_words, split_words

# Phrases never span these delimiters.
_CLAUSE_DELIMITERS = b".,;:!?\n\v\f\r"
_CLAUSE_DELIMITER_PATTERN = re.compile(b"[" + _CLAUSE_DELIMITERS + b"]")
_DELIMITERS_TO_NEWLINES = bytes.maketrans(
    _CLAUSE_DELIMITERS, b"\n" * len(_CLAUSE_DELIMITERS)
)


def build_chunk_dictionary(
    texts: DataFrame, max_words: int, modulus: int = 8
) -> DataFrame:
    """Parse binary ``(lang, text)`` rows into dictionary rows ``(lang, chunk, owned, frequency)``.

    Texts are lowercased (ASCII only) and split into clauses at punctuation and line breaks. Each
    clause is parsed independently, and its last chunk owns every word in that chunk. Map-side
    aggregation keeps very frequent chunks from causing skew.
    """
    chunks = texts.select("lang", "text").mapInArrow(
        partial(_split_into_chunks, window=max_words - 1, modulus=modulus),
        "lang binary, chunk binary, owned long",
    )
    return store(
        chunks.groupBy(chunks.columns).agg(F.count("*").alias("frequency"))
    ).frame


def frequent_phrases(
    dictionary: DataFrame, max_words: int, min_count: int
) -> DataFrame:
    """Return ``(lang, phrase, frequency, n_words)`` for phrases seen at least ``min_count`` times.

    Phrases are counted in order of length, with Apriori pruning. An n-gram cannot be more frequent
    than its two (n-1)-grams, so it is shuffled only if both pass the previous level's Bloom filter.
    """
    levels, bloom_filter = [], None
    for n_words in range(1, max_words + 1):
        partial_counts = dictionary.mapInArrow(
            partial(_phrase_counts, n_words=n_words, sieve=bloom_filter),
            "lang binary, phrase binary, frequency long",
        )
        totals = partial_counts.groupBy("lang", "phrase").agg(
            F.sum("frequency").alias("frequency")
        )
        level = store(totals.filter(F.col("frequency") >= min_count))
        levels.append(level.frame.withColumn("n_words", F.lit(n_words)))
        if n_words == max_words or not level.rows:
            break
        hashes = level.frame.mapInArrow(
            partial(_phrase_hashes, n_words=n_words), "hash long"
        )
        bloom_filter = build_bloom_filter(hashes, level.rows)
    return reduce(DataFrame.union, levels)


def _rebatch_at_clause_boundaries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield ``(lang, text)`` batches of about 1 MB, splitting long texts at clause boundaries."""
    for batch in split_batches(batches):
        for sub_batch in chunk_text_column(batch["text"], _CLAUSE_DELIMITER_PATTERN):
            yield sub_batch.append_column("lang", batch["lang"].take(sub_batch["row"]))


def _tokenise_clauses(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the lowercased words, with the clause index and source row index of each."""
    clauses = [
        text.as_py().lower().translate(_DELIMITERS_TO_NEWLINES).split(b"\n")
        for text in texts
    ]
    clauses = pa.array(clauses, pa.list_(pa.binary()))
    words, clause_ids = split_words(clauses.flatten())
    return words, clause_ids, clauses.value_parent_indices().to_numpy()[clause_ids]


def _window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` words."""
    combined = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        combined += hashes[offset : offset + len(combined)]
        combined *= HASH_MULTIPLIER
    return combined


def _hashes_by_lang(
    words: pa.Array, rows: np.ndarray, langs: pa.Array, width: int
) -> np.ndarray:
    return _window_hashes(hash_words(words) + hash_words(langs)[rows], width)


def _split_into_chunks(
    batches: Iterable[pa.RecordBatch], window: int, modulus: int
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_at_clause_boundaries(batches):
        words, clause_ids, rows = _tokenise_clauses(batch["text"])
        clause_end = np.cumsum(np.bincount(clause_ids))[clause_ids]
        triggers = np.flatnonzero(
            (_window_hashes(hash_words(words), window) >> 32) % modulus == 0
        )
        is_chunk_start = np.diff(clause_ids, prepend=-1) > 0
        is_chunk_start[triggers[triggers + window <= clause_end[triggers]]] = True
        starts = np.flatnonzero(is_chunk_start)
        n_owned = np.diff(starts, append=len(words))
        lengths = np.minimum(n_owned + window, clause_end[starts] - starts)
        chunks = join_words(words.take(concat_ranges(starts, lengths)), lengths)
        langs = batch["lang"].take(rows[starts])
        yield pa.record_batch({"lang": langs, "chunk": chunks, "owned": n_owned})


def _phrase_counts(
    batches: Iterable[pa.RecordBatch], n_words: int, sieve: Broadcast | None
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch counts of the phrases starting at owned words, weighted by chunk frequency."""
    for batch in split_batches(batches):
        words, rows = split_words(batch["chunk"])
        chunk_sizes = np.bincount(rows)
        stops = np.cumsum(chunk_sizes) - np.maximum(
            chunk_sizes - batch["owned"].to_numpy(), n_words - 1
        )
        starts = np.arange(len(words))
        if sieve:
            hits = probe_bloom_filter(
                _hashes_by_lang(words, rows, batch["lang"], n_words - 1), sieve
            )
            starts = hits[:-1][np.diff(hits) == 1]
        starts = starts[starts < stops[rows[starts]]]
        lengths = np.full(len(starts), n_words)
        phrases = join_words(words.take(concat_ranges(starts, lengths)), lengths)
        candidates = (
            batch.select(["lang", "frequency"])
            .take(rows[starts])
            .append_column("phrase", phrases)
        )
        groups = pa.table(candidates).group_by(["lang", "phrase"], use_threads=False)
        counts = groups.aggregate([("frequency", "sum")]).select(
            ["lang", "phrase", "frequency_sum"]
        )
        yield from counts.rename_columns(["lang", "phrase", "frequency"]).to_batches()


def _phrase_hashes(
    batches: Iterable[pa.RecordBatch], n_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        hashes = _hashes_by_lang(*split_words(batch["phrase"]), batch["lang"], n_words)
        yield pa.record_batch({"hash": hashes.view(np.int64)[::n_words]})
