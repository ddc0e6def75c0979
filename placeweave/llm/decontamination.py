"""Benchmark contamination detection using spaced seeds (Ma, Tromp and Li, 2002).

A seed is the hash of the words at the 1 positions of a fixed mask. Words at the 0 positions are
ignored, so seeds tolerate substitutions that would break every contiguous n-gram. Benchmark seeds
are joined to document seeds, and the words around each hit are compared.

Nearly all corpus seeds match no benchmark item. A bounded-size Bloom filter drops most of them
before the join, with no false negatives. Each seed also carries a few hash bits of the surrounding
words, which the join uses to prune hits that can't be part of an overlap. As a result, a common
prefix shared by many items costs only a few operations per item, and only documents with a
candidate overlap are reread, once each.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.functions.columns import alias_columns, prevent_pushdown
from placeweave.llm.bloom import build_bloom_filter, probe_bloom_filter
from placeweave.llm.spaced_seeds import (
    CONTEXT_HASH_BITS,
    CONTEXT_WORDS_BEFORE,
    OverlapRule,
    compute_seed_hashes,
    compute_context_bitmaps,
)
from placeweave.llm.support import (
    to_keyed_rows,
    to_keyed_texts,
    build_lookup,
    split_batches,
    store,
    encode_utf8,
)
from placeweave.operators.joins import Lookup

_SEED_BATCH_SIZE = 1 << 16
_SEED_COLUMNS = [
    "seed",
    "at",
    "n_words",
    *(f"bits{n}" for n in range(CONTEXT_HASH_BITS)),
]
_SEED_SCHEMA = ", ".join(f"{name} long" for name in _SEED_COLUMNS)


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return overlapping ``(doc_id, item_id)`` pairs with the document's word span ``[start, end)``.

    Words are runs of letters, digits and underscores, compared case-insensitively; in scripts
    without spaces each letter is a word. If a pair has several overlaps, the first with the most
    ``matched_words`` is returned. Items are deduplicated by text, keeping the smallest id, and
    documents by id and text. Texts are never truncated; null texts and texts without words match
    nothing. Other columns are ignored, and the result is empty if either input is empty.
    """
    overlaps = _find_overlaps(docs, benchmark, rule)
    return overlaps.select("key.doc_id", "item_id", "start", "end", "matched_words")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return a ``contaminated`` flag for every row, including duplicates and rows with a null id.

    ``item_ids`` lists the overlapping items and ``matched_words`` is the size of the longest overlap.
    """
    contamination = _build_contamination_lookup(docs, benchmark, rule)
    return contamination.join(
        to_keyed_texts(docs).select("key"), how="left", skewed=False
    ).selectExpr(
        "key.doc_id",
        "matched_words IS NOT NULL AS contaminated",
        "coalesce(matched_words, 0) AS matched_words",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows that overlap any item in ``benchmark (item_id, text)``, preserving all columns."""
    contamination = _build_contamination_lookup(docs, benchmark, rule)
    return contamination.join_sparse(to_keyed_rows(docs), "left_anti").select("row.*")


def _build_contamination_lookup(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> Lookup:
    aggregates = alias_columns(
        matched_words=F.max("matched_words"),
        item_ids=F.sort_array(F.collect_set("item_id")),
    )
    return build_lookup(
        _find_overlaps(docs, benchmark, rule).groupBy("key").agg(*aggregates), "key"
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    texts = to_keyed_texts(docs)
    key_ddl = f"key {texts.schema['key'].dataType.simpleString()}"
    distinct_items = benchmark.groupBy(encode_utf8("text").alias("item_text")).agg(
        F.min("item_id").alias("item_id")
    )
    items = build_lookup(
        distinct_items.withColumn("item", F.monotonically_increasing_id()), "item"
    )
    shifts = F.sort_array(F.collect_set("shift")).alias("shifts")
    alignments = (
        _likely_hits(texts, key_ddl, items.frame, rule)
        .groupBy("key", "item")
        .agg(shifts)
    )
    candidates = items.join(alignments).groupBy("key")
    candidates = candidates.agg(
        F.collect_list(F.struct("item_id", "item_text", "shifts")).alias("items")
    )
    return (
        build_lookup(candidates, "key")
        .join_sparse(texts)
        .mapInArrow(
            partial(_verify_overlaps, rule=rule),
            f"{key_ddl}, item_id {items.frame.schema['item_id'].dataType.simpleString()}, "
            "matched_words long, start long, end long",
        )
        .distinct()
    )


def _likely_hits(
    texts: DataFrame, key: str, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return seed hits that pass the context filter, with the item's offset in the text as ``shift``."""
    item_seeds = items.select("item", "item_text").mapInArrow(
        partial(_generate_item_seeds, rule=rule),
        f"item long, {_SEED_SCHEMA}, width long, allowed long",
    )
    is_exact = F.col("n_words") < rule.tolerant_from
    item_seeds = build_lookup(item_seeds, "seed", exact=F.count_if(is_exact))
    masks = (
        (*rule.masks, rule.exact_mask) if item_seeds.metrics["exact"] else rule.masks
    )
    bloom_filter = build_bloom_filter(item_seeds.frame.select("seed"), item_seeds.rows)
    text_seeds = texts.mapInArrow(
        partial(_generate_seed_rows, rule=rule, masks=masks, sieve=bloom_filter),
        f"{key}, {_SEED_SCHEMA}",
    )
    mismatch_bits_sql = " | ".join(
        f"(bits{n} ^ its_bits{n})" for n in range(CONTEXT_HASH_BITS)
    )
    return (
        item_seeds.join(store(text_seeds), prefix="its_")
        .withColumn("differing", prevent_pushdown(F.expr(mismatch_bits_sql)))
        .filter(_mismatch_lower_bound(rule) <= F.col("its_allowed"))
        .selectExpr("key", "its_item AS item", "at - its_at AS shift")
    )


def _mismatch_lower_bound(rule: OverlapRule) -> Column:
    """Return a lower bound on word mismatches across item windows containing the seed's start."""
    width = f"int(least(its_width, {CONTEXT_WORDS_BEFORE}))"
    mismatch_counts = []
    for offset in range(min(rule.window, CONTEXT_WORDS_BEFORE)):
        start = f"greatest(least(its_at - least({offset}, {width} - 1), its_n_words - {width}), 0)"
        window = f"shiftrightunsigned(differing, int({start} - its_at + {CONTEXT_WORDS_BEFORE}))"
        mismatch_counts.append(F.expr(f"bit_count(shiftleft({window}, 64 - {width}))"))
    return F.array_min(F.array(*mismatch_counts))


def _generate_seed_rows(
    batches: Iterable[pa.RecordBatch],
    rule: OverlapRule,
    masks: tuple[str, ...],
    sieve: Broadcast | None = None,
) -> Iterator[pa.RecordBatch]:
    """Expand ``(id, text)`` rows into one row per seed, with its word offset ``at`` and context bits."""
    for batch in split_batches(batches):
        tokenized = [rule.words(text.as_py()) for text in batch[1]]
        words = np.concatenate(tokenized)
        lengths = np.array([len(tokens) for tokens in tokenized])
        ends = np.cumsum(lengths)
        for mask in masks:
            seeds = compute_seed_hashes(words, mask)
            starts = (
                probe_bloom_filter(seeds, sieve) if sieve else np.arange(len(seeds))
            )
            starts = starts[
                starts + len(mask) <= ends[np.searchsorted(ends, starts, "right")]
            ]
            for offset in range(0, len(starts), _SEED_BATCH_SIZE):
                positions = starts[offset : offset + _SEED_BATCH_SIZE]
                rows = np.searchsorted(ends, positions, "right")
                seed_fields = [
                    seeds[positions].view(np.int64),
                    positions - (ends - lengths)[rows],
                    lengths[rows],
                ]
                columns = [
                    batch[0].take(rows),
                    *seed_fields,
                    *compute_context_bitmaps(words, positions),
                ]
                yield pa.record_batch(columns, [batch.column_names[0], *_SEED_COLUMNS])


def _generate_item_seeds(
    batches: Iterable[pa.RecordBatch], rule: OverlapRule
) -> Iterator[pa.RecordBatch]:
    """Yield item seeds with window ``width`` and ``allowed`` mismatches, choosing masks by item length."""
    for batch in batches:
        for is_tolerant, masks in ((True, rule.masks), (False, (rule.exact_mask,))):
            for seeds in _generate_seed_rows([batch], rule, masks):
                n_words = seeds["n_words"].to_numpy()
                width, max_mismatches = map(pa.array, rule.allowance(n_words))
                seeds = seeds.append_column("width", width).append_column(
                    "allowed", max_mismatches
                )
                yield seeds.filter((n_words >= rule.tolerant_from) == is_tolerant)


def _verify_overlaps(
    batches: Iterable[pa.RecordBatch], rule: OverlapRule
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        overlaps, items = [], batch["items"]
        for text, candidates in zip(batch["text"], items):
            words = rule.words(text.as_py())
            for item in candidates.as_py():
                overlaps.append(
                    rule.best_overlap(
                        words, rule.words(item["item_text"]), item["shifts"]
                    )
                )
        matched_words, start, end = np.array(overlaps, np.int64).T
        pairs = {
            "key": batch["key"].take(items.value_parent_indices()),
            "item_id": items.flatten().field("item_id"),
        }
        spans = {"matched_words": matched_words, "start": start, "end": end}
        yield pa.record_batch(pairs | spans).filter(matched_words > 0)
