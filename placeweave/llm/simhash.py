"""Detect near-duplicates with SimHash (Charikar, 2002) and deletion variants (Zhang et al., 2013).

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, at least one
segment differs in at most one bit. Each segment is therefore indexed once per bit, with that bit as
a wildcard. An equi-join on these variants finds every near-duplicate pair, and the full distance is
verified in the join. Only distinct fingerprints are indexed, so exact duplicates add no join cost.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched, chain, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from placeweave.functions.columns import alias_columns
from placeweave.graph.components import component_labels
from placeweave.llm.support import (
    doc_key,
    to_keyed_rows,
    build_lookup,
    chunk_text,
    store,
    encode_utf8,
)
from placeweave.operators.joins import Lookup
from placeweave.workspace import MaterializedTable

_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    Words are split on ASCII whitespace and lowercased (ASCII only). A bit is set if it is set in
    the XXH64 hashes of more than half of the shingles, counting duplicates. A text with fewer than
    ``shingle_words`` words forms a single shingle; null or blank text has fingerprint zero. Very
    long texts are tokenised in chunks.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return fingerprints(encode_utf8(text))


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the hex ``fingerprint`` and ``component_id`` of each ``(doc_id, text)`` row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. Duplicate rows are preserved. Rows with null ids are
    linked as usual; ``component_id`` is null only if every id in the component is null. Other
    columns are ignored, and empty input returns no rows.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    grouped = _select_canonical_keys(fingerprints.frame, max_distance).join(
        fingerprints, how="left"
    )
    return grouped.select(
        "key.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.coalesce("keeper", "key")["doc_id"].alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate to one row per :func:`simhash_groups` component, preserving all columns.

    Keeps the row with the smallest id, with nulls last. Ties are broken by a hash of the text, and
    arbitrarily among rows with the same id and text.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    grouped = _select_canonical_keys(fingerprints.frame, max_distance).join(
        fingerprints
    )
    is_canonical = F.expr("key = keeper").alias("stays")
    duplicate_keys = (
        grouped.groupBy("key", is_canonical).count().filter("NOT stays OR count > 1")
    )
    duplicate_lookup = build_lookup(
        duplicate_keys.drop("count"), "key", repeated=F.count_if("stays")
    )
    flagged = duplicate_lookup.join_sparse(to_keyed_rows(docs), "left")
    deduplicated = flagged.filter("stays IS NULL")
    if duplicate_lookup.metrics["repeated"]:
        deduplicated = deduplicated.unionByName(
            flagged.filter("stays").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def find_near_fingerprint_pairs(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int = 512
) -> DataFrame:
    """Return all pairs ``src < dst`` of the distinct ``fingerprint`` values within ``max_distance``.

    Index buckets are limited to about twice ``bucket_rows``. Oversized buckets are repeatedly split
    on additional bits, in a way that keeps every matching pair together in at least one bucket.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(
            f"max_distance must be from 0 to {_BITS - 1}; got {max_distance}"
        )
    segments = fingerprints.select(
        "fingerprint", F.explode(_segment_masks(max_distance)).alias("mask")
    )
    entries = _leave_one_out_masks(segments)
    bucket_keys = ["wildcard", "mask", "bits"]
    index = []
    # At most two segment values share a variant, so counting by segment value is enough to detect skew.
    oversized = _leave_one_out_masks(
        _find_oversized_buckets(
            _with_masked_bits(segments), ["mask"], max_distance, bucket_rows
        )
    )
    while (
        oversized_lookup := build_lookup(
            oversized.select(bucket_keys).distinct(), *bucket_keys
        )
    ).rows:
        materialized = store(entries)
        index.append(oversized_lookup.join(materialized, how="left_anti"))
        entries = _split_buckets(
            oversized_lookup.join(materialized, how="left_semi"), max_distance
        )
        oversized = _with_masked_bits(
            _find_oversized_buckets(
                entries, ["wildcard", "mask"], max_distance, bucket_rows
            )
        )
    index = reduce(DataFrame.unionByName, index, entries)
    # Identical segments match on every variant, so accept only the first to avoid duplicate pairs.
    segment_bounds_sql = ", ".join(map(str, _segment_bounds(max_distance)))
    return (
        index.withColumnRenamed("fingerprint", "src")
        .join(index.withColumnRenamed("fingerprint", "dst").hint("merge"), bucket_keys)
        .filter(f"src < dst AND bit_count(src ^ dst) <= {max_distance}")
        .filter(
            f"bit_get(src ^ dst, wildcard) = 1 OR wildcard IN ({segment_bounds_sql})"
        )
        .select("src", "dst")
        .distinct()
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> MaterializedTable:
    return store(
        docs.select(
            alias_columns(key=doc_key(), fingerprint=fingerprint("text", shingle_words))
        )
    )


def _select_canonical_keys(fingerprints: DataFrame, max_distance: int) -> Lookup:
    """Map each fingerprint to its component's smallest key, omitting single-row components."""
    distinct = store(
        fingerprints.groupBy("fingerprint").agg(
            *alias_columns(first=F.min("key"), n_rows=F.count("*"))
        )
    ).frame
    labels = component_labels(find_near_fingerprint_pairs(distinct, max_distance))
    members = store(
        distinct.join(
            labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("n_rows > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    )
    canonical_keys = members.frame.groupBy("component").agg(
        F.min("first").alias("keeper")
    )
    members = build_lookup(canonical_keys, "component").join(members)
    return build_lookup(members.select("fingerprint", "keeper"), "fingerprint")


def _segment_bounds(max_distance: int) -> list[int]:
    n_segments = max_distance // 2 + 1
    return [_BITS * index // n_segments for index in range(n_segments + 1)]


def _segment_masks(max_distance: int) -> Column:
    masks = [
        f"shiftleft(shiftrightunsigned(-1L, {_BITS - (end - start)}), {start})"
        for start, end in pairwise(_segment_bounds(max_distance))
    ]
    return F.array(*map(F.expr, masks))


def _with_masked_bits(entries: DataFrame) -> DataFrame:
    return entries.withColumn("bits", F.expr("fingerprint & mask"))


def _leave_one_out_masks(segments: DataFrame) -> DataFrame:
    """Explode each ``(fingerprint, mask)`` into one row per set mask bit, with that bit cleared."""
    wildcard_bit = F.explode(F.lit(list(range(_BITS)))).alias("wildcard")
    return _with_masked_bits(
        segments.select("fingerprint", "mask", wildcard_bit)
        .filter("bit_get(mask, wildcard) = 1")
        .withColumn("mask", F.expr("mask ^ shiftleft(1L, wildcard)"))
    )


def _find_oversized_buckets(
    entries: DataFrame, keys: list[str], max_distance: int, max_rows: int
) -> DataFrame:
    """Return one entry per bucket that exceeds ``max_rows`` and has enough unused bits to split on."""
    sizes = entries.groupBy(*keys, F.col("bits").alias("fingerprint")).count()
    return sizes.filter(
        f"count > {max_rows} AND bit_count(~mask) > {max_distance}"
    ).drop("count")


def _split_buckets(entries: DataFrame, max_distance: int) -> DataFrame:
    """Split buckets by extending the mask with each of ``max_distance + 1`` groups of unused bits.

    By the pigeonhole principle, a pair within ``max_distance`` matches on at least one group.
    """
    unused_bits_sql = f"filter(sequence(0, {_BITS - 1}), bit -> bit_get(mask, bit) = 0)"
    group_bits_sql = (
        f"filter({unused_bits_sql}, (bit, rank) -> rank % {max_distance + 1} = part)"
    )
    mask = F.expr(
        f"aggregate({group_bits_sql}, mask, (bits, bit) -> bits | shiftleft(1L, bit))"
    )
    exploded = entries.withColumn(
        "part", F.explode(F.lit(list(range(max_distance + 1))))
    )
    return _with_masked_bits(
        exploded.select("fingerprint", "wildcard", mask.alias("mask")).distinct()
    )


def _shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield shingles chunk by chunk. A text shorter than ``shingle_words`` forms a single shingle."""
    words, n_words = [], 0
    for chunk in chunk_text(text):
        new_words = chunk.lower().split()
        words, n_words = words[
            max(len(words) - shingle_words + 1, 0) :
        ] + new_words, n_words + len(new_words)
        yield zip(*(words[start:] for start in range(shingle_words)))
    yield [words] if 0 < n_words < shingle_words else []


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    shingles = chain.from_iterable(_shingles(text, shingle_words))
    hashes = map(xxh64_digest, map(b" ".join, shingles), repeat(_HASH_SEED))
    votes = np.zeros(_BITS, np.int64)
    for batch in batched(hashes, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(np.frombuffer(b"".join(batch), np.uint8)).reshape(
            -1, _BITS
        )
        votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(batch)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)
