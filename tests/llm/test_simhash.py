"""Tests for SimHash near-duplicate grouping against an all-pairs reference."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from placeweave.llm.queries import near_duplicate_groups
from placeweave.llm.simhash import (
    drop_near_duplicates,
    find_near_fingerprint_pairs,
    simhash_groups,
)
from tests.helpers import assert_rows, frame, rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    read_table_rows,
    tables,
    with_substitutions,
)


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 3]).encode(), 42)
        for start in shingle_starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_groups(docs: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in docs]
    groups = {fingerprint: {fingerprint} for _, fingerprint in fingerprints}
    for left, right in combinations(list(groups), 2):
        if (left ^ right).bit_count() <= 2:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))

    def get_min_doc_id(fingerprint: int) -> int | None:
        return min(
            (
                n
                for n, fp in fingerprints
                if fp in groups[fingerprint] and n is not None
            ),
            default=None,
        )

    return [
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for doc_id, fingerprint in fingerprints
    ]


def test_query_matches_all_pairs_reference(spark):
    expected = reference_groups(
        read_table_rows("sf0.01", "documents", "doc_id", "text")
    )
    assert_rows(near_duplicate_groups(spark, tables("sf0.01")), expected)


def test_successive_edits_are_grouped_transitively(spark):
    docs = [
        (50 - n, with_substitutions(random_text(1, 2000), *range(3 * n)))
        for n in range(30)
    ]
    expected = reference_groups(docs)
    assert len({row[1] for row in expected}) > 2 * len({row[2] for row in expected})
    assert_rows(simhash_groups(documents(spark, docs)), expected)


def test_edge_case_rows_without_broadcast_joins(spark, as_if_huge):
    assert_rows(
        simhash_groups(documents(spark, EDGE_CASE_DOCUMENTS)),
        reference_groups(EDGE_CASE_DOCUMENTS),
    )


@pytest.mark.parametrize(
    "distance, bucket_rows", [(0, 512), (1, 512), (2, 40), (3, 512), (5, 512)]
)
def test_finds_each_near_pair_once_with_skewed_buckets(spark, distance, bucket_rows):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(2)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(400)
    ]
    fingerprints = sorted(
        {(centre ^ mask) - 2**63 for centre in centres for mask in flip_masks}
    )
    expected = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    fingerprints_df = frame(spark, "fingerprint long", zip(fingerprints))
    assert (
        rows(find_near_fingerprint_pairs(fingerprints_df, distance, bucket_rows))
        == expected
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    docs_df = documents(
        spark,
        [*EDGE_CASE_DOCUMENTS, *((n, random_text(1, 30)) for n in range(200, 0, -2))],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[0] for row in rows(deduplicated_df)] == [
        None,
        -5,
        2,
        100,
        103,
        104,
        105,
        105,
    ]


def test_empty_input(spark):
    assert rows(simhash_groups(documents(spark, []))) == []
