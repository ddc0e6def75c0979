"""Test spaced-seed overlap detection against a brute-force search over all alignments."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from placeweave.llm import decontamination
from placeweave.llm.decontamination import (
    find_benchmark_overlaps,
    flag_contamination,
    drop_contaminated,
)
from placeweave.llm.queries import benchmark_leaks
from placeweave.llm.spaced_seeds import OverlapRule
from tests.helpers import frame, rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    read_table_rows,
    tables,
    with_substitutions,
)

ITEM_SCHEMA = "item_id long, text string"


def reference_overlaps(docs: list[tuple], items: list[tuple]) -> set[tuple]:
    def hash_words(text: str) -> np.ndarray:
        return np.array(
            [hash(word) for word in re.findall(r"\w+", text.casefold())], np.int64
        )

    overlaps, items = set(), [(item_id, hash_words(text)) for item_id, text in items]
    for doc_id, text in ((doc_id, hash_words(text)) for doc_id, text in docs):
        for item_id, item in items:
            alignments = np.lib.stride_tricks.sliding_window_view(
                np.pad(text, len(item)), len(item)
            )
            prefix_sums = np.pad(
                np.cumsum(alignments == item, axis=1), ((0, 0), (1, 0))
            )
            width = min(16, len(item))
            max_matches = (prefix_sums[:, width:] - prefix_sums[:, :-width]).max()
            if max_matches >= width - (3 * width // 16 if len(item) >= 8 else 0):
                overlaps.add((doc_id, item_id))
    return overlaps


@pytest.mark.parametrize("length", range(8, 17))
def test_masks_detect_every_overlap_accepted_by_rule(length):
    shifted_masks = [
        int(mask, 2) << shift
        for mask in OverlapRule().masks
        for shift in range(length - len(mask) + 1)
    ]
    for mismatches in combinations(range(length), 3 * length // 16):
        assert any(
            not any(seed >> pos & 1 for pos in mismatches) for seed in shifted_masks
        )


def test_query_matches_brute_force(spark):
    docs = read_table_rows("sf0.001", "documents", "doc_id", "text")
    expected = reference_overlaps(
        docs, read_table_rows("sf0.001", "benchmark", "item_id", "text")
    )
    actual = rows(benchmark_leaks(spark, tables("sf0.001")))
    assert len(actual) == len(docs) and expected
    assert {(row[0], item_id) for row in actual for item_id in row[3]} == expected
    assert all(row[1] == bool(row[3]) for row in actual)


def test_random_substitutions(spark):
    rng = random.Random(0)
    items = [(n, random_text(n, rng.randint(6, 30))) for n in range(20)]
    docs = []
    for n in range(200):
        item = rng.choice(items)[1]
        positions = [pos for pos in range(item.count(" ") + 1) if rng.random() < 0.2]
        quote = with_substitutions(item, *positions)
        docs.append(
            (n, f"{random_text(n + 100, n % 3)} {quote} {random_text(n + 400, n % 2)}")
        )
    overlaps_df = find_benchmark_overlaps(
        documents(spark, docs), frame(spark, ITEM_SCHEMA, items)
    )
    expected = reference_overlaps(docs, items)
    assert 50 < len(expected) < 180
    assert {row[:2] for row in rows(overlaps_df)} == expected


def test_locates_quote_with_no_exact_five_gram_match(spark):
    item = random_text(1, 29)
    quote = with_substitutions(item, *range(4, 29, 5)).upper().replace(" ", ", ")
    docs_df = documents(spark, [(1, f"{random_text(2, 20_000)} {quote} end")])
    overlaps_df = find_benchmark_overlaps(
        docs_df, frame(spark, ITEM_SCHEMA, [(8, item), (7, item)])
    )
    assert rows(overlaps_df) == [(1, 7, 20_000, 20_029, 24)]


def test_detects_short_and_unsegmented_items(spark):
    short = "What is the capital of Burkina Faso?"
    unsegmented = "布基纳法索的首都是哪里？"
    texts = [
        short,
        f"{random_text(1, 9)} {short.upper()} x",
        short.replace("capital", "size"),
    ]
    texts += [f"请问{unsegmented}谢谢", "True, indeed", "It is true, indeed"]
    items_df = frame(spark, ITEM_SCHEMA, enumerate([short, unsegmented, "true indeed"]))
    overlaps_df = find_benchmark_overlaps(
        documents(spark, list(enumerate(texts))), items_df
    )
    assert [row[:3] for row in rows(overlaps_df)] == [
        (0, 0, 0),
        (1, 0, 9),
        (3, 1, 2),
        (4, 2, 0),
    ]


def test_join_prunes_candidates_matching_only_a_common_prefix(spark, monkeypatch):
    prefix = random_text(1, 10)
    items = [(n, f"{prefix} {random_text(1000 + n, 15)}") for n in range(400)]
    docs = [
        (n, f"{random_text(n + 2, 50)} {prefix} {random_text(n + 50, 50)}")
        for n in range(20)
    ]
    docs.append((20, with_substitutions(items[7][1], 10, 12, 14, *range(16, 25))))
    original_likely_hits = decontamination._likely_hits
    captured = []

    def spy_likely_hits(*args):
        captured.append(original_likely_hits(*args))
        return captured[0]

    monkeypatch.setattr(decontamination, "_likely_hits", spy_likely_hits)
    overlaps_df = find_benchmark_overlaps(
        documents(spark, docs), frame(spark, ITEM_SCHEMA, items)
    )
    assert (
        {row[:2] for row in rows(overlaps_df)}
        == reference_overlaps(docs, items)
        == {(20, 7)}
    )
    assert captured[0].select("key", "item").distinct().count() < 10


def test_edge_cases_without_broadcasts(spark, as_if_huge):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    items = [
        (1, None),
        (2, ""),
        (3, "One"),
        (None, random_text(107, 20)),
        *[(4, random_text(105, 20))] * 2,
    ]
    items = frame(spark, ITEM_SCHEMA, items)
    actual = rows(flag_contamination(docs_df, items))
    assert len(actual) == len(EDGE_CASE_DOCUMENTS)
    expected_leaks = [(None, []), (None, [4]), (103, [3]), (105, [4]), (105, [4])]
    assert [(row[0], row[3]) for row in actual if row[1]] == expected_leaks
    clean_docs = [
        doc
        for doc in EDGE_CASE_DOCUMENTS
        if doc[1] not in (random_text(105, 80), random_text(107, 60), "One")
    ]
    assert rows(drop_contaminated(docs_df, items)) == rows(documents(spark, clean_docs))


def test_empty_inputs(spark):
    single_row = [(1, random_text(1, 20))]
    assert rows(
        flag_contamination(documents(spark, single_row), frame(spark, ITEM_SCHEMA, []))
    ) == [(1, False, 0, [])]
    assert (
        rows(
            flag_contamination(
                documents(spark, []), frame(spark, ITEM_SCHEMA, single_row)
            )
        )
        == []
    )
