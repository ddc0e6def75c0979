"""Tests for substring deduplication against a reference that indexes every sliding window."""

import hashlib
import random
from collections import Counter

import pytest

from placeweave.llm.count_min import filter_probable_duplicates
from placeweave.llm.queries import repeated_passages
from placeweave.llm.queries_sql import REPEATED_PASSAGES_SQL
from placeweave.llm.substrings import remove_repeated_passages
from placeweave.llm.support import store
from tests.helpers import assert_rows, rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    query_duckdb,
    read_table_rows,
    tables,
)


def reference_substring_dedup(docs: list[tuple], window: int) -> list[tuple]:
    tokenized_docs = [
        (doc_id, (text or "").encode().split()) for doc_id, text, *_ in docs
    ]
    first_doc_by_window, result = {}, []
    for doc_id, words in sorted(
        tokenized_docs, key=lambda doc: (doc[0] is None, doc[0] or 0)
    ):
        removed_positions = set()
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + window))
        deduplicated_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        result.append(
            (doc_id, len(words), len(removed_positions), deduplicated_text.decode())
        )
    return result


def test_query_matches_python_and_duckdb_references(spark):
    expected = reference_substring_dedup(
        read_table_rows("sf0.01", "documents", "doc_id", "text"), 50
    )
    expected = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in expected
    ]
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    actual_df = repeated_passages(spark, tables("sf0.01"))
    assert_rows(actual_df, expected)
    assert_rows(actual_df, query_duckdb("sf0.01", "documents", REPEATED_PASSAGES_SQL))


def test_removes_50_word_match_but_keeps_49_word_match(spark):
    passage = random_text(1, 50)
    docs = [
        (1, f"{passage} {passage}"),
        (2, f"before\n{passage.replace(' ', '\t ')} after"),
        (3, f"before {passage.split(' ', 1)[1]} later"),
    ]
    deduplicated_df = remove_repeated_passages(documents(spark, docs))
    assert rows(deduplicated_df.select("doc_id", "removed")) == [
        (1, []),
        (2, [[1, 51]]),
        (3, []),
    ]


@pytest.mark.parametrize("window, counters_per_run", [(1, 4.0), (7, 4.0), (12, 0.001)])
def test_removes_all_duplicates_regardless_of_sketch_width(
    spark, window, counters_per_run
):
    rng = random.Random(window)
    docs = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 60)))) for n in range(60)]
    deduplicated_df = remove_repeated_passages(
        documents(spark, docs), window, counters_per_run
    )
    assert_rows(
        deduplicated_df.drop("removed"), reference_substring_dedup(docs, window)
    )


def test_edge_case_rows_and_passage_skew_without_broadcast_joins(spark, as_if_huge):
    docs = [
        *EDGE_CASE_DOCUMENTS,
        *((n, f"{random_text(n, 5)} {random_text(106, 60)}") for n in range(200, 260)),
    ]
    deduplicated_df = remove_repeated_passages(documents(spark, docs))
    assert_rows(deduplicated_df.drop("removed"), reference_substring_dedup(docs, 50))


def test_removes_long_duplicate_across_slice_boundaries(spark):
    text = random_text(1, 70_000)
    docs = [
        (1, text),
        (2, f"{random_text(2, 9)}\n\n{text.replace(' ', ' \t')} {random_text(3, 9)}"),
    ]
    deduplicated_df = remove_repeated_passages(documents(spark, docs))
    assert rows(deduplicated_df) == [
        (1, 70_000, 0, text, []),
        (2, 70_018, 70_000, f"{random_text(2, 9)} {random_text(3, 9)}", [[9, 70_009]]),
    ]


def test_sketch_has_no_false_negatives_and_few_false_positives(spark):
    items = store(
        spark.range(0, 300_000, numPartitions=5).selectExpr("id % 290000 AS item")
    )
    candidate_counts = Counter(
        item for (item,) in rows(filter_probable_duplicates(items, "item"))
    )
    assert all(candidate_counts[item] == 2 for item in range(10_000))
    assert len(candidate_counts) < 10_000 + 0.02 * 280_000


def test_empty_input(spark):
    assert rows(remove_repeated_passages(documents(spark, []))) == []
