"""Tests for periodic run detection against a brute-force self-comparison at every offset."""

import hashlib
import random
from fractions import Fraction
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placeweave.llm.periodic_runs import collapse_periodic_runs, find_runs
from placeweave.llm.queries import summarise_periodic_runs
from placeweave.llm.recompression import Grammar
from tests.helpers import assert_rows, get_physical_plan, rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, random_text

REPETITIVE_SEQUENCES = st.lists(
    st.tuples(st.lists(st.integers(0, 2), max_size=5), st.integers(1, 7)), max_size=6
).map(
    lambda parts: [symbol for pattern, repeats in parts for symbol in pattern * repeats]
)


def reference_runs(
    words: list, min_length: int = 24, min_repeats: int = 3
) -> list[tuple]:
    word_ids = {word: index for index, word in enumerate(words)}
    encoded = np.array([word_ids[word] for word in words])
    period_by_span = {}
    for period in range(1, len(encoded) // min_repeats + 1):
        matches = np.concatenate(
            [[False], encoded[:-period] == encoded[period:], [False]]
        )
        for start, stop in np.flatnonzero(np.diff(matches)).reshape(-1, 2).tolist():
            if stop - start + period >= max(min_length, min_repeats * period):
                period_by_span.setdefault((start, stop - start + period), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def reference_report(doc_id: int | None, words: list[bytes]) -> tuple:
    runs = reference_runs(words)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    collapsed_text = b" ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    runs_csv = "".join("%d,%d,%d\n" % run for run in runs).encode()
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *top_run_stats,
        *(hashlib.sha256(text).hexdigest() for text in (runs_csv, collapsed_text)),
    )


def assert_reports(spark, docs: list[tuple]) -> None:
    expected = [
        reference_report(doc[0], (doc[1] or "").encode().split()) for doc in docs
    ]
    assert_rows(summarise_periodic_runs(documents(spark, docs)), expected)


@settings(deadline=None)
@given(REPETITIVE_SEQUENCES)
def test_grammar_computes_longest_common_extensions(symbols):
    text = [3, *symbols, 4]
    left, right = np.triu_indices(len(symbols) + 1, 1) + np.int64(1)
    grammar = Grammar(np.array(text))
    pairs = list(zip(left, right))
    expected_forward = [len(commonprefix([text[i:], text[j:]])) for i, j in pairs]
    expected_backward = [
        len(commonprefix([text[:i][::-1], text[:j][::-1]])) for i, j in pairs
    ]
    assert grammar.extension(left, right).tolist() == expected_forward
    assert grammar.extension(left, right, backward=True).tolist() == expected_backward


def test_grammar_depth_and_total_size_are_bounded():
    text = np.random.default_rng(0).integers(2, 6, 100_000)
    levels = Grammar(np.concatenate([[0], text, [1]])).levels
    assert len(levels) < 120 and sum(len(level.symbols) for level in levels) < 10 * len(
        text
    )


@settings(deadline=None)
@given(
    st.lists(REPETITIVE_SEQUENCES, min_size=1, max_size=3),
    st.integers(1, 12),
    st.integers(2, 4),
)
def test_finds_all_runs_without_crossing_document_boundaries(
    texts, min_length, min_repeats
):
    expected, offset = [], 0
    for text in texts:
        runs = reference_runs(text, min_length, min_repeats)
        expected += [
            [offset + start, offset + start + size, period]
            for start, size, period in runs
        ]
        offset += len(text)
    words = np.array(sum(texts, []), int)
    sizes = np.array([len(text) for text in texts])
    assert find_runs(words, sizes, min_length, min_repeats).T.tolist() == expected


def test_collapses_run_to_first_period(spark):
    collapsed_df = collapse_periodic_runs(
        documents(spark, [(1, "so\t" + "buy now\n" * 12 + "buy it")])
    )
    run = {"start": 1, "length": 25, "period": 2}
    assert collapsed_df.toArrow().to_pylist() == [
        {
            "doc_id": 1,
            "n_words": 27,
            "n_dropped": 23,
            "runs": [run],
            "text": "so buy now it",
        }
    ]


def test_nested_overlapping_and_tied_runs(spark):
    previous, fibonacci = "b ", "a "
    for _ in range(15):
        previous, fibonacci = fibonacci, fibonacci + previous
    texts = [
        "a " * 23,
        "a " * 24,
        ("a " * 30 + "b ") * 3,
        "a b " * 30 + "c " + "d " * 30 + "e f " * 30,
        (random_text(1, 9) + " ") * 2 + random_text(1, 8),
        (random_text(1, 9) + " ") * 3,
        "A a " * 11 + "a\N{NO-BREAK SPACE}a " * 24,
        fibonacci,
        " ".join(random.Random(0).choices("ab", [30, 1], k=3000)),
    ]
    assert_reports(spark, list(enumerate(texts)))


def test_edge_case_rows_and_empty_input(spark):
    assert_reports(spark, EDGE_CASE_DOCUMENTS)
    assert_reports(spark, [])


def test_very_long_runs(spark):
    docs_df = documents(
        spark, [(1, "la " * 200_000), (2, (random_text(2, 60_000) + " ") * 3)]
    )
    actual = rows(
        summarise_periodic_runs(docs_df).select("doc_id", "n_runs", "length", "period")
    )
    assert actual == [(1, 1, 200_000, 1), (2, 1, 180_000, 60_000)]


def test_avoids_shuffle_and_rejects_min_repeats_of_one(spark):
    docs_df = spark.range(9).selectExpr("id AS doc_id", "'text' AS text")
    assert "Exchange" not in get_physical_plan(summarise_periodic_runs(docs_df))
    with pytest.raises(ValueError, match="twice"):
        collapse_periodic_runs(docs_df, min_repeats=1)
