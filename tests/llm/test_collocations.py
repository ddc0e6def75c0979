"""Test collocation mining against brute-force n-gram counts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from placeweave.llm.collocations import top_collocations, dice_score, mine_collocations
from placeweave.llm.prefix_free import build_chunk_dictionary, frequent_phrases
from placeweave.llm.queries import phrase_collocations
from placeweave.llm.queries_sql import PHRASE_COLLOCATIONS_SQL
from placeweave.workspace import scratch_tables
from tests.helpers import assert_rows, frame, get_unreleased_tables, rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    random_text,
    query_duckdb,
    read_table_rows,
    tables,
    with_conflicting_columns,
)

TEXT_SCHEMA = "lang string, text string"


def reference_counts(docs: list[tuple]) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for lang, text in docs:
        for clause in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^ \t]+", clause)
            for n in range(1, 5):
                counts["und" if lang is None else lang].update(
                    zip(*(words[k:] for k in range(n)))
                )
    return counts


def reference_collocations(
    docs: list[tuple], min_count: int, limit: int
) -> list[tuple]:
    result = []
    for lang, freq in reference_counts(docs).items():
        total = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        candidates = {
            phrase
            for phrase, count in freq.items()
            if len(phrase) > 1 and count >= min_count
        }
        spans = [(i, j) for j in range(2, 5) for i in range(j - 1)]
        subphrase_pairs = {
            (p[i:j], p) for p in candidates for i, j in spans if p[i:j] != p
        }
        subsumed = {
            sub
            for sub, phrase in subphrase_pairs
            if 100 * freq[phrase] >= 80 * freq[sub]
        }
        scored = []
        for p in candidates - subsumed:
            score, k = min(
                (2_000_000 * freq[p] // (freq[p[:k]] + freq[p[k:]]), k)
                for k in range(1, len(p))
            )
            scored.append((-score, -freq[p], b" ".join(p), freq[p[:k]], freq[p[k:]]))
        for rank, (score, neg_count, phrase, *split_counts) in enumerate(
            sorted(scored)[:limit], 1
        ):
            result.append(
                (lang, rank, phrase.decode(), -neg_count, *split_counts, total, -score)
            )
    return result


def random_repetitive_text(seed: int) -> str:
    """Generate text from a small vocabulary so that phrases repeat, overlap and tie."""
    rng = random.Random(seed)
    words = rng.choices(
        ["a", "B", "b", "É", "é", "new york city", "\U0001f600\x00", "￿"], k=300
    )
    separators = rng.choices([" ", " \t", *".,;:!?\n\v\f\r"], [90, 9, *[1] * 10], k=300)
    return "".join(word + separator for word, separator in zip(words, separators))


def make_binary_df(spark, docs: list[tuple]):
    return frame(spark, TEXT_SCHEMA, docs).selectExpr("binary(lang)", "binary(text)")


def test_query_matches_brute_force(spark):
    expected = reference_collocations(
        read_table_rows("sf0.01", "documents", "lang", "text"), 30, 2000
    )
    with scratch_tables() as written_tables:
        result_df = phrase_collocations(spark, tables("sf0.01"))
    assert not any(
        "chunk" in table.frame.columns
        for table in get_unreleased_tables(written_tables)
    )
    assert expected and {dtype for _, dtype in result_df.dtypes} == {"string", "bigint"}
    assert_rows(result_df, expected)
    assert_rows(result_df, query_duckdb("sf0.01", "documents", PHRASE_COLLOCATIONS_SQL))


@pytest.mark.parametrize("modulus", [1, 3])
def test_overlaps_are_counted_once_for_any_chunk_boundaries(spark, modulus):
    docs = [
        ("en", text)
        for text in (
            random_repetitive_text(0),
            random_repetitive_text(0),
            random_repetitive_text(1),
            "a " * 50,
            "a",
            "",
        )
    ]
    dictionary_df = build_chunk_dictionary(make_binary_df(spark, docs), 4, modulus)
    counts = reference_counts(docs)["en"].items()
    expected = [
        (b"en", b" ".join(phrase), count, len(phrase)) for phrase, count in counts
    ]
    assert_rows(frequent_phrases(dictionary_df, 4, min_count=1), expected)


def test_dictionary_deduplicates_passage_at_any_offset(spark):
    docs = [
        ("en", f"{random_text(n, n % 7)} {random_text(999, 2000)}") for n in range(50)
    ]
    sizes_df = build_chunk_dictionary(make_binary_df(spark, docs), 4).selectExpr(
        "sum(owned)", "sum(owned * frequency)"
    )
    ((n_stored, n_parsed),) = rows(sizes_df)
    assert (
        n_parsed == sum(len(text.split()) for _, text in docs)
        and n_stored < n_parsed / 20
    )


def test_edge_cases_and_ties_without_broadcasts(spark, as_if_huge):
    docs = [
        (lang, random_repetitive_text(n))
        for n, lang in enumerate(["en", "en", "und", None, "", "é"])
    ]
    docs += [
        docs[0],
        ("one", "la " * 300_000),
        *(doc[:0:-1] for doc in EDGE_CASE_DOCUMENTS),
    ]
    result_df = mine_collocations(
        with_conflicting_columns(frame(spark, TEXT_SCHEMA, docs)), min_count=2
    )
    assert_rows(top_collocations(result_df, 60), reference_collocations(docs, 2, 60))


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [(2**62 - 1, 2**62, 2**62), (2**63 - 1, 2**63 - 1, 2**63 - 1), (1, 3, 3)]
    scored_df = frame(spark, "a long, l long, r long", counts).select(
        "a", dice_score("a", "l", "r")
    )
    assert_rows(
        scored_df, [(a, 2_000_000 * a // (left + right)) for a, left, right in counts]
    )


def test_empty_input(spark):
    assert (
        rows(top_collocations(mine_collocations(frame(spark, TEXT_SCHEMA, [])))) == []
    )
