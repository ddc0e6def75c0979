"""Tests for source mixing against a pure-Python water-filling reference."""

from collections import Counter
from itertools import cycle

import pytest

from placeweave.llm.mixing import SourceMix
from placeweave.llm.queries import source_mix, standard_mix
from tests.helpers import assert_rows, get_physical_plan, rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    read_table_rows,
    tables,
)


def reference_targets(source_sizes: dict) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle((3, 1, 2))))
    targets = {}
    while weights:
        level = (1.5 * sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if level * weights[source] > 2 * source_sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                level * weights.pop(source), 2.0 * source_sizes[source]
            )
    return targets


def assert_standard_mix(report: list[tuple], docs: list[tuple]) -> None:
    doc_sizes = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in docs
    ]
    assert Counter((row[0], row[1], row[-1]) for row in report) == Counter(doc_sizes)
    source_sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for _, size, source in doc_sizes:
        source_sizes[source] += size
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    targets = reference_targets(source_sizes)
    for _, size, source_size, target, sampled_words, copies, source in report:
        assert (source_size, target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert sampled_words == copies * size and 0 <= copies <= 2
        sampled_sizes[source] += sampled_words
    assert all(
        abs(sampled_sizes[name] - targets[name]) <= max_doc_sizes[name] / 2 + 1e-6
        for name in source_sizes
    )


def test_query_meets_targets_without_python_udfs(spark):
    report_df = source_mix(spark, tables("sf0.01"))
    assert_standard_mix(
        rows(report_df),
        read_table_rows("sf0.01", "documents", "doc_id", "text", "source"),
    )
    assert not any(
        name in get_physical_plan(report_df) for name in ("Python", "Arrow", "Pandas")
    )


def test_excess_budget_is_redistributed_until_within_caps(spark):
    doc_counts = {"tiny": 1, "small": 3, "large": 10, None: 4, "unlisted": 2}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    docs_df = documents(
        spark, [(n, random_text(n, 10), source) for n, source in enumerate(sources)]
    )
    mix = SourceMix(docs_df, {"tiny": 1, "small": 1, "large": 1, None: 1}, budget=1.1)
    # Each weighted source is initially allocated 55 of the 220 words. Redistributing the excess
    # from "tiny" pushes "small" over its cap too.
    expected = [
        ("tiny", 20.0),
        ("small", 60.0),
        ("large", 70.0),
        (None, 70.0),
        ("unlisted", 0.0),
    ]
    assert_rows(mix.targets().select("source", "target"), expected)
    sampled_counts = Counter(
        source for (source,) in rows(mix.apply(docs_df).select("source"))
    )
    assert sampled_counts == {"tiny": 2, "small": 6, "large": 7, None: 7}


def test_edge_case_rows_without_broadcast_joins(spark, as_if_huge):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    mix = standard_mix(docs_df)
    report = rows(mix.report())
    mixed_df = mix.apply(docs_df)
    assert_standard_mix(report, EDGE_CASE_DOCUMENTS)
    assert mixed_df.columns == docs_df.columns
    assert mixed_df.count() == sum(row[5] for row in report)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs_df = documents(spark, [(n, random_text(n, 5)) for n in range(60)])
    baseline = rows(SourceMix(docs_df, [1], budget=0.5).report())
    assert rows(SourceMix(docs_df.repartition(7), [1], budget=0.5).report()) == baseline
    assert rows(SourceMix(docs_df, [1], budget=0.5, seed=1).report()) != baseline


def test_empty_input(spark):
    assert rows(standard_mix(documents(spark, [])).report()) == []
