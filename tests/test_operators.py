"""Unit tests for individual operators: hand-computed results and physical plan checks."""

import math
import re
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from placeweave.operators import (
    audience,
    distribution,
    gazetteer,
    joins,
    layers,
    mentions,
    pages,
)
from placeweave.operators.cooccurrence import (
    build_cooccurrence_edges,
    build_cooccurrence_pairs,
)
from placeweave.operators.dictionary import Dictionary
from placeweave.operators.joins import SALT_COLUMN, HotKeys, Lookup
from placeweave.operators.ordering import with_running_totals
from placeweave.plans import inputs, network
from placeweave.sources.graph_files import EDGE_FIELDS
from placeweave.workspace import BROADCAST_BYTES, ROWS_PER_TASK, checkpoint, settings
from tests.helpers import assert_rows, frame, get_physical_plan, rows
from tests.made_up import KELVIN_SIGN, record

LOW_STRENGTH = math.sqrt(0.001)


def make_weighted_edges(spark, weights):
    return frame(
        spark, EDGE_FIELDS, [("a", f"b{i}", weight) for i, weight in enumerate(weights)]
    )


def test_host_extraction_in_lenient_and_strict_modes(spark):
    hosts = {
        "https://www.a1.au/x": ("www.a1.au", "www.a1.au"),
        "http://my-site.au/": (None, "my-site.au"),
        "http://Caps.au/": (None, "caps.au"),
        "http://me@a.au:80/": (None, "a.au"),
        "http://a.au?to=b/": (None, "a.au"),
        "ftp://a.au/": (None, "a.au"),
        "http:///x": (None, None),
    }
    records = frame(
        spark, "uri string, content string", [(uri, record(uri, "")) for uri in hosts]
    )
    for strict in (False, True):
        actual = dict(rows(pages.with_domain(records, strict).drop("content")))
        assert actual == {
            uri: host_by_mode[strict] for uri, host_by_mode in hosts.items()
        }


def test_domain_filter_matches_substring_unless_in_suffix_mode(spark):
    hosts = frame(
        spark, "host string", [("a.au",), ("www.auto.com",), ("beau.com",), (None,)]
    )
    assert rows(pages.filter_domain(hosts)) == [("a.au",), ("www.auto.com",)]
    assert rows(pages.count_corpus_records(hosts, match="suffix")) == [(4, 1)]
    with pytest.raises(ValueError, match="match must be"):
        pages.filter_domain(hosts, match="prefix")


def test_text_is_tokenized_before_lowercasing(spark):
    page = frame(
        spark, "content string", [(f"Head\r\n\r\nOa{KELVIN_SIGN} elm_2 naïve",)]
    )
    tokens = [token for _, token in rows(mentions.tokenize(page))]
    assert tokens == ["head", "oa", "elm_2", "na", "ve"]
    assert rows(mentions.tokenize(page, "body", min_length=3)) == [(0, "elm_2")]


def test_sampling_is_deterministic_by_content_and_matches_fraction(spark):
    texts = spark.range(40_000).selectExpr("string(id DIV 2) AS content")
    content_counts = Counter(rows(pages.sample_pages(texts, 0.1)))
    assert set(content_counts.values()) == {2}
    assert len(content_counts) == pytest.approx(2000, abs=150)


@pytest.mark.parametrize("k", [0, 1, 2, 32, 33, 34, 150])
def test_each_entity_pair_is_counted_once_per_page(spark, k):
    names = [f"n{i:03d}" for i in range(k)]
    entity_sets = frame(spark, "entities array<string>", [(names,)] * 3)
    assert rows(build_cooccurrence_edges(entity_sets)) == [
        (*pair, 6) for pair in combinations(names, 2)
    ]


def test_edges_at_or_below_threshold_get_low_strength(spark):
    scored = layers.with_edge_strength(
        make_weighted_edges(spark, [2, 4, 6, 10])
    ).select("weight_norm", "strength")
    assert_rows(
        scored, [(0, LOW_STRENGTH), (0.25, LOW_STRENGTH), (0.5, math.sqrt(0.5)), (1, 1)]
    )


def test_equal_weights_get_low_strength_and_a_single_bin(spark):
    scored = layers.with_edge_strength(make_weighted_edges(spark, [4, 4]))
    assert_rows(scored.select("weight_norm", "strength"), [(None, LOW_STRENGTH)] * 2)
    assert_rows(
        distribution.strength_histogram(scored), [(1, LOW_STRENGTH, LOW_STRENGTH, 2)]
    )


def test_histogram_bins_are_left_closed_and_last_bin_includes_max(spark):
    scored = frame(spark, "strength double", [(0.0,), (0.25,), (0.25,), (1.0,)])
    assert [row[3] for row in rows(distribution.strength_histogram(scored, 4))] == [
        1,
        2,
        0,
        1,
    ]


@pytest.mark.parametrize(
    "weights", [[7], [1, 2], [1, 20, 21, 21, 22, 23, 24, 25, 26, 90]]
)
def test_box_plot_stats_match_numpy(spark, weights):
    q1, median, q3 = np.percentile(weights, [25, 50, 75])
    inliers = [w for w in weights if q1 - 1.5 * (q3 - q1) <= w <= q3 + 1.5 * (q3 - q1)]
    expected_stats = (
        q1,
        median,
        q3,
        min(inliers),
        max(inliers),
        len(weights) - len(inliers),
    )
    result = distribution.compute_box_plot_stats(
        make_weighted_edges(spark, weights), ["weight"]
    )
    assert_rows(result, [("weight", len(weights), *expected_stats)])


def test_major_subgraph_keeps_null_populations_by_default(spark):
    populations = {"big": 500_000, "huge": 10**7, "small": 499_999, "unknown": None}
    nodes = frame(spark, "node string, population bigint", populations.items())
    nodes = nodes.selectExpr("*", "0D AS lng", "0D AS lat")
    edges = frame(
        spark, "src string, dst string", [("big", "small"), ("big", "unknown")]
    )
    major_nodes, major_edges = gazetteer.extract_major_subgraph(nodes, edges)
    assert [row[0] for row in rows(major_nodes)] == ["big", "huge", "unknown"]
    assert rows(major_edges) == [("big", "unknown", 500_000, None)]
    assert (
        rows(gazetteer.extract_major_subgraph(nodes, edges, keep_unknown=False)[1])
        == []
    )


def test_audience_sketches_merge_across_overlapping_crawls(spark):
    def build_sketches(start, end):
        columns = (
            "'a' AS entity",
            "binary(string(id)) AS doc_key",
            "string(id DIV 100) AS host",
        )
        return audience.build_audience_sketches(
            spark.range(start, end).selectExpr(*columns)
        )

    merged = audience.merge_sketches(
        build_sketches(0, 60_000), build_sketches(40_000, 100_000)
    )
    ((_, n_pages, n_hosts),) = rows(audience.estimate_audience(merged))
    assert (n_pages, n_hosts) == pytest.approx((100_000, 1000), rel=0.03)
    assert rows(merged.select(F.length("pages") < 17_000)) == [(True,)]


def test_running_totals_accumulate_across_range_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        totals = with_running_totals(
            spark.range(500), [F.desc("id")], total=F.col("id")
        )
    descending = range(499, -1, -1)
    assert dict(rows(totals)) == dict(zip(descending, accumulate(descending)))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_huge, how):
    facts = spark.range(300).selectExpr(
        "id", "CASE WHEN id < 100 THEN 0 WHEN id > 200 THEN id END AS key"
    )
    lookup_df = spark.range(250).selectExpr("id AS key", "-id AS value")
    joined = Lookup(lookup_df, "key").join(facts, how=how)
    assert SALT_COLUMN in get_physical_plan(joined)
    assert rows(joined) == rows(facts.join(lookup_df, "key", how))


def test_salting_splits_hot_keys_into_task_sized_groups(spark, as_if_huge):
    facts = spark.range(3000).selectExpr(
        "CASE WHEN id < 1000 THEN 0 WHEN id > 2000 THEN id END AS key"
    )
    group_sizes = (
        HotKeys(checkpoint(facts), ["key"])
        .scatter()
        .groupBy("key", SALT_COLUMN)
        .count()
    )
    assert max(size for *_, size in rows(group_sizes)) <= 50


def test_join_ends_checkpoints_edges_at_most_once(spark, as_if_huge, monkeypatch):
    def checkpoint_spy(df, **metrics):
        checkpointed.append(df.columns)
        return checkpoint(df, **metrics)

    edges = spark.range(300).selectExpr(
        "if(id < 100, 0, id) AS src", "least(id, 200) AS dst"
    )
    lookup = Lookup(spark.range(250).selectExpr("id AS node", "-id AS value"), "node")
    checkpointed = []
    monkeypatch.setattr(joins, "checkpoint", checkpoint_spy)
    expected = [
        (src, dst, -src if src < 250 else None, -dst) for src, dst in rows(edges)
    ]
    for input_edges in (edges, checkpoint(edges)):
        joined = lookup.join_ends(input_edges, "left")
        assert_rows(joined.select("src", "dst", "src_value", "dst_value"), expected)
    assert sum("src" in columns for columns in checkpointed) == 1


def test_pairs_for_page_with_many_entities_are_spread_across_tasks(spark):
    page = frame(
        spark, "entities array<string>", [([f"n{i:04d}" for i in range(3000)],)]
    )
    by_task = (
        build_cooccurrence_pairs(page)
        .withColumn("task", F.spark_partition_id())
        .groupBy("task")
    )
    pair_counts = [count for _, count in rows(by_task.count())]
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert (
        sum(pair_counts) == math.comb(3000, 2)
        and max(pair_counts) < sum(pair_counts) / 3
    )


@pytest.mark.parametrize("limit, filter_words", [(0, []), (4800, ["100"])])
def test_dictionary_over_broadcast_limit_matches_same_entities(
    spark, monkeypatch, limit, filter_words
):
    # Filtered tokens are checkpointed before the join, so only that plan shows the Bloom filter.
    def checkpoint_spy(df, **metrics):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df, **metrics)

    plans, original_checkpoint = [], joins.checkpoint
    monkeypatch.setattr(joins, "checkpoint", checkpoint_spy)
    names = spark.range(0, 3000, 3).selectExpr("concat('n', id) AS entity")
    tokens = spark.range(6000).selectExpr(
        "concat('n', greatest(id - 3000, 0)) AS token"
    )
    with settings(spark, {BROADCAST_BYTES: limit, ROWS_PER_TASK: 25}):
        matched = mentions.match_entities(tokens, Dictionary(names))
    filter_sizes = re.findall(r"pmod\(xxhash64\(.*?, 42\), (\d+)\)", "\n".join(plans))
    assert sorted(set(filter_sizes)) == filter_words
    assert Counter(rows(matched)) == Counter(rows(names)) + Counter({("n0",): 3000})


def test_city_graph_scans_once_without_python_udfs_or_shuffling_content(spark, awkward):
    plan = get_physical_plan(inputs.city_graph(spark, awkward.path))
    assert plan.count("FileScan") == 1 and "ReadSchema: struct<content:string>" in plan
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "Python" not in plan and "Arrow" not in plan
    assert "content" not in plan[: plan.index("partial_collect_set")]


def test_top_neighbors_are_limited_before_the_shuffle(spark, awkward):
    assert "row_number(), 5, Partial" in get_physical_plan(
        network.top_neighbors(spark, awkward.path)
    )
