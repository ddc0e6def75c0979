"""Test graph algorithms and models on synthetic inputs with known results."""

import datetime
import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from placeweave.graph import communities, components, landmarks
from placeweave.learning import graph_models, word_models
from placeweave.learning.embeddings import graph_embeddings
from placeweave.learning.least_squares import fit_least_squares
from placeweave.operators.exports import deduplicate_edges_per_export
from placeweave.operators.joins import Lookup
from placeweave.sources.graph_files import EDGE_FIELDS
from placeweave.sources.tables import read_table
from placeweave.workspace import ROWS_PER_TASK, scratch_tables, settings
from tests.brute_force import area_under_curve, modularity
from tests.helpers import frame, get_unreleased_tables, rows


def graph(spark, pairs):
    return frame(spark, EDGE_FIELDS, [(*sorted(pair), 2) for pair in pairs])


def test_long_path_graph_is_one_component(spark):
    edges_df = graph(spark, pairwise(f"n{n:04d}" for n in range(3000)))
    result_df = components.connected_components(edges_df).drop("node").distinct()
    assert rows(result_df) == [("n0000", 3000)]


def test_detects_ring_of_cliques_regardless_of_partitioning(spark):
    cliques = [[f"{prefix}{n}" for n in range(6)] for prefix in "abcde"]
    pairs = [pair for clique in cliques for pair in combinations(clique, 2)]
    edges_df = graph(
        spark, pairs + list(pairwise(["a0", "b0", "c0", "d0", "e0", "a0"]))
    )
    expected = [(node, clique[0], 6) for clique in cliques for node in clique]
    assert rows(communities.detect_communities(edges_df)) == expected
    with settings(spark, {ROWS_PER_TASK: 5}):
        assert rows(communities.detect_communities(edges_df.repartition(3))) == expected


def test_detects_communities_when_random_moves_yield_no_modularity_gain(
    spark, monkeypatch
):
    def noop_regroup(level, *_):
        return Lookup(level.nodes.frame.selectExpr("node", "node AS parent"), "node")

    monkeypatch.setattr(communities._Level, "regroup", noop_regroup)
    result_df = communities.detect_communities(
        graph(spark, ["ab", "bc", "ac", "xy", "yz", "xz", "cx"])
    )
    assert rows(result_df.select("community", "community_size").distinct()) == [
        ("a", 3),
        ("x", 3),
    ]


def test_hop_estimates_meet_error_bound_on_large_graph_without_hubs(spark):
    rng, n_nodes = np.random.default_rng(0), 40_000
    endpoints = rng.integers(n_nodes, size=(2, 120_000))
    requests = rng.integers(n_nodes, size=(2, 4000))
    edges_df = graph(
        spark, {frozenset(map(str, pair)) for pair in endpoints.T if pair[0] != pair[1]}
    )
    requests_df = frame(
        spark, "start string, target string", requests.T.astype(str).tolist()
    )
    estimates = {
        row[:2]: row[3] for row in rows(landmarks.estimate_hops(edges_df, requests_df))
    }
    # Bit-parallel BFS for exact distances: each vertex has a bit set per request that reached it.
    visited, errors = [0] * n_nodes, {}
    for bit, start in enumerate(requests[0]):
        visited[start] |= 1 << bit
    for hops in range(1, 14):
        prev_visited = visited.copy()
        for src, dst in endpoints.T.tolist():
            visited[src] |= prev_visited[dst]
            visited[dst] |= prev_visited[src]
        for bit, (start, target) in enumerate(requests.T):
            if (visited[target] & ~prev_visited[target]) >> bit & 1:
                errors[bit] = estimates[str(start), str(target)] - hops
    assert min(errors.values()) == 0
    assert sum(error <= 2 for error in errors.values()) >= 0.85 * len(errors) > 3000


def test_recovers_weak_planted_communities(spark):
    rng, edges = random.Random(0), {}
    while len(edges) < 6400:
        src, dst = rng.sample(range(1600), 2)
        if src % 8 == dst % 8 or rng.random() < 0.05:
            edges[tuple(sorted((str(src), str(dst))))] = 2
    assert modularity(edges, {str(n): n % 8 for n in range(1600)}) >= 0.6
    result_df = communities.detect_communities(graph(spark, edges)).drop(
        "community_size"
    )
    assert modularity(edges, dict(rows(result_df))) >= 0.5


def test_community_history_reports_all_event_types(spark):
    first_date = datetime.date(2024, 1, 7)
    second_date = datetime.date(2024, 1, 21)
    cliques_by_date = {
        first_date: ["abc", "def", "ghi", "jklmno", "pqr"],
        second_date: ["abc", "defghi", "jkl", "mno", "xyz"],
    }
    edge_rows = [
        (date, *pair, 2)
        for date in cliques_by_date
        for clique in cliques_by_date[date]
        for pair in combinations(clique, 2)
    ]
    history_df = communities.community_history(
        frame(spark, f"export_date date, {EDGE_FIELDS}", edge_rows)
    )
    events = rows(
        history_df.select("export_date", "event", "previous_community", "community")
    )
    assert events[:5] == [(first_date, "appeared", None, label) for label in "adgjp"]
    assert events[5:] == [
        (second_date, "appeared", None, "x"),
        (second_date, "continued", "a", "a"),
        (second_date, "merged", "d", "d"),
        (second_date, "merged", "g", "d"),
        (second_date, "split", "j", "j"),
        (second_date, "split", "j", "m"),
        (second_date, "vanished", "p", None),
    ]


def test_hop_estimates_meet_error_bound_on_grid_graph(spark):
    cells = [(x, y) for x in range(12) for y in range(12)]

    def manhattan_distance(a, b):
        return abs(a[0] - b[0]) + abs(a[1] - b[1])

    grid_df = graph(
        spark,
        [
            (str(a), str(b))
            for a, b in combinations(cells, 2)
            if manhattan_distance(a, b) == 1
        ],
    )
    requests = [
        (str(a), str(b), manhattan_distance(a, b)) for a, b in combinations(cells, 2)
    ]
    estimates_df = landmarks.estimate_hops(
        grid_df, frame(spark, "start string, target string, hops int", requests)
    )
    errors = [error for (error,) in rows(estimates_df.selectExpr("est_hops - hops"))]
    assert min(errors) == 0 and sum(error <= 2 for error in errors) >= 0.85 * len(
        errors
    )


def test_leaf_embeddings_do_not_collapse_around_high_degree_hub(spark):
    pairs = [("hub", f"leaf{n}") for n in range(300)]
    pairs += [(f"town{n}", f"town{n + step}") for n in range(300) for step in (1, 2)]
    vectors = {
        node: np.array(v) for node, v in rows(graph_embeddings(graph(spark, pairs)))
    }
    edges = {frozenset(pair) for pair in pairs}
    similarities = {True: [], False: []}
    for a, b in combinations(vectors, 2):
        similarities[frozenset((a, b)) in edges].append(vectors[a] @ vectors[b])
    assert area_under_curve(similarities[True], similarities[False]) >= 0.9


def test_least_squares_handles_constant_and_collinear_features(spark):
    train_df = spark.range(20).selectExpr(
        "id AS x", "2 * id AS twice", "0.1D AS flat", "3 * id + 4 AS y"
    )
    model = fit_least_squares(train_df, "y", ["x", "twice", "flat"])
    assert (model.intercept, model.slopes["flat"]) == pytest.approx((4, 0))
    assert model.slopes["x"] + 2 * model.slopes["twice"] == pytest.approx(3)
    assert (
        fit_least_squares(train_df.limit(0), "y", ["x"], default=0.5).intercept == 0.5
    )


def test_held_out_export_does_not_leak_into_forecast(spark, awkward):
    exports_df = deduplicate_edges_per_export(
        read_table(spark, awkward.path, "edge_rows")
    )
    latest_date = max(row["export_date"] for row in awkward.valid_rows)
    filtered_df = exports_df.filter(
        (F.col("export_date") < latest_date) | (F.col("src") == "abervarn")
    )
    full_result, filtered_result = (
        rows(graph_models.recurrence_backtest(df)) for df in (exports_df, filtered_df)
    )
    assert [row[2] for row in full_result] == pytest.approx(
        [row[2] for row in filtered_result]
    )
    assert [row[3] for row in full_result] != [row[3] for row in filtered_result]


def test_disambiguates_word_senses_by_context(spark):
    # Synthetic sentences.
    texts = ["we drove to Sale today", "all boots on sale today"] * 11
    records_df = frame(spark, "record_no bigint, content string", enumerate(texts))
    schema = "record_no bigint, city string, is_place boolean"
    labels_df = frame(spark, schema, [(n, "sale", n % 2 == 0) for n in range(20)])
    mentions_df = frame(
        spark,
        "record_no bigint, city string",
        [(20, "sale"), (21, "sale"), (99, "sale")],
    )
    place_score, non_place_score, unknown_score = (
        row[2]
        for row in rows(word_models.score_senses(labels_df, mentions_df, records_df))
    )
    assert place_score > 0.8 > unknown_score > 0.2 > non_place_score
    single_class_df = word_models.score_senses(
        labels_df.filter("is_place"), mentions_df, records_df
    )
    assert {row[2] for row in rows(single_class_df)} == {11 / 12}


def test_communities_are_unchanged_with_split_hubs_and_oversized_communities(spark):
    pairs = [(f"hub{n % 2}", f"town{n}") for n in range(120)]
    pairs += [(f"town{n}", f"town{n + 2}") for n in range(0, 40, 3)] + [
        ("hub0", "hub1"),
        "xy",
    ]
    expected = rows(communities.detect_communities(graph(spark, pairs)))
    with settings(spark, {ROWS_PER_TASK: 25}):
        assert rows(communities.detect_communities(graph(spark, pairs))) == expected


def test_community_detection_releases_intermediate_tables_on_large_graph(spark):
    pairs = [
        pair
        for n in range(30)
        for pair in combinations([f"{n}{suffix}" for suffix in "abc"], 2)
    ]
    with settings(spark, {ROWS_PER_TASK: 25}), scratch_tables() as written_tables:
        result = rows(communities.detect_communities(graph(spark, pairs)))
    assert result == sorted(
        (f"{n}{suffix}", f"{n}a", 3) for n in range(30) for suffix in "abc"
    )
    assert {
        tuple(table.frame.columns) for table in get_unreleased_tables(written_tables)
    } == {("node", "parent")}
