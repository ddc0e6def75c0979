"""Test the graph queries against pure-Python reference implementations."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from placeweave.plans import network, searches
from tests import brute_force
from tests.helpers import assert_rows, rows

TABLE_SETS = ("sf0.001", "awkward")


def test_bfs_distances_parity(spark, tables):
    graph = tables.adjacency
    frontier = {"abervarn"} & graph.keys()
    distances = dict.fromkeys(frontier, 0)
    explored = set()
    for _ in range(21):
        messages = [
            (dst, distances[node] + 1)
            for node in frontier
            for dst in graph.get(node, ())
        ]
        explored |= frontier
        for node, new_distance in messages:
            distances[node] = min(distances.get(node, new_distance), new_distance)
        counts = Counter(node for node, _ in messages)
        frontier = {node for node, count in counts.items() if count % 2} - explored
    status = dict.fromkeys(explored, "EXPLORED") | dict.fromkeys(
        frontier, "TO_BE_EXPLORED"
    )
    expected = [
        (node, hops, status.get(node, "UNEXPLORED")) for node, hops in distances.items()
    ]
    assert_rows(searches.bfs_distances_parity(spark, tables.path), expected)


def test_batch_separation(spark, tables):
    undirected = tables.city_graph
    graphs = {
        "both": undirected,
        "canonical": {a: {b for b in undirected[a] if b > a} for a in undirected},
    }
    get_distances = cache(
        lambda mode, start: brute_force.compute_distances(graphs[mode], start, 21)
    )
    expected = [
        (
            request_id,
            mode,
            *brute_force.separation(graph, get_distances(mode, start), target),
        )
        for request_id, (start, target) in tables.requests.items()
        for mode, graph in graphs.items()
    ]
    assert_rows(searches.batch_separation(spark, tables.path), expected)


def test_approx_separation_is_a_tight_upper_bound(spark, tables):
    get_distances = cache(
        lambda start: brute_force.compute_distances(tables.place_graph, start)
    )
    result = rows(searches.approx_separation(spark, tables.path))
    assert [request_id for request_id, *_ in result] == sorted(tables.requests)
    errors = []
    for request_id, connected, estimate in result:
        start, target = tables.requests[request_id]
        hops = get_distances(start).get(target)
        assert connected == bool(hops) == (estimate is not None)
        if connected:
            errors.append(estimate - hops)
    assert min(errors, default=0) >= 0
    assert sum(error <= 2 for error in errors) >= 0.85 * len(errors)


def test_separation_distribution(spark, tables):
    graph, counts = tables.city_graph, Counter()
    for start in graph:
        distances = brute_force.compute_distances(graph, start)
        counts.update(distances.get(target, -1) for target in graph if target > start)
    expected = [(hops, n, n / counts.total()) for hops, n in counts.items()]
    assert_rows(searches.separation_distribution(spark, tables.path), expected)


def test_shortest_routes(spark, tables):
    graph = tables.place_graph
    hops, counts = brute_force.count_shortest_paths(graph, "korrithal")
    result = rows(searches.shortest_routes(spark, tables.path))
    assert [row[:3] for row in result] == sorted(
        (node, hops[node], counts[node]) for node in hops
    )
    for node, length, _, route in result:
        assert (route[0], route[-1], len(route)) == ("korrithal", node, length + 1)
        assert all(dst in graph[src] for src, dst in zip(route, route[1:]))


def test_strongest_routes(spark, tables):
    graph = tables.place_graph
    costs = brute_force.compute_least_costs(graph, "abervarn")
    result_df = searches.strongest_routes(spark, tables.path)
    assert_rows(result_df.drop("via"), costs.items())
    for node, cost, predecessor in rows(result_df):
        assert (predecessor is None) == (node == "abervarn")
        assert predecessor is None or cost == pytest.approx(
            costs[predecessor] + 1 / graph[predecessor][node]
        )


def test_nearest_major_place(spark, tables):
    graph = tables.place_graph
    major_places = [
        name
        for name, row in tables.places.items()
        if (row["population"] or 0) >= 500_000
    ]
    candidates = defaultdict(list)
    for major_place in major_places:
        for node, hops in brute_force.compute_distances(graph, major_place).items():
            candidates[node].append((hops, major_place))
    expected = [
        (node, *reversed(min(candidates[node], default=(None, None)))) for node in graph
    ]
    assert_rows(searches.nearest_major_place(spark, tables.path), expected)


def test_connected_components(spark, tables):
    labels = brute_force.find_components(tables.place_graph)
    sizes = Counter(labels.values())
    expected = [(node, label, sizes[label]) for node, label in labels.items()]
    assert_rows(network.connected_components(spark, tables.path), expected)


def test_spanning_backbone(spark, tables):
    trees = {node: {node} for node in tables.place_graph}
    expected = []
    for neg_weight, src, dst in sorted(
        (-w, *pair) for pair, w in tables.place_edges.items()
    ):
        smaller_tree, larger_tree = sorted((trees[src], trees[dst]), key=len)
        if smaller_tree is not larger_tree:
            expected.append((src, dst, -neg_weight))
            larger_tree |= smaller_tree
            trees |= dict.fromkeys(smaller_tree, larger_tree)
    assert_rows(network.spanning_backbone(spark, tables.path), expected)


def test_weighted_pagerank(spark, tables):
    graph = tables.place_graph
    weighted_degrees = {
        node: sum(neighbours.values()) for node, neighbours in graph.items()
    }
    expected = {node: 1 / len(graph) for node in graph}
    for _ in range(120):
        expected = {
            node: 0.15 / len(graph)
            + 0.85
            * sum(expected[u] * w / weighted_degrees[u] for u, w in neighbours.items())
            for node, neighbours in graph.items()
        }
    scores = dict(rows(network.weighted_pagerank(spark, tables.path)))
    assert scores == pytest.approx(expected, rel=1e-3)
    assert sum(scores.values()) == pytest.approx(sum(expected.values()), abs=1e-9)


def test_core_numbers(spark, tables):
    graph, cores = tables.place_graph, {}
    remaining, k = set(graph), 1
    while remaining:
        low_degree_nodes = {
            node for node in remaining if len(remaining & graph[node].keys()) <= k
        }
        cores |= dict.fromkeys(low_degree_nodes, k)
        remaining -= low_degree_nodes
        k += not low_degree_nodes
    expected = [(node, len(graph[node]), core) for node, core in cores.items()]
    assert_rows(network.core_numbers(spark, tables.path), expected)


def test_approx_reach(spark, tables):
    graph = tables.place_graph
    estimates = defaultdict(list)
    for node, hops, estimate in rows(network.approx_reach(spark, tables.path)):
        assert hops == len(estimates[node]) + 1
        assert estimate >= max(estimates[node], default=1)
        estimates[node].append(estimate)
    assert {node: len(sizes) for node, sizes in estimates.items()} == dict.fromkeys(
        graph, 4
    )
    sampled_nodes = random.Random(0).sample(sorted(graph), min(len(graph), 800))
    within_tolerance = Counter()
    for node in sampled_nodes:
        distances = brute_force.compute_distances(graph, node, 4).values()
        for hops, estimate in enumerate(estimates[node], 1):
            exact = sum(distance <= hops for distance in distances)
            within_tolerance[hops] += abs(estimate - exact) <= max(0.2 * exact, 2)
    assert all(count >= 0.9 * len(sampled_nodes) for count in within_tolerance.values())


def test_city_closeness(spark, tables):
    expected = []
    for city in tables.city_graph:
        hops = [
            n
            for n in brute_force.compute_distances(tables.city_graph, city).values()
            if n
        ]
        harmonic = math.fsum(1 / n for n in hops)
        expected.append((city, len(hops), sum(hops) / len(hops), max(hops), harmonic))
    assert_rows(network.city_closeness(spark, tables.path), expected)


def test_city_betweenness(spark, tables):
    expected = brute_force.betweenness(tables.city_graph)
    assert_rows(network.city_betweenness(spark, tables.path), expected.items())


def test_approx_betweenness_correlates_with_exact_scores(spark, tables):
    exact = brute_force.betweenness(tables.place_graph)
    estimates = dict(rows(network.approx_betweenness(spark, tables.path)))
    assert estimates.keys() == exact.keys()
    assert all(estimates[node] == 0 for node, score in exact.items() if score == 0)
    if exact:
        assert (
            np.corrcoef(list(exact.values()), [estimates[node] for node in exact])[0, 1]
            > 0.95
        )
        assert sum(estimates.values()) == pytest.approx(sum(exact.values()), rel=0.2)


def test_approx_betweenness_meets_error_target(spark, table_set):
    tables = table_set("sf0.01")
    exact = brute_force.betweenness(tables.place_graph)
    estimates = dict(rows(network.approx_betweenness(spark, tables.path, error=0.2)))
    top_nodes = sorted(exact, key=exact.get)[-50:]
    assert (
        0.001
        < np.median([abs(estimates[node] / exact[node] - 1) for node in top_nodes])
        < 0.2
    )


def test_place_communities(spark, tables):
    result = rows(network.place_communities(spark, tables.path))
    assert [node for node, *_ in result] == sorted(tables.place_graph)
    communities = {node: label for node, label, _ in result}
    sizes = Counter(communities.values())
    components = brute_force.find_components(tables.place_graph)
    for node, label, size in result:
        assert communities[label] == label <= node
        assert (size, components[node]) == (sizes[label], components[label])
    assert not result or brute_force.modularity(tables.place_edges, communities) >= 0.5


@pytest.mark.parametrize(
    "check", [test_connected_components, test_weighted_pagerank, test_city_closeness]
)
def test_results_match_reference_with_hub_splitting(spark, awkward, as_if_huge, check):
    check(spark, awkward)
