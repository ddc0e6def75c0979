"""Test component diameters against a breadth-first search from every vertex."""

import random
from collections import Counter
from itertools import combinations, pairwise, product

from placeweave.graph import diameters
from placeweave.plans.network import graph_diameters
from tests import brute_force
from tests.helpers import frame, rows

TABLE_SETS = ("sf0.001", "empty")


def assert_exact(result_df, graph: brute_force.Graph) -> None:
    labels = brute_force.find_components(graph)
    expected_diameters = Counter()
    for node in graph:
        eccentricity = max(brute_force.compute_distances(graph, node).values())
        expected_diameters[labels[node]] = max(
            expected_diameters[labels[node]], eccentricity
        )
    sizes = Counter(labels.values())
    actual = rows(result_df)
    assert [row[:3] for row in actual] == sorted(
        (c, sizes[c], expected_diameters[c]) for c in sizes
    )
    for component, _, diameter, end_a, end_b in actual:
        assert end_a < end_b and labels[end_a] == component
        assert brute_force.compute_distances(graph, end_a)[end_b] == diameter


def test_graph_diameters_match_reference(spark, tables):
    assert_exact(graph_diameters(spark, tables.path), tables.place_graph)


def test_adversarial_graphs_converge_within_three_rounds(spark, monkeypatch):
    rng = random.Random(0)
    topologies = {
        "edge": [(0, 1)],
        "ring": list(pairwise([*range(9), 0])),
        "clique": list(combinations(range(70), 2)),
        "two hubs": [(0, 1), *((leaf % 2, leaf) for leaf in range(2, 900))],
        "grid": [
            (n, n + step)
            for n, step in product(range(12), (1, 4))
            if step == 4 or n % 4 < 3
        ],
        "random": [rng.sample(range(150), 2) for _ in range(400)],
    }
    edges = {
        tuple(sorted(f"{topology} {node}" for node in pair)): 2
        for topology, pairs in topologies.items()
        for pair in pairs
    }
    original_search, calls = diameters._searched, []
    monkeypatch.setattr(
        diameters, "_searched", lambda *args: calls.append(1) or original_search(*args)
    )
    result_df = diameters.component_diameters(
        frame(spark, "src string, dst string", edges)
    )
    assert_exact(result_df, brute_force.build_graph(edges))
    assert len(calls) <= 3
