"""Test bridge detection against a brute-force reference that removes each edge in turn."""

from itertools import pairwise

from placeweave.graph.bridges import find_bridges
from placeweave.plans.network import critical_links
from tests import brute_force
from tests.helpers import assert_rows, frame

TABLE_SETS = ("sf0.001", "empty")


def reference_bridges(edges: dict) -> list[tuple]:
    bridges = []
    for (src, dst), weight in edges.items():
        subgraph = brute_force.build_graph(
            {pair: 1 for pair in edges if pair != (src, dst)}
        )
        components = [
            {node, *brute_force.compute_distances(subgraph, node)}
            for node in (src, dst)
        ]
        if dst not in components[0]:
            bridges.append((src, dst, weight, *map(len, components)))
    return bridges


def test_critical_links(spark, tables):
    assert_rows(
        critical_links(spark, tables.path), reference_bridges(tables.place_edges)
    )


def test_only_edges_outside_cycles_are_bridges(spark):
    cycle = [f"r{n * 7 % 30}" for n in range(31)]
    tail = ["r3", "a", "z", "b", "c", "d", "b"]
    pairs = [*pairwise(cycle), *pairwise(tail), ("", "é")]
    edges = {tuple(sorted(pair)): 1 + i % 3 for i, pair in enumerate(pairs)}
    expected = reference_bridges(edges)
    assert [row[3:] for row in expected] == [(5, 30), (31, 4), (3, 32), (1, 1)]
    edges_df = frame(
        spark, "src string, dst string, weight long", brute_force.edge_rows(edges)
    )
    assert_rows(find_bridges(edges_df), expected)
