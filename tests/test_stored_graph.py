"""Tests for bucketed graph storage and for bidirectional BFS against reference implementations."""

import csv
from itertools import pairwise
from pathlib import Path

import pytest
from placeweave.jobs import corridors
from placeweave.plans.searches import two_sided_separation
from tests import brute_force
from tests.helpers import assert_rows, frame, rows

TABLE_SETS = ("sf0.001",)


def reference_visit_count(graph: brute_force.Graph, *endpoints: str) -> int:
    """Count vertices visited by a bidirectional BFS that expands the frontier with fewer edges."""
    frontiers = [{endpoint} & graph.keys() for endpoint in sorted(endpoints)]
    visited = [set(frontier) for frontier in frontiers]
    for _ in range(21):
        if not all(frontiers) or visited[0] & visited[1]:
            break
        side = min(
            (0, 1), key=lambda side: sum(len(graph[node]) for node in frontiers[side])
        )
        frontiers[side] = {
            neighbor for node in frontiers[side] for neighbor in graph[node]
        } - visited[side]
        visited[side] |= frontiers[side]
    return len(visited[0] | visited[1])


def test_bidirectional_bfs_hops_and_visit_counts_match_reference(spark, tables):
    graph = tables.place_graph
    requests = {
        pair
        for pair in tables.requests.values()
        if None not in pair and pair[0] != pair[1]
    }
    expected = [
        (
            a,
            b,
            brute_force.compute_distances(graph, a, 21).get(b),
            reference_visit_count(graph, a, b),
        )
        for a, b in requests
    ]
    assert_rows(two_sided_separation(spark, tables.path), expected)


def test_bidirectional_bfs_visits_fewer_vertices_than_unidirectional(spark, table_set):
    dataset = table_set("sf0.01")
    unidirectional_visits = bidirectional_visits = 0
    for start, _, hops, n_visited in rows(
        two_sided_separation(spark, dataset.path).dropna()
    ):
        unidirectional_visits += len(
            brute_force.compute_distances(dataset.place_graph, start, hops)
        )
        bidirectional_visits += n_visited
    assert 0 < bidirectional_visits <= 0.7 * unidirectional_visits


def test_stored_graph_is_rebuilt_only_when_source_files_change(spark, tmp_path):
    def run_and_collect(job, *edges_path) -> list[tuple]:
        result = job(
            spark, *edges_path, f"{tmp_path}/asked", f"{tmp_path}/out", max_hops=2
        )
        return rows(result.select("step", "from_node", "to_node"))

    edges_csv = tmp_path / "edges.csv"
    with edges_csv.open("w", newline="") as stream:
        csv.writer(stream).writerows(
            (*pair, 2) for pair in pairwise(["a", "b\nb", "c", "d"])
        )
    requests = frame(
        spark, "start_city string, target_city string", [("C", "a"), ("a", "d")]
    )
    requests.write.parquet(f"{tmp_path}/asked")
    corridors.store_graph(spark, str(edges_csv), f"{tmp_path}/out")
    with pytest.MonkeyPatch.context() as patch:
        patch.delattr(corridors, "read_edges")
        corridors.store_graph(spark, str(edges_csv), f"{tmp_path}/out")
    edges_csv.write_text("a,c,2\n")
    assert run_and_collect(corridors.answer_with_corridors) == [
        (1, "c", "b\nb"),
        (2, "b\nb", "a"),
    ]
    assert run_and_collect(corridors.run_corridor_job, str(edges_csv)) == [
        (1, "c", "a")
    ]
