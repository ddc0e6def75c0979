"""Tests for graph-based nearest neighbour search against a brute-force reference."""

import numpy as np
import pytest

from placeweave.llm import neighbour_graph, neighbour_search
from placeweave.llm.neighbour_graph import build_graph
from placeweave.llm.neighbour_search import search
from placeweave.llm.queries import nearest_embeddings
from placeweave.workspace import scratch_tables
from tests.helpers import assert_rows, frame, get_unreleased_tables, rows
from tests.llm.corpora import read_table_rows, tables, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def reference_neighbours(
    vectors: list[tuple], queries: list[int], k: int
) -> list[tuple]:
    ids, matrix = map(np.array, zip(*vectors))
    neighbours = []
    for query_id in queries:
        scores = (matrix * matrix[ids == query_id]).sum(axis=1)
        top_k = [
            row for row in np.lexsort((ids, -scores))[: k + 1] if ids[row] != query_id
        ][:k]
        neighbours += [
            (query_id, rank, ids[row], scores[row]) for rank, row in enumerate(top_k, 1)
        ]
    return neighbours


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len({row[:3:2] for row in actual} & {row[:3:2] for row in expected}) / len(
        expected
    )


def test_query_meets_recall_target_with_exact_scores(spark):
    vectors = read_table_rows("sf0.1", "embeddings", "vec_id", "embedding")
    expected = reference_neighbours(
        vectors, [vec_id for vec_id, _ in vectors if vec_id % 20 == 0], 20
    )
    actual = rows(nearest_embeddings(spark, tables("sf0.1")))
    vectors_by_id = dict(vectors)
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert recall(actual, expected) >= 0.95
    exact_scores = [
        np.dot(vectors_by_id[query], vectors_by_id[neighbour])
        for query, _, neighbour, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(exact_scores, rel=1e-12)


def test_nn_descent_finds_true_neighbours_and_search_widens_narrow_beam(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(1500, 8)) * rng.uniform(0.5, 2, (1500, 1))
    vectors = list(enumerate(matrix.astype(np.float32).tolist()))
    vectors_df = frame(spark, VECTOR_SCHEMA, vectors)
    queries = range(0, 1500, 30)
    graph = build_graph(vectors_df, degree=12)
    edges = rows(graph.edges.selectExpr("node", "0", "neighbour"))
    assert recall(edges, reference_neighbours(vectors, queries, 12)) >= 0.85
    result = search(
        graph, vectors_df.filter("vec_id % 30 = 0"), k=2, beam=4, min_recall=0.98
    )
    assert (
        result.recall
        == recall(rows(result.frame), reference_neighbours(vectors, queries, 2))
        >= 0.98
    )


def test_splitting_hub_node_across_blocks_preserves_edges_and_results(
    spark, monkeypatch
):
    matrix = np.random.default_rng(1).normal(1, 1, size=(150, 6))
    matrix[7] = 50
    vectors_df = frame(
        spark, VECTOR_SCHEMA, enumerate(matrix.astype(np.float32).tolist())
    )

    def build_and_search() -> tuple[list, list]:
        graph = build_graph(vectors_df, degree=8, tolerance=0.9)
        return rows(graph.edges), rows(
            search(graph, vectors_df, k=2, beam=6, min_recall=0).frame
        )

    single_block_result = build_and_search()
    assert sum(neighbour == 7 for _, neighbour in single_block_result[0]) > 140
    monkeypatch.setattr(neighbour_graph, "_BLOCK_COMPONENTS", 8000)
    monkeypatch.setattr(neighbour_graph, "_LISTS_AT_ONCE", 2)
    assert build_and_search() == single_block_result


def test_duplicates_ties_and_invalid_vectors(spark, as_if_huge):
    valid = [(n, [1.0, 1.0]) for n in range(100, 160)]
    valid += [
        (1, [2.0, 0.0]),
        (2, [0.0, 2.0]),
        (3, [-1.0, -1.0]),
        (130_000, [4.0, 0.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    input_rows = [
        *valid[:-1],
        (130_000, [4.0]),
        valid[0],
        (None, [9.0, 9.0]),
        *enumerate(invalid, 10),
    ]
    vectors_df = with_conflicting_columns(frame(spark, VECTOR_SCHEMA, input_rows))
    graph = build_graph(vectors_df)
    for k in (4, 70):
        expected = reference_neighbours(valid, [vec_id for vec_id, _ in valid], k)
        assert_rows(search(graph, vectors_df, k).frame, expected)


@pytest.mark.parametrize("vectors", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_has_no_neighbours(spark, vectors):
    vectors = frame(spark, VECTOR_SCHEMA, vectors)
    assert rows(search(build_graph(vectors), vectors, 3).frame) == []


def test_index_retains_single_copy_of_vectors(spark):
    matrix = np.random.default_rng(2).normal(size=(200, 8)).astype(np.float32)
    with scratch_tables() as written_tables:
        build_graph(frame(spark, VECTOR_SCHEMA, enumerate(matrix.tolist())), degree=8)
    assert [
        table.rows
        for table in get_unreleased_tables(written_tables)
        if "vector" in table.frame.columns
    ] == [200]


def test_multiple_shards_and_batches_preserve_all_rows_and_queries(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "_SHARD_NUMBERS", 40_000)
    monkeypatch.setattr(neighbour_search, "_QUERIES_WORTH_A_WAVE", 1)
    matrix = np.random.default_rng(3).normal(size=(1800, 16)) * 1e25
    vectors = list(enumerate(matrix.astype(np.float32).tolist()))
    vectors_df = frame(spark, VECTOR_SCHEMA, vectors)
    graph = build_graph(vectors_df)
    assert rows(graph.nodes.groupBy("shard").count()) == [
        (shard, 300) for shard in range(6)
    ]
    result = search(graph, vectors_df.filter("vec_id % 10 = 0"), k=5)
    assert_rows(result.frame, reference_neighbours(vectors, range(0, 1800, 10), 5))
