"""Test near-duplicate embedding groups against all-pairs cosine similarity."""

import math

import numpy as np
import pytest

from placeweave.llm.embedding_duplicates import embedding_groups
from placeweave.llm.int8_tiles import quantise, screen_candidate_pairs, unit_vectors
from placeweave.llm.queries import embedding_duplicates
from placeweave.llm.queries_sql import EMBEDDING_DUPLICATES_SQL
from placeweave.workspace import scratch_tables
from tests.helpers import assert_rows, frame, get_unreleased_tables, rows
from tests.llm.corpora import (
    query_duckdb,
    read_table_rows,
    tables,
    with_conflicting_columns,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def cosine_similarity_matrix(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1)
    return matrix @ matrix.T / np.outer(norms, norms)


def reference_groups(vectors: list[tuple]) -> list[tuple]:
    ids, matrix = map(np.array, zip(*vectors))
    adjacency, labels = cosine_similarity_matrix(matrix) >= 0.95, ids
    while (
        (next_labels := np.where(adjacency, labels, ids.max()).min(axis=1)) != labels
    ).any():
        labels = next_labels
    return list(
        zip(
            *(
                column.tolist()
                for column in (ids, adjacency.sum(1) - 1, labels, ids == labels)
            )
        )
    )


def make_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: np.ndarray
) -> np.ndarray:
    normalised = unit_vectors(vectors)
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit_vectors(
        noise - (noise * normalised).sum(1, keepdims=True) * normalised
    )
    return cosine[:, None] * normalised + np.sqrt(1 - cosine[:, None] ** 2) * orthogonal


def test_query_matches_brute_force(spark):
    expected = reference_groups(
        read_table_rows("sf0.1", "embeddings", "vec_id", "embedding")
    )
    with scratch_tables() as written_tables:
        result_df = embedding_duplicates(spark, tables("sf0.1"))
    assert len(get_unreleased_tables(written_tables)) == 1
    assert_rows(result_df, expected)
    assert_rows(
        result_df, query_duckdb("sf0.1", "embeddings", EMBEDDING_DUPLICATES_SQL)
    )


@pytest.mark.parametrize("dims", [2, 64, 1500])
def test_bound_prunes_most_pairs_without_false_negatives(dims):
    rng = np.random.default_rng(dims)
    # With heavy tails, most components map to only a few int8 codes, so quantisation error is large.
    base = rng.standard_t(2, (600, dims))
    normalised = unit_vectors(
        np.vstack([base, make_vectors_at_cosine(rng, base, np.full(600, 0.95 + 1e-12))])
    )
    tile = quantise(normalised)
    pair_counts = np.zeros((1200, 1200), int)
    for row_indices, col_indices, is_candidate in screen_candidate_pairs(
        tile, tile, 0.95
    ):
        pair_counts[np.ix_(row_indices, col_indices)] += is_candidate
    pair_counts = pair_counts + pair_counts.T
    similarity = cosine_similarity_matrix(normalised) - np.eye(1200)
    assert tile.codes.dtype == np.int8 and pair_counts.max() == 1
    assert (
        pair_counts[similarity >= 0.95].all()
        and not pair_counts[similarity < 0.6].any()
    )


@pytest.mark.parametrize("tile_bytes", [3000, 1 << 22])
def test_near_threshold_pairs_chains_and_dense_clusters(spark, tile_bytes):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(200, 24))
    near_threshold = make_vectors_at_cosine(
        rng, base, 0.95 + rng.choice([-1e-9, 1e-9], 200)
    )
    chain = np.pad(
        [[math.cos(n / 4), math.sin(n / 4)] for n in range(20)], ((0, 0), (0, 22))
    )
    cluster = base[0] + 0.22 * rng.normal(size=(500, 24))
    matrix = np.vstack([base, near_threshold * 7, chain, cluster, *[cluster[:2]] * 150])
    vectors = list(zip(rng.permutation(len(matrix)).tolist(), matrix.tolist()))
    result_df = embedding_groups(
        frame(spark, VECTOR_SCHEMA, vectors), tile_bytes=tile_bytes
    )
    assert_rows(result_df, reference_groups(vectors))


def test_edge_cases_without_broadcasts(spark, as_if_huge):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    cases = [
        ((n, vector), (0, n, True)) for n, vector in enumerate(invalid_vectors)
    ] + [
        ((20, [1e300, 0.0]), (2, 20, True)),
        ((21, [1e-310, 0.0]), (2, 20, False)),
        ((None, [1.0, 0.1]), (2, 20, False)),
        ((22, [1.0, 0.0, 0.0]), (0, 22, True)),
        *[((23, [-1.0, 0.0]), (1, 23, True))] * 2,
        ((None, [0.0, 1.0]), (0, None, True)),
    ]
    vectors_df = with_conflicting_columns(
        frame(spark, VECTOR_SCHEMA, [vector for vector, _ in cases])
    )
    assert_rows(
        embedding_groups(vectors_df),
        [(vector[0], *expected) for vector, expected in cases],
    )


def test_empty_input(spark):
    assert rows(embedding_groups(frame(spark, VECTOR_SCHEMA, []))) == []
