"""Approximate nearest-neighbour search using greedy beam search over a neighbour graph.

Queries are replicated to every shard and traverse it with a *beam* of the best nodes visited so
far. Each step expands the best unexpanded nodes in the beam along their links, until none remain.
The top results from all shards are merged. Recall is then measured against brute-force search on a
sample of the queries, and the search is retried with a wider beam while recall is below target.

Queries run in batches, so their replicas and results always take less space than the index.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeweave.llm.neighbour_graph import (
    NeighbourGraph,
    as_matrix,
    distinct,
    score_sort_keys,
    to_scaled_float32,
    is_valid_vector,
)
from placeweave.llm.support import build_lookup, split_batches, store
from placeweave.operators.joins import Lookup
from placeweave.operators.ordering import top_per_group
from placeweave.workspace import MaterializedTable, scratch_tables

_SCORED_SCHEMA = "query_id long, node long, score double"
# A batch has one query per this many nodes in a shard, with a minimum size to limit overhead.
_NODES_PER_QUERY = 4
_QUERIES_WORTH_A_WAVE = 4096


@dataclass(frozen=True)
class NeighbourSearchResult:
    """Rows ``(query_id, rank, vec_id, score)`` with the measured ``recall`` and final ``beam``."""

    frame: DataFrame
    recall: float
    beam: int


def search(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    beam: int = 256,
    min_recall: float = 0.93,
    recall_sample_size: int = 256,
) -> NeighbourSearchResult:
    """Find the ``k`` rows with the largest inner product for each query ``(vec_id, embedding)``.

    Rows with the query's own id are excluded. Ranks start at 1, ties go to the smaller id, and
    scores are exact in double precision. Recall is measured on up to ``recall_sample_size`` queries.

    Queries with a null id or an invalid vector return no rows. Queries are deduplicated by id,
    keeping the vector that sorts first. An id indexed with several vectors gets its highest score.
    Other columns are ignored. The result is empty if there are no queries or no indexed rows.
    """
    if k < 1 or not 0 <= min_recall <= 1:
        raise ValueError("k must be at least 1, and min_recall from 0 to 1")
    queries = queries.filter(
        F.isnotnull("vec_id") & is_valid_vector("embedding")
    ).selectExpr(
        "bigint(vec_id) AS query_id", "cast(embedding AS array<double>) AS vector"
    )
    queries = store(top_per_group(queries, "query_id", ["vector"], 1).drop("rank"))
    spark = queries.frame.sparkSession
    if not (queries.rows and graph.size):
        empty_df = spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )
        return NeighbourSearchResult(empty_df, 1.0, beam)

    ids = _smallest_ids_per_node(graph, k + 1)
    sample = (
        queries.frame.orderBy(F.xxhash64("query_id"))
        .limit(recall_sample_size)
        .toArrow()
    )
    exact_matches = graph.nodes.select("node", "vector").mapInArrow(
        partial(
            _brute_force_search, queries=sample, dimension=graph.dimension, k=2 * k
        ),
        _SCORED_SCHEMA,
    )
    exact_matches = top_per_group(
        exact_matches, "query_id", [F.desc("score"), "node"], 2 * k
    ).drop("rank")
    ground_truth = build_lookup(
        _rank_results(exact_matches, ids, k).select("query_id", "vec_id"),
        "query_id",
        "vec_id",
    )
    beam = max(beam, 2 * k)
    while True:
        with scratch_tables() as batch_tables:
            top_nodes = _search_top_nodes(graph, queries, beam, 2 * k)
        results = store(_rank_results(top_nodes, ids, k))
        for table in batch_tables:
            table.release()
        recall = (
            ground_truth.join(results, skewed=False).count() / ground_truth.rows
            if ground_truth.rows
            else 1.0
        )
        if recall >= min_recall or beam * graph.n_shards >= graph.size:
            return NeighbourSearchResult(results.frame, recall, beam)
        results.release()
        beam *= 2


def _smallest_ids_per_node(graph: NeighbourGraph, count: int) -> Lookup:
    """Return each node's ``count`` smallest ids. Duplicates with larger ids never reach a result."""
    rank = F.dense_rank().over(Window.partitionBy("fingerprint").orderBy("vec_id"))
    smallest_ids = (
        graph.members.withColumn("rank", rank).filter(F.col("rank") <= count).distinct()
    )
    return build_lookup(
        smallest_ids.join(graph.nodes, "fingerprint").select("node", "vec_id"), "node"
    )


def _rank_results(scored: DataFrame, ids: Lookup, k: int) -> DataFrame:
    candidates = ids.join(scored).filter("vec_id != query_id")
    max_scores = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked = top_per_group(max_scores, "query_id", [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search_top_nodes(
    graph: NeighbourGraph, queries: MaterializedTable, beam: int, count: int
) -> DataFrame:
    """Return the top ``count`` nodes found for each query across all shards."""
    batch_size = max(
        graph.size // (graph.n_shards * _NODES_PER_QUERY), _QUERIES_WORTH_A_WAVE
    )
    n_batches = math.ceil(queries.rows / batch_size)
    batch_results = []
    search_shard = partial(
        _search_shard, dimension=graph.dimension, beam=beam, count=count
    )
    shards = graph.nodes.select("shard", "node", "vector", "links")
    shards = shards.repartitionById(graph.n_shards, "shard").groupBy("shard")
    for batch_id in range(n_batches):
        query_batch = queries.frame.filter(
            f"pmod(xxhash64(query_id), {n_batches}) = {batch_id}"
        )
        query_batch = query_batch.selectExpr(
            "*", f"explode(sequence(0, {graph.n_shards - 1})) AS shard"
        )
        cogrouped = (
            query_batch.repartitionById(graph.n_shards, "shard")
            .groupBy("shard")
            .cogroup(shards)
        )
        scored = cogrouped.applyInArrow(
            lambda shard_queries, nodes: search_shard(shard_queries, nodes),
            _SCORED_SCHEMA,
        )
        top_nodes = top_per_group(scored, "query_id", [F.desc("score"), "node"], count)
        batch_results.append(store(top_nodes.drop("rank")).frame)
    return reduce(DataFrame.union, batch_results)


def _search_shard(
    queries: pa.Table, nodes: pa.Table, dimension: int, beam: int, count: int
) -> pa.Table:
    """Search one shard and return the top ``count`` nodes of each query's beam by exact score."""
    nodes = nodes.sort_by("node")
    vectors = as_matrix(nodes["vector"], dimension)
    size = len(nodes)
    scaled_vectors = to_scaled_float32(vectors)
    links = nodes["links"].combine_chunks()
    # Pad short adjacency lists with node 0, which is already an entry point for every search.
    links = as_matrix(links, links.value_lengths().to_numpy().max(), np.int32(0))
    beam, count = min(beam, size), min(count, size)
    entry_points = np.arange(beam) * size // beam
    indices = np.empty((len(queries), count), int)
    scores = np.empty((len(queries), count))
    for row, query in enumerate(as_matrix(queries["vector"], dimension)):
        scaled_query = (query / (np.abs(query).max() or 1)).astype(np.float32)
        candidates = _beam_search(scaled_vectors, links, entry_points, scaled_query)
        exact_scores = np.einsum("ij,j", vectors.take(candidates, axis=0), query)
        top_k = np.lexsort((candidates, -exact_scores))[:count]
        indices[row], scores[row] = candidates[top_k], exact_scores[top_k]
    query_ids = queries["query_id"].to_numpy().repeat(count)
    node_ids = nodes["node"].take(indices.ravel())
    return pa.table({"query_id": query_ids, "node": node_ids, "score": scores.ravel()})


def _beam_search(
    vectors: np.ndarray, links: np.ndarray, candidates: np.ndarray, query: np.ndarray
) -> np.ndarray:
    """Run a greedy beam search from the initial ``candidates`` and return the final beam."""
    beam = len(candidates)
    is_unvisited = np.ones(len(vectors), bool)
    is_unvisited[candidates] = False
    scores = vectors.take(candidates, axis=0) @ query
    is_unexpanded = np.ones(beam, bool)
    while True:
        top_k = np.argsort(score_sort_keys(scores) << 31 | candidates)[:beam]
        candidates = candidates[top_k]
        scores = scores[top_k]
        is_unexpanded = is_unexpanded[top_k]
        frontier = is_unexpanded.nonzero()[0][: max(beam // 3, 1)]
        if not len(frontier):
            return candidates
        is_unexpanded[frontier] = False
        neighbours = links.take(candidates[frontier], axis=0).ravel()
        neighbours = distinct(neighbours.compress(is_unvisited.take(neighbours)))
        is_unvisited[neighbours] = False
        new_scores = vectors.take(neighbours, axis=0) @ query
        accepted = (new_scores >= scores[-1]).nonzero()[0]
        candidates = np.concatenate([candidates, neighbours[accepted]])
        scores = np.concatenate([scores, new_scores[accepted]])
        is_unexpanded = np.concatenate([is_unexpanded, np.ones(len(accepted), bool)])


def _brute_force_search(
    batches: Iterable[pa.RecordBatch], queries: pa.Table, dimension: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the exact top ``k`` nodes for each query within each batch of nodes."""
    query_matrix = as_matrix(queries["vector"], dimension)
    for batch in split_batches(batches):
        batch = batch.sort_by("node")
        scores = query_matrix @ as_matrix(batch["vector"], dimension).T
        top_k = np.argsort(-scores, kind="stable")[:, :k]
        yield pa.record_batch(
            {
                "query_id": np.repeat(queries["query_id"].to_numpy(), top_k.shape[1]),
                "node": batch["node"].to_numpy()[top_k].ravel(),
                "score": np.take_along_axis(scores, top_k, 1).ravel(),
            }
        )
