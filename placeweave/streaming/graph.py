"""Streaming jobs over edge lines and degrees-of-separation requests."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.functions.columns import alias_columns
from placeweave.graph.arc_store import ArcStore, frontier
from placeweave.graph.distances import DistanceIndex
from placeweave.graph.search import MAX_HOPS
from placeweave.operators.edges import (
    symmetrize_edges,
    canonicalize_pairs,
    get_rejected_pairs,
    extract_vertices,
)
from placeweave.operators.joins import Lookup
from placeweave.sources.buckets import BucketedLookup
from placeweave.sources.graph_files import EDGE_FIELDS
from placeweave.sources.keyed_table import KeyedTable
from placeweave.streaming.running import RunningJob, quarantine, start
from placeweave.workspace import checkpoint


def track_edge_lines(
    edge_rows: DataFrame, job_dir: str, every: str | None = None
) -> RunningJob:
    """Maintain a simple graph, taking each edge's weight from its highest ``line_no`` so far."""
    latest_exprs = {
        "weight": F.max_by("weight", "line_no"),
        "line_no": F.max("line_no"),
    }
    edges = KeyedTable(
        edge_rows.sparkSession,
        f"{job_dir}/edges",
        f"{EDGE_FIELDS}, line_no bigint, n_lines bigint",
        ["src", "dst"],
        {**latest_exprs, "n_lines": F.sum("n_lines")},
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        quarantine(get_rejected_pairs(batch), job_dir, batch_id)
        pairs = canonicalize_pairs(batch).groupBy("src", "dst")
        edges.commit(
            pairs.agg(*alias_columns(**latest_exprs, n_lines=F.count("*"))), batch_id
        )

    return RunningJob(
        start(edge_rows.writeStream.foreachBatch(process_batch), job_dir, every),
        edges.read,
    )


def track_distances(
    edge_rows: DataFrame,
    origin: str,
    job_dir: str,
    max_hops: int = MAX_HOPS,
    every: str | None = None,
) -> RunningJob:
    """Maintain each vertex's ``distance`` from ``origin`` over the undirected edges seen so far.

    New edges can only shorten distances, so each batch looks up the stored distances of its
    endpoints, propagates any improvements, and upserts the changed distances. Arcs and distances
    are bucketed, and a batch reads only the buckets of its endpoints and the affected vertices.
    """

    def get_distance_table(spark: SparkSession) -> KeyedTable:
        schema = "node string, distance int"
        return KeyedTable(
            spark, f"{job_dir}/distances", schema, ["node"], bucket_by="node"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store = ArcStore(batch.sparkSession, f"{job_dir}/arcs")
        store.add(canonicalize_pairs(batch), batch_id)
        distances = get_distance_table(batch.sparkSession)
        candidates = _initial_distance_candidates(
            store.added(batch_id), distances, origin, max_hops
        )
        updates = _relax_distances(candidates, distances, candidates.limit(0), max_hops)
        while updates.rows:
            candidates = store.send(updates).selectExpr(
                "dst AS node", "distance + 1 AS distance"
            )
            updates = _relax_distances(
                candidates, distances, updates.saved.frame, max_hops
            )
        distances.commit(updates.saved.frame, batch_id)

    query = start(edge_rows.writeStream.foreachBatch(process_batch), job_dir, every)
    return RunningJob(query, get_distance_table(edge_rows.sparkSession).read)


def answer_requests(
    requests: DataFrame,
    edges: DataFrame,
    job_dir: str,
    max_hops: int = MAX_HOPS,
    every: str | None = None,
) -> RunningJob:
    """Append one answer per ``request_id`` to the ``answers`` table, deduplicating retries.

    All-pairs distances in the undirected graph are precomputed before the stream starts, so each
    answer is a lookup. This suits a graph of cities; for millions of vertices, use landmark-based
    estimates instead.
    """
    edges = checkpoint(edges.select("src", "dst")).frame
    index = DistanceIndex(
        symmetrize_edges(edges), extract_vertices(edges), max_hops, two_way=True
    )
    unique_requests = requests.dropDuplicates(["request_id"]).withColumns(
        {name: F.lower(name) for name in ("start_city", "target_city")}
    )
    hops = F.nullifzero("hops")
    answers = index.with_hops(unique_requests, "start_city", "target_city").select(
        *requests.columns, hops.isNotNull().alias("found"), hops.alias("hops")
    )
    path = f"{job_dir}/answers"
    query = start(
        answers.writeStream.format("parquet").option("path", path), job_dir, every
    )
    reader = requests.sparkSession.read.schema(answers.schema)
    return RunningJob(query, lambda: reader.parquet(path))


def _initial_distance_candidates(
    arcs: DataFrame, distances: KeyedTable, origin: str, max_hops: int
) -> DataFrame:
    """Return candidate distances for the targets of new ``arcs``, and 0 for ``origin`` if present."""
    endpoints = frontier(arcs.select("node").distinct())
    known_distances = Lookup(
        distances.read(only=endpoints).filter(f"distance < {max_hops}"), "node"
    )
    candidates = known_distances.join(arcs).selectExpr(
        "dst AS node", "distance + 1 AS distance"
    )
    return candidates.union(
        endpoints.frame.filter(F.col("node") == origin).selectExpr("node", "0")
    )


def _relax_distances(
    candidates: DataFrame, distances: KeyedTable, updates: DataFrame, max_hops: int
) -> BucketedLookup:
    """Merge ``candidates`` into a batch's ``updates``; newly improved vertices form the frontier."""
    best_candidates = frontier(
        candidates.groupBy("node").agg(F.min("distance").alias("distance"))
    )
    # Ties go to the earliest source, so a vertex propagates only if its distance strictly decreases.
    sources = (distances.read(only=best_candidates), updates, best_candidates.frame)
    ranked_dfs = (
        df.selectExpr("node", f"3 * distance + {source_index} AS bid")
        for source_index, df in enumerate(sources)
    )
    min_ranks = (
        reduce(DataFrame.union, ranked_dfs)
        .groupBy("node")
        .agg(F.min("bid").alias("bid"))
    )
    state = min_ranks.filter("bid % 3 > 0").withColumn(
        "distance", F.expr("int(bid DIV 3)")
    )
    return frontier(state, F.expr(f"bid % 3 = 2 AND distance < {max_hops}"))
