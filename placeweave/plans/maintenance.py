"""Queries that clean, merge and update stored graphs and gazetteers."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.jobs import QUARANTINE
from placeweave.jobs.graph_export import export_two_way_adjacency
from placeweave.jobs.updates import AccumulatedGraph, RecrawledGraph, StoredGazetteer
from placeweave.operators import edges, exports
from placeweave.operators.adjacency import merge_lines
from placeweave.plans import inputs
from placeweave.sources.tables import read_table
from placeweave.workspace import new_scratch_path, write_table


def canonical_pairs(
    spark: SparkSession, tables: str, out_dir: str | None = None
) -> DataFrame:
    """Return valid edge rows with sorted endpoints and quarantine invalid rows with a reason."""
    edge_rows = read_table(spark, tables, "edge_rows")
    out_dir = out_dir or new_scratch_path(spark, "edge-rows")
    write_table(edges.get_rejected_pairs(edge_rows), f"{out_dir}/{QUARANTINE}")
    return edges.canonicalize_pairs(edge_rows).select(
        "line_no", "src", "dst", "weight", "was_reversed"
    )


def undirected_graph(
    spark: SparkSession, tables: str, out_dir: str | None = None
) -> DataFrame:
    """Build a simple undirected graph, write its vertex and edge tables, and return the edges."""
    out_dir = out_dir or new_scratch_path(spark, "place-graph")
    vertices_df, edges_df = edges.build_undirected_graph(
        read_table(spark, tables, "edge_rows")
    )
    write_table(vertices_df, f"{out_dir}/vertices")
    return write_table(edges_df, f"{out_dir}/edges").frame


def export_undirected_adjacency(
    spark: SparkSession, tables: str, out_dir: str | None = None
) -> DataFrame:
    """Export the place graph as a bidirectional adjacency file and read it back."""
    out_dir = out_dir or new_scratch_path(spark, "place-graph")
    adjacency_lists = merge_lines(
        export_two_way_adjacency(inputs.place_graph(spark, tables), out_dir)
    )
    return adjacency_lists.select(
        "node", "neighbors", F.size("neighbors").cast("bigint").alias("degree")
    )


def rollup_edge_exports(
    spark: SparkSession, tables: str, out_dir: str | None = None
) -> DataFrame:
    """Roll up the dated exports and write one all-time graph summarizing each edge's history."""
    rolled_up = exports.rollup_exports(read_table(spark, tables, "edge_rows"))
    return write_table(
        rolled_up, f"{out_dir or new_scratch_path(spark, 'rollup')}/all_time"
    ).frame


def export_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the edges added, removed or reweighted between the two latest exports."""
    return exports.export_changes(read_table(spark, tables, "edge_rows"))


def gazetteer_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate the gazetteer by name, returning each name's last row and source row count."""
    places = inputs.places(spark, tables)
    return places.select("city", "line_no", "lat", "lng", "population", "n_rows")


def gazetteer_upsert(
    spark: SparkSession, tables: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert corrections and additions and return the gazetteer with each name's change type."""
    gazetteer = StoredGazetteer(spark, out_dir or new_scratch_path(spark, "gazetteer"))
    gazetteer.seed(read_table(spark, tables, "places"))
    text = F.make_valid_utf8(F.col("line_bytes").cast("string"))
    lines = read_table(spark, tables, "gazetteer_lines").select(
        "line_no", text.alias("line")
    )
    return gazetteer.upsert(lines).select(
        "city", "lat", "lng", "admin", "population", "change"
    )


def merge_crawl_into_graph(
    spark: SparkSession, tables: str, out_dir: str | None = None
) -> DataFrame:
    """Add the crawl's edge weights to the stored place graph exactly once and return the result."""
    graph = AccumulatedGraph(spark, out_dir or new_scratch_path(spark, "merged-graph"))
    graph.seed(inputs.place_graph(spark, tables))
    graph.merge(inputs.load_city_sets(spark, tables))
    return graph.read()


def recrawl_graph_update(
    spark: SparkSession, tables: str, n_batches: int = 2, out_dir: str | None = None
) -> DataFrame:
    """Build the graph from each URI's latest capture, loading records in arrival-time batches."""
    out_dir = out_dir or new_scratch_path(spark, "recrawled-graph")
    graph = RecrawledGraph(spark, out_dir, inputs.dictionary(spark, tables))
    records = read_table(spark, tables, "wet_records")
    arrived_at = F.col("arrived_at")
    quantiles = [batch_no / n_batches for batch_no in range(1, n_batches + 1)]
    batch_bounds = (
        records.agg(F.percentile_approx(F.unix_micros(arrived_at), quantiles)).first()[
            0
        ]
        or []
    )
    for lower_bound, upper_bound in pairwise([None, *sorted(set(batch_bounds))]):
        batch = records.filter(arrived_at <= F.timestamp_micros(F.lit(upper_bound)))
        if lower_bound is not None:
            batch = batch.filter(arrived_at > F.timestamp_micros(F.lit(lower_bound)))
        graph.load(batch)
    return graph.edges()
