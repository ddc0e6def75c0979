"""Edge list cleaning and basic operations on simple undirected graphs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.operators.joins import Lookup
from placeweave.operators.ordering import with_running_totals, top_per_group
from placeweave.workspace import checkpoint


def edge_rejection_reason() -> Column:
    """Return the rejection reason for a ``(src, dst, weight)`` row, or null if it is valid."""
    return (
        F.when(F.col("src").isNull() | F.col("dst").isNull(), "missing_end")
        .when(F.col("src") == F.col("dst"), "self_pair")
        .when(F.col("weight").isNull(), "missing_weight")
        .when(F.col("weight") <= 0, "weight_not_positive")
    )


def get_rejected_pairs(raw_edges: DataFrame) -> DataFrame:
    """Return the rows that :func:`canonicalize_pairs` drops, each with its ``reason``."""
    return raw_edges.withColumn("reason", edge_rejection_reason()).filter(
        "reason IS NOT NULL"
    )


def canonicalize_pairs(raw_edges: DataFrame) -> DataFrame:
    """Return valid rows normalized to ``src < dst``, with ``was_reversed``. Duplicates are kept."""
    return raw_edges.filter("src != dst AND weight > 0").withColumns(
        {
            "src": F.least("src", "dst"),
            "dst": F.greatest("src", "dst"),
            "was_reversed": F.col("src") > F.col("dst"),
        }
    )


def get_latest_edges(
    raw_edges: DataFrame, by: Sequence[str] = (), order: str = "line_no"
) -> DataFrame:
    """Deduplicate edges on the unordered pair and ``by`` columns, keeping the latest weight."""
    grouped_pairs = canonicalize_pairs(raw_edges).groupBy(*by, "src", "dst")
    return grouped_pairs.agg(F.max_by("weight", order).alias("weight"))


def extract_vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as ``node``."""
    return edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()


def build_undirected_graph(
    raw_edges: DataFrame, order: str = "line_no"
) -> tuple[DataFrame, DataFrame]:
    """Build the vertices and edges of a simple undirected graph from an edge list."""
    edges = checkpoint(get_latest_edges(raw_edges, order=order)).frame
    return extract_vertices(edges), edges


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions in a single pass."""
    directed_edges = F.expr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )
    return edges.select(directed_edges, *edges.drop("src", "dst").columns)


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Compute the ``degree`` of each ``node`` and the ``total_weight`` of its edges."""
    return (
        edges.select(F.explode(F.array("src", "dst")).alias("node"), "weight")
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.sum("weight").alias("total_weight"))
    )


def compute_degree_distribution(edges: DataFrame) -> DataFrame:
    """Compute each degree's vertex count, total weight and share of vertices at or above it."""
    degree_counts = checkpoint(
        compute_degrees(edges)
        .groupBy("degree")
        .agg(
            F.count("*").alias("n_vertices"),
            F.sum("total_weight").alias("total_weight"),
        ),
        n_vertices=F.sum("n_vertices"),
    )
    cumulative_counts = with_running_totals(
        degree_counts.frame, [F.desc("degree")], at_least=F.col("n_vertices")
    )
    share = F.col("at_least") / (degree_counts.metrics["n_vertices"] or 1)
    return cumulative_counts.withColumn("share_at_least", share).drop("at_least")


def get_top_neighbors(edges: DataFrame, k: int = 5) -> DataFrame:
    """Return each vertex's top ``k`` neighbors by weight, with their share of its total weight.

    Ties are broken by neighbor name.
    """
    directed_edges = symmetrize_edges(edges).toDF("node", "neighbor", "weight")
    totals = directed_edges.groupBy("node").agg(
        F.sum(F.col("weight").cast("double")).alias("total")
    )
    top_neighbors = top_per_group(
        directed_edges, "node", [F.desc("weight"), "neighbor"], k
    )
    share = (F.col("weight") / F.col("total")).alias("share")
    return top_neighbors.join(totals, "node").select(
        "node", "rank", "neighbor", "weight", share
    )


def extract_ego_network(edges: DataFrame, ego_node: str, radius: int = 2) -> DataFrame:
    """Return edges among vertices within ``radius`` hops of ``ego_node``, with hop counts."""
    edges = checkpoint(edges).frame
    directed_edges = symmetrize_edges(edges.select("src", "dst"))
    seed = edges.sparkSession.range(1, numPartitions=1)
    visited = Lookup(
        seed.select(F.lit(ego_node).alias("node"), F.lit(0).alias("hops")), "node"
    )
    for _ in range(radius):
        neighbors = visited.join(directed_edges, "src").selectExpr(
            "dst AS node", "hops + 1 AS hops"
        )
        min_hops = (
            neighbors.union(visited.frame)
            .groupBy("node")
            .agg(F.min("hops").alias("hops"))
        )
        visited = Lookup(min_hops, "node")
    return visited.join_ends(edges).select(
        "src", "dst", "weight", "src_hops", "dst_hops"
    )
