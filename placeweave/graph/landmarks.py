"""Landmark-based distance estimates for graphs too large to search once per request."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.graph.arcs import Arcs, laid_out
from placeweave.graph.components import component_labels
from placeweave.graph.distances import (
    SOURCES_PER_BLOCK,
    collect_levels,
    multi_source_bfs,
)
from placeweave.operators.edges import symmetrize_edges
from placeweave.operators.joins import Lookup
from placeweave.operators.ordering import top_per_group
from placeweave.workspace import MaterializedTable, checkpoint, write_table

_HUB_LANDMARKS = 16
# Depth limit for the first pass. Most requests resolve well before long chains are fully traversed.
_INITIAL_DEPTH = 8
# BFS state has one row per vertex and block, so landmarks beyond this limit go into later passes.
_MAX_BLOCKS_PER_PASS = 32


def estimate_hops(
    edges: DataFrame,
    requests: DataFrame,
    tolerance: int = 2,
    min_coverage: float = 0.85,
) -> DataFrame:
    """Add an exact ``connected`` flag and upper bound ``est_hops`` to ``(start, target)`` requests.

    The bound is the shortest path through a landmark (Potamias et al., 2009). The first pass uses
    up to 64 landmarks per component: its hubs and its most requested vertices. Landmarks also give
    lower bounds. Progressively larger passes add landmarks until every connected request has an
    upper bound and a ``min_coverage`` fraction are guaranteed to be at most ``tolerance`` too high.
    This always terminates, because a distance is exact once either endpoint is a landmark.
    """
    edges = checkpoint(edges.select("src", "dst")).frame
    components = Lookup(component_labels(edges), "node")
    pairs = requests.selectExpr("start AS src", "target AS dst").filter("src != dst")
    bounds = write_table(
        components.join_ends(
            pairs.groupBy("src", "dst").agg(F.count("*").alias("n_requests"))
        )
        .filter("src_component = dst_component")
        .selectExpr(
            "src", "dst", "n_requests", "1 AS at_least", "int(NULL) AS at_most"
        ),
        total=F.sum("n_requests"),
    )
    max_loose_requests = (1 - min_coverage) * (bounds.metrics["total"] or 0)
    is_loose = F.expr(f"(at_most - at_least <= {tolerance}) IS NOT TRUE")
    n_blocks = 1
    max_hops = _INITIAL_DEPTH
    needs_landmark = is_loose
    while True:
        with laid_out(symmetrize_edges(edges), n_blocks) as arcs:
            landmarks = _select_landmarks(
                arcs, components, bounds.frame.filter(needs_landmark), n_blocks
            )
            levels = multi_source_bfs(arcs, landmarks, max_hops, two_way=True)
        bounds = write_table(
            _tighten_bounds(bounds.frame.filter(is_loose), levels, n_blocks).union(
                bounds.frame.filter(~is_loose)
            ),
            loose=F.zeroifnull(F.sum(F.when(is_loose, F.col("n_requests")))),
            unbounded=F.count_if(F.col("at_most").isNull()),
        )
        excess_loose = bounds.metrics["loose"] - max_loose_requests
        n_to_resolve = max(excess_loose, bounds.metrics["unbounded"])
        if n_to_resolve <= 0:
            break
        required_blocks = math.ceil((n_to_resolve + _HUB_LANDMARKS) / SOURCES_PER_BLOCK)
        n_blocks = min(4 * n_blocks, required_blocks, _MAX_BLOCKS_PER_PASS)
        max_hops = None
        needs_landmark = is_loose if excess_loose > 0 else F.col("at_most").isNull()
    estimates = Lookup(
        bounds.frame.selectExpr("src", "dst", "at_most AS est_hops"), "src", "dst"
    )
    return estimates.join(requests, "start", "target", how="left").select(
        *requests.columns, F.col("est_hops").isNotNull().alias("connected"), "est_hops"
    )


def _select_landmarks(
    arcs: Arcs, components: Lookup, pending_requests: DataFrame, n_blocks: int
) -> DataFrame:
    # A landmark at either endpoint resolves a request, so count only the more requested endpoint.
    endpoints = pending_requests.select(
        F.explode(F.array("src", "dst")).alias("node"), "n_requests"
    )
    request_counts = Lookup(
        endpoints.groupBy("node").agg(F.sum("n_requests").alias("demand")), "node"
    )
    preferred_endpoints = request_counts.join_ends(pending_requests).selectExpr(
        "if(src_demand >= dst_demand, src, dst) AS node", "n_requests"
    )
    candidates = components.join(
        arcs.frame.selectExpr("node", "1 AS degree", "0 AS n_requests")
        .unionByName(preferred_endpoints.withColumn("degree", F.lit(0)))
        .groupBy("node")
        .agg(F.sum("degree").alias("degree"), F.sum("n_requests").alias("n_requests"))
    )
    degree_order = [F.desc("degree"), F.xxhash64("node")]
    hubs = top_per_group(candidates, "component", degree_order, _HUB_LANDMARKS)
    demand_order = [F.desc("n_requests"), *degree_order]
    n_most_requested = n_blocks * SOURCES_PER_BLOCK - _HUB_LANDMARKS
    most_requested = top_per_group(
        candidates.filter("n_requests > 0"), "component", demand_order, n_most_requested
    )
    landmarks = hubs.union(
        most_requested.withColumn("rank", F.col("rank") + _HUB_LANDMARKS)
    )
    return landmarks.groupBy(
        "node", F.expr(f"int((rank - 1) DIV {SOURCES_PER_BLOCK}) AS block")
    ).agg(F.expr(f"bit_or(1L << (rank - 1) % {SOURCES_PER_BLOCK}) AS bit"))


def _tighten_bounds(
    bounds: DataFrame, levels: list[MaterializedTable], n_blocks: int
) -> DataFrame:
    def compute_landmark_bounds(src_level: Column) -> Column:
        matching_levels = F.filter(
            "dst_levels",
            lambda dst_level: dst_level.mask.bitwiseAND(src_level.mask) != 0,
        )
        return F.transform(
            matching_levels,
            lambda dst_level: F.struct(
                F.abs(src_level.hops - dst_level.hops).alias("low"),
                (src_level.hops + dst_level.hops).alias("high"),
            ),
        )

    def build_join_key(node_col: str) -> Column:
        return F.struct(F.col(node_col).alias("node"), "block").alias(node_col)

    levels_lookup = Lookup(
        collect_levels(levels).select(build_join_key("node"), "levels"), "node"
    )
    block_pairs = bounds.withColumn("block", F.explode(F.lit(list(range(n_blocks)))))
    block_pairs = block_pairs.withColumns(
        {endpoint: build_join_key(endpoint) for endpoint in ("src", "dst")}
    )
    landmark_bounds = F.flatten(F.transform("src_levels", compute_landmark_bounds))
    return (
        levels_lookup.join_ends(block_pairs, "left")
        .withColumn("ways", landmark_bounds)
        .groupBy(
            F.col("src.node").alias("src"), F.col("dst.node").alias("dst"), "n_requests"
        )
        .agg(
            F.max(F.greatest("at_least", F.array_max("ways.low"))).alias("at_least"),
            F.min(F.least("at_most", F.array_min("ways.high"))).alias("at_most"),
        )
    )
