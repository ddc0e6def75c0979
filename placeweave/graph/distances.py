"""Hop distances by multi-source breadth-first search (BFS).

Each row packs 64 searches into one bitmask (Then et al., 2014), so an all-pairs search costs about
1/64 of a row per pair and never materializes individual pairs.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.graph.arcs import Arcs, union_bands, laid_out, iterate_with_history
from placeweave.graph.search import MAX_HOPS
from placeweave.operators.edges import symmetrize_edges, extract_vertices
from placeweave.operators.joins import Lookup
from placeweave.workspace import MaterializedTable, checkpoint

SOURCES_PER_BLOCK = 64
UNCONNECTED = -1


def assign_source_bits(nodes: DataFrame, block_size: int = SOURCES_PER_BLOCK) -> Lookup:
    """Assign each ``node`` a ``block`` and a single ``bit`` within it. Nodes must be distinct."""
    numbered = nodes.withColumn("number", F.monotonically_increasing_id())
    slot_exprs = (
        f"number DIV {block_size} AS block",
        f"1L << int(number % {block_size}) AS bit",
    )
    return Lookup(numbered.selectExpr("node", *slot_exprs), "node")


def multi_source_bfs(
    arcs: Arcs,
    sources: DataFrame,
    max_hops: int | None = None,
    two_way: bool = False,
    counters: Sequence[str] = (),
    hub_free: Sequence[str] = (),
) -> list[MaterializedTable]:
    """Run a bit-parallel BFS and return tables of ``(node, block, hops, mask)`` rows.

    ``mask`` marks the block's sources that are exactly ``hops`` away. If all arcs are symmetric
    (``two_way``), a search can only step back to the previous level, so older levels are dropped
    from the state. ``counters`` names one column per bit of a block, holding the number of shortest
    paths from that source. ``hub_free`` does the same for paths with no arc marked ``from_hub``.
    """
    state_exprs = [
        "node",
        "block",
        "0 AS hops",
        "0L AS mask",
        "mask | behind AS closed",
    ]
    state_exprs += [f"{'mask' if two_way else 'mask | behind'} AS behind"]
    state_exprs += [f"0D AS {name}" for name in (*counters, *hub_free)]
    message_exprs = ["dst", "block", "hops + 1", "mask", "0L", "0L", *counters]
    message_exprs += [f"if(from_hub, 0D, {name})" for name in hub_free]
    aggs = [
        F.expr("max(hops) AS hops"),
        F.expr("bit_or(mask) & ~bit_or(closed) AS mask"),
        F.expr("bit_or(behind) AS behind"),
    ]
    initial_exprs = ["node", "block", "0 AS hops", "bit AS mask", "0L AS behind"]
    for bit, name in (*enumerate(counters), *enumerate(hub_free)):
        aggs.append(
            F.expr(f"if(bit_get(bit_or(closed), {bit}) = 0, sum({name}), 0D) AS {name}")
        )
        initial_exprs.append(f"double(bit_get(bit, {bit})) AS {name}")

    def expand_frontier(state: DataFrame) -> DataFrame:
        messages = arcs.send(state.filter("mask != 0")).selectExpr(*message_exprs)
        grouped = (
            state.selectExpr(*state_exprs).union(messages).groupBy("node", "block")
        )
        return grouped.agg(*aggs).filter("mask | behind != 0")

    initial_state = sources.selectExpr(*initial_exprs).repartition("node", "block")
    return iterate_with_history(initial_state, expand_frontier, "mask != 0", max_hops)


def collect_levels(levels: list[MaterializedTable]) -> DataFrame:
    """Collect a ``levels`` array per node and block; masks are disjoint, so at most 64 entries."""
    grouped = union_bands(levels).groupBy("node", "block")
    return grouped.agg(F.collect_list(F.struct("hops", "mask")).alias("levels"))


class DistanceIndex:
    """Lookup index of hop distances from the given distinct sources along ``(src, dst)`` arcs."""

    def __init__(
        self, arcs: DataFrame, sources: DataFrame, max_hops: int, two_way: bool = False
    ):
        self._sources, levels = _run_bfs_from(arcs, sources, max_hops, two_way)
        self._levels = Lookup(collect_levels(levels), "node", "block")

    def with_hops(self, df: DataFrame, start_col: str, target_col: str) -> DataFrame:
        """Add ``hops`` between two columns of a batch or streaming DataFrame; null if not found."""
        df = self._sources.join(df, start_col, how="left", prefix="_")
        df = self._levels.join(df, target_col, "_block", how="left", prefix="_")
        matching_levels = F.filter(
            "_levels", lambda level: level.mask.bitwiseAND(F.col("_bit")) != 0
        )
        return df.withColumn("hops", F.get(matching_levels, 0).hops).drop(
            "_block", "_bit", "_levels"
        )


def compute_separations(
    arcs: DataFrame, requests: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Add ``found``, ``hops``, ``separation`` and ``directions`` to ``(start, target)`` requests.

    Results match searching for each request individually, but each distinct pair is computed once.
    """
    arcs = checkpoint(arcs).frame
    distinct_pairs = (
        requests.filter("start != target").select("start", "target").distinct()
    )
    index = DistanceIndex(
        arcs, distinct_pairs.selectExpr("start AS node").distinct(), max_hops
    )
    reachable_pairs = checkpoint(
        index.with_hops(distinct_pairs, "start", "target")
        .filter("hops IS NOT NULL")
        .selectExpr("start", "target AS node", "hops - 1 AS separation"),
        targets=F.approx_count_distinct("node"),
    )
    pairs_per_target = math.ceil(
        reachable_pairs.rows / (reachable_pairs.metrics["targets"] or 1)
    )
    with laid_out(
        arcs.selectExpr("dst AS src", "src AS dst"), pairs_per_target
    ) as reversed_arcs:
        predecessors = index.with_hops(
            reversed_arcs.send(reachable_pairs.frame), "start", "dst"
        )
        grouped = predecessors.filter("hops = separation").groupBy(
            "start", "node", "separation"
        )
        results = Lookup(grouped.agg(F.count("*").alias("directions")), "start", "node")
    return results.join(requests, "start", "target", how="left").select(
        *requests.columns,
        F.col("separation").isNotNull().alias("found"),
        (F.col("separation") + 1).alias("hops"),
        "separation",
        F.zeroifnull("directions").alias("directions"),
    )


def compute_separations_by_mode(
    edges: DataFrame, requests: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Run :func:`compute_separations` for each ``walk_mode``.

    "canonical" follows edges only towards larger vertex names; "both" follows either direction.
    The two graphs are searched as one by prefixing vertex names with the mode.
    """
    exploded_modes = F.explode(F.lit(["canonical", "both"]))

    def prefix_with_mode(col_name: str) -> Column:
        return F.concat("walk_mode", F.lit(" "), col_name).alias(col_name)

    arcs = (
        symmetrize_edges(edges)
        .withColumn("walk_mode", exploded_modes)
        .filter("walk_mode = 'both' OR src < dst")
        .select(prefix_with_mode("src"), prefix_with_mode("dst"))
    )
    mode_requests = requests.withColumn("walk_mode", exploded_modes)
    mode_requests = mode_requests.withColumns(
        {endpoint: prefix_with_mode(endpoint) for endpoint in ("start", "target")}
    )
    return compute_separations(arcs, mode_requests, max_hops).drop("start", "target")


def closeness(edges: DataFrame) -> DataFrame:
    """Return each vertex's reachable count, mean distance, eccentricity and harmonic centrality."""
    _, distance_counts = _all_pairs_distance_counts(edges)
    return distance_counts.groupBy("node").agg(
        F.sum("n").alias("n_reached"),
        (F.sum(F.col("n") * F.col("hops")) / F.sum("n")).alias("mean_hops"),
        F.max("hops").alias("eccentricity"),
        F.sum(F.col("n") / F.col("hops")).alias("harmonic"),
    )


def separation_distribution(edges: DataFrame) -> DataFrame:
    """Count the unordered vertex pairs at each distance, using -1 for unconnected pairs."""
    n_vertices, distance_counts = _all_pairs_distance_counts(edges)
    total_pairs = math.comb(n_vertices, 2)
    connected = checkpoint(
        distance_counts.groupBy("hops").agg(F.expr("sum(n) DIV 2 AS n_pairs"))
    ).frame
    unconnected = connected.agg(F.lit(UNCONNECTED), total_pairs - F.sum("n_pairs"))
    pair_counts = connected.union(unconnected).filter("n_pairs > 0")
    return pair_counts.withColumn("share", F.col("n_pairs") / max(total_pairs, 1))


def _run_bfs_from(
    arcs: DataFrame, nodes: DataFrame, max_hops: int | None, two_way: bool
) -> tuple[Lookup, list[MaterializedTable]]:
    sources = assign_source_bits(nodes)
    with laid_out(
        arcs, math.ceil(sources.rows / SOURCES_PER_BLOCK)
    ) as partitioned_arcs:
        return sources, multi_source_bfs(
            partitioned_arcs, sources.frame, max_hops, two_way
        )


def _all_pairs_distance_counts(edges: DataFrame) -> tuple[int, DataFrame]:
    """Return the vertex count and per-block counts ``n`` of vertices ``hops`` from ``node``."""
    edges = checkpoint(edges.select("src", "dst")).frame
    sources, levels = _run_bfs_from(
        symmetrize_edges(edges), extract_vertices(edges), None, two_way=True
    )
    reached = union_bands(levels).filter("hops > 0")
    return sources.rows, reached.selectExpr(
        "node", "hops", "bigint(bit_count(mask)) AS n"
    )
