"""Vertex centrality measures for undirected graphs."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.functions.columns import alias_columns
from placeweave.graph.arcs import (
    Arcs,
    lazy_checkpoint,
    laid_out,
    iterate_until_converged,
)
from placeweave.graph.distances import multi_source_bfs
from placeweave.operators.edges import symmetrize_edges, extract_vertices
from placeweave.operators.joins import Lookup
from placeweave.operators.ordering import with_row_number
from placeweave.workspace import MaterializedTable, checkpoint

# Searches can be packed into one row, each with its own columns. This reduces the rows to join but
# increases per-task overhead; the break-even point is roughly this many rows per core.
_BREAK_EVEN_ROWS = 200_000
_MAX_SEARCHES_PER_ROW = 16
# Pivot count for the first error estimate, and the safety factor on the required sample size.
_INITIAL_PIVOTS = 64
_PIVOT_MARGIN = 1.3


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute weighted PageRank. Scores sum to 1, each with relative error within ``tolerance``.

    The transition matrix of an undirected graph has real eigenvalues, so each step can be
    over-relaxed by a known factor (Golub and Varga, 1961), which saves two thirds of the steps.
    Iteration stops when every residual is below ``tolerance`` times the teleport term, which
    bounds the relative error of every score.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1; got {damping}")
    relaxation_factor = 2 / (1 + math.sqrt(1 - damping**2))
    # Ranks average 1 during iteration, so the teleport term is independent of graph size.
    teleport = 1 - damping
    rank_update_expr = f"({teleport}D + {damping}D * sum(inflow))"
    rounding_tolerance = "1e-12 * abs(max(rank))"
    agg_exprs = (
        "max(total) AS total",
        f"{relaxation_factor}D * ({rank_update_expr} - max(previous)) + max(previous) AS rank",
        "max(rank) AS previous",
        f"{rank_update_expr} AS walked",
        f"abs({rank_update_expr} - max(rank)) > {tolerance * teleport}D + {rounding_tolerance} AS active",
    )
    with laid_out(
        symmetrize_edges(edges.withColumn("weight", F.col("weight").cast("double")))
    ) as arcs:

        def update_ranks(state: DataFrame) -> DataFrame:
            inflow_expr = "rank * weight / total"
            messages = arcs.send(state).selectExpr(
                "dst", "NULL", "NULL", "NULL", inflow_expr
            )
            current_ranks = state.selectExpr(
                "node", "total", "rank", "previous", "0D AS inflow"
            )
            return (
                current_ranks.union(messages)
                .groupBy("node")
                .agg(*map(F.expr, agg_exprs))
            )

        out_weights = checkpoint(
            arcs.frame.groupBy("node").agg(F.sum("weight").alias("total"))
        )
        initial_state = out_weights.frame.selectExpr(
            "*", "1D AS rank", "1D AS previous"
        )
        ranks = iterate_until_converged(initial_state, update_ranks, "active")
    return ranks.select(
        "node", (F.col("walked") / max(out_weights.rows, 1)).alias("score")
    )


def betweenness(edges: DataFrame, error: float = 0.0, top_k: int = 50) -> DataFrame:
    """Compute each ``node``'s betweenness centrality over unordered pairs of other vertices.

    Exact by default (Brandes, 2001), at the cost of one BFS per vertex. If ``error`` is set, pivots
    are sampled in a deterministic pseudo-random order until the median relative standard error of
    the ``top_k`` highest scores is at most ``error``. The error is estimated from the variance of
    the pivots' contributions, so the sample size adapts to the graph structure.
    """
    links = checkpoint(edges.select("src", "dst"))
    nodes = checkpoint(
        with_row_number(
            extract_vertices(links.frame), [F.xxhash64("node"), "node"], "turn"
        )
    )
    totals = nodes.frame.selectExpr("node", "0D AS credit", "0D AS square")
    num_sampled = 0
    num_required = min(_INITIAL_PIVOTS, nodes.rows) if error else nodes.rows
    hubs = _hubs(links) if num_required < nodes.rows else None
    while num_sampled < num_required:
        pivots = nodes.frame.filter(
            F.col("turn").between(num_sampled + 1, num_required)
        )
        credits = _search_and_credit(
            links, hubs, pivots, num_sampled + 1, num_required - num_sampled
        )
        agg_exprs = alias_columns(credit=F.sum("credit"), square=F.sum("square"))
        totals = (
            reduce(DataFrame.union, credits, totals).groupBy("node").agg(*agg_exprs)
        )
        totals = checkpoint(totals).frame
        num_sampled = num_required
        if num_sampled < nodes.rows:
            num_required = _estimate_required_pivots(
                totals, num_sampled, nodes.rows, error, top_k
            )
    score = F.col("credit") * (nodes.rows / max(num_sampled, 1))
    return totals.select("node", score.alias("betweenness"))


def _estimate_required_pivots(
    totals: DataFrame, num_sampled: int, num_nodes: int, error: float, top_k: int
) -> int:
    """Estimate the sample size (without replacement) to meet ``error`` at the observed variance."""
    top_nodes = (
        totals.filter("credit > 0").orderBy(F.desc("credit"), "node").limit(top_k)
    )
    variance = (
        top_nodes.agg(
            F.median(num_sampled * F.col("square") / F.col("credit") ** 2 - 1)
        ).first()[0]
        or 0
    )
    num_required = variance / (error**2 + variance / num_nodes)
    return (
        num_sampled
        if num_required <= num_sampled
        else min(math.ceil(_PIVOT_MARGIN * num_required), num_nodes)
    )


def _hubs(links: MaterializedTable) -> Lookup | None:
    """Return a lookup of vertices with degree above sqrt(edge count), or ``None`` if none exist."""
    degrees = symmetrize_edges(links.frame).groupBy("src").count()
    hubs = degrees.filter(F.col("count") > math.isqrt(links.rows)).selectExpr(
        "src", "true from_hub"
    )
    hubs = Lookup(hubs, "src")
    return hubs if hubs.rows else None


def _search_and_credit(
    links: MaterializedTable,
    hubs: Lookup | None,
    pivots: DataFrame,
    first: int,
    count: int,
) -> list[DataFrame]:
    """Compute betweenness credits from ``count`` pivots, with ``turn`` starting at ``first``."""
    rows_per_core = (
        2 * links.rows * count // pivots.sparkSession.sparkContext.defaultParallelism
    )
    searches_per_row = min(
        math.isqrt(rows_per_core // _BREAK_EVEN_ROWS) + 1, _MAX_SEARCHES_PER_ROW
    )
    counters = [f"paths{index}" for index in range(searches_per_row)]
    sources = pivots.selectExpr(
        "node",
        f"(turn - {first}) DIV {searches_per_row} block",
        f"1L << int((turn - {first}) % {searches_per_row}) bit",
    )
    hub_free = [f"hub_free_{paths}" for paths in counters] if hubs else []
    symmetric_edges = symmetrize_edges(links.frame)
    symmetric_edges = (
        hubs.join(symmetric_edges, how="left") if hubs else symmetric_edges
    )
    with laid_out(symmetric_edges, math.ceil(count / searches_per_row)) as arcs:
        history = multi_source_bfs(
            arcs, sources, two_way=True, counters=counters, hub_free=hub_free
        )
        return _accumulate_dependencies(arcs, history, counters, hub_free)


def _position_credit_exprs(paths: str) -> tuple[str, str]:
    """Build SQL for a vertex's credit in one search and the backward flow per path ending there.

    Uses linear scaling (Geisberger et al., 2008): a path credits a vertex in proportion to its
    position along the path, so a pivot does not inflate its neighbours' scores.
    """
    return (
        f"max(hops) * sum({paths}) * sum({paths}_flow)",
        f"1 / (max(hops) * sum({paths}))",
    )


def _hub_credit_exprs(paths: str, hub_free: str) -> tuple[str, str]:
    """Like :func:`_position_credit_exprs`, but credit a vertex from the side that has a hub.

    Most pivots reach a vertex through the hubs, with few targets beyond it. The rare pivot on the
    other side reaches the whole graph through it, and averaging out that variance would need a
    sample proportional to the graph size. If a path has hubs on both sides of the vertex or on
    neither, each direction contributes half.
    """
    hub_before = f"greatest(sum({paths}) - sum({hub_free}), 0D) * sum({paths}_flow)"
    no_hub_after = f"sum({paths}) * sum({hub_free}_flow)"
    return f"({hub_before} + {no_hub_after}) / 2", f"1 / sum({paths})"


def _accumulate_dependencies(
    arcs: Arcs,
    history: list[MaterializedTable],
    counters: list[str],
    hub_free: list[str],
) -> list[DataFrame]:
    """Traverse the BFS levels in reverse, crediting each vertex for the shortest paths through it.

    The credits from a path's two directions sum to one, so the estimator is unbiased.
    """
    expr_pairs = (
        map(_hub_credit_exprs, counters, hub_free)
        if hub_free
        else map(_position_credit_exprs, counters)
    )
    credit_exprs, endpoint_exprs = zip(*expr_pairs)
    count_cols = [*counters, *hub_free]
    state_exprs = [
        "node",
        "block",
        "hops",
        *count_cols,
        *(f"0D AS {name}_flow" for name in count_cols),
    ]
    message_exprs = [
        "dst",
        "block",
        "0",
        *["0D"] * len(count_cols),
        *(f"{name}_flow" for name in counters),
    ]
    message_exprs += [f"if(from_hub, 0D, {name}_flow)" for name in hub_free]
    agg_exprs = alias_columns(
        hops=F.max("hops"),
        credit=F.expr(" + ".join(credit_exprs)),
        square=F.expr(
            " + ".join(f"pow({credit_expr}, 2)" for credit_expr in credit_exprs)
        ),
    )
    for names in (counters, hub_free):
        for name, paths, endpoint_expr in zip(names, counters, endpoint_exprs):
            flow_expr = f"sum({name}_flow) + {endpoint_expr}"
            agg_exprs.append(
                F.expr(f"if(sum({paths}) > 0, {flow_expr}, 0D) AS {name}_flow")
            )

    credits, frontier = [], None
    for table in reversed(history):
        min_hops = max(table.metrics["nearest"] or 0, 1)
        levels = []
        for hops in range(table.metrics["furthest"] or 0, min_hops - 1, -1):
            level = table.frame.filter(f"hops = {hops}").selectExpr(*state_exprs)
            if frontier is not None:
                level = level.union(arcs.send(frontier).selectExpr(*message_exprs))
            frontier = lazy_checkpoint(
                level.groupBy("node", "block").agg(*agg_exprs).filter("hops > 0")
            )
            levels.append(frontier)
        if levels:
            checkpointed = checkpoint(reduce(DataFrame.union, levels)).frame
            credits.append(checkpointed.select("node", "credit", "square"))
            frontier = checkpointed.filter(f"hops = {min_hops}")
    return credits
