"""Shortest paths in an undirected graph: unweighted, weighted and to the nearest centre."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.graph.arcs import (
    Arcs,
    union_bands,
    laid_out,
    iterate_until_converged,
    iterate_with_history,
)
from placeweave.operators.edges import symmetrize_edges


def propagate_min_labels(arcs: Arcs, seeds: DataFrame, **label_exprs: str) -> DataFrame:
    """Propagate labels until convergence, keeping the minimum label at each vertex.

    A label is a tuple of columns, compared lexicographically. ``label_exprs`` maps each column to
    the SQL expression for its value after traversing an arc. ``seeds`` holds ``node``, the label
    columns and an ``active`` flag marking labels that have yet to be sent to the neighbours.
    """
    min_label = F.min(F.struct(*label_exprs, "active")).alias("least")

    def step(state: DataFrame) -> DataFrame:
        messages = arcs.send(state.filter("active")).selectExpr(
            "dst", *label_exprs.values(), "true"
        )
        current = state.selectExpr("node", *label_exprs, "false AS active")
        return (
            current.union(messages)
            .groupBy("node")
            .agg(min_label)
            .select("node", "least.*")
        )

    return iterate_until_converged(seeds, step, "active").drop("active")


def strongest_routes(edges: DataFrame, start: str) -> DataFrame:
    """Return each reachable vertex's minimum ``cost`` from ``start`` and its predecessor ``via``.

    Each edge costs 1 / weight.
    """
    with laid_out(symmetrize_edges(edges)) as arcs:
        seeds = arcs.origin(start).selectExpr(
            "node", "0D AS cost", "0 AS hops", "string(NULL) AS via", "true AS active"
        )
        # Break ties by hop count so ``via`` cannot cycle when an edge's cost is lost to rounding.
        labels = propagate_min_labels(
            arcs, seeds, cost="cost + 1 / weight", hops="hops + 1", via="node"
        )
    return labels.drop("hops")


def nearest_centres(edges: DataFrame, centres: DataFrame) -> DataFrame:
    """Return each reachable vertex's nearest ``centre`` and ``hops`` to it, breaking ties by name."""
    with laid_out(symmetrize_edges(edges.select("src", "dst"))) as arcs:
        seeds = centres.selectExpr("node", "node AS centre")
        return _bfs_with_aggregates(arcs, seeds, centre=("min", "centre"))


def shortest_routes(edges: DataFrame, start: str) -> DataFrame:
    """Return ``hops``, ``n_routes`` and one shortest ``route`` per vertex reachable from ``start``."""
    with laid_out(symmetrize_edges(edges.select("src", "dst"))) as arcs:
        seeds = arcs.origin(start).selectExpr(
            "node", "1L AS n_routes", "array(node) AS route"
        )
        return _bfs_with_aggregates(
            arcs,
            seeds,
            n_routes=("sum", "n_routes"),
            route=("min", "array_append(route, dst)"),
        )


def _bfs_with_aggregates(
    arcs: Arcs, seeds: DataFrame, **aggregates: tuple[str, str]
) -> DataFrame:
    """Run a BFS from ``seeds``, returning ``hops`` and the ``aggregates`` columns for each vertex.

    Each column is specified as an aggregate function and the SQL expression a parent contributes.
    The arcs must be symmetric: a level's neighbours are then in the previous, current or next
    level, so older levels can be dropped from the state.
    """
    visited_exprs = [
        "node",
        "hops",
        "age + 1 AS age",
        *(f"NULL AS {name}" for name in aggregates),
    ]
    message_exprs = ["dst", "hops + 1", "0", *(expr for _, expr in aggregates.values())]
    agg_exprs = [F.min("hops").alias("hops"), F.max("age").alias("age")]
    agg_exprs += [
        F.expr(f"{func}({name}) AS {name}") for name, (func, _) in aggregates.items()
    ]

    def step(state: DataFrame) -> DataFrame:
        messages = arcs.send(state.filter("age = 0")).selectExpr(*message_exprs)
        return (
            state.selectExpr(*visited_exprs)
            .union(messages)
            .groupBy("node")
            .agg(*agg_exprs)
            .filter("age < 2")
        )

    initial_state = seeds.selectExpr(
        "node", "0 AS hops", "0 AS age", *aggregates
    ).repartition("node")
    return union_bands(iterate_with_history(initial_state, step, "age = 0")).drop("age")
