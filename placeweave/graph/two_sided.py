"""Batched bidirectional breadth-first search over a stored graph (Pohl, 1971).

In each iteration, every unresolved query expands one of its two frontiers by a hop: the one with
fewer arcs to traverse. A query is resolved when its frontiers first intersect, and that iteration's
number is its distance. Two shallow searches visit far fewer vertices than one deep search, and a
hub's arcs are traversed only when the other frontier is no cheaper to expand.

An origin's BFS levels do not depend on the query, and the vertices beyond a hub do not depend on the
origin. Both are computed once, as the parts of :class:`BfsLevels`. Each pair of parts is intersected
once per iteration for all queries, by probing the larger part with the vertices of the smaller.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.graph.arc_store import ArcStore
from placeweave.graph.levels import (
    LEVEL_KEYS,
    MEMBER_COLUMNS,
    BfsLevels,
    prefiltered_join,
)
from placeweave.graph.search import MAX_HOPS
from placeweave.operators.joins import Lookup
from placeweave.workspace import (
    MaterializedTable,
    checkpoint,
    fixed_shuffle_partitions,
    write_table,
)

_PARTS_EXPR = (
    "array(struct(n_near AS size, near AS part), struct(n_far AS size, far AS part))"
)
# ``side`` is 0 for the endpoint whose name sorts first. The side with the smaller struct expands next.
_SIDE_EXPR = f"struct(cost, side, origin, depth, filter({_PARTS_EXPR}, its -> its.size > 0) AS parts)"
_HOPS_EXPR = "one.depth + other.depth"
_COMPARISON_COLUMNS = ["hops", "part", "larger"]


class BidirectionalSearch:
    """Bidirectional search for the ``(start, target)`` pairs in ``requests``, run on construction.

    Duplicate and reversed pairs are searched once. Endpoints that are null, equal, missing from the
    graph or more than ``max_hops`` apart are treated as not connected. ``hub_degree`` is passed to
    :class:`BfsLevels`.
    """

    def __init__(
        self,
        store: ArcStore,
        requests: DataFrame,
        max_hops: int = MAX_HOPS,
        hub_degree: int | None = None,
    ):
        self._spark = requests.sparkSession
        pairs = requests.filter("start != target").groupBy(
            F.least("start", "target").alias("low"),
            F.greatest("start", "target").alias("high"),
        )
        pairs = pairs.agg(F.collect_set(F.expr("start < target")).alias("ascends"))
        self._questions = Lookup(
            pairs.withColumn("question", F.monotonically_increasing_id()), "question"
        )
        endpoints = self._questions.frame.selectExpr(
            "question", "posexplode(array(low, high)) AS (side, origin)", "0 AS depth"
        )
        self._levels = BfsLevels(
            store, endpoints.selectExpr("origin AS node").distinct(), hub_degree
        )
        self._states = [self._seeds(endpoints)]
        empty_pairs = _build_part_pairs(self._states[0].frame.limit(0))
        self._shared = [
            empty_pairs.selectExpr(*_COMPARISON_COLUMNS, "string(NULL) AS node")
        ]
        self._met = [empty_pairs.selectExpr("question", "hops", "0L AS n_shared")]
        unresolved = self._states[0].frame.filter("n_seen = 2")
        while unresolved is not None and len(self._states) <= max_hops:
            unresolved = self._move(unresolved)

    def answers(self) -> DataFrame:
        """Return ``hops`` (or null) and ``n_visited`` for each distinct pair of different endpoints."""
        history = self._all_states().unionByName(
            self._all_met(), allowMissingColumns=True
        )
        query_stats = history.groupBy("question").agg(
            F.expr("max(hops) AS hops"),
            F.expr("max(n_seen) - zeroifnull(sum(n_shared)) AS n_visited"),
        )
        results = _restore_request_directions(
            self._questions.frame.join(query_stats, "question", "left")
        )
        return results.selectExpr(
            "start", "target", "hops", "zeroifnull(n_visited) AS n_visited"
        )

    def corridors(self) -> DataFrame:
        """Return every edge on any shortest path of each connected pair.

        An edge runs from ``from_node`` to ``to_node``, which is ``step`` hops from the start out of
        the pair's total ``hops``. Paths are never enumerated, so their number does not affect cost.
        """
        connected = Lookup(
            self._questions.join(self._all_met(), skewed=False), "question"
        )
        edges = _restore_request_directions(
            connected.join(self._walked_back(self._meeting_points()))
        )
        is_forward = "(side = 0) = ascends"
        return edges.selectExpr(
            "start",
            "target",
            "hops",
            f"if({is_forward}, depth, hops - depth + 1) AS step",
            f"if({is_forward}, parent, node) AS from_node",
            f"if({is_forward}, node, parent) AS to_node",
        )

    def _seeds(self, endpoints: DataFrame) -> MaterializedTable:
        """Build each query's initial state: its sides ``one`` and ``other``, and its visited count."""
        agg_exprs = (
            f"min({_SIDE_EXPR}) AS one",
            f"max({_SIDE_EXPR}) AS other",
            "count(*) AS n_seen",
        )
        return checkpoint(
            self._levels.figures.join(endpoints)
            .groupBy("question")
            .agg(*map(F.expr, agg_exprs))
        )

    def _move(self, queries: DataFrame) -> DataFrame | None:
        """Run one iteration and return the unresolved queries, or None if no frontier advanced."""
        frontiers = queries.withColumn("mover", F.least("one", "other")).selectExpr(
            "question",
            "mover.side",
            "mover.origin",
            "mover.depth + 1 AS depth",
            "greatest(one, other) AS resting",
            "n_seen",
        )
        with fixed_shuffle_partitions(
            self._spark, self._states[-1].rows + self._levels.rows
        ):
            self._levels.extend(frontiers)
            expanded = self._levels.figures.join(frontiers).filter("size > 0")
            expanded = expanded.selectExpr(
                "question",
                f"{_SIDE_EXPR} AS one",
                "resting AS other",
                "n_seen + size AS n_seen",
            )
            state = write_table(expanded)
            if not state.rows:
                return None
            self._states.append(state)
            self._met.append(self._meet(state.frame))
        return state.frame.join(self._met[-1], "question", "left_anti")

    def _meet(self, state: DataFrame) -> DataFrame:
        """Return the queries whose frontiers now intersect, with their ``hops`` and ``n_shared``.

        Earlier levels cannot intersect, or the query would have been resolved in a previous iteration.
        """
        members = self._levels.members.select(MEMBER_COLUMNS)
        part_pairs = _build_part_pairs(state)
        distinct_pairs = Lookup(
            part_pairs.drop("question").distinct(), "part", n_probes=F.sum("size")
        )
        with fixed_shuffle_partitions(
            self._spark, distinct_pairs.metrics["n_probes"] + self._levels.rows
        ):
            probes = Lookup(
                prefiltered_join(distinct_pairs, members).drop("size"), "larger", "node"
            )
            self._shared.append(
                prefiltered_join(probes, members.toDF("larger", "node"))[
                    [*_COMPARISON_COLUMNS, "node"]
                ]
            )
            counts = Lookup(
                self._shared[-1].groupBy(_COMPARISON_COLUMNS).count(),
                *_COMPARISON_COLUMNS,
            )
            counts_by_query = counts.join(part_pairs).groupBy("question", "hops")
            return checkpoint(
                counts_by_query.agg(F.sum("count").alias("n_shared"))
            ).frame

    def _all_states(self) -> DataFrame:
        return reduce(DataFrame.union, (state.frame for state in self._states))

    def _all_met(self) -> DataFrame:
        return reduce(DataFrame.union, self._met)

    def _meeting_points(self) -> DataFrame:
        """Return the vertices where a query's frontiers intersect, once per ``side``'s last level."""
        states = self._all_states()
        intersections = Lookup(
            reduce(DataFrame.union, self._shared), *_COMPARISON_COLUMNS
        )
        meeting_nodes = intersections.join(_build_part_pairs(states)).select(
            "question", "hops", "node"
        )
        sides = states.selectExpr(
            "question", f"{_HOPS_EXPR} AS hops", "inline(array(one, other))"
        )
        sides = Lookup(sides.drop("cost", "parts"), "question", "hops")
        return sides.join(meeting_nodes).select("question", "side", *LEVEL_KEYS, "node")

    def _walked_back(self, nodes: DataFrame) -> DataFrame:
        """Backtrack from ``nodes`` to the query endpoints and return the parent edges traversed."""
        path_edges = [nodes.limit(0).withColumn("parent", F.lit(None).cast("string"))]
        if not self._levels.offers:
            return path_edges[0]
        parent_edges = write_table(reduce(DataFrame.union, self._levels.offers))
        while True:
            probes = self._levels.figures.join(nodes.filter("depth > 0"))
            probes = probes.selectExpr(
                *nodes.columns, "explode(array_compact(array(near, far))) part"
            )
            probes = Lookup(probes, *MEMBER_COLUMNS)
            if not probes.rows:
                return reduce(DataFrame.union, path_edges)
            with fixed_shuffle_partitions(self._spark, probes.rows + parent_edges.rows):
                matched = prefiltered_join(probes, parent_edges.frame).select(
                    *nodes.columns, "parent"
                )
                path_edges.append(write_table(matched.distinct()).frame)
            parent_exprs = ("origin", "depth - 1 AS depth", "parent AS node")
            nodes = (
                path_edges[-1].selectExpr("question", "side", *parent_exprs).distinct()
            )


def _build_part_pairs(states: DataFrame) -> DataFrame:
    """Cross the parts of each query's sides, giving the smaller ``part``, its ``size`` and ``larger``."""
    pairs = states.withColumn("own", F.explode("one.parts")).withColumn(
        "its", F.explode("other.parts")
    )
    return pairs.selectExpr(
        "question",
        f"{_HOPS_EXPR} AS hops",
        "least(own, its).size AS size",
        "least(own, its).part AS part",
        "greatest(own, its).part AS larger",
    )


def _restore_request_directions(df: DataFrame) -> DataFrame:
    """Explode rows keyed by an unordered pair into one row per requested direction."""
    directed = df.withColumn("ascends", F.explode("ascends"))
    endpoint_exprs = (
        "if(ascends, low, high) AS start",
        "if(ascends, high, low) AS target",
    )
    return directed.selectExpr("*", *endpoint_exprs)
