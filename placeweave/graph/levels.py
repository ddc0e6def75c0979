"""BFS levels for many origins, without duplicating a hub's neighbours for each origin.

A *level*, the vertices at one ``depth`` from one ``origin``, is stored as two disjoint parts. The
*far* part holds the vertices reached at that step by searching from the hubs visited so far. It
depends only on which hubs were visited and how many steps ago, so it is computed once and shared by
all levels with the same hub history. The *near* part holds the remaining vertices, which are
specific to the origin and never reached through a hub.

A search from hubs also finds vertices that the origin has already visited. These stay in the shared
part but are subtracted from the statistics of that origin's level, which keeps them exact.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.graph.arc_store import ArcStore, frontier
from placeweave.operators.joins import Lookup
from placeweave.workspace import (
    MaterializedTable,
    checkpoint,
    fixed_shuffle_partitions,
    write_table,
)

LEVEL_KEYS = ["origin", "depth"]
MEMBER_COLUMNS = ["part", "node"]

# Below this degree, the overhead of sharing a vertex's neighbours outweighs the savings.
_MIN_HUB_DEGREE = 100


class BfsLevels:
    """BFS levels for a set of ``origins``, computed on demand.

    ``members`` lists the vertices of each ``part``, and ``offers`` the arcs traversed to reach
    them. ``figures`` holds per-level statistics: the vertex count (``size``), the arc count
    (``cost``), and the ``near`` and ``far`` part keys with their member counts.

    A hub has at least ``hub_degree`` arcs; this threshold affects only performance. By default it
    grows with the square root of the origins' total degree, so that there are few hubs and many
    levels share them.
    """

    def __init__(
        self, store: ArcStore, origins: DataFrame, hub_degree: int | None = None
    ):
        self._spark = origins.sparkSession
        self._store = store
        self._tables: list[MaterializedTable] = []
        self.offers: list[DataFrame] = []
        degrees = store.send(frontier(origins)).groupBy("node").count()
        seeds = degrees.selectExpr(
            f"{_near_part_expr('0', 'node')} part", "node", "count degree", "1L sign"
        )
        seeds = self._add(seeds, n_arcs=F.sum("degree"))
        if hub_degree is None:
            hub_degree = max(math.isqrt(seeds.metrics["n_arcs"] or 0), _MIN_HUB_DEGREE)
        self._is_hub = f"degree >= {hub_degree}"
        self._far_parts = Lookup(_aggregate_far_stats(seeds.frame.limit(0)), "far")
        null_far_exprs = ("string(NULL) AS far", "string(NULL) AS last_far")
        levels = seeds.frame.selectExpr("node AS origin", "0 AS depth", *null_far_exprs)
        self.figures = Lookup(
            self._measured(levels, seeds.frame), *LEVEL_KEYS, save=write_table
        )

    @property
    def rows(self) -> int:
        return sum(table.rows for table in self._tables)

    def extend(self, requested: DataFrame) -> None:
        """Compute any missing ``requested`` levels.

        Each missing level must be exactly one hop beyond its origin's deepest computed level.
        """
        new_levels = self.figures.join(
            requested.select(LEVEL_KEYS).distinct(), how="left_anti", skewed=False
        )
        prev_levels = self.figures.join(
            new_levels.selectExpr("origin", "depth - 1 AS depth"), skewed=False
        )
        far_exprs = ("next_far AS far", "far AS last_far", "last_far AS older_far")
        new_levels = checkpoint(
            prev_levels.selectExpr("origin", "depth + 1 AS depth", *far_exprs),
            far=F.count("far"),
        )
        if not new_levels.rows:
            return
        new_members, n_rows = self._advanced(new_levels.frame)
        with fixed_shuffle_partitions(self._spark, n_rows + self.rows):
            if new_levels.metrics["far"]:
                new_members = self._without_overlap(
                    new_levels.frame, checkpoint(new_members).frame
                )
            new_members = self._add(
                new_members, far=F.count_if(~F.expr(_is_near_part_expr("part")))
            )
            if new_members.metrics["far"]:
                far_parts = self._far_parts.frame.union(
                    _aggregate_far_stats(new_members.frame)
                )
                self._far_parts = Lookup(far_parts, "far", save=write_table)
            level_stats = self.figures.frame.union(
                self._measured(new_levels.frame, new_members.frame)
            )
            self.figures = Lookup(level_stats, *LEVEL_KEYS, save=write_table)

    def _advanced(self, new_levels: DataFrame) -> tuple[DataFrame, int]:
        """Return the members of the missing parts of ``new_levels`` and the input row count.

        A neighbour of the frontier is new unless it is in the frontier or the level before it.
        Hubs in a near part are expanded into the far part, using any one of the levels that share
        that far part as a representative.
        """
        last_near = _near_part_expr("depth - 1")
        older_near = _near_part_expr("depth - 2")
        near = new_levels.selectExpr(
            f"{_near_part_expr()} AS onward",
            f"stack(2, true, {last_near}, false, {older_near})",
        )
        far = self._far_parts.join(
            new_levels.filter("far IS NOT NULL"), how="left_anti", skewed=False
        )
        far = far.groupBy("far").agg(
            F.min(F.struct(*LEVEL_KEYS, "last_far", "older_far")).alias("level")
        )
        far = far.select("far", "level.*").selectExpr(
            "far",
            f"stack(4, true, {last_near}, true, last_far, false, {older_near}, false, older_far)",
        )
        source_parts = Lookup(near.union(far).toDF("onward", "is_last", "part"), "part")
        recent_members = prefiltered_join(source_parts, self.members).filter(
            f"{_is_near_part_expr('onward')} OR NOT {_is_near_part_expr('part')} OR {self._is_hub}"
        )
        should_expand = F.expr(
            f"is_last AND NOT ({_is_near_part_expr('onward')} AND {self._is_hub})"
        )
        n_arcs = F.sum(F.when(should_expand, F.col("degree")))
        current_frontier = frontier(
            recent_members.drop("part"), should_expand, n_arcs=n_arcs
        )
        messages = self._store.send(current_frontier).selectExpr(
            "onward AS part", "dst AS node", "dst_degree", "node AS parent"
        )
        self.offers.append(messages.drop("dst_degree"))
        candidates = (
            current_frontier.saved.frame.selectExpr(
                "onward AS part", "node", "degree", "false AS is_new"
            )
            .union(messages.selectExpr(*MEMBER_COLUMNS, "dst_degree", "true"))
            .groupBy(MEMBER_COLUMNS)
            .agg(F.max("degree").alias("degree"), F.bool_and("is_new").alias("is_new"))
        )
        new_members = candidates.filter("is_new").selectExpr(
            *MEMBER_COLUMNS, "degree", "1L AS sign"
        )
        return new_members, current_frontier.saved.rows + (
            current_frontier.metrics["n_arcs"] or 0
        )

    def _without_overlap(
        self, new_levels: DataFrame, new_members: DataFrame
    ) -> DataFrame:
        """Remove near vertices from ``new_members`` that a search from hubs has also reached.

        A far-part vertex that the origin has already visited is offset by a row with ``sign`` -1.
        """
        all_members = self.members.union(new_members.drop("sign"))
        near_parts = new_levels.filter("far IS NOT NULL").withColumn(
            "earlier", F.expr("explode(sequence(0, depth))")
        )
        near_parts = near_parts.selectExpr(
            f"{_near_part_expr('earlier')} AS part",
            f"{_near_part_expr()} AS near",
            "if(earlier = depth, array_compact(array(far, last_far, older_far)), array(far)) AS fars",
        )
        probes = prefiltered_join(Lookup(near_parts, "part"), all_members).selectExpr(
            "near", "explode(fars) AS part", "node"
        )
        overlap = prefiltered_join(
            Lookup(probes, *MEMBER_COLUMNS),
            all_members.filter(f"NOT {_is_near_part_expr('part')}"),
        )
        near_members = (
            new_members.filter(_is_near_part_expr("part"))
            .union(overlap.selectExpr("near", "node", "degree", "-1L"))
            .groupBy(MEMBER_COLUMNS)
            .agg(F.max("degree").alias("degree"), F.sum("sign").alias("sign"))
        )
        return near_members.filter("sign != 0").union(
            new_members.filter(f"NOT {_is_near_part_expr('part')}")
        )

    def _measured(self, levels: DataFrame, new_members: DataFrame) -> DataFrame:
        """Compute statistics for ``levels``. The next far part key is a hash of the hub history."""
        near_stats = new_members.filter(_is_near_part_expr("part")).groupBy(
            F.col("part").alias("near")
        )
        near_stats = near_stats.agg(
            F.expr("count_if(sign > 0) AS n_near"),
            F.expr("sum(sign) AS size"),
            F.expr("sum(sign * degree) AS cost"),
            F.expr(
                f"sort_array(collect_list(if(sign > 0 AND {self._is_hub}, node, NULL))) AS hubs"
            ),
        )
        levels = self._far_parts.join(
            levels.withColumn("near", F.expr(_near_part_expr())), how="left"
        )
        hub_history_hash = (
            "left(sha2(to_json(struct(far, ifnull(hubs, array()) AS hubs)), 256), 32)"
        )
        return levels.join(near_stats, "near", "left").selectExpr(
            *LEVEL_KEYS,
            "zeroifnull(size) + zeroifnull(n_far) AS size",
            "zeroifnull(cost) + zeroifnull(far_cost) AS cost",
            "near",
            "zeroifnull(n_near) AS n_near",
            "far",
            "zeroifnull(n_far) AS n_far",
            "last_far",
            f"if(far IS NOT NULL OR array_size(hubs) > 0, {hub_history_hash}, NULL) AS next_far",
        )

    def _add(self, new_members: DataFrame, **metrics: Column) -> MaterializedTable:
        self._tables.append(write_table(new_members, **metrics))
        paths = (table.scratch.path for table in self._tables)
        all_members = self._spark.read.schema(new_members.schema).parquet(*paths)
        self.members = all_members.filter("sign > 0").drop("sign")
        return self._tables[-1]


def prefiltered_join(lookup: Lookup, df: DataFrame) -> DataFrame:
    """Join ``df`` to a selective lookup, prefiltering so most unmatched rows are never shuffled."""
    return lookup.join(lookup.sift(df)[0])


def _near_part_expr(depth: str = "depth", origin: str = "origin") -> str:
    """Return the SQL expression for a level's near part key. Far part keys contain no colon."""
    return f"concat({depth}, ':', {origin})"


def _is_near_part_expr(part_col: str) -> str:
    return f"contains({part_col}, ':')"


def _aggregate_far_stats(members: DataFrame) -> DataFrame:
    grouped = members.filter(f"NOT {_is_near_part_expr('part')}").groupBy(
        F.col("part").alias("far")
    )
    return grouped.agg(F.count("*").alias("n_far"), F.sum("degree").alias("far_cost"))
