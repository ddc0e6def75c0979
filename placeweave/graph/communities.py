"""Modularity-based community detection and community tracking across exports."""

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.graph.arcs import STEPS_PER_CHECKPOINT, Arcs, laid_out
from placeweave.graph.components import resolve_merged_roots
from placeweave.operators.edges import symmetrize_edges
from placeweave.operators.joins import Lookup
from placeweave.operators.ordering import with_row_number
from placeweave.workspace import (
    MaterializedTable,
    checkpoint,
    get_max_rows_per_task,
    settings,
    write_table,
)

# Below this modularity, community structure is weak and many early moves may have been wrong.
_HIGH_MODULARITY_THRESHOLD = 0.6
# If the gain doesn't drop below this fraction of the previous gain, vertices are just oscillating.
_CONVERGENCE_RATIO = 0.8
# Approximate number of sampled members that indicates a community is too large for one task.
_WITNESSES = 100
_ZSTD_PARQUET_CONF = {"spark.sql.parquet.compression.codec": "zstd"}

# In each round, a vertex compares its own community with those of its neighbours. `strength` is
# its weighted degree, and `mass` is the total strength of a community's members.
_CANDIDATE_COMMUNITY_AGGS = ("sum(weight) AS weight", "max(mass) AS option_mass")
_MOVE_GAIN_EXPR = (
    "struct(weight - strength * option_mass / scale AS gain, xxhash64(option), option)"
)
_BEST_MOVE_AGGS = (
    *(f"first({name}) AS {name}" for name in ("community", "strength", "scale")),
    f"max({_MOVE_GAIN_EXPR}) FILTER (WHERE option != community) AS best",
    "sum(if(option = community, weight, 0)) - max(strength * (mass - strength) / scale) AS staying",
)
_MERGE_GAIN_EXPR = "2 * (weight - src_strength * dst_strength / scale)"
_MEMBER_COLUMNS = ["scale", "strength", "node", "community"]


class _Level:
    """One Louvain level: vertices are the current communities, with internal weight as self-loops.

    Each edge's ``scale`` is twice the total edge weight of the graph that it belongs to.
    """

    def __init__(self, edges: DataFrame):
        self.edges = checkpoint(edges)
        arcs_by_node = symmetrize_edges(self.edges.frame).groupBy(
            F.col("src").alias("node")
        )
        node_aggs = F.sum("weight").alias("strength"), F.max("scale").alias("scale")
        self.nodes = Lookup(
            arcs_by_node.agg(*node_aggs, F.expr("bool_or(src != dst) AS is_linked")),
            "node",
        )
        expected_weight = "weight * (src_strength + dst_strength) / scale"
        enriched_edges = checkpoint(
            self.nodes.join_ends(self.edges),
            modularity=F.expr(
                f"sum((if(src = dst, 2 * weight, 0) - {expected_weight}) / scale)"
            ),
            headroom=F.expr(
                f"sum(if(src = dst, 0, greatest({_MERGE_GAIN_EXPR}, 0)) / scale)"
            ),
        )
        self._links = enriched_edges.frame.filter("src != dst")
        self.modularity = enriched_edges.metrics["modularity"] or 0.0
        # The sum of all positive pairwise gains is an upper bound on the gain from any merge.
        self.headroom = enriched_edges.metrics["headroom"] or 0.0

    def regroup(
        self, attempt: int, min_gain: float, merges: Sequence[Lookup] = ()
    ) -> Lookup:
        """Move vertices to their best neighbouring community and return each one's ``parent``.

        Vertices start as singletons, or in the communities given by ``merges``. Only a
        deterministic pseudo-random half may move in each round; otherwise neighbours would swap
        communities indefinitely. Rounds continue while the gain per round exceeds ``min_gain``
        and keeps decreasing.
        """
        assignments = resolve_merged_roots(self.nodes.frame, merges).withColumnRenamed(
            "root", "community"
        )
        # Skip isolated singletons: they never move and don't affect any other vertex.
        is_active = F.col("is_linked") | F.lit(bool(merges))
        members = MaterializedTable(
            assignments.filter(is_active), {"rows": self.nodes.rows}
        )
        prev_gain = math.inf
        with laid_out(
            symmetrize_edges(self._links.select("src", "dst", "weight"))
        ) as arcs:
            for round_idx in count():
                if round_idx or merges:
                    state = _with_community_strength(members)
                else:
                    state = members.frame.selectExpr(
                        *_MEMBER_COLUMNS, "strength AS mass"
                    )
                prev_members, members = members, _run_local_move_round(
                    arcs, state, (attempt << 32) + round_idx
                )
                prev_members.release()
                if (round_idx + 1) % STEPS_PER_CHECKPOINT == 0:
                    gain = members.metrics["gain"] or 0.0
                    if not min_gain < gain < _CONVERGENCE_RATIO * prev_gain:
                        break
                    prev_gain = gain
        isolated = self.nodes.frame.filter(~is_active).select("node", "node")
        parents = members.frame.selectExpr("node", "community AS parent").union(
            isolated
        )
        parents = Lookup(parents, "node", save=write_table)
        members.release()
        return parents

    def best_pairs(self) -> Lookup:
        """Merge vertices that are each other's best match; raises modularity if any merge can."""
        pairs = self._links.selectExpr(
            "src", "dst", f"struct({_MERGE_GAIN_EXPR} gain, src, dst) pair"
        )
        best_matches = (
            symmetrize_edges(pairs.filter("pair.gain > 0"))
            .groupBy("src")
            .agg(F.expr("max(pair) pair"))
        )
        mutual_matches = best_matches.groupBy("pair").count().filter("count = 2")
        parents = Lookup(
            mutual_matches.selectExpr("pair.dst AS node", "pair.src AS parent"), "node"
        )
        assignments = resolve_merged_roots(self.nodes.frame.select("node"), [parents])
        return Lookup(assignments.toDF("node", "parent"), "node", save=write_table)

    def merged(self, parents: Lookup) -> "_Level":
        """Build the next level by contracting every vertex into its parent."""
        parent_cols = ("src_parent", "dst_parent")
        grouped_edges = parents.join_ends(self.edges).groupBy(
            F.least(*parent_cols).alias("src"),
            F.greatest(*parent_cols).alias("dst"),
            "scale",
        )
        return _Level(grouped_edges.agg(F.sum("weight").alias("weight")))


def _with_community_strength(members: MaterializedTable) -> DataFrame:
    """Add total community strength as ``mass``, using a window if each community fits in a task."""
    members_df = members.frame.select(_MEMBER_COLUMNS)
    max_rows = get_max_rows_per_task(members_df.sparkSession)
    stride = max(max_rows // _WITNESSES, 1)
    sample_counts = (
        members_df.filter(f"pmod(xxhash64(node), {stride}) = 0")
        .groupBy("community")
        .count()
    )
    if (
        members.rows <= max_rows
        or sample_counts.filter(F.col("count") * stride > max_rows).isEmpty()
    ):
        return members_df.selectExpr(
            "*", "sum(strength) OVER (PARTITION BY community) AS mass"
        )
    community_strengths = members_df.groupBy("community").agg(
        F.sum("strength").alias("mass")
    )
    return Lookup(community_strengths, "community").join(
        MaterializedTable(members_df, members.metrics)
    )


def _run_local_move_round(arcs: Arcs, state: DataFrame, seed: int) -> MaterializedTable:
    """Run one round of local moves and return the updated members with a total ``gain`` metric.

    The state is co-partitioned with the arcs, so only messages to movable vertices are shuffled.
    """
    state = state.repartition("node").persist()
    try:
        messages = arcs.send(state).filter(f"xxhash64(dst, {seed}L) < 0")
        messages = messages.selectExpr(
            "weight", "mass", "community AS option", "dst AS node"
        )
        # Sorting puts similar rows next to each other, which improves compression.
        messages = messages.sortWithinPartitions("option", "node")
        candidates = arcs.gather(
            state, messages, "option", *map(F.expr, _CANDIDATE_COMMUNITY_AGGS)
        )
        best_moves = candidates.groupBy("node").agg(*map(F.expr, _BEST_MOVE_AGGS))
        updates = {
            "community": F.expr("if(best.gain > staying, best.option, community)"),
            "gain": F.expr("2 * (greatest(best.gain, staying) - staying) / scale"),
        }
        with settings(state.sparkSession, _ZSTD_PARQUET_CONF):
            return write_table(
                best_moves.withColumns(updates).select(*_MEMBER_COLUMNS, "gain"),
                gain=F.sum("gain"),
            )
    finally:
        state.unpersist()


def detect_communities(edges: DataFrame, min_gain: float = 0.02) -> DataFrame:
    """Return each ``node`` with its ``community`` (smallest member name) and ``community_size``.

    Uses the Louvain method (Blondel et al., 2008) with parallel moves. Merging stops once it can
    no longer add ``min_gain`` to the modularity. If the community structure is weak, individual
    vertices are then reassigned for as long as that improves it. The result is deterministic.
    """
    return _detect_communities_by_layer(
        edges.withColumn("layer", F.lit(0)), min_gain
    ).drop("layer")


def community_history(
    exports: DataFrame, min_overlap: float = 0.5, min_gain: float = 0.02
) -> DataFrame:
    """Track communities across consecutive exports, with one row per match or unmatched community.

    ``exports`` holds the edges for each ``export_date``. Two communities in consecutive exports
    match if they share at least two places and ``min_overlap`` of the smaller one. A match's
    ``event`` is "continued" if it is one-to-one, "merged" if the later community has other
    matches, "split" if the earlier one does, and "regrouped" if both do. A community with no
    predecessor has "appeared"; one with no successor has "vanished" as of the next
    ``export_date``.
    """
    exports = checkpoint(exports).frame
    export_dates = with_row_number(
        exports.select("export_date").distinct(), ["export_date"], "layer"
    )
    layers = Lookup(export_dates, "export_date")
    members = checkpoint(
        _detect_communities_by_layer(layers.join(exports).drop("export_date"), min_gain)
    ).frame
    prev_members = members.selectExpr(
        "layer + 1 AS layer",
        "node",
        "community AS previous_community",
        "community_size AS previous_size",
    )
    current_keys = ["layer", "community", "community_size"]
    prev_keys = ["layer", "previous_community", "previous_size"]
    min_shared = F.greatest(
        F.least("community_size", "previous_size") * min_overlap, F.lit(2)
    )
    matches = checkpoint(
        members.join(prev_members, ["layer", "node"])
        .groupBy(*current_keys, *prev_keys[1:])
        .agg(F.count("*").alias("n_shared"))
        .filter(F.col("n_shared") >= min_shared)
    ).frame
    merge_flags = Lookup(
        matches.groupBy(*current_keys).agg((F.count("*") > 1).alias("merged")),
        *current_keys,
    )
    split_flags = Lookup(
        matches.groupBy(*prev_keys).agg((F.count("*") > 1).alias("split")), *prev_keys
    )
    is_merged = F.col("merged")
    is_split = F.col("split")
    event = (
        F.when(is_merged & is_split, "regrouped")
        .when(is_merged, "merged")
        .when(is_split, "split")
    )
    appeared = merge_flags.join(
        members.select(current_keys).distinct(), how="left_anti"
    )
    vanished = split_flags.join(
        prev_members.select(prev_keys).distinct(), how="left_anti"
    )
    events = (
        split_flags.join(merge_flags.join(matches))
        .withColumn("event", event.otherwise("continued"))
        .unionByName(appeared.withColumn("event", F.lit("appeared")), True)
        .unionByName(vanished.withColumn("event", F.lit("vanished")), True)
    )
    dated_events = Lookup(layers.frame, "layer").join(events).fillna(0, "n_shared")
    return dated_events.select(
        "export_date", "event", *current_keys[1:], *prev_keys[1:], "n_shared"
    )


def _detect_communities_by_layer(edges: DataFrame, min_gain: float) -> DataFrame:
    """Detect communities in several graphs in one run, each identified by a numeric ``layer``."""
    edges = checkpoint(edges.withColumn("weight", F.col("weight").cast("double"))).frame
    scales = Lookup(
        edges.groupBy("layer").agg((2 * F.sum("weight")).alias("scale")), "layer"
    )
    prefixed_endpoints = (
        f"concat(layer, ' ', {endpoint}) AS {endpoint}" for endpoint in ("src", "dst")
    )
    graph = _Level(
        scales.join(edges).selectExpr(*prefixed_endpoints, "scale", "weight")
    )
    merges = _optimise_modularity(
        graph, min_gain * scales.rows, _HIGH_MODULARITY_THRESHOLD * scales.rows
    )
    members = checkpoint(
        resolve_merged_roots(graph.nodes.frame, merges).selectExpr(
            "bigint(substring_index(node, ' ', 1)) AS layer",
            "substr(node, instr(node, ' ') + 1) AS node",
            "root",
        )
    ).frame
    communities = members.groupBy("root").agg(
        F.min("node").alias("community"), F.count("*").alias("community_size")
    )
    return Lookup(communities, "root").join(members).drop("root")


def _optimise_modularity(
    graph: _Level, min_gain: float, refinement_threshold: float
) -> list[Lookup]:
    """Return the sequence of ``(node, parent)`` tables that maps vertices to their communities.

    Every attempt either increases the measured modularity or ends the loop.
    """
    level, merges = graph, []
    min_round_gain = min_gain / STEPS_PER_CHECKPOINT
    for attempt in count():
        if level.headroom > min_gain:
            parents = level.regroup(attempt, min_round_gain)
            coarsened = level.merged(parents)
            if coarsened.modularity <= level.modularity:
                parents = level.best_pairs()
                coarsened = level.merged(parents)
            level, merges = coarsened, [*merges, parents]
        elif merges and level.modularity < refinement_threshold:
            parents = graph.regroup(attempt, min_round_gain, merges)
            refined = graph.merged(parents)
            if refined.modularity <= level.modularity + min_gain:
                break
            level, merges = refined, [parents]
        else:
            break
    return merges
