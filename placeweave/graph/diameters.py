"""Exact component diameters, computed by BFS from a small subset of vertices.

The longest distance found so far is a lower bound on the diameter. A longer shortest path needs an
endpoint more than half that distance from any given *centre* (Crescenzi et al., 2013), and both
endpoints need an eccentricity upper bound above it (Takes and Kosters, 2011). Each round runs BFS
from a new centre and from the farthest remaining *candidate* endpoints, until none are left.

Each round processes all components, with 64 sources packed into each row. Core-periphery graphs
take a few rounds; a simple cycle, where all vertices are equivalent, needs a BFS from half of them.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.functions.columns import alias_columns
from placeweave.graph.arcs import union_bands, laid_out
from placeweave.graph.components import component_labels
from placeweave.graph.distances import SOURCES_PER_BLOCK, multi_source_bfs
from placeweave.operators.edges import symmetrize_edges
from placeweave.operators.joins import Lookup
from placeweave.operators.ordering import top_per_group
from placeweave.workspace import MaterializedTable, checkpoint, write_table

# The number of sources per component doubles each round, up to this limit.
_MAX_SOURCES = 8 * SOURCES_PER_BLOCK


def component_diameters(edges: DataFrame) -> DataFrame:
    """Return each ``component`` with its size, ``diameter`` and two vertices that far apart.

    Edges must be distinct and satisfy ``src < dst``.
    """
    edges = checkpoint(edges.select("src", "dst")).frame
    arcs = symmetrize_edges(edges)
    degrees = arcs.groupBy(F.col("src").alias("node")).agg(F.count("*").alias("degree"))
    initial_bounds = ("0 AS at_least", "bigint(NULL) AS at_most", "int(NULL) AS depth")
    initial_longest = "named_struct('hops', 0, 'source', node, 'node', node) AS longest"
    nodes = (
        component_labels(edges)
        .join(degrees, "node")
        .selectExpr("*", *initial_bounds, initial_longest)
    )
    resolved, n_sources = [], 1
    while True:
        updated_nodes, components = _searched(write_table(nodes).frame, arcs, n_sources)
        unresolved = Lookup(
            _find_unresolved_components(updated_nodes.frame), "component"
        )
        resolved.append(unresolved.join(components, how="left_anti", skewed=False))
        if not unresolved.rows:
            break
        depth = F.expr("if(moves_centre, new_depth, depth)")
        nodes = (
            unresolved.join(updated_nodes)
            .withColumn("depth", depth)
            .select(nodes.columns)
        )
        n_sources = min(max(2 * n_sources, SOURCES_PER_BLOCK), _MAX_SOURCES)
    return reduce(DataFrame.union, resolved).selectExpr(
        "component",
        "component_size",
        "longest.hops AS diameter",
        "least(longest.source, longest.node) AS end_a",
        "greatest(longest.source, longest.node) AS end_b",
    )


def _is_endpoint_candidate(depth: str) -> Column:
    return F.expr(
        f"at_most > longest.hops AND ({depth} IS NULL OR 2 * {depth} > longest.hops)"
    )


def _find_unresolved_components(nodes: DataFrame) -> DataFrame:
    """Return the components that have candidate endpoints under both the old and the new centre.

    ``moves_centre`` is true if the new centre leaves no more candidates than the old one.
    """
    old_count, new_count = (
        F.count_if(_is_endpoint_candidate(depth)) for depth in ("depth", "new_depth")
    )
    aggs = alias_columns(
        fewest=F.least(old_count, new_count), moves_centre=new_count <= old_count
    )
    return nodes.groupBy("component").agg(*aggs).filter("fewest > 0").drop("fewest")


def _sources(nodes: DataFrame, n_sources: int) -> Lookup:
    """Select each component's next BFS sources and assign each a ``block`` and ``bit``.

    The first source is the new centre: among vertices not yet used as a source, the one with the
    smallest eccentricity lower bound from earlier searches.
    """
    unsearched = nodes.filter("NOT at_most <=> 0")
    centres = top_per_group(
        unsearched, "component", ["at_least", F.desc("degree"), "node"], 1
    )
    candidates = nodes.filter(_is_endpoint_candidate("depth"))
    depth_order = [F.desc("depth"), F.xxhash64("node")]
    candidates = top_per_group(candidates, "component", depth_order, n_sources - 1)
    slot_exprs = (
        f"rank DIV {SOURCES_PER_BLOCK} AS block",
        f"1L << rank % {SOURCES_PER_BLOCK} AS bit",
    )
    sources = centres.withColumn("rank", F.lit(0)).union(candidates)
    return Lookup(
        sources.selectExpr("component", "node", *slot_exprs),
        "component",
        "block",
        "bit",
    )


def _searched(
    nodes: DataFrame, arcs: DataFrame, n_sources: int
) -> tuple[MaterializedTable, DataFrame]:
    """Run one BFS round; return updated vertices and each component's size and ``longest`` path.

    ``at_least`` and ``at_most`` bound a vertex's eccentricity. ``at_most`` is set to 0 once the
    vertex has been a source, since searching from it again would find nothing new. ``depth`` is the
    distance from the best centre so far, and ``new_depth`` the distance from this round's centre.
    """
    sources = _sources(nodes, n_sources)
    with laid_out(arcs, math.ceil(n_sources / SOURCES_PER_BLOCK)) as partitioned_arcs:
        levels = union_bands(
            multi_source_bfs(partitioned_arcs, sources.frame, two_way=True)
        )
    node_stats = levels.groupBy("node").agg(
        F.expr("max(if(block = 0 AND mask & 1 = 1, hops, NULL)) AS new_depth"),
        F.expr("max(struct(hops, block, mask)) AS far"),
        F.expr("min(hops) = 0 AS was_source"),
    )
    node_stats = write_table(nodes.join(node_stats, "node"))
    component_stats = node_stats.frame.groupBy("component").agg(
        F.count("*").alias("component_size"),
        F.max("depth").alias("radius"),
        F.max("longest").alias("longest"),
        F.expr("max(struct(far.hops, far.block, far.mask, node)) AS far"),
    )
    lowest_bit = "if(far.mask = 1L << 63, far.mask, far.mask & -far.mask) AS bit"
    component_stats = component_stats.selectExpr("*", "far.block", lowest_bit)
    longest_in_round = F.expr(
        "named_struct('hops', far.hops, 'source', node, 'node', far.node)"
    )
    components = Lookup(
        sources.join(component_stats, skewed=False)
        .withColumn("longest", F.greatest("longest", longest_in_round))
        .select("component", "component_size", "radius", "longest"),
        "component",
    )
    bounds = {
        "at_least": F.expr("greatest(at_least, far.hops, radius - depth)"),
        "at_most": F.expr(
            "if(was_source, 0, least(at_most, depth + radius, component_size - 1))"
        ),
    }
    updated = components.join(
        MaterializedTable(node_stats.frame.drop("longest"), node_stats.metrics)
    ).withColumns(bounds)
    return checkpoint(updated.select(*nodes.columns, "new_depth")), components.frame
