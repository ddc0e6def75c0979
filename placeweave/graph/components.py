"""Connected components and spanning forests by iterative graph contraction.

In each phase, vertices point to a neighbour, the resulting trees are contracted into their roots,
and their internal edges are dropped. The number of phases is logarithmic in the size of the graph,
regardless of its diameter.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.operators.edges import symmetrize_edges, extract_vertices
from placeweave.operators.joins import Lookup
from placeweave.workspace import MaterializedTable, checkpoint, write_table

_JUMPS_PER_PASS = 5


def component_labels(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest vertex name reachable from it.

    Edges must satisfy ``src < dst``.
    """
    remaining_edges = checkpoint(edges.select("src", "dst"))
    nodes = extract_vertices(remaining_edges.frame)
    merges = []
    while remaining_edges.rows:
        edges_by_dst = remaining_edges.frame.groupBy(F.col("dst").alias("node"))
        merges.append(_compress_paths(edges_by_dst.agg(F.min("src").alias("parent"))))
        remaining_edges = checkpoint(
            _contract_edges(remaining_edges, merges[-1]).distinct()
        )
    return resolve_merged_roots(nodes, merges).withColumnRenamed("root", "component")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return :func:`component_labels` with an added ``component_size`` column."""
    labels = checkpoint(component_labels(edges)).frame
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_size"))
    return (
        Lookup(sizes, "component")
        .join(labels)
        .select("node", "component", "component_size")
    )


def spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the maximum spanning forest (Boruvka, 1926); ties break by ``src``, then ``dst``."""
    sort_key = F.struct((-F.col("weight")).alias("lightness"), "src", "dst").alias(
        "edge"
    )
    best_edge_agg = F.min("edge").alias("edge")
    remaining_edges = checkpoint(edges.select("src", "dst", sort_key))
    forest_edges = [remaining_edges.frame.select("edge").limit(0)]
    while remaining_edges.rows:
        arcs = symmetrize_edges(remaining_edges.frame)
        best_edges = arcs.groupBy("src").agg(
            best_edge_agg, F.min_by("dst", "edge").alias("dst")
        )
        # If both endpoints select the same edge, the smaller endpoint becomes the root.
        pointers = checkpoint(
            best_edges.groupBy("edge").agg(
                F.max("src").alias("node"), F.min("dst").alias("parent")
            )
        ).frame
        forest_edges.append(pointers.select("edge"))
        contracted = _contract_edges(
            remaining_edges, _compress_paths(pointers.drop("edge"))
        )
        remaining_edges = checkpoint(
            contracted.groupBy("src", "dst").agg(best_edge_agg)
        )
    forest = reduce(DataFrame.union, forest_edges)
    return forest.selectExpr("edge.src", "edge.dst", "-edge.lightness AS weight")


def resolve_merged_roots(nodes: DataFrame, merges: Sequence[Lookup]) -> DataFrame:
    """Add the final ``root`` of each ``node`` by applying ``(node, parent)`` tables in order."""
    labels = nodes.withColumn("root", F.col("node"))
    for parents in merges:
        joined = parents.join(labels, "root", how="left")
        labels = joined.selectExpr(*nodes.columns, "coalesce(parent, root) AS root")
    return labels


def _compress_paths(pointers: DataFrame) -> Lookup:
    """Resolve every ``parent`` to its root by pointer jumping. Roots have no row of their own."""
    parents = Lookup(pointers, "node")
    while True:
        compressed = parents.saved
        # Extra jumps are cheap with a broadcast join; a shuffle join would materialize each anyway.
        for _ in range(_JUMPS_PER_PASS if parents.is_small else 1):
            compressed = parents.join(
                compressed, "parent", how="left", prefix="up_"
            ).selectExpr(
                "node",
                "coalesce(up_parent, parent) AS parent",
                "up_parent IS NOT NULL AS moved",
            )
        prev_table = parents.saved
        parents = Lookup(
            compressed, "node", save=write_table, moved=F.count_if("moved")
        )
        prev_table.release()
        if not parents.metrics["moved"]:
            return parents


def _contract_edges(edges: MaterializedTable, roots: Lookup) -> DataFrame:
    endpoint_roots = [
        F.coalesce(f"{endpoint}_parent", endpoint) for endpoint in ("src", "dst")
    ]
    joined = roots.join_ends(edges, "left")
    return (
        joined.withColumns(
            {"src": F.least(*endpoint_roots), "dst": F.greatest(*endpoint_roots)}
        )
        .filter("src != dst")
        .select(edges.frame.columns)
    )
