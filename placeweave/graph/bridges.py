"""Bridge detection: find each edge whose removal would disconnect its component.

Only spanning forest edges can be bridges. Each non-tree edge marks both endpoints with its 64-bit
hash. The marks in the subtree below a forest edge XOR to zero if no other edge leaves that subtree,
and otherwise only with probability 2^-64 (Pritchard and Thurimella, 2011). A subtree is a
contiguous range of its tree's Euler tour, which pointer jumping aggregates in O(log n) steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.functions.columns import alias_columns
from placeweave.graph.components import connected_components, spanning_forest
from placeweave.operators.edges import symmetrize_edges
from placeweave.operators.joins import Lookup
from placeweave.operators.ordering import with_row_number
from placeweave.workspace import write_table


def find_bridges(edges: DataFrame) -> DataFrame:
    """Find the bridges of a simple graph and the vertex count on each side, endpoints included."""
    edges = write_table(edges.select("src", "dst", "weight")).frame
    forest = write_table(spanning_forest(edges)).frame
    non_tree_edges = edges.join(forest, ["src", "dst"], "left_anti")
    node_hashes = (
        symmetrize_edges(
            non_tree_edges.selectExpr("src", "dst", "xxhash64(src, dst) AS mark")
        )
        .groupBy(F.col("src").alias("node"))
        .agg(F.bit_xor("mark").alias("mark"))
    )
    tour = write_table(_build_euler_tours(forest, node_hashes)).frame
    suffix_totals = _compute_suffix_totals(
        tour.select("arc", "next", "n_nodes", "mark")
    )
    # The tour descends an edge before ascending it, so the sign identifies the child endpoint.
    signed_subtree_size = F.expr("sum(if(src < dst, n_nodes, -n_nodes))")
    return (
        suffix_totals.join(
            tour.select("arc", "src", "dst", "weight", "component_size"), "arc"
        )
        .groupBy(
            F.sort_array(F.array("src", "dst")).alias("ends"),
            "weight",
            "component_size",
        )
        .agg(*alias_columns(below=signed_subtree_size, leaving=F.bit_xor("mark")))
        .filter("leaving = 0")
        .selectExpr(
            "ends[0] AS src",
            "ends[1] AS dst",
            "weight",
            "pmod(-below, component_size) AS n_src_side",
            "pmod(below, component_size) AS n_dst_side",
        )
    )


def _build_euler_tours(forest: DataFrame, node_hashes: DataFrame) -> DataFrame:
    """Link each ``arc`` to its successor ``next``, from its destination to the next neighbour.

    A vertex and its ``mark`` are counted on the incoming arc from its last neighbour. For a root,
    that arc ends the tour.
    """
    arcs = write_table(
        with_row_number(symmetrize_edges(forest), ["src", "dst"], "arc")
    ).frame
    arc_ranges = arcs.groupBy(F.col("src").alias("node")).agg(
        *alias_columns(low=F.min("arc"), high=F.max("arc"))
    )
    nodes = arc_ranges.join(connected_components(forest), "node").join(
        node_hashes, "node", "left"
    )
    arcs_with_reverse = arcs.join(
        arcs.selectExpr("dst AS src", "src AS dst", "arc AS back"), ["src", "dst"]
    )
    incoming_arcs = Lookup(nodes, "node").join(arcs_with_reverse, "dst")
    return incoming_arcs.selectExpr(
        *arcs.columns,
        "component_size",
        "CASE WHEN back < high THEN back + 1 WHEN dst != component THEN low END AS next",
        "if(back = high, 1L, 0L) AS n_nodes",
        "if(back = high, zeroifnull(mark), 0L) AS mark",
    )


def _compute_suffix_totals(tour: DataFrame) -> DataFrame:
    """Compute each arc's inclusive suffix sum of ``n_nodes`` and XOR of ``mark`` along its tour."""
    previous_table = None
    while True:
        successors = tour.selectExpr(
            "arc AS next", "struct(next, n_nodes, mark) AS ahead"
        )
        updated_arcs = tour.join(successors, "next").selectExpr(
            "arc", "ahead.next", "n_nodes + ahead.n_nodes", "mark ^ ahead.mark"
        )
        current_table = write_table(
            tour.filter("next IS NULL").union(updated_arcs), open=F.count("next")
        )
        if previous_table:
            previous_table.release()
        tour = current_table.frame
        previous_table = current_table
        if not current_table.metrics["open"]:
            return tour
