"""Local structure of an undirected graph: triangles, k-cores, reachability and link prediction."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeweave.graph.arcs import lazy_checkpoint, laid_out, iterate_until_converged
from placeweave.operators.edges import symmetrize_edges
from placeweave.operators.joins import Lookup
from placeweave.operators.ordering import with_row_number, top_per_group
from placeweave.workspace import checkpoint

# Sentinel for the previous core estimate of a vertex that has not sent any messages yet.
_UNANNOUNCED = 1 << 62


def triangle_clustering(edges: DataFrame) -> DataFrame:
    """Return each vertex's ``degree``, ``triangles`` count and local ``clustering`` coefficient.

    Each edge is oriented towards its higher-degree endpoint. Hubs then have few out-neighbours, and
    no out-degree exceeds the square root of twice the edge count (Schank and Wagner, 2005). An
    edge's triangles are found by intersecting the out-neighbours of its endpoints.
    """
    edges = checkpoint(edges.select("src", "dst")).frame
    degrees = Lookup(_compute_degrees(edges), "node")
    oriented = degrees.join_ends(symmetrize_edges(edges)).filter(
        "(src_degree, src) < (dst_degree, dst)"
    )
    out_neighbors = Lookup(
        oriented.groupBy("src").agg(F.collect_list("dst").alias("targets")), "src"
    )
    candidate_edges = out_neighbors.frame.filter("size(targets) > 1").withColumn(
        "dst", F.explode("targets")
    )
    triangle_counts = (
        out_neighbors.join(candidate_edges, "dst", prefix="dst_")
        .select(
            "src",
            "dst",
            F.explode(F.array_intersect("targets", "dst_targets")).alias("top"),
        )
        .select(F.explode(F.array("src", "dst", "top")).alias("node"))
        .groupBy("node")
        .agg(F.count("*").alias("triangles"))
    )
    degree = F.col("degree").cast("double")
    clustering = F.when(degree > 1, 2 * F.col("triangles") / (degree * (degree - 1)))
    node_stats = degrees.frame.join(triangle_counts, "node", "left").fillna(
        0, "triangles"
    )
    return node_stats.withColumn("clustering", clustering.otherwise(0.0))


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return each vertex's ``degree`` and the largest k for which it belongs to the k-core.

    Each vertex's estimate starts at its degree and is lowered to the h-index of its neighbours'
    estimates (the largest k such that k of them are at least k) until convergence (Montresor et
    al., 2013). Each vertex stores a histogram of those estimates, so only changed vertices send
    messages and only their neighbours recompute. Updates are aggregated by value before the
    shuffle, so a hub receives one row per value.
    """
    # Scan estimates in descending order, applying each value's decrements before its increments.
    h_index_expr = """aggregate(
        sort_array(tally), named_struct('n', 0L, 'k', 0L),
        (above, at) -> named_struct(
            'n', above.n + at.n, 'k', greatest(above.k, least(-at.depth, above.n + at.n)))).k"""
    with laid_out(symmetrize_edges(edges.select("src", "dst"))) as arcs:

        def step(state: DataFrame) -> DataFrame:
            deltas = (
                arcs.send(state.filter("core < was").select("node", "core", "was"))
                .selectExpr("dst AS node", "stack(2, -core, 1, -was, -1) AS (depth, n)")
                .filter(f"depth > -{_UNANNOUNCED}")
                .groupBy("node", "depth")
                .agg(F.sum("n").alias("n"))
                .groupBy("node")
                .agg(F.collect_list(F.struct("depth", "n")).alias("news"))
            )
            updated = state.join(deltas.hint("shuffle_hash"), "node", "left")
            updated = updated.withColumn(
                "tally", F.coalesce(F.concat("tally", "news"), "tally", "news")
            )
            return updated.selectExpr(
                "node",
                "degree",
                "tally",
                f"if(news IS NULL, core, {h_index_expr}) core",
                "core was",
            )

        initial_state = arcs.frame.groupBy("node").agg(F.count("*").alias("degree"))
        histogram_expr = "cast(NULL AS array<struct<depth: long, n: long>>) AS tally"
        initial_state = initial_state.selectExpr(
            "*", histogram_expr, "degree AS core", f"{_UNANNOUNCED} AS was"
        )
        cores = iterate_until_converged(initial_state, step, "core < was")
    return cores.select("node", "degree", F.col("core").cast("int"))


def estimate_reach(
    edges: DataFrame, max_hops: int = 4, sketch_bits: int = 9
) -> DataFrame:
    """Estimate how many vertices are within each number of ``hops`` of a vertex, including itself.

    Each vertex keeps a HyperLogLog sketch of its neighbourhood and merges in its neighbours' sketches
    once per hop (Boldi et al., 2011). The standard error is ``1.04 / sqrt(2 ** sketch_bits)``.
    """
    size_expr = "greatest(hll_sketch_estimate(sketch), array_max(sizes))"
    with laid_out(
        symmetrize_edges(edges.select("src", "dst")), fan_out=2**sketch_bits // 32
    ) as arcs:
        state = arcs.frame.groupBy("node").agg(
            F.hll_sketch_agg("node", sketch_bits).alias("sketch"),
            F.expr("array(1L) AS sizes"),
        )
        for _ in range(max_hops):
            state = lazy_checkpoint(state)
            state = (
                state.union(arcs.send(state).selectExpr("dst", "sketch", "NULL"))
                .groupBy("node")
                .agg(
                    F.hll_union_agg("sketch").alias("sketch"),
                    F.max("sizes").alias("sizes"),
                )
                .selectExpr(
                    "node", "sketch", f"array_append(sizes, {size_expr}) AS sizes"
                )
            )
        sizes = checkpoint(state.drop("sketch")).frame
    return sizes.select(
        "node", F.posexplode("sizes").alias("hops", "est_reach")
    ).filter("hops > 0")


def suggest_links(edges: DataFrame, k: int = 5) -> DataFrame:
    """Return each vertex's top ``k`` non-adjacent vertices by common neighbours, then by name.

    Vertex IDs are assigned in name order and neighbours are stored as 64-bit masks, one per row,
    which avoids enumerating neighbour pairs. Candidates are the bitwise OR of the neighbours'
    masks, and common neighbours are counted with a bitwise AND.
    """
    edges = checkpoint(edges.select("src", "dst")).frame
    nodes = Lookup(with_row_number(_compute_degrees(edges), ["node"], "id"), "node")
    links = checkpoint(
        nodes.join_ends(symmetrize_edges(edges)).selectExpr(
            "src_id AS src", "dst_id AS dst", "src_degree", "dst_degree"
        )
    ).frame
    blocks = links.groupBy("src", F.expr("dst >> 6 AS block")).agg(
        F.expr(f"bit_or({_bit('dst')}) AS mask")
    )
    prefix_count_expr = (
        "sum(bit_count(mask)) OVER (PARTITION BY src ORDER BY block) - bit_count(mask)"
    )
    masks_by_vertex = Lookup(
        blocks.withColumn("n_earlier", F.expr(prefix_count_expr)), "src"
    )
    masks_by_block = Lookup(masks_by_vertex.frame.drop("n_earlier"), "src", "block")
    candidates = masks_by_vertex.join(_find_candidate_links(links, masks_by_vertex, k))
    common_counts = (
        masks_by_block.join(candidates, "dst", "block", prefix="dst_")
        .groupBy("src", "dst")
        .agg(F.expr("sum(bit_count(mask & dst_mask)) AS n_common"))
    )
    top_candidates = top_per_group(common_counts, "src", [F.desc("n_common"), "dst"], k)
    enriched = Lookup(nodes.frame, "id").join_ends(top_candidates)
    return enriched.selectExpr(
        "src_node AS node",
        "rank",
        "dst_node AS candidate",
        "n_common",
        "n_common / (src_degree + dst_degree - n_common) AS jaccard",
    )


def _find_candidate_links(links: DataFrame, neighbors: Lookup, k: int) -> DataFrame:
    """Return non-adjacent ``(src, dst)`` pairs two hops apart, including each vertex's top ``k``.

    Most such pairs are connected through a vertex's highest-degree neighbour. Those connected only
    through it all tie at one common neighbour, so only the first few by name can be in the top ``k``.
    """
    hubs = Lookup(
        links.groupBy("src").agg(F.expr("max((dst_degree, dst)).dst AS hub")), "src"
    )
    two_hop_masks = neighbors.join(hubs.join(links), "dst")
    two_hop_masks = two_hop_masks.filter(f"dst != hub OR n_earlier <= src_degree + {k}")
    neighbor_masks = neighbors.frame.selectExpr("src", "block", "0L", "mask")
    self_masks = hubs.frame.selectExpr("src", "src >> 6", "0L", _bit("src"))
    return (
        two_hop_masks.selectExpr("src", "block", "mask", "0L AS taken")
        .union(neighbor_masks)
        .union(self_masks)
        .groupBy("src", "block")
        .agg(F.expr("bit_or(mask) & ~bit_or(taken) AS mask"))
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter("bit_get(mask, bit) = 1")
        .selectExpr("src", "block * 64 + bit AS dst")
    )


def _bit(id_column: str) -> str:
    return f"1L << int({id_column} & 63)"


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    return endpoints.groupBy("node").agg(F.count("*").alias("degree"))
