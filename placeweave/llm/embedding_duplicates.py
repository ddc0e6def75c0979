"""Exhaustive near-duplicate detection for embeddings using tiled int8 matrix multiplication.

1. Deduplicate identical vectors and hash-partition the distinct vectors into tiles.
2. Compare each tile pair once, at one byte per component. The matrix product and each vector's
   quantisation error prune nearly all vector pairs, with no false negatives.
3. Shuffle full-precision vectors only for the candidate pairs, and recompute those pairs exactly.
4. Emit link counts and a spanning forest for each tile pair, then merge the forests.

Vector pairs are never materialized as rows, so a large near-duplicate cluster adds compute but no
memory or shuffle cost. Full recall makes the multiplication quadratic in the distinct vector count.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from placeweave.functions.columns import alias_columns, prevent_pushdown
from placeweave.graph.components import component_labels
from placeweave.llm.int8_tiles import (
    CandidatePairs,
    Tile,
    quantise,
    screen_candidate_pairs,
    unit_vectors,
)
from placeweave.llm.support import build_lookup, store
from placeweave.operators.joins import Lookup
from placeweave.workspace import MaterializedTable, scratch_tables

_TILE_PAIR_KEYS = ["dims", "first_tile", "second_tile"]
_PACKED_DTYPES = {
    "nodes": np.int64,
    "codes": np.int8,
    "scales": np.float64,
    "errors": np.float64,
}
_TILE_PAIRS_PER_TASK = 8
# Above this fraction of candidate pairs in a block, one matrix product is faster than gathering them.
_DENSITY_THRESHOLD = 0.02


def embedding_groups(
    vectors: DataFrame, threshold: float = 0.95, tile_bytes: int = 4 << 20
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and a ``kept`` flag for each ``(vec_id, embedding)`` row.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``.
    ``n_links`` is the row's degree, ``component_id`` is the smallest id in its connected component,
    and the row with that id is kept. A task holds two tiles of about ``tile_bytes`` int8 values each.

    Null, empty and zero vectors, and vectors with a null or non-finite element, have no links.
    Vectors of different dimensions are never linked. Duplicate rows link to each other and get the
    same result. A row with a null id is linked normally, but is kept only if every id in its group
    is null. Other columns are ignored, and empty input produces an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"threshold must be a cosine; got {threshold}")
    keyed = vectors.select(
        "vec_id", "embedding", prevent_pushdown(_vector_key()).alias("key")
    )
    aggregates = alias_columns(
        least=F.min("vec_id"), copies=F.count("*"), embedding=F.first("embedding")
    )
    distinct_vectors = keyed.filter("key IS NOT NULL").groupBy("key").agg(*aggregates)
    with scratch_tables() as temp_tables:
        distinct_vectors = store(
            distinct_vectors.withColumn("node", F.monotonically_increasing_id())
        ).frame
        groups = _build_duplicate_groups(
            distinct_vectors, _links(distinct_vectors, threshold, tile_bytes)
        )
    for table in temp_tables:
        if table is not groups.saved:
            table.release()
    return (
        groups.join(keyed.drop("embedding"), how="left")
        .selectExpr(
            "vec_id",
            "zeroifnull(n_links) n_links",
            "coalesce(keeper, vec_id) component_id",
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def _vector_key() -> Column:
    """Return a 128-bit hash of the embedding, or null if it can't be normalized."""
    is_finite = "forall(embedding, x -> abs(x) < double('infinity'))"
    hash_columns = {
        name: F.xxhash64(F.lit(name), "embedding") for name in ("high", "low")
    }
    return F.when(
        F.expr(f"{is_finite} AND exists(embedding, x -> x != 0)"),
        F.struct(alias_columns(**hash_columns)),
    )


def _links(
    distinct_vectors: DataFrame, threshold: float, tile_bytes: int
) -> MaterializedTable:
    """Return ``n_links`` and the union-find ``root`` for each linked ``node`` within each tile pair."""
    n_cores = distinct_vectors.sparkSession.sparkContext.defaultParallelism
    # Split small inputs into extra tiles so there are enough tile pairs to use every core.
    min_tiles = F.least(F.lit(2 * math.isqrt(n_cores)), F.count("*"))
    n_tiles = F.greatest(min_tiles, F.ceil(F.sum("dims") / tile_bytes)).alias("n_tiles")
    with_dims = distinct_vectors.withColumn("dims", F.size("embedding"))
    tile_counts = build_lookup(
        with_dims.groupBy("dims").agg(n_tiles),
        "dims",
        pairs=F.expr("sum(n_tiles * n_tiles)"),
    )
    tiled_vectors = tile_counts.join(with_dims).withColumn(
        "tile", F.pmod("key.high", "n_tiles")
    )
    n_tasks = max(
        2 * n_cores, (tile_counts.metrics["pairs"] or 0) // 2 // _TILE_PAIRS_PER_TASK
    )

    def group_by_tile_pair(rows: DataFrame) -> GroupedData:
        return rows.repartition(n_tasks, *_TILE_PAIR_KEYS).groupBy(_TILE_PAIR_KEYS)

    packed_schema = ", ".join(f"{name} binary" for name in _PACKED_DTYPES)
    tiles = (
        tiled_vectors.select("dims", "n_tiles", "tile", "node", "embedding")
        .groupBy("dims", "n_tiles", "tile")
        .applyInArrow(_pack_tile, f"dims int, n_tiles long, tile long, {packed_schema}")
        .withColumn("other", F.expr("explode(sequence(0, n_tiles - 1))"))
        .selectExpr(
            "*", "least(tile, other) first_tile", "greatest(tile, other) second_tile"
        )
    )
    candidates = group_by_tile_pair(tiles).applyInArrow(
        lambda tile_pair: _find_candidates(tile_pair, threshold),
        "dims int, first_tile long, second_tile long, node long",
    )
    full_vectors = tiled_vectors.select("node", "tile", "copies", "embedding")
    return store(
        group_by_tile_pair(
            build_lookup(candidates, "node").join(full_vectors, skewed=False)
        ).applyInArrow(
            lambda tile_pair: _verify_candidates(tile_pair, threshold),
            "node long, n_links long, root long",
        )
    )


def _build_duplicate_groups(
    distinct_vectors: DataFrame, links: MaterializedTable
) -> Lookup:
    """Map each duplicated or linked ``key`` to its ``n_links`` and its group's canonical id, ``keeper``."""
    forest_edges = links.frame.filter("root != node")
    forest_edges = forest_edges.selectExpr(
        "least(root, node) AS src", "greatest(root, node) AS dst"
    )
    degrees = links.frame.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_nodes = degrees.join(component_labels(forest_edges.distinct()), "node")
    members = store(
        distinct_vectors.drop("embedding")
        .join(linked_nodes, "node", "left")
        .selectExpr(
            "key",
            "least",
            "zeroifnull(n_links) + copies - 1 AS n_links",
            "coalesce(component, node) AS component",
        )
        .filter("n_links > 0")
    )
    canonical_ids = members.frame.groupBy("component").agg(
        F.min("least").alias("keeper")
    )
    return build_lookup(
        build_lookup(canonical_ids, "component")
        .join(members)
        .drop("component", "least"),
        "key",
    )


def _to_unit_vectors(rows: pa.Table) -> np.ndarray:
    values = rows["embedding"].combine_chunks().flatten().to_numpy()
    return unit_vectors(values.reshape(rows.num_rows, -1))


def _pack_tile(rows: pa.Table) -> pa.Table:
    tile = rows.select(["dims", "n_tiles", "tile"]).slice(0, 1)
    for name, values in zip(
        _PACKED_DTYPES, [rows["node"].to_numpy(), *quantise(_to_unit_vectors(rows))]
    ):
        tile = tile.append_column(name, [[values.tobytes()]])
    return tile


def _find_candidates(tile_pair: pa.Table, threshold: float) -> pa.Table:
    """Return the nodes that may have a link within a tile pair, given as one or two packed tiles."""
    nodes, tiles, candidate_masks = [], [], []
    for row in tile_pair.to_pylist():
        ids, codes, *quant_params = (
            np.frombuffer(row[name], dtype) for name, dtype in _PACKED_DTYPES.items()
        )
        nodes.append(ids)
        tiles.append(Tile(codes.reshape(len(ids), -1), *quant_params))
        candidate_masks.append(np.zeros(len(ids), bool))
    # A single tile is not always a self-pair: the other tile may be empty.
    if len(tiles) == 2 or tile_pair["first_tile"].equals(tile_pair["second_tile"]):
        for rows, columns, _ in screen_candidate_pairs(tiles[0], tiles[-1], threshold):
            candidate_masks[0][rows] = candidate_masks[-1][columns] = True
    candidates = np.concatenate(nodes)[np.concatenate(candidate_masks)]
    return (
        tile_pair.select(_TILE_PAIR_KEYS)
        .take(np.zeros_like(candidates))
        .append_column("node", [candidates])
    )


def _verify_candidates(candidates: pa.Table, threshold: float) -> pa.Table:
    """Verify a tile pair's candidates exactly, returning link counts and union-find roots."""
    normalized = _to_unit_vectors(candidates)
    nodes, tile_ids, copies = (
        candidates[name].to_numpy() for name in ("node", "tile", "copies")
    )
    tile_rows = [np.flatnonzero(tile_ids == tile_id) for tile_id in np.unique(tile_ids)]
    tiles = [quantise(normalized[indices]) for indices in tile_rows]
    n_links = np.zeros_like(copies)
    roots = np.arange(len(nodes))
    for rows, columns, candidate_mask in screen_candidate_pairs(
        tiles[0], tiles[-1], threshold
    ):
        rows = tile_rows[0][rows]
        columns = tile_rows[-1][columns]
        link_mask = _meets_threshold(
            normalized, CandidatePairs(rows, columns, candidate_mask), threshold
        )
        n_links[rows] += link_mask @ copies[columns]
        n_links[columns] += copies[rows] @ link_mask
        row_idx, col_idx = np.nonzero(link_mask & (roots[rows, None] != roots[columns]))
        roots = _union_roots(roots, rows[row_idx], columns[col_idx])
    return pa.table({"node": nodes, "n_links": n_links, "root": nodes[roots]}).filter(
        n_links > 0
    )


def _meets_threshold(
    normalized: np.ndarray, candidates: CandidatePairs, threshold: float
) -> np.ndarray:
    """Return a mask of the candidate pairs that meet the threshold in double precision."""
    rows, columns, candidate_mask = candidates
    if candidate_mask.mean() > _DENSITY_THRESHOLD:
        return candidate_mask & (normalized[rows] @ normalized[columns].T >= threshold)
    row_idx, col_idx = np.nonzero(candidate_mask)
    link_mask = candidate_mask.copy()
    link_mask[candidate_mask] = (
        np.einsum("ij,ij->i", normalized[rows[row_idx]], normalized[columns[col_idx]])
        >= threshold
    )
    return link_mask


def _union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union the sets of each ``(src, dst)`` pair and return every element's root."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
