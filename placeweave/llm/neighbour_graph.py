"""Build k-nearest-neighbour graphs by inner product using NN-descent.

A neighbour of a neighbour is likely to be a neighbour (Dong, Charikar and Li, 2011). In each
iteration, every node collects a *neighbourhood*: its neighbours and a sample of its reverse
neighbours. A local join compares the members pairwise, and every node keeps its best candidates so
far. Iteration stops when the fraction of changed edges is small enough.

The distinct vectors are partitioned into equal *shards* of bounded size, each with its own graph.
Edges never cross shards, so a vector is shuffled once for all iterations, however many
neighbourhoods contain it, and losing an executor only affects the shards it was processing.

Within a shard, an edge is packed into one integer: from high to low bits, the node, the score's
sort key and the neighbour. Edge lists can thus be merged by sorting, with a node's best edge first.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.functions.columns import alias_columns
from placeweave.llm.support import to_list_array, store
from placeweave.operators.ordering import with_row_number, top_per_group
from placeweave.workspace import MaterializedTable

# Bit widths of a node's shard-local index and of a score's sort key.
_INDEX_BITS = 17
_SCORE_BITS = 63 - 2 * _INDEX_BITS
_NODE_SHIFT = _SCORE_BITS + _INDEX_BITS
_INDEX_MASK = (1 << _INDEX_BITS) - 1
# Maximum vector components plus links per shard, and minimum nodes to justify a separate shard.
_SHARD_NUMBERS = 1 << 24
_MIN_NODES_PER_SHARD = 1024
# Number of vector components gathered per block of neighbourhoods for one matrix product.
_BLOCK_COMPONENTS = 1 << 18
# Maximum number of improving candidates a node takes from one neighbourhood.
_CANDIDATES_PER_NODE = 6
# Maximum number of per-block candidate lists buffered before merging.
_LISTS_AT_ONCE = 128
# Inner products of components up to this magnitude do not overflow float32.
_MAX_COMPONENT_VALUE = 1e15


@dataclass(frozen=True)
class NeighbourGraph:
    """An index of ``size`` distinct vectors, partitioned into ``n_shards`` graphs.

    ``nodes`` holds each ``node`` with its ``shard`` and ``vector``. Its ``links`` are shard-local
    node indices: its ``n_edges`` nearest neighbours, followed by some reverse neighbours.
    ``members`` maps every indexed ``vec_id`` to its ``fingerprint``, the join key to ``nodes``.
    """

    nodes: DataFrame
    members: DataFrame
    size: int
    dimension: int
    n_shards: int
    degree: int

    @property
    def edges(self) -> DataFrame:
        """The ``(node, neighbour)`` pairs for each node's nearest neighbours within its shard."""
        exploded = self.nodes.selectExpr(
            "*", "explode(slice(links, 1, n_edges)) AS place"
        )
        return exploded.selectExpr(
            "node", f"place * {self.n_shards}L + shard AS neighbour"
        )


def is_valid_vector(vector: str) -> Column:
    """Check that a vector is neither null nor zero and has no null or non-finite components."""
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return is_finite & F.exists(vector, lambda x: x != 0)


def vector_fingerprint(vector: str) -> Column:
    """Return a 128-bit hash of a vector."""
    hashes = {
        name: F.xxhash64(F.lit(name), F.col(vector).cast("array<double>"))
        for name in "ab"
    }
    return F.struct(*alias_columns(**hashes))


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, fill_value: float = 0.0
) -> np.ndarray:
    """Convert lists to a matrix of ``fill_value``'s dtype, truncated or right-padded to ``width``."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.full((len(vectors), lengths.max(initial=width)), fill_value)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def to_scaled_float32(vectors: np.ndarray) -> np.ndarray:
    """Convert vectors to float32 at a common scale: fine for guiding search, not for final scores."""
    _, exponent = np.frexp(np.median(np.abs(vectors).max(axis=-1)))
    with np.errstate(over="ignore"):
        scaled = np.ldexp(vectors, -exponent).astype(np.float32)
    return scaled.clip(-_MAX_COMPONENT_VALUE, _MAX_COMPONENT_VALUE, out=scaled)


def score_sort_keys(scores: np.ndarray) -> np.ndarray:
    """Map float32 scores to integer keys in [0, 2^32) that sort the highest score first."""
    return _to_sortable_bits((0 - scores).view(np.int32)).astype(np.int64) + (1 << 31)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted, deduplicated values."""
    values = np.sort(values, axis=None)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def build_graph(
    vectors: DataFrame, degree: int = 32, tolerance: float = 0.1, seed: int = 0
) -> NeighbourGraph:
    """Index ``(vec_id, embedding)`` rows, iterating until at most ``tolerance`` of the edges change.

    Identical vectors share one node, and shorter vectors are zero-padded. Rows with a null id or a
    vector that fails :func:`is_valid_vector` are dropped, and duplicate rows count once.
    """
    if degree < 1 or tolerance <= 0:
        raise ValueError("degree and tolerance must be positive")
    nodes, members = _deduplicate_vectors(vectors)
    dimension = nodes.metrics["dimension"] or 1
    max_shard_size = min(
        math.ceil(_SHARD_NUMBERS / (dimension + 3 * degree)), 1 << _INDEX_BITS
    )
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    parallelism = min(nodes.rows // _MIN_NODES_PER_SHARD, n_cores)
    n_shards = max(math.ceil(nodes.rows / max_shard_size), parallelism, 1)

    def add_links(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        matrix = to_scaled_float32(as_matrix(shard["vector"], dimension))
        links, n_edges = _links(
            _run_nn_descent(matrix, degree, tolerance, seed), len(shard), degree
        )
        shard = shard.append_column("links", links).append_column("n_edges", n_edges)
        return pa.Table.from_batches(
            shard.to_batches(math.ceil(_BLOCK_COMPONENTS / dimension))
        )

    sharded = nodes.frame.withColumn("shard", (F.col("node") % n_shards).cast("int"))
    schema = sharded.selectExpr(
        "*", "array(0) AS links", "0 AS n_edges"
    ).schema.toNullable()
    graph = store(
        sharded.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(add_links, schema)
    )
    nodes.release()
    return NeighbourGraph(graph.frame, members, graph.rows, dimension, n_shards, degree)


def _deduplicate_vectors(vectors: DataFrame) -> tuple[MaterializedTable, DataFrame]:
    valid_rows = vectors.filter(
        F.isnotnull("vec_id") & is_valid_vector("embedding")
    ).select(
        F.col("vec_id").cast("long"),
        *alias_columns(
            vector=F.col("embedding"), fingerprint=vector_fingerprint("embedding")
        ),
    )
    valid_rows = store(valid_rows)
    members = store(valid_rows.frame.drop("vector")).frame
    deduped = store(top_per_group(valid_rows.frame, "fingerprint", ["vec_id"], 1))
    valid_rows.release()
    # Number nodes in id order so that ties between nodes resolve to the smaller id.
    key_cols = ["vec_id", "fingerprint"]
    nodes = deduped.frame.join(
        with_row_number(deduped.frame.select(key_cols), key_cols, "node"), key_cols
    )
    nodes = nodes.selectExpr("node - 1 AS node", "vector", "fingerprint")
    nodes = store(nodes, dimension=F.max(F.size("vector")))
    deduped.release()
    return nodes, members


def _run_nn_descent(
    vectors: np.ndarray, degree: int, tolerance: float, seed: int
) -> np.ndarray:
    """Return the sorted, packed edges of a shard's graph, starting from random neighbourhoods."""
    size = len(vectors)
    width = 2 * degree + 1
    rng = np.random.default_rng(abs(seed))
    neighbourhoods = rng.integers(size, size=(size, width), dtype=np.int32)
    new_flags = np.ones((size, width), bool)
    neighbourhoods[:, 0] = np.arange(size)
    edges = np.empty(0, np.int64)
    for iteration in count():
        prev_edges = edges
        thresholds = _neighbour_score_thresholds(edges, size, degree)
        candidates = _local_joins(
            vectors,
            neighbourhoods,
            new_flags,
            thresholds,
            _CANDIDATES_PER_NODE if iteration else 1,
        )
        for batch in batched(candidates, _LISTS_AT_ONCE):
            edges = distinct(np.concatenate([edges, *batch]))
            edges = edges[_rank_within_node(edges >> _NODE_SHIFT) < degree]
        is_new = np.append(prev_edges, -1)[np.searchsorted(prev_edges, edges)] != edges
        if is_new.sum() <= tolerance * len(edges):
            return edges
        forward = edges >> _NODE_SHIFT, (edges & _INDEX_MASK) << 1 | is_new
        reverse = _reverse_edges(
            edges, rng.integers(1 << _SCORE_BITS - 1, size=len(edges)) << 1 | is_new
        )
        reverse = (
            reverse >> _NODE_SHIFT,
            (reverse & _INDEX_MASK) << 1 | reverse >> _INDEX_BITS & 1,
        )
        flagged = np.hstack(
            [
                _group_values_by_node(*direction, size, degree)
                for direction in (forward, reverse)
            ]
        )
        neighbourhoods[:, 1:], new_flags[:, 1:], new_flags[:, 0] = (
            flagged >> 1,
            flagged & 1,
            False,
        )


def _links(edges: np.ndarray, size: int, degree: int) -> tuple[pa.Array, pa.Array]:
    """Return adjacency lists (neighbours, then top reverse-only neighbours) and out-degrees."""
    reverse = _reverse_edges(edges, edges >> _INDEX_BITS & (1 << _SCORE_BITS) - 1)
    reverse = reverse[np.append(edges, -1)[np.searchsorted(edges, reverse)] != reverse]
    forward = _group_values_by_node(
        edges >> _NODE_SHIFT, edges & _INDEX_MASK, size, degree
    )
    links = np.hstack(
        [
            forward,
            _group_values_by_node(
                reverse >> _NODE_SHIFT, reverse & _INDEX_MASK, size, 2 * degree
            ),
        ]
    )
    n_edges = pa.array((forward >= 0).sum(axis=1), pa.int32())
    return to_list_array(links[links >= 0], (links >= 0).sum(axis=1)), n_edges


def _reverse_edges(edges: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Reverse and sort the edges, replacing their score keys with ``order``."""
    return np.sort(
        (edges & _INDEX_MASK) << _NODE_SHIFT
        | order << _INDEX_BITS
        | edges >> _NODE_SHIFT
    )


def _rank_within_node(nodes: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based rank within its node. ``nodes`` must be sorted."""
    counts = np.bincount(nodes)
    return np.arange(len(nodes)) - np.repeat(np.cumsum(counts) - counts, counts)


def _group_values_by_node(
    nodes: np.ndarray, values: np.ndarray, size: int, width: int
) -> np.ndarray:
    """Return one row per node with its first ``width`` values, padded with -1."""
    ranks = _rank_within_node(nodes)
    matrix = np.full((size, width), -1, np.int32)
    in_bounds = ranks < width
    matrix[nodes[in_bounds], ranks[in_bounds]] = values[in_bounds]
    return matrix


def _to_sortable_bits(bits: np.ndarray) -> np.ndarray:
    """Map float32 bit patterns to integers with the same sort order. This is its own inverse."""
    return bits ^ (bits >> 31 & 0x7FFFFFFF)


def _pack_edges(
    nodes: np.ndarray, scores: np.ndarray, neighbours: np.ndarray
) -> np.ndarray:
    sort_keys = score_sort_keys(scores) >> 32 - _SCORE_BITS
    return nodes.astype(np.int64) << _NODE_SHIFT | sort_keys << _INDEX_BITS | neighbours


def _neighbour_score_thresholds(
    edges: np.ndarray, size: int, degree: int
) -> np.ndarray:
    """Return, for each node, the score a candidate must exceed to become a neighbour."""
    worst_edges = edges[_rank_within_node(edges >> _NODE_SHIFT) == degree - 1]
    sort_keys = (
        worst_edges >> _INDEX_BITS & (1 << _SCORE_BITS) - 1
    ) << 32 - _SCORE_BITS
    thresholds = np.full(size, -np.inf, np.float32)
    thresholds[worst_edges >> _NODE_SHIFT] = -_to_sortable_bits(
        (sort_keys - (1 << 31)).astype(np.int32)
    ).view(np.float32)
    return thresholds


def _local_joins(
    vectors: np.ndarray,
    neighbourhoods: np.ndarray,
    new_flags: np.ndarray,
    thresholds: np.ndarray,
    max_candidates: int,
) -> Iterator[np.ndarray]:
    """Compare neighbourhood pairs involving a new member and yield each member's top candidates."""
    width = neighbourhoods.shape[1]
    block_size = max(_BLOCK_COMPONENTS // (width * max(vectors.shape[1], width)), 1)
    active = np.flatnonzero((new_flags & (neighbourhoods >= 0)).any(axis=1))
    for start in range(0, len(active), block_size):
        members, is_new = (
            array[active[start : start + block_size]]
            for array in (neighbourhoods, new_flags)
        )
        member_vectors = vectors.take(members, axis=0)
        scores = member_vectors @ np.ascontiguousarray(
            member_vectors.transpose(0, 2, 1)
        )
        is_candidate = (
            scores > np.where(members < 0, np.inf, thresholds[members])[:, :, None]
        )
        is_candidate &= members[:, :, None] != members[:, None, :]
        is_candidate &= (is_new[:, :, None] | is_new[:, None, :]) & (members >= 0)[
            :, None, :
        ]
        indices = _top_k_indices(
            is_candidate.reshape(-1, width), scores.reshape(-1, width), max_candidates
        )
        neighbours = members[indices // width**2, indices % width]
        yield _pack_edges(
            members.ravel()[indices // width], scores.ravel()[indices], neighbours
        )


def _top_k_indices(mask: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Return the flat indices of each row's top ``count`` scores where ``mask`` is true."""
    width = mask.shape[1]
    if count == 1:
        indices = np.where(mask, scores, -np.inf).argmax(axis=1) + np.arange(
            0, mask.size, width
        )
        return indices[mask.ravel()[indices]]
    indices = np.flatnonzero(mask)
    is_overfull = np.bincount(indices // width) > count
    overfull_rows = np.flatnonzero(is_overfull)
    partitioned = np.argpartition(
        np.where(mask[overfull_rows], scores[overfull_rows], -np.inf),
        -min(count, width),
    )
    return np.append(
        indices[~is_overfull[indices // width]],
        partitioned[:, -count:] + width * overfull_rows[:, None],
    )
