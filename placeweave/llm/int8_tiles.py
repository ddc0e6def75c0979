"""Int8 quantisation of unit vectors and candidate pruning with cosine similarity bounds.

This code runs on executors. A unit vector u is approximated as ``scale * codes``, and its ``error``
is the L2 norm of the residual. By the Cauchy-Schwarz inequality, the cosine similarity of two vectors
is at most their quantised dot product plus ``error_u + error_v + error_u * error_v``, so a pair can
be safely pruned when this bound is below the threshold.
"""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np

_MAX_CODE = 127
# Up to this many dimensions, dot products of codes are exact in float32.
_MAX_EXACT_FLOAT32_DIMS = (1 << 24) // _MAX_CODE**2
# Well above the float64 rounding error in either the upper bound or the cosine similarity.
_ROUNDING_TOLERANCE = 1e-9
_BLOCK_ROWS = 512


class Tile(NamedTuple):
    """Quantised vectors, one per row."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


class CandidatePairs(NamedTuple):
    """Row indices into two tiles, and a mask of the pairs that may meet the threshold."""

    rows: np.ndarray
    columns: np.ndarray
    possible: np.ndarray


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows, rescaling first to avoid overflow and underflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors.astype(np.float64), -exponents)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def quantise(vectors: np.ndarray) -> Tile:
    """Quantise unit vectors to int8 using per-row absmax scaling."""
    scales = np.abs(vectors).max(axis=1) / _MAX_CODE
    codes = np.rint(vectors / scales[:, None]).astype(np.int8)
    return Tile(
        codes, scales, np.linalg.norm(vectors - codes * scales[:, None], axis=1)
    )


def screen_candidate_pairs(
    left: Tile, right: Tile, threshold: float
) -> Iterator[CandidatePairs]:
    """Yield blocks of pairs whose upper bound meets the threshold. A self-join yields each pair once."""
    # NumPy matrix multiplication is only fast for floats, so pick one that keeps these integers exact.
    dtype = np.float32 if left.codes.shape[1] <= _MAX_EXACT_FLOAT32_DIMS else np.float64
    blocks = [
        list(enumerate(_iter_blocks_by_scale(tile, dtype))) for tile in (left, right)
    ]
    for (i, (rows, left_block)), (j, (columns, right_block)) in product(*blocks):
        if left is right and i > j:
            continue
        products = left_block.codes @ right_block.codes.T
        # Prune nearly all rows in one pass using the right block's maximum scale and error.
        max_estimates = (
            np.maximum(products.max(axis=1), 0)
            * left_block.scales
            * right_block.scales.max()
        )
        is_candidate_row = (
            _upper_bound(max_estimates, left_block.errors, right_block.errors.max())
            >= threshold
        )
        estimates = (
            products[is_candidate_row]
            * left_block.scales[is_candidate_row, None]
            * right_block.scales
        )
        pair_mask = (
            _upper_bound(
                estimates, left_block.errors[is_candidate_row, None], right_block.errors
            )
            >= threshold
        )
        if left is right and i == j:
            pair_mask &= rows[is_candidate_row, None] < columns
        if pair_mask.any():
            row_mask = pair_mask.any(axis=1)
            col_mask = pair_mask.any(axis=0)
            yield CandidatePairs(
                rows[is_candidate_row][row_mask],
                columns[col_mask],
                pair_mask[row_mask][:, col_mask],
            )


def _iter_blocks_by_scale(tile: Tile, dtype: type) -> Iterator[tuple[np.ndarray, Tile]]:
    """Yield blocks of rows sorted by scale, which keeps block-level bounds tight."""
    order = np.argsort(tile.scales, kind="stable")
    for start in range(0, len(order), _BLOCK_ROWS):
        rows = order[start : start + _BLOCK_ROWS]
        yield rows, Tile(
            tile.codes[rows].astype(dtype), tile.scales[rows], tile.errors[rows]
        )


def _upper_bound(
    estimate: np.ndarray, left_error: np.ndarray, right_error: np.ndarray
) -> np.ndarray:
    return (
        estimate + (left_error + _ROUNDING_TOLERANCE) + (1 + left_error) * right_error
    )
