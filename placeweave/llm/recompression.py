"""Run-length grammar by recompression (Jez, 2015), with longest common extension queries (I, 2017).

This code runs on executors. Two steps alternate until one symbol remains. Block compression replaces
each maximal run of one symbol with a rule ``X -> a^k``. Pair compression partitions the alphabet into
left and right sets and replaces each left-right pair with a rule ``X -> ab``. Equal substrings are
therefore parsed identically, except for one rule at either end of each level, so comparing two
positions takes one step per level. Rule ids are assigned by exact content, so hash collisions cannot
affect correctness.
"""

from typing import NamedTuple

import numpy as np


class Level(NamedTuple):
    """One level's symbols and the start offsets of their parent rules, followed by the end offset."""

    symbols: np.ndarray
    bounds: np.ndarray


class Grammar:
    """A grammar for ``symbols``: small non-negative integers whose first and last must be unique."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[Level] = []
        self._top = symbols.astype(np.int32)
        self._n_symbols = int(symbols.max()) + 1
        rng = np.random.default_rng(0)
        while len(self._top) > 1:
            self._compress_blocks()
            self._compress_pairs(*rng.integers(1 << 32, size=2, dtype=np.uint32))

    def extension(
        self, pos_a: np.ndarray, pos_b: np.ndarray, backward: bool = False
    ) -> np.ndarray:
        """Return the longest common extension length for each pair of distinct interior positions.

        If ``backward`` is set, match the symbols before the positions instead.
        """
        cursors = np.stack([pos_a, pos_b]).astype(np.int32)
        return np.abs(self._extend(0, cursors, int(backward))[0] - pos_a)

    def _compress_blocks(self) -> None:
        top = self._top
        bounds = np.flatnonzero(np.concatenate([[True], top[1:] != top[:-1], [True]]))
        lengths = np.diff(bounds)
        self._add_level(bounds, lengths > 1, lengths[lengths > 1])

    def _compress_pairs(self, multiplier: np.uint32, offset: np.uint32) -> None:
        top = self._top
        is_left = (top.view(np.uint32) * (multiplier | 1) + offset).view(np.int32) < 0
        is_pair_start = is_left[:-1] & ~is_left[1:]
        bounds = np.flatnonzero(np.concatenate([[True], ~is_pair_start, [True]]))
        self._add_level(bounds, np.diff(bounds) > 1, top[1:][is_pair_start])

    def _add_level(
        self, bounds: np.ndarray, is_rule: np.ndarray, operands: np.ndarray
    ) -> None:
        """Add a level, keying each rule by first symbol and operand (run length or second symbol)."""
        if not len(operands):
            return
        parents = self._top[bounds[:-1]]
        rules, rule_ids = np.unique(
            parents[is_rule].astype(np.int64) << 32 | operands, return_inverse=True
        )
        parents[is_rule] = self._n_symbols + rule_ids
        self.levels.append(Level(self._top, bounds.astype(np.int32)))
        self._top, self._n_symbols = parents, self._n_symbols + len(rules)

    def _extend(self, level: int, cursors: np.ndarray, backward: int) -> np.ndarray:
        """Advance cursor pairs to their first mismatch. Cursors point between symbols of ``level``."""
        if not cursors.size:
            return cursors
        symbols, bounds = self.levels[level]
        step = 1 - 2 * backward
        # Skip matching symbols up to the rule boundary, then recurse a level up to skip whole rules.
        is_match = np.equal(*symbols[cursors - backward])
        rules = (
            np.searchsorted(bounds, cursors - backward, "right").astype(np.int32) - 1
        )
        at_boundary = (cursors == bounds[rules + backward]).all(axis=0)
        remaining = np.abs(bounds[rules + 1 - backward] - cursors)
        cursors = cursors + step * (is_match & ~at_boundary) * remaining.min(axis=0)
        should_recurse = is_match & (at_boundary | np.equal(*remaining))
        parent_cursors = np.where(at_boundary, rules + backward, rules + 1 - backward)[
            :, should_recurse
        ]
        parent_cursors = self._extend(level + 1, parent_cursors, backward)
        # Different rules can still match partially: one symbol of a pair, or the shorter of two blocks.
        child_cursors = bounds[parent_cursors]
        widths = np.abs(bounds[parent_cursors + step] - child_cursors)
        n_shared = np.where(np.equal(*widths), 1, widths.min(axis=0))
        cursors[:, should_recurse] = (
            child_cursors
            + step * np.equal(*symbols[child_cursors - backward]) * n_shared
        )
        return cursors
