"""Count a forest's votes using bitset lookups instead of tree traversal.

Each leaf is defined by an interval or a set of levels per predictor. For every predictor, a lookup table
maps a value to the bitset of positive leaves that match it. A row falls in exactly one leaf per tree, so
the number of bits set in the intersection across all predictors is its vote count.
"""

from collections.abc import Sequence
from itertools import accumulate, pairwise

import numpy as np

from propensity.models.trees import MAJORITY_THRESHOLD, Tree

# Table size is quadratic in the number of leaves, so large forests are split across several tables.
_LEAVES_PER_TABLE = 4_096
_ROWS_PER_CHUNK = 256
_ALL_BITS = ~np.uint64(0)


class VoteCounter:
    """Counts positive tree votes for rows of ``numeric`` values followed by level codes less than ``widths``."""

    def __init__(self, trees: Sequence[Tree], numeric: int, widths: Sequence[int]):
        offsets = np.cumsum((0, *widths))
        leaf_bounds = [_positive_leaf_bounds(tree, numeric, offsets) for tree in trees]
        low, high, level_mask = map(np.concatenate, zip(*leaf_bounds))
        shards = [
            slice(start, start + _LEAVES_PER_TABLE)
            for start in range(0, len(low), _LEAVES_PER_TABLE)
        ]
        self._tables = [
            _LeafBitsetIndex(low[shard], high[shard], level_mask[shard], offsets)
            for shard in shards
        ]

    def votes(self, block: np.ndarray) -> np.ndarray:
        """Return the number of positive votes for each row."""
        votes = np.zeros(len(block), dtype=np.int32)
        for table in self._tables:
            keys = table.keys(block)
            for rows in _chunk_slices(len(block)):
                votes[rows] += _count_bits(
                    _cumulative_and(table.admitting(keys[:, rows]))[-1]
                )
        return votes

    def votes_with_swaps(
        self, block: np.ndarray, replacements: np.ndarray
    ) -> np.ndarray:
        """Return vote counts per (row, predictor), with only that predictor's value taken from ``replacements``."""
        votes = np.zeros(block.shape, dtype=np.int32)
        for table in self._tables:
            original_keys = table.keys(block)
            replacement_keys = table.keys(replacements)
            for rows in _chunk_slices(len(block)):
                bitsets = table.admitting(original_keys[:, rows])
                prefix = _cumulative_and(bitsets)
                suffix = _cumulative_and(bitsets[::-1])[::-1]
                for predictor, swapped in enumerate(
                    table.admitting(replacement_keys[:, rows])
                ):
                    votes[rows, predictor] += _count_bits(
                        prefix[predictor] & swapped & suffix[predictor + 1]
                    )
        return votes


class _LeafBitsetIndex:
    """Maps each predictor's intervals or level codes to bitsets of matching leaves, for one shard of leaves."""

    def __init__(
        self,
        low: np.ndarray,
        high: np.ndarray,
        level_mask: np.ndarray,
        offsets: np.ndarray,
    ):
        self._edges, self._bits = [], []
        for lows, highs in zip(low.T, high.T):
            edges = np.unique(np.concatenate([[-np.inf], lows, highs]))
            self._edges.append(edges)
            self._bits.append(
                pack_bitsets((edges[:, None] >= lows) & (edges[:, None] < highs))
            )
        self._bits += [
            pack_bitsets(level_mask.T[start:end]) for start, end in pairwise(offsets)
        ]

    def keys(self, block: np.ndarray) -> np.ndarray:
        """Return the interval index or level code for each (predictor, row)."""
        intervals = [
            np.searchsorted(edges, values, side="right") - 1
            for edges, values in zip(self._edges, block.T)
        ]
        return np.array([*intervals, *block.T[len(intervals) :]], dtype=np.intp)

    def admitting(self, keys: np.ndarray) -> list[np.ndarray]:
        """Look up each row's bitset of matching leaves, per predictor."""
        return [
            bits.take(key, axis=0, mode="clip") for bits, key in zip(self._bits, keys)
        ]


def _positive_leaf_bounds(
    tree: Tree, numeric: int, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bounds ``low <= value < high`` and the mask of matching level codes for each positive leaf."""
    low = np.full((len(tree), numeric), -np.inf)
    high = np.full((len(tree), numeric), np.inf)
    level_mask, (split_node, code) = (
        np.ones((len(tree), offsets[-1]), dtype=bool),
        tree.listed.T,
    )
    goes_left = ~level_mask
    predictor = np.repeat(numeric + np.arange(len(offsets) - 1), np.diff(offsets))
    goes_left[split_node, offsets[tree.feature[split_node] - numeric] + code] = True
    is_reachable = np.arange(len(tree)) == 0
    for nodes in tree.tiers():
        for inherited in (low, high, level_mask, is_reachable):
            inherited[tree.left[nodes]] = inherited[tree.left[nodes] + 1] = inherited[
                nodes
            ]

        num_splits = nodes[tree.feature[nodes] < numeric]
        left = tree.left[num_splits]
        axis = tree.feature[num_splits]
        threshold = np.fmax(tree.cut[num_splits], -np.inf)
        high[left, axis] = np.minimum(high[num_splits, axis], threshold)
        low[left + 1, axis] = np.maximum(low[num_splits, axis], threshold)

        cat_splits = nodes[tree.feature[nodes] >= numeric]
        level_mask[tree.left[cat_splits]] &= goes_left[cat_splits] | (
            predictor != tree.feature[cat_splits, None]
        )
        level_mask[tree.left[cat_splits] + 1] &= ~goes_left[cat_splits]
    is_positive = is_reachable & ~tree.is_inner & (tree.score > MAJORITY_THRESHOLD)
    return low[is_positive], high[is_positive], level_mask[is_positive]


def _chunk_slices(size: int) -> list[slice]:
    return [
        slice(start, start + _ROWS_PER_CHUNK)
        for start in range(0, size, _ROWS_PER_CHUNK)
    ]


def _cumulative_and(bitsets: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return the intersections of the first 0, 1, 2, ... bitsets."""
    return list(accumulate(bitsets, np.bitwise_and, initial=_ALL_BITS))


def pack_bitsets(mask: np.ndarray) -> np.ndarray:
    """Pack each row of a boolean matrix into 64-bit words."""
    packed = np.zeros((len(mask), -(-mask.shape[1] // 64) * 8), dtype=np.uint8)
    packed[:, : -(-mask.shape[1] // 8)] = np.packbits(mask, axis=1)
    return packed.view(np.uint64)


def _count_bits(bitsets: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitsets).sum(axis=1, dtype=np.int32)
