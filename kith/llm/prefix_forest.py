"""LSH Forest: an index of hash prefix trees (Bawa, Condie and Ganesan, 2005).

Each tree hashes every vector to a long string of random-hyperplane bits and is stored as a sorted
array of those hashes, so a subtree is a contiguous range. A *key* is the tree index followed by the
hash, which gives all trees a single sort order. A query descends each tree to its longest matching
prefix, then ascends all trees together, one bit at a time, until its ranges hold enough candidates.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

STRING_BITS = 48

_BIT_VALUES = 1 << np.arange(STRING_BITS)[::-1]


@lru_cache(maxsize=4)
def _random_hyperplanes(trees: int, length: int) -> np.ndarray:
    return np.random.default_rng(0).standard_normal((trees, length, STRING_BITS))


def hash_keys(vectors: np.ndarray, trees: int) -> np.ndarray:
    """Return the LSH keys, with one row per tree and one column per vector."""
    hashes = [
        (vectors @ planes > 0) @ _BIT_VALUES
        for planes in _random_hyperplanes(trees, vectors.shape[1])
    ]
    return hashes + (np.arange(trees)[:, None] << STRING_BITS)


def common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length, in bits, of two keys from the same tree."""
    return STRING_BITS - np.frexp(left ^ right)[1]


def prefix_key_range(
    keys: np.ndarray, depth: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowest and highest keys that share a ``depth``-bit prefix with each key."""
    suffix_mask = (np.int64(1) << (STRING_BITS - depth)) - 1
    return keys & ~suffix_mask, keys | suffix_mask


class ShardDirectory:
    """The sorted keys of a sample of the vectors, each of which represents ``scale`` rows.

    Estimates subtree sizes and range-partitions the key space into numbered shards of about
    ``shard_rows`` rows. A hot key, shared by many vectors, spans several shards.
    """

    def __init__(self, keys: np.ndarray, scale: float, shard_rows: int):
        self._trees = np.sort(keys, axis=1)
        self._sorted = self._trees.ravel()
        step = max(int(shard_rows / scale), 1)
        self._splits = math.ceil(scale / shard_rows)
        self._fences = self._sorted[step::step].copy()

    def descend(self, keys: np.ndarray) -> np.ndarray:
        """Return the length of each key's longest prefix match in its tree.

        The longest match is always adjacent to the key in sort order.
        """
        depths = np.zeros(keys.shape, np.int64)
        for tree, query_keys, depth in zip(self._trees, keys, depths):
            if len(tree):
                adjacent_keys = tree.take(
                    np.searchsorted(tree, query_keys) - [[0], [1]], mode="clip"
                )
                depth[:] = common_prefix_length(adjacent_keys, query_keys).max(axis=0)
        return depths

    def entries(self, keys: np.ndarray, depth: int | np.ndarray) -> np.ndarray:
        """Count the sampled keys in all trees that share a ``depth``-bit prefix with each query."""
        lowest, highest = prefix_key_range(keys, depth)
        stops = np.searchsorted(self._sorted, highest, "right")
        return (stops - np.searchsorted(self._sorted, lowest)).sum(axis=0)

    def ascend(self, keys: np.ndarray, min_entries: float) -> np.ndarray:
        """Return each query's greatest depth with at least ``min_entries``, or 0 (the root)."""
        depths = self.descend(keys).max(axis=0)
        active = np.flatnonzero(depths)
        while len(
            active := active[
                self.entries(keys[:, active], depths[active]) < min_entries
            ]
        ):
            depths[active] -= 1
            active = active[depths[active] > 0]
        return depths

    def entries_to_reach(self, keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the smallest ``min_entries`` for which ``ascend`` reaches each query's target."""
        miss_depth = common_prefix_length(keys, targets).max(axis=0) + 1
        return (
            self.entries(keys, np.minimum(miss_depth, STRING_BITS))
            * (miss_depth <= STRING_BITS)
            + 1
        )

    def shards_over(
        self, lowest: np.ndarray, highest: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first shard that overlaps each key range, and the number of shards that do."""
        first = np.searchsorted(self._fences, lowest)
        count = np.searchsorted(self._fences, highest, "right") - first + 1
        return first * self._splits, count * self._splits
