"""Executor-side isolation tree routines: grow a tree from a sample, or look up a batch's leaves in every tree.

The root is node 1. Node ``i`` routes values at or below its split to ``2i`` and the rest to ``2i + 1``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import iand
from typing import NamedTuple

import numpy as np

LEAF = -1
EULER_GAMMA = 0.5772156649

# Leaves are stored as bits in 64-bit words. Index size is quadratic in the leaf count, so a large forest is
# split across several indexes. Rows are processed in small chunks to keep their bitsets in the CPU cache.
LEAVES_PER_WORD = 64
WORDS_PER_INDEX = 256
ROWS_PER_CHUNK = 512


def depth_limit(sample_size: int) -> int:
    """Return the depth of a balanced tree. Rows not isolated by this depth are not anomalies."""
    return math.ceil(math.log2(max(sample_size, 1)))


def expected_depth(size: int) -> float:
    """Return the average number of random splits needed to isolate one of ``size`` rows."""
    if size <= 2:
        return float(size == 2)
    return 2 * (math.log(size - 1) + EULER_GAMMA) - 2 * (size - 1) / size


def grow_tree(
    sample: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[int, int, float, int]]:
    """Yield one tree's nodes as (node id, feature index, split value, size). Leaves have feature ``LEAF``."""
    first_id_at_max_depth = 2 ** depth_limit(len(sample))
    stack = [(1, sample)]
    while stack:
        node_id, rows = stack.pop()
        low, high = rows.min(axis=0), rows.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if node_id >= first_id_at_max_depth or not len(splittable_features):
            yield node_id, LEAF, math.inf, len(rows)
            continue
        feature = splittable_features[rng.integers(len(splittable_features))]
        # Clamp the split below the maximum so the right child is never empty.
        split = min(
            rng.uniform(low[feature], high[feature]),
            math.nextafter(high[feature], -math.inf),
        )
        yield node_id, feature, split, len(rows)
        left_mask = rows[:, feature] <= split
        stack += [(2 * node_id, rows[left_mask]), (2 * node_id + 1, rows[~left_mask])]


class LeafBounds(NamedTuple):
    """The bounding box (``low`` exclusive, ``high`` inclusive) and path length of each leaf.

    The arrays are indexed by word and bit. Each word holds leaves from a single tree, padded with empty boxes.
    """

    low: np.ndarray
    high: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, nodes: Iterable[tuple], feature_count: int) -> LeafBounds:
        """Build leaf bounds from (tree id, node id, feature, split, size) rows sorted by tree id and node id."""
        padded_leaves = []
        for _, tree_nodes in groupby(nodes, key=lambda node: node[0]):
            node_bounds = {1: ([-math.inf] * feature_count, [math.inf] * feature_count)}
            leaves = []
            for _, node_id, feature, split, size in tree_nodes:
                low, high = node_bounds.pop(node_id)
                if feature == LEAF:
                    leaves.append(
                        [*low, *high, node_id.bit_length() - 1 + expected_depth(size)]
                    )
                else:
                    node_bounds[2 * node_id] = low, [
                        *high[:feature],
                        split,
                        *high[feature + 1 :],
                    ]
                    node_bounds[2 * node_id + 1] = [
                        *low[:feature],
                        split,
                        *low[feature + 1 :],
                    ], high
            padded_leaves.append(
                np.pad(leaves, [(0, -len(leaves) % LEAVES_PER_WORD), (0, 0)])
            )
        packed = np.concatenate(padded_leaves).reshape(
            -1, LEAVES_PER_WORD, 2 * feature_count + 1
        )
        return cls(
            packed[..., :feature_count], packed[..., feature_count:-1], packed[..., -1]
        )

    def indexes(self) -> list[LeafIndex]:
        starts = range(0, len(self.length), WORDS_PER_INDEX)
        return [
            LeafIndex(*(array[start : start + WORDS_PER_INDEX] for array in self))
            for start in starts
        ]


class LeafIndex:
    """Bitset index for leaf lookup without tree traversal, based on QuickScorer (Lucchese et al., SIGIR 2015).

    Leaf bounds divide each feature into bins, and each bin has a bitset of the leaves that cover it.
    Intersecting the bitsets of a row's bins yields one set bit per tree, and therefore at most one per word.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, length: np.ndarray):
        word_indices = np.arange(len(length))
        bitmasks = np.uint64(1) << np.arange(LEAVES_PER_WORD, dtype=np.uint64)
        self._edges, self._covers = [], []
        for feature in range(low.shape[-1]):
            edges, bins = np.unique(
                [low[..., feature], high[..., feature]], return_inverse=True
            )
            # Toggle each leaf's bit on after its lower bound and off after its upper bound.
            toggles = np.zeros((len(edges) + 1, len(word_indices)), np.uint64)
            np.bitwise_xor.at(
                toggles,
                (bins + 1, word_indices[:, None]),
                np.broadcast_to(bitmasks, bins.shape),
            )
            self._edges.append(edges)
            self._covers.append(np.bitwise_xor.accumulate(toggles, out=toggles))
        # A word with no set bit maps to index 64, which is padded with a zero path length.
        self._lengths = np.pad(length, [(0, 0), (0, 1)])
        self._word_starts = word_indices * (LEAVES_PER_WORD + 1)

    def summed_lengths(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Sum the path lengths of each row's matching leaves, independently of the other rows in the batch."""
        bins = np.array(
            [
                edges.searchsorted(values)
                for edges, values in zip(self._edges, columns, strict=True)
            ]
        )
        sums = np.empty(bins.shape[1])
        for start in range(0, len(sums), ROWS_PER_CHUNK):
            chunk = slice(start, start + ROWS_PER_CHUNK)
            leaf_bits = reduce(
                iand,
                (
                    bitsets.take(idx, axis=0)
                    for bitsets, idx in zip(self._covers, bins[:, chunk])
                ),
            )
            sums[chunk] = self._lengths.take(
                self._word_starts + np.bitwise_count(leaf_bits - 1)
            ).sum(axis=1)
        return sums
