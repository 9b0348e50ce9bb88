"""A hierarchical index for Hamming search over a bounded block of 64-bit fingerprints.

Based on Tang et al., "Efficient processing of Hamming-distance-based similarity-search queries over
MapReduce" (2015). Neighbours in Gray order share most of their leading bits. Each node stores the
bits common to all its descendants, so the distance between two nodes is a lower bound on the distance
between their fingerprints, and never decreases further down the tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from docviews.llm.arrays import ranges, find_run_starts

# Maximum number of node pairs expanded at once. This bounds memory regardless of block density.
FRONTIER_BATCH_SIZE = 1 << 16


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned fingerprint in reflected Gray code order."""
    rank = fingerprints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


@dataclass(frozen=True)
class TreeLevel:
    """One level of nodes. A node's fingerprints equal ``pattern`` under ``mask``; parents have one or two children."""

    bucket: np.ndarray
    mask: np.ndarray
    pattern: np.ndarray
    first_child: np.ndarray | None = None
    last_child: np.ndarray | None = None

    def parents(self) -> TreeLevel:
        """Build the parent level by pairing adjacent nodes within each bucket and keeping their common bits."""
        starts = find_run_starts(self.bucket)
        positions = ranges(
            np.zeros_like(starts), np.diff(starts, append=len(self.bucket))
        )
        first = np.flatnonzero(positions % 2 == 0)
        last = np.append(first[1:], len(self.bucket)) - 1
        mask = (
            self.mask[first]
            & self.mask[last]
            & ~(self.pattern[first] ^ self.pattern[last])
        )
        return TreeLevel(
            self.bucket[first], mask, self.pattern[first] & mask, first, last
        )

    def differences(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return a lower bound on the Hamming distance between the fingerprints under nodes ``a`` and ``b``."""
        return np.bitwise_count(
            (self.pattern[a] ^ self.pattern[b]) & self.mask[a] & self.mask[b]
        )


class GrayIndex:
    """A Hamming search index with one tree per bucket, built over the bucket's fingerprints in Gray order."""

    def __init__(self, buckets: np.ndarray, fingerprints: np.ndarray):
        order = np.lexsort([gray_rank(fingerprints), buckets])
        self.fingerprints = fingerprints[order]
        self.levels = [
            TreeLevel(buckets[order], ~np.zeros_like(fingerprints), self.fingerprints)
        ]
        n_buckets = len(find_run_starts(buckets[order]))
        while len(self.levels[-1].bucket) > n_buckets:
            self.levels.append(self.levels[-1].parents())

    def close_pairs(self, max_distance: int) -> Iterator[np.ndarray]:
        """Yield batches of same-bucket pairs within ``max_distance``, as indices into ``fingerprints``."""
        frontier = []
        for height, parents in enumerate(self.levels[1:]):
            siblings = np.stack([parents.first_child, parents.last_child])
            frontier.append(
                (height, siblings[:, parents.first_child < parents.last_child])
            )
        while frontier:
            height, pairs = frontier.pop()
            if pairs.shape[1] > FRONTIER_BATCH_SIZE:
                frontier.append((height, pairs[:, FRONTIER_BATCH_SIZE:]))
                pairs = pairs[:, :FRONTIER_BATCH_SIZE]
            pairs = pairs[:, self.levels[height].differences(*pairs) <= max_distance]
            if pairs.size and height:
                frontier.append((height - 1, _child_pairs(self.levels[height], *pairs)))
            elif pairs.size:
                yield pairs

    def links(self, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Run union-find over the close pairs and return one edge from each non-root fingerprint to its root."""
        distinct, inverse = np.unique(self.fingerprints, return_inverse=True)
        roots = np.arange(len(distinct))
        for pairs in self.close_pairs(max_distance):
            pair_roots = roots[inverse[pairs]]
            while (pair_roots[0] != pair_roots[1]).any():
                np.minimum.at(roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
                while (roots != roots[roots]).any():
                    roots = roots[roots]
                pair_roots = roots[pair_roots]
        is_non_root = roots != np.arange(len(distinct))
        return distinct[is_non_root], distinct[roots[is_non_root]]


def _child_pairs(level: TreeLevel, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    left = level.first_child[a] + np.array([[0], [0], [1], [1]])
    right = level.first_child[b] + np.array([[0], [1], [0], [1]])
    exists = (left <= level.last_child[a]) & (right <= level.last_child[b])
    return np.stack([left[exists], right[exists]])
