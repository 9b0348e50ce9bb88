"""NumPy routines for an inverted multi-index (Babenko and Lempitsky, 2012) over bounded blocks of vectors."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from docviews.llm.arrays import sizes_to_offsets, ranges

# Distances are computed for this many rows at a time.
BLOCK_ROWS = 4096


@dataclass(frozen=True)
class Codebooks:
    """Centroids for each half of a vector. Each centroid pair defines a cell, numbered in row-major order."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int, seed: int = 0) -> Codebooks:
        """Quantise the two halves separately with k-means, using up to ``n_centroids`` centroids each."""
        rng = np.random.default_rng(seed)
        return cls(
            *(
                _k_means(half, n_centroids, rng)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def n_cells(self) -> int:
        return len(self.first) * len(self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        left, right = np.array_split(vectors, 2, axis=1)
        return _nearest_centroids(left, self.first) * len(
            self.second
        ) + _nearest_centroids(right, self.second)

    def half_distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distances from each half of the query to that half's centroids."""
        left, right = np.array_split(query, 2)
        return np.square(self.first - left).sum(axis=1), np.square(
            self.second - right
        ).sum(axis=1)

    def summed_distances(self, query: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the squared distance from the query to each given cell, as computed by ``traverse``."""
        (row_costs, column_costs), (rows, columns) = self.half_distances(
            query
        ), np.divmod(cells, len(self.second))
        return row_costs[rows] + column_costs[columns]

    def along_widest(self, cells: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Project cells onto their first principal component, estimated from up to 256 size-weighted samples."""
        ends = np.cumsum(sizes)
        halves = list(
            zip((self.first, self.second), np.divmod(cells, len(self.second)))
        )
        sample_indices = ends.searchsorted(
            np.linspace(1, ends[-1], min(len(cells), 256))
        )
        points = np.hstack(
            [centroids[codes[sample_indices]] for centroids, codes in halves]
        )
        points -= points.mean(axis=0)
        points /= np.abs(points).max() or 1
        principal_axis = np.linalg.eigh(points @ points.T)[1][:, -1] @ points
        projections = np.zeros(len(cells))
        for (centroids, codes), axis_half in zip(
            halves, np.array_split(principal_axis, 2)
        ):
            unique_codes, codes = np.unique(codes, return_inverse=True)
            projections += (centroids[unique_codes] @ axis_half)[codes]
        return projections

    def traverse(self, query: np.ndarray) -> Iterator[tuple[float, int]]:
        """Yield ``(summed distance, cell)`` in ascending order. The heap holds only each active row's next cell."""
        (rows, row_costs), (columns, column_costs) = (
            (np.argsort(costs, kind="stable").tolist(), np.sort(costs).tolist())
            for costs in self.half_distances(query)
        )
        heap = [(row_costs[0] + column_costs[0], 0, 0)]
        while heap:
            cost, i, j = heapq.heappop(heap)
            yield cost, rows[i] * len(columns) + columns[j]
            if j + 1 < len(columns):
                heapq.heappush(heap, (row_costs[i] + column_costs[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(heap, (row_costs[i + 1] + column_costs[0], i + 1, 0))


class ShardLayout:
    """Partitions entries, grouped by cell, into equal-sized shards. A large cell can span multiple shards.

    Cells are recursively bisected along their principal axis, so each shard covers a compact
    region and a query probes only a few nearby shards, regardless of the total shard count.
    """

    def __init__(self, codebooks: Codebooks, cell_sizes: np.ndarray, shard_rows: int):
        self.codebooks = codebooks
        self.cell_sizes = cell_sizes
        self.shard_rows = shard_rows
        order = self._arranged(np.flatnonzero(cell_sizes), 0)
        self.cell_starts = np.zeros_like(cell_sizes)
        self.cell_starts[order] = sizes_to_offsets(cell_sizes[order])[:-1]

    def reach(self, query: np.ndarray, n_candidates: int) -> tuple[float, np.ndarray]:
        """Return the smallest radius (summed distance) covering ``n_candidates`` entries, and the shards to probe."""
        cells, radius = [], math.inf
        for cost, cell in self.codebooks.traverse(query):
            if cost > radius:
                break
            if size := self.cell_sizes.item(cell):
                cells.append(cell)
                n_candidates -= size
                if n_candidates <= 0:
                    radius = cost
        first_shards = self.cell_starts[cells] // self.shard_rows
        last_shards = (
            self.cell_starts[cells] + self.cell_sizes[cells] - 1
        ) // self.shard_rows
        return radius, np.unique(ranges(first_shards, last_shards - first_shards + 1))

    def depths(self, query: np.ndarray, cells: np.ndarray) -> list[int]:
        """Return the number of entries a traversal visits before reaching each given cell."""
        costs = np.add.outer(*self.codebooks.half_distances(query)).ravel()
        return [
            int(self.cell_sizes[costs <= costs[cell]].sum() - self.cell_sizes[cell])
            for cell in cells
        ]

    def _arranged(self, cells: np.ndarray, start: int) -> np.ndarray:
        """Order cells by recursive bisection at shard boundaries. ``start`` is the offset of their first entry."""
        if len(cells) <= 4 or self.cell_sizes[cells].sum() < 1.5 * self.shard_rows:
            return cells
        cells = cells[
            np.argsort(
                self.codebooks.along_widest(cells, self.cell_sizes[cells]),
                kind="stable",
            )
        ]
        ends = start + np.cumsum(self.cell_sizes[cells])
        shard_boundary = (
            round((start + ends[-1]) / 2 / self.shard_rows) * self.shard_rows
        )
        split = min(max(ends.searchsorted(shard_boundary, "right"), 1), len(cells) - 1)
        return np.concatenate(
            [
                self._arranged(cells[:split], start),
                self._arranged(cells[split:], ends[split - 1]),
            ]
        )


def prune_candidates(
    queries: np.ndarray, vectors: np.ndarray, mask: np.ndarray, k: int
) -> np.ndarray:
    """Narrow ``mask[query, vector]`` to the vectors that may be among each query's ``k`` nearest neighbours.

    A single matrix product estimates all squared distances. A vector is pruned only if ``k`` others are
    closer even with worst-case rounding error, so pruning does not change the result of ``exact_top_k``.
    """
    if len(vectors) <= k:
        return mask
    with np.errstate(over="ignore", invalid="ignore"):
        norms = np.add.outer(np.vecdot(queries, queries), np.vecdot(vectors, vectors))
        estimates = norms - 2 * queries @ vectors.T
        error_bounds = (
            norms * (8 * (vectors.shape[1] + 2) * np.finfo(float).eps)
            + np.finfo(float).tiny
        )
        thresholds = np.partition(
            np.where(mask, estimates + error_bounds, np.inf), k - 1, axis=1
        )[:, k - 1, None]
        return mask & ~(estimates - error_bounds > thresholds)


def exact_top_k(
    query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and exact Euclidean distances of the ``k`` nearest vectors, breaking ties by smaller id."""
    differences = vectors - query
    distances = np.sqrt(np.square(differences, out=differences).sum(axis=1))
    indices = (
        np.flatnonzero(distances <= np.partition(distances, k - 1)[k - 1])
        if len(ids) > k
        else np.arange(len(ids))
    )
    top_k = indices[np.lexsort([ids[indices], distances[indices]])[:k]]
    return top_k, distances[top_k]


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    norms = np.square(centroids).sum(axis=1)
    blocks = np.array_split(points, len(points) // BLOCK_ROWS + 1)
    return np.concatenate(
        [np.argmin(norms - 2 * block @ centroids.T, axis=1) for block in blocks]
    )


def _k_means(
    points: np.ndarray, n_centroids: int, rng: np.random.Generator, iterations: int = 12
) -> np.ndarray:
    centroids = rng.permutation(np.unique(points, axis=0))[:n_centroids]
    for _ in range(iterations):
        labels = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids = sums[counts > 0] / counts[counts > 0, None]
    return centroids
