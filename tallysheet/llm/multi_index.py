"""Codebooks and cell traversal for an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised independently. A cell is a pair of centroids, so ``K`` centroids per half give
``K * K`` cells, and the squared distance to a cell is the sum of the squared distances to its two centroids.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 12
_ROW_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Codebooks:
    """Two equal-sized codebooks, one per vector half. Centroid pair ``(i, j)`` maps to cell ``i * size + j``."""

    halves: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, size: int) -> "Codebooks":
        """Run k-means on each vector half. ``sample`` must be shuffled, as its first rows initialise the centroids."""
        return cls(
            tuple(_fit_kmeans(half, size) for half in np.array_split(sample, 2, axis=1))
        )

    @property
    def size(self) -> int:
        return len(self.halves[0])

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first_codes, second_codes = map(
            _find_nearest_centroids, np.array_split(vectors, 2, axis=1), self.halves
        )
        return first_codes * self.size + second_codes

    def distances(self, vector: np.ndarray) -> list[np.ndarray]:
        """Return the squared distances from each half of ``vector`` to the centroids of its codebook."""
        pairs = zip(np.array_split(vector, 2), self.halves)
        return [((centroids - half) ** 2).sum(axis=1) for half, centroids in pairs]

    def traverse(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all cells by ascending distance. The heap holds only the frontier, so stopping early is cheap."""
        first_sorted, second_sorted = (
            sorted(zip(dists.tolist(), range(self.size)))
            for dists in self.distances(vector)
        )
        size = self.size
        frontier = [(first_sorted[0][0] + second_sorted[0][0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield first_sorted[i][1] * size + second_sorted[j][1]
            if j + 1 < size:
                heapq.heappush(
                    frontier, (first_sorted[i][0] + second_sorted[j + 1][0], i, j + 1)
                )
            if j == 0 and i + 1 < size:
                heapq.heappush(
                    frontier, (first_sorted[i + 1][0] + second_sorted[0][0], i + 1, 0)
                )


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.split(points, range(_ROW_BATCH_SIZE, len(points), _ROW_BATCH_SIZE))
    return np.concatenate(
        [
            ((centroids**2).sum(axis=1) - 2 * batch @ centroids.T).argmin(axis=1)
            for batch in batches
        ]
    )


def _fit_kmeans(points: np.ndarray, n_clusters: int) -> np.ndarray:
    centroids = points[:n_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        order = np.argsort(labels, kind="stable")
        cluster_ids, starts, counts = np.unique(
            labels[order], return_index=True, return_counts=True
        )
        centroids[cluster_ids] = (
            np.add.reduceat(points[order], starts) / counts[:, None]
        )
    return centroids
