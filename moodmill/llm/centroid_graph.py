"""Balanced clustering and a neighbour graph for approximate nearest-centroid search."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

GRAPH_DEGREE = 24
VALUES_PER_BATCH = 2**20


def fit_balanced_centroids(
    points: np.ndarray, n_clusters: int, seed: int
) -> np.ndarray:
    """Fit centroids by bisecting k-means, choosing splits that keep cluster sizes balanced."""
    rng = np.random.default_rng(seed)
    centroids = []
    stack = [(points, n_clusters)]
    while stack:
        members, k = stack.pop()
        if k == 1:
            centroids.append(members.mean(axis=0))
            continue
        left_size = len(members) * (k // 2) // k
        direction = rng.standard_normal(members.shape[1])
        for _ in range(8):
            order = np.argpartition(members @ direction, left_size)
            left = members[order[:left_size]]
            right = members[order[left_size:]]
            direction = right.mean(axis=0) - left.mean(axis=0)
        stack += [(left, k // 2), (right, k - k // 2)]
    return np.array(centroids)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return exact squared Euclidean distances along the last axis of two arrays."""
    diff = left - right
    return np.einsum("...i,...i->...", diff, diff)


@dataclass(frozen=True)
class CentroidGraph:
    """A nearest-neighbour graph. Each centroid also links to the next, so all are reachable."""

    centroids: np.ndarray
    neighbors: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> CentroidGraph:
        count = len(centroids)
        squared_norms = (centroids**2).sum(axis=1)
        degree = min(GRAPH_DEGREE, count)
        batch_size = VALUES_PER_BATCH // count + 1
        neighbors = []
        for start in range(0, count, batch_size):
            batch_ids = np.arange(start, min(start + batch_size, count))
            distances = squared_norms - 2 * centroids[batch_ids] @ centroids.T
            distances[batch_ids - start, batch_ids] = np.inf
            distances[batch_ids - start, (batch_ids + 1) % count] = -np.inf
            neighbors.append(
                np.argpartition(distances, degree - 1, axis=1)[:, :degree].copy()
            )
        return cls(centroids, np.concatenate(neighbors).astype(np.int32))

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``width`` nearest centroids found per vector and their squared distances."""
        width = min(width, len(self.centroids))
        per_vector = max(
            len(self.centroids) // 8, max(width, GRAPH_DEGREE) * vectors.shape[1]
        )
        step = VALUES_PER_BATCH // per_vector + 1
        results = [
            self._search(vectors[i : i + step], width)
            for i in range(0, len(vectors), step)
        ]
        return tuple(map(np.concatenate, zip(*results)))

    def _search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorised best-first search until every vector's beam is fully expanded."""
        entry_points = np.arange(width) * len(self.centroids) // width
        beam = np.tile(entry_points, (len(vectors), 1))
        distances = squared_distances(vectors[:, None], self.centroids[entry_points])
        unexpanded = distances.copy()
        visited = np.zeros((len(vectors), len(self.centroids)), bool)
        visited[:, entry_points] = True
        active = np.arange(len(vectors) if width < len(self.centroids) else 0)
        while len(active):
            best = unexpanded[active].argmin(axis=1)
            unexpanded[active, best] = np.inf
            neighbors = self.neighbors[beam[active, best]]
            row, col = np.nonzero(~visited[active[:, None], neighbors])
            visited[active[:, None], neighbors] = True
            new_dists = np.full(neighbors.shape, np.inf)
            unvisited = self.centroids[neighbors[row, col]]
            new_dists[row, col] = squared_distances(vectors[active[row]], unvisited)
            top_k = np.argpartition(
                np.hstack([distances[active], new_dists]), width - 1
            )[:, :width]
            for state, new in (
                (beam, neighbors),
                (distances, new_dists),
                (unexpanded, new_dists),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], new]), top_k, axis=1
                )
            active = active[np.isfinite(unexpanded[active]).any(axis=1)]
        order = np.lexsort((beam, distances))
        return np.take_along_axis(beam, order, 1), np.take_along_axis(
            distances, order, 1
        )
