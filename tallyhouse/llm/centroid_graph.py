"""In-memory part of the vector index: balanced centroids and a nearest-neighbor search graph.

All vectors are L2-normalized, and the metric is cosine distance (1 - cosine similarity).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BISECTION_ITERATIONS = 6
_NUM_NEAREST_EDGES = 14
_NUM_RANDOM_EDGES = 1
_CELLS_PER_BATCH = 2**21


def fit_balanced_centroids(
    sample: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Compute the centroids of ``num_clusters`` equal-sized clusters by recursive bisection."""
    if num_clusters == 1:
        centroid = sample.sum(axis=0, keepdims=True)
        return centroid / np.linalg.norm(centroid) if centroid.any() else sample[:1]
    num_left_clusters = num_clusters // 2
    split_index = len(sample) * num_left_clusters // num_clusters
    direction = rng.standard_normal(sample.shape[1], np.float32)
    for _ in range(_BISECTION_ITERATIONS):
        left, right = np.split(
            sample[np.argsort(sample @ direction, kind="stable")], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    splits = (left, num_left_clusters), (right, num_clusters - num_left_clusters)
    return np.concatenate([fit_balanced_centroids(*split, rng) for split in splits])


@dataclass(frozen=True)
class CentroidGraph:
    """Proximity graph for approximate nearest-neighbor search over centroids.

    Each centroid has edges to its nearest neighbors, a random centroid and the next centroid in a
    ring, which keeps the graph connected.
    """

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray, rng: np.random.Generator) -> CentroidGraph:
        """Build the graph from the given centroids."""
        num_centroids = len(centroids)
        batches = np.array_split(
            centroids, num_centroids * num_centroids // _CELLS_PER_BATCH + 1
        )
        knn_edges = [
            np.argsort(-batch @ centroids.T)[:, 1 : _NUM_NEAREST_EDGES + 1].copy()
            for batch in batches
        ]
        random_edges = rng.integers(
            num_centroids, size=(num_centroids, _NUM_RANDOM_EDGES)
        )
        ring_edges = np.roll(np.arange(num_centroids), -1)
        return cls(
            centroids,
            np.column_stack([np.concatenate(knn_edges), random_edges, ring_edges]),
        )

    def nearest(
        self, vectors: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the ``beam_width`` nearest centroids by beam search; return IDs and distances."""
        beam_width = min(beam_width, len(self.centroids))
        num_cells = (
            max(beam_width, self.links.shape[1] * (beam_width // 8 + 1)) * vectors.size
        )
        batches = np.array_split(
            vectors.astype(np.float32), num_cells // _CELLS_PER_BATCH + 1
        )
        results = [self._search(batch, beam_width) for batch in batches if len(batch)]
        return tuple(map(np.concatenate, zip(*results)))

    def _search(
        self, vectors: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized beam search, expanding the closest unvisited centroids at each step."""
        entry_points = np.arange(beam_width) * len(self.centroids) // beam_width
        beams = np.tile(entry_points, (len(vectors), 1))
        distances = self._distances(vectors, beams)
        visited = np.zeros(beams.shape, bool)
        while len(active_rows := np.flatnonzero(~visited.all(axis=1))):
            beam = beams[active_rows]
            beam_distances = distances[active_rows]
            beam_visited = visited[active_rows]
            frontier = np.argsort(
                np.where(beam_visited, np.inf, beam_distances), axis=1
            )[:, : beam_width // 8 + 1]
            np.put_along_axis(beam_visited, frontier, True, axis=1)
            neighbors = self.links[np.take_along_axis(beam, frontier, axis=1)].reshape(
                len(active_rows), -1
            )

            beam = np.hstack([beam, neighbors])
            beam_distances = np.hstack(
                [beam_distances, self._distances(vectors[active_rows], neighbors)]
            )
            beam_visited = np.hstack([beam_visited, np.zeros(neighbors.shape, bool)])
            beam_distances[_duplicate_mask(beam)] = np.inf
            top_indices = np.argsort(beam_distances, axis=1, kind="stable")[
                :, :beam_width
            ]
            for state, candidates in (
                (beams, beam),
                (distances, beam_distances),
                (visited, beam_visited),
            ):
                state[active_rows] = np.take_along_axis(candidates, top_indices, axis=1)
        return beams, distances

    def _distances(self, vectors: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.maximum(
            1 - np.einsum("vd,vnd->vn", vectors, self.centroids[nodes]), 1e-6
        )


def _duplicate_mask(rows: np.ndarray) -> np.ndarray:
    """Return a mask of the duplicate values in each row, excluding first occurrences."""
    order = np.argsort(rows, axis=1, kind="stable")
    is_duplicate = np.zeros(rows.shape, bool)
    np.put_along_axis(
        is_duplicate, order[:, 1:], np.diff(np.take_along_axis(rows, order, 1)) == 0, 1
    )
    return is_duplicate
