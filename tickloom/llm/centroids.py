"""The in-memory part of a posting-list index: balanced centroids and their neighbour graph.

All distances are squared Euclidean distances.
"""

from collections.abc import Iterator

import numpy as np

_SPLIT_ITERATIONS = 8
# Centroids are closer to each other than to the points, so the neighbourhood rule is relaxed.
_MIN_SEPARATION = 0.25
_CELLS_PER_MATRIX = 2**21
_PAIRS_PER_STEP = 2**13


class CentroidGraph:
    """A nearest-neighbour graph over the centroids of a balanced clustering of a sample.

    Centroid ids follow the order of the recursive splits, so posting lists with adjacent ids are
    close together in vector space.
    """

    def __init__(self, sample: np.ndarray, num_lists: int, degree: int = 24):
        clusters = _balanced_clusters(
            sample, min(num_lists, len(sample)), np.random.default_rng(0)
        )
        means = np.array([cluster.mean(axis=0) for cluster in clusters], np.float32)
        means = means[np.sort(np.unique(means, axis=0, return_index=True)[1])]
        # Keep only centroids with at least one assigned vector, so no posting list is empty.
        self.centroids = means[np.unique(_find_k_nearest(sample, means, 1)[0])]
        num_centroids = len(self.centroids)
        nearest_ids, _ = _find_k_nearest(self.centroids, self.centroids, degree + 1)
        ring_neighbours = (np.arange(num_centroids)[:, None] + [-1, 1]) % num_centroids
        self._neighbours = np.hstack([nearest_ids, ring_neighbours])
        self._entries = np.unique(
            np.linspace(0, num_centroids - 1, degree).astype(np.intp)
        )

    def lists_for(
        self, points: np.ndarray, replicas: int, closure: float
    ) -> np.ndarray:
        """Return each point's posting list ids, nearest first, with -1 in unused slots.

        A boundary point is replicated to lists within ``closure`` times the distance to its nearest
        centroid. A list is skipped if it is much closer to an already selected list than to the
        point, since a query would probe both or neither.
        """
        list_ids, distances = _find_k_nearest(points, self.centroids, replicas)
        selected = distances <= closure * distances[:, :1]
        for rank in range(1, list_ids.shape[1]):
            for prior_rank in range(rank):
                separation = _pair_distances(
                    self.centroids,
                    list_ids[:, rank],
                    self.centroids,
                    list_ids[:, prior_rank],
                )
                selected[:, rank] &= ~selected[:, prior_rank] | (
                    separation >= _MIN_SEPARATION * distances[:, rank]
                )
        return np.where(selected, list_ids, -1)

    def ratios(self, queries: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
        """Return the minimum distance ratio at which each query probes one of its ``list_ids``."""
        rows, slots = np.nonzero(list_ids >= 0)
        distances = np.full(list_ids.shape, np.inf)
        distances[rows, slots] = _pair_distances(
            queries, rows, self.centroids, list_ids[list_ids >= 0]
        )
        nearest_distances = _find_k_nearest(queries, self.centroids, 1)[1][:, 0]
        return distances.min(axis=1) / np.maximum(
            nearest_distances, np.finfo(np.float32).tiny
        )

    def probes(
        self, queries: np.ndarray, ratio: float, beam_width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ordered batches of query row indices paired with the posting list ids to probe.

        Starting from the entry points, the search expands every centroid that is among the
        ``beam_width`` nearest so far or within ``ratio`` times the nearest distance. Centroids that
        still qualify at convergence are probed, and the rest are pruned.
        """
        batch_size = max(_CELLS_PER_MATRIX // self._neighbours.size, 8)
        for start in range(0, len(queries), batch_size):
            rows, list_ids = np.nonzero(
                self._search(queries[start : start + batch_size], ratio, beam_width)
            )
            yield start + rows, list_ids

    def _search(self, queries: np.ndarray, ratio: float, beam_width: int) -> np.ndarray:
        distances = np.full((len(queries), len(self.centroids)), np.inf)
        expanded, reached = np.zeros((2, *distances.shape), bool)
        reached[:, self._entries] = True
        cutoff_rank = min(beam_width, len(self.centroids)) - 1
        while True:
            rows, list_ids = np.nonzero(reached & np.isinf(distances))
            distances[rows, list_ids] = _pair_distances(
                queries, rows, self.centroids, list_ids
            )
            beam_radius = np.partition(distances, cutoff_rank, axis=1)[:, cutoff_rank]
            radius = np.maximum(beam_radius, ratio * distances.min(axis=1))
            is_candidate = reached & (distances <= radius[:, None])
            rows, list_ids = np.nonzero(is_candidate & ~expanded)
            if not len(rows):
                return is_candidate
            expanded[rows, list_ids] = True
            reached[rows[:, None], self._neighbours[list_ids]] = True


def _balanced_clusters(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Cluster points with bisecting k-means, placing each split to balance the cluster sizes."""
    if num_clusters == 1:
        return [points]
    split = len(points) * (num_clusters // 2) // num_clusters
    direction = rng.standard_normal(points.shape[1], np.float32)
    for _ in range(_SPLIT_ITERATIONS):
        order = np.argpartition(points @ direction, split)
        left = points[order[:split]]
        right = points[order[split:]]
        direction = right.mean(axis=0) - left.mean(axis=0)
    halves = ((left, num_clusters // 2), (right, num_clusters - num_clusters // 2))
    return [cluster for half in halves for cluster in _balanced_clusters(*half, rng)]


def _find_k_nearest(
    points: np.ndarray, targets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's ``k`` nearest targets, nearest first."""
    k = min(k, len(targets))
    batch_size = max(_CELLS_PER_MATRIX // len(targets), 1)
    indices = np.empty((len(points), k), np.intp)
    distances = np.empty((len(points), k))
    targets = targets.astype(float)
    target_norms = (targets**2).sum(axis=1)
    for start in range(0, len(points), batch_size):
        rows = slice(start, start + batch_size)
        batch = points[rows].astype(float)
        partial_dists = target_norms - 2 * batch @ targets.T
        top_k = np.argpartition(partial_dists, k - 1, axis=1)[:, :k]
        indices[rows] = np.take_along_axis(
            top_k, np.take_along_axis(partial_dists, top_k, 1).argsort(1), 1
        )
        distances[rows] = (
            np.take_along_axis(partial_dists, indices[rows], 1)
            + (batch**2).sum(1)[:, None]
        )
    return indices, np.maximum(distances, 0)


def _pair_distances(
    points: np.ndarray,
    point_indices: np.ndarray,
    targets: np.ndarray,
    target_indices: np.ndarray,
) -> np.ndarray:
    distances = np.empty(len(point_indices))
    for start in range(0, len(point_indices), _PAIRS_PER_STEP):
        pairs = slice(start, start + _PAIRS_PER_STEP)
        diffs = points[point_indices[pairs]] - targets[target_indices[pairs]]
        distances[pairs] = np.einsum("ij,ij->i", diffs, diffs)
    return distances
