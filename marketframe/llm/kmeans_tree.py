"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, TPAMI 2014)."""

import heapq
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

_LLOYD_STEPS = 10

# Only vectors of very different magnitudes, which split off one at a time, approach this depth.
_MAX_DEPTH = 32


class _Fork(NamedTuple):
    centres: np.ndarray
    children: list["_Fork | int"]


class KMeansTree:
    """Recursively clusters a sample until each leaf has at most about `leaf_size` vectors.

    Leaf ids are assigned depth first, so leaves with close ids tend to be close in vector space.
    """

    def __init__(self, sample: np.ndarray, branching: int, leaf_size: int) -> None:
        rng, leaf_ids = np.random.default_rng(0), count()

        def build_node(points: np.ndarray, depth: int) -> _Fork | int:
            num_clusters = min(branching, -(-len(points) // leaf_size))
            if num_clusters < 2 or depth == _MAX_DEPTH:
                return next(leaf_ids)
            centroids = _fit_kmeans(points, num_clusters, rng)
            labels = _find_nearest_centroids(points, centroids)
            nonempty = np.unique(labels)
            return _Fork(
                centroids[nonempty],
                [build_node(points[labels == i], depth + 1) for i in nonempty],
            )

        self._root = build_node(np.unique(sample, axis=0), 0)
        self.leaves = next(leaf_ids)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id by following the nearest centroid at every internal node."""
        leaf_ids = np.empty(len(vectors), np.int32)
        stack = [(self._root, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            if isinstance(node, int):
                leaf_ids[indices] = node
            elif len(indices):
                labels = _find_nearest_centroids(vectors[indices], node.centres)
                stack += [
                    (child, indices[labels == i])
                    for i, child in enumerate(node.children)
                ]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all leaf ids, always expanding the queued node with the nearest centroid."""
        tiebreaker = count()
        queue = [(0.0, next(tiebreaker), self._root)]
        while queue:
            *_, node = heapq.heappop(queue)
            if isinstance(node, int):
                yield node
                continue
            distances = np.square(node.centres - query).sum(axis=1).tolist()
            for entry in zip(distances, tiebreaker, node.children, strict=False):
                heapq.heappush(queue, entry)


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin(
        np.square(centroids).sum(axis=1) - 2 * points @ centroids.T, axis=1
    )


def _fit_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), num_clusters, replace=False)]
    for _ in range(_LLOYD_STEPS):
        membership = np.eye(num_clusters)[_find_nearest_centroids(points, centroids)].T
        sizes = membership.sum(axis=1, keepdims=True)
        centroids = np.where(
            sizes > 0, membership @ points / np.maximum(sizes, 1), centroids
        )
    return centroids
