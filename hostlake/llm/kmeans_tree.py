"""A hierarchical k-means tree, small enough to broadcast to every task.

See Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High Dimensional Data" (2014).
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_STEPS = 10


@dataclass(frozen=True)
class KMeansTree:
    """A tree stored as per-node centroids and child ranges. Node 0 is the root, and leaves have no children."""

    centres: np.ndarray
    children: list[range]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int64)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            if children := self.children[node]:
                leaves[indices] = children.start + _nearest_centres(
                    vectors[indices], self.centres[children]
                )
                stack += (
                    (child, indices[leaves[indices] == child])
                    for child in np.unique(leaves[indices])
                )
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, using a priority queue keyed on centroid distance to ``query``."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if children := self.children[node]:
                distances = np.square(
                    self.centres[children.start : children.stop] - query
                ).sum(axis=1)
                for branch in zip(distances.tolist(), children, strict=True):
                    heapq.heappush(queue, branch)
            else:
                yield node


def build_kmeans_tree(sample: np.ndarray, branching: int, leaf_size: int) -> KMeansTree:
    """Recursively split the sample with k-means until each leaf has at most ``leaf_size`` distinct vectors."""
    rng = np.random.default_rng(0)
    node_points = [np.unique(sample, axis=0)]
    centres = [np.zeros(sample.shape[1])]
    children = []
    while len(children) < len(node_points):
        points, node_points[len(children)] = node_points[len(children)], None
        clusters = _run_kmeans(
            points, min(branching, -(-len(points) // leaf_size)), rng
        )
        children.append(range(len(node_points), len(node_points) + len(clusters)))
        node_points += clusters
        centres += (cluster.mean(axis=0) for cluster in clusters)
    return KMeansTree(np.array(centres), children)


def _run_kmeans(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return 2 to ``k`` clusters using Lloyd's algorithm, or an empty list if no split is needed or possible."""
    if k < 2:
        return []
    centres = rng.choice(points, k, replace=False)
    for _ in range(_LLOYD_STEPS):
        assignments = _nearest_centres(points, centres)
        clusters = [
            points[assignments == cluster_id] for cluster_id in np.unique(assignments)
        ]
        centres = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters if len(clusters) > 1 else []


def _nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (np.square(centres).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
