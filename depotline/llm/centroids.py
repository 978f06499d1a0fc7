"""In-memory part of the vector index: balanced centroids and a neighbor graph to search them.

All vectors are unit-normalized, so the squared distance is 2 - 2 * dot product.
"""

from dataclasses import dataclass

import numpy as np

SPLIT_STEPS = 8
REFINEMENT_STEPS = 2
GRAPH_DEGREE = 24
BEAM_WIDTH = 16
POINTS_PER_BATCH = 512

# Number of nearest posting lists that are always probed. The last of them sets the reference
# distance, since the nearest may be close by chance or because it contains the query itself.
INITIAL_PROBES = 4

# Lower bound that keeps distance ratios finite and distances above float32 rounding error.
MIN_DISTANCE = 1e-6


@dataclass(frozen=True)
class CentroidGraph:
    """One centroid per posting list, with the ids of its neighboring lists in ``links``."""

    centroids: np.ndarray
    links: np.ndarray

    def assign(
        self, points: np.ndarray, replicas: int, ratio: float | np.ndarray
    ) -> np.ndarray:
        """Return each point's posting lists, nearest first, with -1 in unused ``replicas`` slots.

        A point near a boundary is also replicated to lists within ``ratio`` times the distance of
        its nearest list. A candidate is skipped if an already assigned list is closer to it than
        the point is. An array of ratios returns one assignment matrix per ratio.
        """
        replicas = min(replicas, len(self.centroids))
        list_ids, distances = _find_nearest_centroids(points, self.centroids, replicas)
        is_assigned = distances <= np.multiply.outer(ratio, distances[:, :1])
        for rank in range(1, replicas):
            for prev_rank in range(rank):
                products = (
                    self.centroids[list_ids[:, rank]]
                    * self.centroids[list_ids[:, prev_rank]]
                )
                is_covered = 2 - 2 * products.sum(axis=1) < distances[:, rank]
                is_assigned[..., rank] &= ~(is_assigned[..., prev_rank] & is_covered)
        return np.where(is_assigned, list_ids, -1)

    def ratios(self, points: np.ndarray) -> np.ndarray:
        """Return each point's distance to every list, relative to its farthest initial probe."""
        distances = np.maximum(2 - 2 * points @ self.centroids.T, MIN_DISTANCE)
        return distances / np.sort(distances)[:, :INITIAL_PROBES][:, -1:]

    def search(
        self, query: np.ndarray, ratio: float, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search and return the visited lists and their distances, nearest first.

        The search expands the ``beam`` nearest lists visited so far, plus any within ``ratio``
        times the distance of the farthest initial probe.
        """
        is_visited, is_expanded = np.zeros((2, len(self.centroids)), bool)
        visited, distances = np.zeros(0, int), np.zeros(0)
        new_ids = np.arange(0, len(self.centroids), -(-len(self.centroids) // beam))
        while True:
            is_visited[new_ids] = True
            visited = np.append(visited, new_ids)
            new_distances = np.maximum(
                2 - 2 * self.centroids[new_ids] @ query, MIN_DISTANCE
            )
            distances = np.append(distances, new_distances)
            order = np.argsort(distances, kind="stable")
            visited = visited[order]
            distances = distances[order]
            candidates = visited[: max(beam, count_lists_to_probe(distances, ratio))]
            frontier = candidates[~is_expanded[candidates]]
            if not is_expanded[visited[:beam]].all():
                frontier = frontier[:beam]
            if not len(frontier):
                return visited, distances
            is_expanded[frontier] = True
            neighbors = np.unique(self.links[frontier])
            new_ids = neighbors[~is_visited[neighbors]]


def count_lists_to_probe(distances: np.ndarray, ratio: float) -> int:
    """Return the number of posting lists to probe, given their sorted distances."""
    max_distance = ratio * distances[:INITIAL_PROBES][-1]
    return max(np.searchsorted(distances, max_distance, "right"), INITIAL_PROBES)


def fit_centroid_graph(points: np.ndarray, num_clusters: int) -> CentroidGraph:
    """Split the distinct points into balanced clusters and link each to its nearest neighbors."""
    points = np.unique(points, axis=0)
    clusters = balanced_clusters(points, max(min(num_clusters, len(points)), 1))
    centroids = np.array([_unit_centroid(cluster) for cluster in clusters], np.float32)
    # Deeper splits cannot undo an earlier one, so reassign misplaced points with k-means steps.
    for _ in range(REFINEMENT_STEPS):
        sums = centroids * np.float32(1e-6)
        np.add.at(sums, _find_nearest_centroids(points, centroids, 1)[0][:, 0], points)
        centroids = sums / np.maximum(
            np.linalg.norm(sums, axis=1, keepdims=True), 1e-12
        )
    neighbors, _ = _find_nearest_centroids(
        centroids, centroids, min(GRAPH_DEGREE + 1, len(centroids))
    )
    # A ring through all lists keeps the graph connected even when its regions are far apart.
    ring_edges = [np.roll(np.arange(len(centroids)), step) for step in (-1, 1)]
    return CentroidGraph(centroids, np.column_stack([neighbors, *ring_edges]))


def balanced_clusters(points: np.ndarray, num_clusters: int) -> list[np.ndarray]:
    """Recursively bisect with 2-means, shifting each boundary to keep cluster sizes equal."""
    if num_clusters == 1:
        return [points]
    num_left = num_clusters // 2
    split_index = len(points) * num_left // num_clusters
    axis = points[-1] - points[0]
    for _ in range(SPLIT_STEPS):
        order = np.argsort(points @ axis, kind="stable")
        left = points[order[:split_index]]
        right = points[order[split_index:]]
        axis = right.mean(axis=0) - left.mean(axis=0)
    return balanced_clusters(left, num_left) + balanced_clusters(
        right, num_clusters - num_left
    )


def _unit_centroid(cluster: np.ndarray) -> np.ndarray:
    total = cluster.sum(axis=0)
    return total / max(np.linalg.norm(total), 1e-12)


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and distances of each point's ``k`` nearest centroids, nearest first."""
    list_ids = np.zeros((len(points), k), np.int32)
    distances = np.zeros((len(points), k))
    for start in range(0, len(points), POINTS_PER_BATCH):
        batch = slice(start, start + POINTS_PER_BATCH)
        similarities = points[batch] @ centroids.T
        for rank in range(k):
            best = np.arange(len(similarities)), similarities.argmax(axis=1)
            list_ids[batch, rank], distances[batch, rank] = (
                best[1],
                2 - 2 * similarities[best],
            )
            similarities[best] = -np.inf
    return list_ids, np.maximum(distances, 0)
