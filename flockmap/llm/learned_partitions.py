"""Learned partitioning of a vector space (Dong, Indyk, Razenshteyn and Wagner, 2020).

The k-NN graph of a sample is split into balanced partitions, cutting as few edges as possible. A
softmax classifier then predicts from a vector's direction which partitions contain its neighbors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from flockmap.functions.arrays import chunk_slices

GRAPH_NEIGHBORS = 12
_GRAPH_CELLS = 1 << 22
_DIFFUSION_STEPS = 24
_SWAP_ROUNDS = 12
_TRAINING_STEPS = 60
_LEARNING_RATE = 0.05


@dataclass(frozen=True)
class PartitionRouter:
    """A softmax classifier that routes vectors to partitions by direction."""

    weights: np.ndarray
    bias: np.ndarray

    @property
    def n_partitions(self) -> int:
        return len(self.bias)

    def odds(self, vectors: np.ndarray) -> np.ndarray:
        """Return the partition logits (unnormalized log probabilities) for each vector."""
        return normalize_vectors(vectors) @ self.weights + self.bias

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions by descending probability for each vector."""
        return np.argsort(-self.odds(vectors), axis=1, kind="stable")


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors of any magnitude to unit length."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_router(sample: np.ndarray, n_partitions: int) -> PartitionRouter:
    """Partition the sample's k-NN graph and fit a router to predict the neighbors' partitions."""
    if n_partitions == 1:
        return PartitionRouter(np.zeros((sample.shape[1], 1)), np.zeros(1))
    points = normalize_vectors(sample).astype(np.float32)
    neighbors = build_neighbor_graph(points, GRAPH_NEIGHBORS)
    labels = partition_graph(points, neighbors, n_partitions)
    soft_labels = np.zeros((len(points), n_partitions), np.float32)
    np.add.at(
        soft_labels,
        (np.arange(len(points))[:, None], labels[neighbors]),
        1 / neighbors.shape[1],
    )
    return _fit_softmax(points, soft_labels)


def build_neighbor_graph(points: np.ndarray, n_neighbors: int) -> np.ndarray:
    """Return the unsorted indices of each point and its ``n_neighbors`` nearest by cosine."""
    kth = max(len(points) - n_neighbors - 1, 0)
    chunks = chunk_slices(len(points), _GRAPH_CELLS // len(points))
    return np.vstack(
        [
            np.argpartition(points[chunk] @ points.T, kth)[:, kth:].copy()
            for chunk in chunks
        ]
    )


def partition_graph(
    points: np.ndarray, neighbors: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Assign points to partitions by recursive bisection; partition sizes differ by at most one."""
    edges = np.stack(
        [np.repeat(np.arange(len(points)), neighbors.shape[1]), neighbors.ravel()]
    )
    edges = edges[:, edges[0] != edges[1]]
    labels = np.zeros(len(points), np.int64)
    stack = [(np.arange(len(points)), np.hstack([edges, edges[::-1]]), n_partitions)]
    while stack:
        members, edges, n_subpartitions = stack.pop()
        if n_subpartitions == 1 or len(members) < 2:
            continue
        n_lower = n_subpartitions // 2
        is_upper = _bisect(
            points[members], edges, len(members) * n_lower // n_subpartitions
        )
        labels[members[is_upper]] += n_lower
        for side, n_side in (
            (~is_upper, n_lower),
            (is_upper, n_subpartitions - n_lower),
        ):
            subgraph_edges = (np.cumsum(side) - 1)[edges[:, side[edges].all(axis=0)]]
            stack.append((members[side], subgraph_edges, n_side))
    return labels


def _bisect(points: np.ndarray, edges: np.ndarray, n_lower: int) -> np.ndarray:
    """Bisect the graph with ``n_lower`` points on the lower side and return the upper side's mask.

    The projection onto the principal axis is diffused along the edges to approximate the Fiedler
    vector, then split by rank. The cut is reduced by swapping points that have more neighbors on
    the opposite side than on their own.
    """
    (source, target), n_points = edges, len(points)
    centered = points - points.mean(axis=0)
    projection = centered @ np.linalg.eigh(centered.T @ centered)[1][:, -1]
    degree = np.bincount(source, minlength=n_points)
    for _ in range(_DIFFUSION_STEPS):
        projection = (
            projection + np.bincount(source, projection[target], n_points)
        ) / (degree + 1)
        projection -= projection.mean()
    side = np.ones(n_points)
    side[np.argsort(projection, kind="stable")[:n_lower]] = -1
    for _ in range(_SWAP_ROUNDS):
        gain = -side * np.bincount(source, side[target], n_points)
        gain_order = np.argsort(-gain, kind="stable")
        n_pairs = min(n_lower, n_points - n_lower)
        pairs = np.stack(
            [gain_order[side[gain_order] == sign][:n_pairs] for sign in (-1, 1)]
        )
        # Gains are not independent, so apply only the top half of positive-gain swaps per round.
        side[pairs[:, : (np.count_nonzero(gain[pairs].sum(axis=0) > 0) + 1) // 2]] *= -1
    return side > 0


def _fit_softmax(points: np.ndarray, soft_labels: np.ndarray) -> PartitionRouter:
    """Minimize the cross entropy with Adam, on centered and scaled inputs."""
    center = points.mean(axis=0)
    scale = max(float((points - center).std()), 1e-6)
    inputs = np.hstack(
        [(points - center) / scale, np.ones((len(points), 1), np.float32)]
    )
    weights, moment1, moment2 = np.zeros(
        (3, inputs.shape[1], soft_labels.shape[1]), np.float32
    )
    for step in range(1, _TRAINING_STEPS + 1):
        logits = inputs @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        grad = (
            inputs.T
            @ (exp_logits / exp_logits.sum(axis=1, keepdims=True) - soft_labels)
            / len(inputs)
        )
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        denominator = np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8
        weights -= _LEARNING_RATE * moment1 / (1 - 0.9**step) / denominator
    coefficients = weights[:-1].astype(np.float64) / scale
    return PartitionRouter(coefficients, weights[-1] - center @ coefficients)
