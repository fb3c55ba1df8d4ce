"""Vector space partitioning learned from a sample (Dong et al., 2020).

The sample's k-NN graph is split into balanced partitions with a small edge cut. A small classifier is then trained
to predict the partitions of each point's neighbours, which extends the partitioning to the whole space.
"""

from dataclasses import dataclass

import numpy as np

from tabletree.llm.arrays import run_offsets

MAX_IMBALANCE = 0.1

_SEEDING_PASSES = 6
_REFINING_PASSES = 20
_TRAINING_STEPS = 400
_BATCH_ROWS = 1024


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length, avoiding overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def partition_graph(
    points: np.ndarray,
    neighbours: np.ndarray,
    n_partitions: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Assign each point to a partition using size-constrained label propagation.

    Labels are initialized from balanced clusters. In each pass, a random half of the points may move to the partition
    they share the most edges with.
    """
    capacity = int(np.ceil((1 + MAX_IMBALANCE) * len(points) / n_partitions))
    centroids = points[rng.choice(len(points), n_partitions, replace=False)]
    for _ in range(_SEEDING_PASSES):
        labels = _assign_with_capacity(
            points @ centroids.T, np.full(n_partitions, capacity)
        )
        np.add.at(centroids, labels, points)
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True) + 1e-12

    sources = np.repeat(np.arange(len(points)), neighbours.shape[1])
    targets = neighbours.ravel()
    sources, targets = np.append(sources, targets), np.append(targets, sources)
    for _ in range(_REFINING_PASSES):
        edge_counts = np.zeros((len(points), n_partitions), np.float32)
        np.add.at(
            edge_counts.ravel(), sources * n_partitions + labels[targets], np.float32(1)
        )
        edge_counts[np.arange(len(points)), labels] += 0.5
        can_move = rng.random(len(points)) < 0.5
        labels[can_move] = _assign_with_capacity(
            edge_counts[can_move],
            capacity - np.bincount(labels[~can_move], minlength=n_partitions),
        )
    return labels


def _assign_with_capacity(scores: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Assign each row to its highest-scoring partition with `capacity` left. Higher-scoring rows take priority."""
    labels = np.empty(len(scores), np.int64)
    unassigned = np.arange(len(scores))
    while len(unassigned):
        choices = np.where(capacity > 0, scores[unassigned], -np.inf).argmax(axis=1)
        order = np.lexsort((-scores[unassigned, choices], choices))
        unassigned = unassigned[order]
        choices = choices[order]
        offsets = run_offsets(choices)
        accepted = (
            np.arange(len(order)) - np.repeat(offsets[:-1], np.diff(offsets))
            < capacity[choices]
        )
        labels[unassigned[accepted]] = choices[accepted]
        capacity = capacity - np.bincount(choices[accepted], minlength=len(capacity))
        unassigned = unassigned[~accepted]
    return labels


@dataclass(frozen=True)
class Router:
    """A softmax classifier that predicts which partitions contain a normalized vector's neighbours."""

    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        neighbour_labels: np.ndarray,
        n_partitions: int,
        rng: np.random.Generator,
    ) -> "Router":
        """Fit with AdaGrad, using the partition distribution in each row of `neighbour_labels` as soft labels."""
        mean = points.mean(axis=0)
        scale = max(float((points - mean).std()), 1e-6)
        inputs = np.column_stack(
            [(points - mean) / scale, np.ones(len(points), np.float32)]
        )
        weights = np.zeros((inputs.shape[1], n_partitions), np.float32)
        squared_grad_sum = np.full_like(weights, 1e-8)
        for _ in range(_TRAINING_STEPS):
            batch_indices = rng.integers(
                len(points), size=min(_BATCH_ROWS, len(points))
            )
            logits = inputs[batch_indices] @ weights
            errors = np.exp(logits - logits.max(axis=1, keepdims=True))
            errors /= errors.sum(axis=1, keepdims=True)
            flat_indices = (
                np.arange(len(batch_indices))[:, None] * n_partitions
                + neighbour_labels[batch_indices]
            )
            np.subtract.at(
                errors.ravel(),
                flat_indices.ravel(),
                np.float32(1 / neighbour_labels.shape[1]),
            )
            gradient = inputs[batch_indices].T @ errors / len(batch_indices)
            squared_grad_sum += gradient**2
            weights -= gradient / np.sqrt(squared_grad_sum * inputs.shape[1]) / 2
        return cls(weights[:-1] / scale, weights[-1] - mean @ weights[:-1] / scale)

    @property
    def parts(self) -> int:
        """The number of partitions."""
        return len(self.biases)

    def route(self, vectors: np.ndarray, top_k: int) -> np.ndarray:
        """Return the `top_k` partitions for each vector, in descending order of probability."""
        logits = l2_normalize(vectors) @ self.weights.astype(np.float64) + self.biases
        return np.argsort(-logits, axis=1, kind="stable")[:, :top_k].astype(np.int32)
