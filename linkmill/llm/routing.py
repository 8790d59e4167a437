"""Learn a partitioning of a vector space from a sample (Dong, Indyk, Razenshteyn, Wagner, 2020).

The sample's k-NN graph is split into balanced partitions with a small edge cut. A small neural
network is then trained to predict, from a vector's direction, which partitions hold its neighbours.
"""

import math
from collections.abc import Sequence

import numpy as np

from linkmill.llm.arrays import positions_in_runs

# Maximum deviation of a partition's size from the mean, as a fraction of the mean.
MAX_IMBALANCE = 0.1

_REFINEMENTS = 40
_HIDDEN_UNITS = 128
_STEPS = 800
_BATCH_ROWS = 256
_LEARNING_RATE = 0.01


def rms_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to a root mean square of 1. Vectors must be non-zero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.sqrt(np.mean(scaled**2, axis=1, keepdims=True))).astype(
        np.float32
    )


def assign_balanced_partitions(
    points: np.ndarray, neighbours: np.ndarray, n_parts: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each point to a partition so that most of its ``neighbours`` share that partition.

    Partitions are initialized with median splits. Points then move to the partition they have the
    most edges to, in descending order of gain and subject to the partition size limits.
    """
    n, point_ids = len(points), np.arange(len(points))
    labels = np.zeros(n, np.int64)
    for label, members in enumerate(_median_splits(points, point_ids, n_parts)):
        labels[members] = label
    min_size = int((1 - MAX_IMBALANCE) * n / n_parts)
    max_size = math.ceil((1 + MAX_IMBALANCE) * n / n_parts)
    src = np.repeat(point_ids, neighbours.shape[1])
    dst = neighbours.ravel()
    src, dst = np.concatenate([src, dst]), np.concatenate([dst, src])
    for _ in range(_REFINEMENTS):
        edge_counts = np.zeros((n, n_parts), np.int32)
        np.add.at(edge_counts.ravel(), src * n_parts + labels[dst], np.int32(1))
        targets = edge_counts.argmax(axis=1)
        gains = edge_counts[point_ids, targets] - edge_counts[point_ids, labels]
        # Move only a random subset; moving all points at once would make neighbours oscillate.
        to_move = np.flatnonzero((gains > 0) & (rng.random(n) < 0.5))
        sizes = np.bincount(labels, minlength=n_parts)
        for part_ids, max_moves in (targets, max_size - sizes), (
            labels,
            sizes - min_size,
        ):
            to_move = to_move[np.lexsort((-gains[to_move], part_ids[to_move]))]
            to_move = to_move[
                positions_in_runs(part_ids[to_move]) < max_moves[part_ids[to_move]]
            ]
        labels[to_move] = targets[to_move]
    return labels


def train_router(
    points: np.ndarray,
    neighbour_labels: np.ndarray,
    n_parts: int,
    rng: np.random.Generator,
) -> list[np.ndarray]:
    """Fit a network to each row's ``neighbour_labels`` distribution with Adam; return its weights."""
    params = []
    for shape in (points.shape[1], _HIDDEN_UNITS), (_HIDDEN_UNITS, n_parts):
        params.append(rng.standard_normal(shape, np.float32) / math.sqrt(shape[0]))
        params.append(np.zeros(shape[1], np.float32))
    moments = [np.zeros((2, *param.shape), np.float32) for param in params]
    for step in range(1, _STEPS + 1):
        batch = rng.integers(len(points), size=_BATCH_ROWS)
        gradients = _gradients(params, points[batch], neighbour_labels[batch])
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * math.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, (mean, mean_square), gradient in zip(
            params, moments, gradients, strict=True
        ):
            mean += 0.1 * (gradient - mean)
            mean_square += 0.001 * (gradient**2 - mean_square)
            param -= step_size * mean / (np.sqrt(mean_square) + 1e-8)
    return params


def predict_top_partitions(
    params: Sequence[np.ndarray], vectors: np.ndarray, n: int
) -> np.ndarray:
    """Return the ``n`` partitions most likely to hold each vector's neighbours, best first."""
    _, logits = _forward_pass(params, rms_normalize(vectors))
    return np.argsort(-logits, axis=1, kind="stable")[:, :n]


def _median_splits(
    points: np.ndarray, members: np.ndarray, n_parts: int
) -> list[np.ndarray]:
    if n_parts == 1:
        return [members]
    centred = points[members] - points[members].mean(axis=0)
    principal_axis = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
    ordered = members[np.argsort(centred @ principal_axis, kind="stable")]
    n_left = n_parts // 2
    left, right = np.split(ordered, [len(members) * n_left // n_parts])
    return _median_splits(points, left, n_left) + _median_splits(
        points, right, n_parts - n_left
    )


def _forward_pass(
    params: Sequence[np.ndarray], points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = params
    hidden = np.maximum(points @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _gradients(
    params: Sequence[np.ndarray], points: np.ndarray, neighbour_labels: np.ndarray
) -> list[np.ndarray]:
    """Return the gradient of the cross-entropy loss with respect to each parameter array."""
    hidden, logits = _forward_pass(params, points)
    grad_logits = np.exp(np.maximum(logits - logits.max(axis=1, keepdims=True), -30))
    grad_logits /= grad_logits.sum(axis=1, keepdims=True)
    for labels in neighbour_labels.T:
        grad_logits[np.arange(len(points)), labels] -= 1 / neighbour_labels.shape[1]
    grad_hidden = grad_logits @ params[2].T * (hidden > 0)
    return [
        points.T @ grad_hidden,
        grad_hidden.sum(0),
        hidden.T @ grad_logits,
        grad_logits.sum(0),
    ]
