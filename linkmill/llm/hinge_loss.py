"""Linear SVM training on a bounded sample, with Platt scaling to turn margins into probabilities."""

from collections.abc import Sequence

import numpy as np

_MAX_EPOCHS = 100
_GRADIENT_TOLERANCE = 0.05


def fit_hinge(
    rows: Sequence[np.ndarray],
    labels: np.ndarray,
    scales: np.ndarray,
    cost: float,
    seed: int,
) -> tuple[np.ndarray, float]:
    """Fit the SVM weights and bias by dual coordinate descent (Hsieh et al., 2008).

    Each row is an array of feature indices, and its vector is their L2-normalized ``scales``.
    ``labels`` are -1 or 1, and ``cost`` trades off the hinge loss against regularization.
    """
    weights = np.zeros(len(scales))
    bias = 0.0
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(seed)
    all_indices = np.arange(len(rows))
    active = all_indices
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(active):
            vector = _l2_normalize(scales[rows[i]])
            gradient = labels[i] * (weights[rows[i]] @ vector + bias) - 1
            # Including the constant bias feature, a vector's squared norm is at most 2.
            delta = min(max(duals[i] - gradient / 2, 0), cost) - duals[i]
            if delta:
                duals[i] += delta
                weights[rows[i]] += delta * labels[i] * vector
                bias += delta * labels[i]
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < _GRADIENT_TOLERANCE and active is all_indices:
            break
        # Optimize over the support vectors until they converge, then recheck all rows.
        active = (
            all_indices if max_gradient < _GRADIENT_TOLERANCE else np.flatnonzero(duals)
        )
    return weights, float(bias)


def compute_margins(
    rows: Sequence[np.ndarray], scales: np.ndarray, weights: np.ndarray, bias: float
) -> np.ndarray:
    return np.array([weights[row] @ _l2_normalize(scales[row]) + bias for row in rows])


def sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log odds (Platt, 1999) by Newton's method.

    A weak prior regularizes them toward 1 and 0, so the curve is increasing even for tiny samples.
    """
    n_pos = (labels > 0).sum()
    n_neg = (labels < 0).sum()
    targets = np.where(labels > 0, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    prior = (1.0, 0.0)
    penalty = 0.1
    coefs = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(design @ coefs)
        hessian = (design.T * probs * (1 - probs)) @ design + penalty * np.eye(2)
        step = np.linalg.solve(
            hessian, (probs - targets) @ design + penalty * (coefs - prior)
        )
        coefs -= step / max(1.0, np.abs(step).max())
    return max(float(coefs[0]), prior[0]), float(coefs[1])


def _l2_normalize(vector: np.ndarray) -> np.ndarray:
    return vector / (np.sqrt(vector @ vector) or 1.0)
