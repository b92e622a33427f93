"""Small linear classifiers, fitted on a bounded sample by accelerated gradient descent."""

from __future__ import annotations

import numpy as np


def fit_margins(features: np.ndarray, positive: np.ndarray, penalty: float, steps: int = 200) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss: weights and intercept.

    Both classes have the same total weight.
    """
    sign = np.where(positive, 1.0, -1.0).astype(features.dtype)
    weight = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(features.dtype)
    size = 2 * float((weight * (features**2).sum(axis=1)).sum() + 1) + penalty
    w, b = np.zeros(features.shape[1], dtype=features.dtype), 0.0
    ahead_w, ahead_b, speed = w, b, 1.0
    for _ in range(steps):
        slack = np.maximum(0, 1 - sign * (features @ ahead_w + ahead_b)) * sign * weight
        new_w = ahead_w - (penalty * ahead_w - 2 * slack @ features) / size
        new_b = ahead_b + 2 * slack.sum() / size
        faster = (1 + np.sqrt(1 + 4 * speed**2)) / 2
        ahead_w = new_w + (speed - 1) / faster * (new_w - w)
        ahead_b = new_b + (speed - 1) / faster * (new_b - b)
        w, b, speed = new_w, new_b, faster
    return w, float(b)


def fit_logistic(features: np.ndarray, positive: np.ndarray, weight: np.ndarray, penalty: float = 1e-3, steps: int = 50) -> tuple[np.ndarray, float]:
    """Logistic regression on few features of weighted rows, by Newton steps: weights and intercept."""
    x = np.column_stack([features, np.ones(len(features))])
    ridge = penalty * weight.sum() * np.diag([1.0] * features.shape[1] + [1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        step = np.linalg.solve((x * (weight * (p * (1 - p) + 1e-9))[:, None]).T @ x + ridge, x.T @ (weight * (positive - p)) - ridge @ w)
        w += step * min(1, 5 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-7:
            break
    return w[:-1], float(w[-1])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
