"""Logistic regression for a few features and a bounded number of rows."""

from __future__ import annotations

import numpy as np


def fit(features: np.ndarray, labels: np.ndarray, penalty: float = 0.1, steps: int = 50) -> np.ndarray:
    """Weights, the intercept first, by Newton steps with an L2 penalty on the others.

    Labels of one kind only, or none, give the smoothed share of ones.
    """
    rows = np.column_stack([np.ones(len(labels)), features])
    weights = np.zeros(rows.shape[1])
    weights[0] = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    if labels.min(initial=1) == labels.max(initial=0):
        return weights
    ridge = np.full(len(weights), penalty)
    ridge[0] = 1e-9

    def loss(w: np.ndarray) -> float:
        z = rows @ w
        return float(np.sum(np.logaddexp(0, z) - labels * z) + 0.5 * np.sum(ridge * w * w))

    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -500, 500)))
        slope = rows.T @ (chance - labels) + ridge * weights
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + np.diag(ridge)
        step, size = np.linalg.solve(curve, slope), 1.0
        while size > 1e-6 and loss(weights - size * step) > loss(weights):
            size /= 2
        weights = weights - size * step
        if np.abs(size * step).max() < 1e-8:
            break
    return weights


def chances(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + features @ weights[1:], -500, 500)))
