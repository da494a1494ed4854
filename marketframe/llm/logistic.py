"""A small logistic regression for calibrating scores on a bounded sample."""

from __future__ import annotations

import numpy as np


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Intercept and weights by Newton's method with a ridge on the weights; all zero without rows."""
    rows = np.c_[np.ones(len(features)), features]
    weights = np.zeros(rows.shape[1])
    penalty = np.diag(np.r_[1e-3, np.full(rows.shape[1] - 1, ridge)])
    for _ in range(60):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        curvature = (rows * (chance * (1 - chance))[:, None]).T @ rows + penalty
        step = np.linalg.solve(curvature, rows.T @ (chance - labels) + penalty @ weights)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights
