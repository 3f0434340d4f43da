"""Logistic regression in numpy, for the classifiers that learn from bounded samples."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, ridge: float = 1e-2) -> np.ndarray:
    """Coefficients of a ridge-penalized logistic regression, the intercept last (Newton steps)."""
    x = np.column_stack([x, np.ones(len(x))])
    weight = np.ones(len(x)) if weight is None else weight
    out = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge * max(weight.sum(), 1.0))
    penalty[-1] = 1e-6
    for _ in range(30):
        p = sigmoid(x @ out)
        slope = x.T @ (weight * (y - p)) - penalty * out
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve + 1e-9 * np.eye(len(out)), slope)
        out += step
        if np.abs(step).max() < 1e-6:
            break
    return out


def predict(x: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """The regression's output before the sigmoid."""
    return x @ coefficients[:-1] + coefficients[-1]
