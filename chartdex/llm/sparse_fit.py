"""Logistic regression with a lasso penalty on small dense matrices."""

from __future__ import annotations

import numpy as np


def probabilities(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_lasso(x: np.ndarray, classes: np.ndarray, k: int, penalty: float, steps: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Weights (columns of ``x`` by class) and intercepts, by accelerated proximal gradient steps.

    The intercepts are not penalised. ``classes`` holds whole numbers below ``k``.
    """
    x = np.hstack([x.astype(np.float64), np.ones((len(x), 1))])
    truth = np.eye(k)[classes]
    v = np.ones(x.shape[1])
    for _ in range(20):  # the largest curvature sets the step
        v = x.T @ (x @ v)
        v /= np.linalg.norm(v)
    rate = 1 / (0.5 * np.linalg.norm(x @ v) ** 2 / len(x) + 1e-9)
    w = look = np.zeros((x.shape[1], k))
    pace = 1.0
    for _ in range(steps):
        new = look - rate * (x.T @ (probabilities(x @ look) - truth) / len(x))
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - rate * penalty, 0)
        following = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        look = new + (pace - 1) / following * (new - w)
        w, pace = new, following
    return w[:-1], w[-1]
