"""Turning a classifier's raw scores into probabilities."""

from __future__ import annotations

import numpy as np


def fit_logistic(scores: np.ndarray, labels: np.ndarray, steps: int = 60) -> tuple[float, float]:
    """Slope and offset of the logistic curve that maps ``scores`` to the chance of label 1.

    Labels are softened by their counts, so the curve stays finite when the
    scores separate them; without rows it gives one half everywhere.
    """
    ones = float((labels == 1).sum())
    zeros = float(len(labels) - ones)
    wanted = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    at = np.array([0.0, np.log((ones + 1) / (zeros + 1))])
    inputs = np.stack([scores, np.ones(len(scores))], axis=1)
    for _ in range(steps):
        p = probability(scores, *at)
        slope = inputs.T @ (p - wanted) + 1e-6 * at
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        at -= step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
    return float(at[0]), float(at[1])


def probability(scores: np.ndarray, slope: float, offset: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(slope * scores + offset, -500, 500)))
