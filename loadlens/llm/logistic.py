"""Logistic regression for a handful of features, to turn raw scores into probabilities."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(features: np.ndarray, positive: np.ndarray, weights: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Coefficients, the constant last, by Newton's method with a small penalty that keeps them finite."""
    x = np.column_stack([features, np.ones(len(features))])
    found = np.zeros(x.shape[1])
    penalty = np.diag(np.append(np.full(x.shape[1] - 1, ridge), 1e-3))
    for _ in range(30):
        chance = sigmoid(x @ found)
        slope = x.T @ (weights * (positive - chance)) - penalty @ found
        curve = (x * (weights * chance * (1 - chance))[:, None]).T @ x + penalty
        step = np.linalg.solve(curve, slope)
        found = found + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return found


def population_weights(labels: np.ndarray, counts: dict[int, int]) -> np.ndarray:
    """Weights that give each label its share of the population, whatever its share of the sample."""
    total = max(sum(counts.values()), 1)
    return np.array([counts[label] / total * len(labels) / max((labels == label).sum(), 1) for label in (0, 1)])[labels]
