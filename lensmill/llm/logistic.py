"""Logistic regression for a small number of dense features."""

from __future__ import annotations

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.1
) -> tuple[np.ndarray, float]:
    """Minimise the L2-regularised log loss with damped Newton steps, and return the weights and final loss."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return float(
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + l2_penalty / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        predicted = sigmoid(features @ weights)
        hessian = (
            features.T * (predicted * (1 - predicted))
        ) @ features + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (predicted - labels) + l2_penalty * weights
        )
        if np.abs(step).max() < 1e-6:
            break
        weights = min((weights - step / 4**damping for damping in range(4)), key=loss)
    return weights, loss(weights)
