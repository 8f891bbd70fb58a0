"""Logistic regression for a small number of features, L2-regularized towards prior weights."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def predict_proba(features: np.ndarray, weights: Sequence[float]) -> np.ndarray:
    """Return the probability of the positive class for each row."""
    return (1 + np.tanh(features @ weights / 2)) / 2


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weight: np.ndarray,
    prior: Sequence[float],
) -> tuple[float, ...]:
    """Minimize the sample-weighted log loss plus half the squared L2 distance to ``prior``."""
    weights = np.array(prior, float)
    # A fixed upper bound on the Hessian ensures that every step reduces the loss (Böhning, 1992).
    hessian_bound = features.T * sample_weight @ features / 4 + np.eye(len(weights))
    while True:
        residuals = predict_proba(features, weights) - labels
        gradient = features.T @ (sample_weight * residuals) + weights - prior
        if np.abs(gradient).max() < 1e-3:
            return tuple(weights.tolist())
        weights -= np.linalg.solve(hessian_bound, gradient)
