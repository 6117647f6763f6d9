"""Logistic regression for bounded-size samples with a small number of features."""

import numpy as np

_MAX_ITERATIONS = 500


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert `log_odds` to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior_mean: np.ndarray, precision: float
) -> np.ndarray:
    """Return the MAP weights under a Gaussian prior, or `prior_mean` if there are no rows.

    Each iteration maximizes a quadratic lower bound on the log-posterior, so it cannot overshoot.
    """
    inv_hessian_bound = np.linalg.inv(
        features.T @ features / 4 + precision * np.eye(len(prior_mean))
    )
    weights = np.array(prior_mean, float)
    for _ in range(_MAX_ITERATIONS):
        residuals = labels - sigmoid(features @ weights)
        weights += inv_hessian_bound @ (
            features.T @ residuals - precision * (weights - prior_mean)
        )
    return weights
