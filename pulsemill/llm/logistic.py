"""Logistic regression on a bounded sample, for calibration and small linear models."""

import numpy as np

_NEWTON_STEPS = 30


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def add_intercept(features: np.ndarray) -> np.ndarray:
    """Append a column of ones to the feature matrix."""
    return np.column_stack([features, np.ones(len(features))])


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Return the MAP coefficients under a unit-variance normal prior with mean ``prior``."""

    def compute_objective(coefficients: np.ndarray) -> float:
        margins = features @ coefficients
        loss = np.logaddexp(0, margins).sum() - margins @ labels
        return loss + np.square(coefficients - prior).sum() / 2

    coefficients = prior.astype(float)
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(features @ coefficients)
        gradient = features.T @ (probabilities - labels) + coefficients - prior
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        current_objective = compute_objective(coefficients)
        if step @ gradient < 1e-9:
            break
        while compute_objective(coefficients - step) > current_objective:
            step /= 2
        coefficients = coefficients - step
    return coefficients
