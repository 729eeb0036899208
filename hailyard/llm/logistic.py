"""In-memory logistic regression and calibration for training sets of bounded size."""

from collections.abc import Sequence

import numpy as np

_NEWTON_STEPS = 100
_DESCENT_STEPS = 400


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def calibrate(
    inputs: Sequence[np.ndarray], labels: np.ndarray, prior_strength: float = 0.1
) -> tuple[float, ...]:
    """Fit Platt scaling (Platt, 1999) to `labels` and return a slope for each of the `inputs`, then the intercept.

    The first input is the uncalibrated logits. A prior regularizes the fit towards leaving them unchanged, so
    separable data gives finite coefficients and empty data gives the identity calibration.
    """
    design_matrix = np.column_stack([*inputs, np.ones(len(labels))])
    identity = np.eye(design_matrix.shape[1])
    coefficients = identity[0].copy()
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(design_matrix @ coefficients)
        gradient = design_matrix.T @ (probabilities - labels) + prior_strength * (
            coefficients - identity[0]
        )
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities))
        ) @ design_matrix + prior_strength * identity
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(2 * np.abs(step).max(), 1)
    return tuple(coefficients.tolist())


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an L2-regularized logistic regression per column of `labels` with AdaGrad; return weights and intercepts."""
    design_matrix = np.column_stack([features, np.ones(len(features))]).astype(
        np.float32
    )
    weights = np.zeros((design_matrix.shape[1], labels.shape[1]), np.float32)
    squared_gradient_sum = np.full_like(weights, 1e-6)
    for _ in range(_DESCENT_STEPS):
        gradient = (
            design_matrix.T
            @ (sigmoid(design_matrix @ weights) - labels)
            / len(design_matrix)
        )
        gradient[:-1] += penalty * weights[:-1]
        squared_gradient_sum += gradient**2
        weights -= gradient / np.sqrt(squared_gradient_sum)
    return weights[:-1], weights[-1]
