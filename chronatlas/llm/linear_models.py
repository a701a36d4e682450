"""Linear classifiers for small dense matrices, fitted by Newton's method. The bias term is last."""

import numpy as np

_MAX_ITERATIONS = 50


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_svm(features: np.ndarray, labels: np.ndarray, cost: float) -> np.ndarray:
    """Fit a support vector machine with squared hinge loss by solving the primal problem."""
    design = _add_bias_column(features)
    design *= np.where(labels, 1.0, -1.0)[:, None]
    ridge = np.diag([1 / cost] * features.shape[1] + [1e-3])

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ ridge @ weights
            + np.square(np.maximum(1 - design @ weights, 0)).sum()
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_ITERATIONS):
        support = design[design @ weights < 1]
        step = (
            np.linalg.solve(support.T @ support + ridge, support.sum(axis=0)) - weights
        )
        if np.abs(step).max() < 1e-3:
            break
        current_loss = loss(weights)
        while loss(weights + step) > current_loss:
            step /= 2
        weights += step
    return weights


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with L2 regularization towards the ``prior`` weights."""
    design = _add_bias_column(features)
    weights = np.zeros(len(prior))
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(design @ weights)
        hessian = (design.T * (probs * (1 - probs))) @ design + np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, design.T @ (probs - labels) + weights - prior
        )
    return weights


def _add_bias_column(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])
