"""Lightweight models fitted on bounded samples."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert a column of equal-length or concatenated vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def dot(rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Compute ``rows @ vector`` on one thread without copying; multithreaded BLAS stalls under CPU contention."""
    return np.einsum("...i,i->...", rows, vector)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(np.minimum(log_odds, 0)) / (1 + np.exp(-np.abs(log_odds)))


def minimise(
    objective: Objective, n_params: int, max_iter: int = 200, tolerance: float = 1e-6
) -> np.ndarray:
    """Minimise a convex function with L-BFGS, starting from zero. ``objective`` returns the value and gradient."""
    point = np.zeros(n_params)
    value, gradient = objective(point)
    history = deque(maxlen=10)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        new_value, new_gradient = objective(point + step)
        while (
            new_value > value + 1e-4 * dot(step, gradient)
            and np.abs(step).max() > 1e-12
        ):
            step /= 2
            new_value, new_gradient = objective(point + step)
        if dot(step, new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        converged = value - new_value <= tolerance * max(1.0, abs(value))
        point = point + step
        value = new_value
        gradient = new_gradient
        if converged:
            break
    return point


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(dot(step, direction) / dot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= dot(step, grad_diff) / dot(grad_diff, grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - dot(grad_diff, direction) / dot(step, grad_diff)) * step
    return direction


@dataclass(frozen=True)
class Logistic:
    """A logistic regression model."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, penalty: float = 0.1
    ) -> "Logistic":
        """Fit with an L2 ``penalty``, which also keeps single-class fits finite and makes empty fits predict 0.5."""
        features = np.asarray(features, float)
        feature_means = features.sum(axis=0) / max(len(features), 1)

        def build_model(parameters: np.ndarray) -> "Logistic":
            """Build a model. The last parameter is the log odds at the feature means, nearly independent of weights."""
            return cls(
                parameters[:-1], parameters[-1] - dot(parameters[:-1], feature_means)
            )

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            log_odds = build_model(parameters).log_odds(features)
            loss = np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
            errors = sigmoid(log_odds) - labels
            gradient = np.append(
                dot(features.T, errors) - errors.sum() * feature_means, errors.sum()
            )
            return (
                loss + penalty / 2 * dot(parameters, parameters),
                gradient + penalty * parameters,
            )

        return build_model(minimise(objective, len(feature_means) + 1))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for each row."""
        return dot(features, self.weights) + self.bias
