"""Logistic regression on a small sparse matrix, for models fitted on a bounded sample."""

from collections import deque
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 200
_HISTORY_SIZE = 10
_CONVERGENCE_TOLERANCE = 1e-6
_SUFFICIENT_DECREASE = 1e-4


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> "SparseMatrix":
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def scaled(self, scales: np.ndarray) -> "SparseMatrix":
        """Return a copy with each column multiplied by its scale factor."""
        values = self.values * scales[self.columns]
        nonzero = np.flatnonzero(values)
        return SparseMatrix(
            self.rows[nonzero], self.columns[nonzero], values[nonzero], self.shape
        )

    def beside(self, dense: np.ndarray) -> "SparseMatrix":
        """Return a copy with the columns of `dense` appended on the right."""
        rows, columns = np.nonzero(dense)
        return SparseMatrix(
            np.concatenate([self.rows, rows]),
            np.concatenate([self.columns, columns + self.shape[1]]),
            np.concatenate([self.values, dense[rows, columns]]),
            (self.shape[0], self.shape[1] + dense.shape[1]),
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def fit_logistic(
    features: SparseMatrix, labels: np.ndarray, train_mask: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the weights minimizing L2-regularized log loss on the `train_mask` rows, by L-BFGS.

    Each step is preconditioned with the Hessian diagonal, because the curvature of rare and common
    features differs by orders of magnitude.
    """
    features_t = features.transposed()
    squared_features_t = features_t._replace(values=features_t.values**2)

    def evaluate_objective(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        margins = features.times(weights)
        probs = sigmoid(margins)
        loss = np.sum(np.logaddexp(0, margins) - labels * margins, where=train_mask)
        grad = features_t.times(train_mask * (probs - labels)) + penalty * weights
        hessian_diag = (
            squared_features_t.times(train_mask * probs * (1 - probs)) + penalty
        )
        return loss + penalty * weights @ weights / 2, grad, hessian_diag

    weights, history = np.zeros(features.shape[1]), deque(maxlen=_HISTORY_SIZE)
    loss, grad, hessian_diag = evaluate_objective(weights)
    for _ in range(_MAX_ITERATIONS):
        step = -_lbfgs_direction(grad, hessian_diag, history)
        while (expected_decrease := -step @ grad) > _CONVERGENCE_TOLERANCE * max(
            loss, 1
        ):
            new_loss, new_grad, hessian_diag = evaluate_objective(weights + step)
            if new_loss <= loss - _SUFFICIENT_DECREASE * expected_decrease:
                break
            step /= 2
        else:
            break
        history.append((step, new_grad - grad))
        weights, loss, grad = weights + step, new_loss, new_grad
    return weights


def _lbfgs_direction(
    grad: np.ndarray, hessian_diag: np.ndarray, history: deque
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion."""
    if not history:
        return grad / hessian_diag
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ grad / (step @ grad_diff))
        grad = grad - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    grad = (
        grad
        / hessian_diag
        * (step @ grad_diff)
        / (grad_diff / hessian_diag @ grad_diff)
    )
    for step, grad_diff in history:
        grad = grad + (alphas.pop() - grad_diff @ grad / (step @ grad_diff)) * step
    return grad
