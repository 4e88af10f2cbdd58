"""Logistic regression for small models fitted on a bounded sample or a histogram."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_LBFGS_HISTORY_SIZE = 8
_TOLERANCE = 1e-7


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    matvec: Callable[[np.ndarray], np.ndarray],
    rmatvec: Callable[[np.ndarray], np.ndarray],
    targets: np.ndarray,
    *,
    counts: np.ndarray | float = 1.0,
    penalty: float,
    steps: int = 100,
) -> np.ndarray:
    """Fit weights with L-BFGS, minimising cross-entropy against soft `targets`.

    `matvec` multiplies weights by the feature matrix, and `rmatvec` multiplies residuals by its
    transpose. `penalty` is the L2 regularisation strength, applied to half the squared weight norm.
    """

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = matvec(weights)
        loss = np.sum(counts * (np.logaddexp(0, logits) - targets * logits))
        gradient = rmatvec(counts * (sigmoid(logits) - targets))
        return loss + penalty * (weights @ weights) / 2, gradient + penalty * weights

    weights = np.zeros(len(rmatvec(targets)))
    (loss, gradient), history = compute_loss_and_gradient(weights), deque(
        maxlen=_LBFGS_HISTORY_SIZE
    )
    for _ in range(steps):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := compute_loss_and_gradient(weights + step))[0] > loss:
            step /= 2
        if loss - trial[0] <= _TOLERANCE * loss:
            break
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    return weights


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / (1 + np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: the log-odds of label 1 are `slope * raw score + intercept`."""

    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
    ) -> "Calibration":
        """Fit on scores and labels weighted by `counts`. With no examples, label 0 is favoured."""
        scores = np.append(scores, 0)
        labels = np.append(labels, 0)
        counts = np.append(counts, 1)
        positives = counts[labels == 1].sum()
        negatives = counts[labels == 0].sum()
        targets = np.where(
            labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        scale = np.sqrt(np.average(scores**2, weights=counts)) or 1.0
        features = np.stack((scores / scale, np.ones(len(scores))), axis=1)
        slope, intercept = fit_logistic(
            features.dot, features.T.dot, targets, counts=counts, penalty=1e-3
        )
        return cls(float(slope / scale), float(intercept))

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each raw score."""
        return sigmoid(self.slope * scores + self.intercept)
