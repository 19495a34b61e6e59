"""Small linear models, fitted where the sample is and applied in tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Rows of a sample that are worked on at a time.
SLICE_ROWS = 2_048


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * np.asarray(z, float)))


@dataclass
class Logistic:
    """A logistic regression over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def logit(self, x: np.ndarray) -> np.ndarray:
        # Far outside the sample a feature counts as at its edge.
        return np.clip((x - self.mean) / self.scale, -8, 8) @ self.weights + self.bias

    def probability(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.logit(x))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 30) -> Logistic:
    """Newton's method on the penalised likelihood; ``y`` may be probabilities.

    One standardised copy of ``x`` is held; the rest is worked out in slices of rows."""
    mean, scale = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-6)
    z = np.ones((len(x), x.shape[1] + 1))
    parts = [slice(i, i + SLICE_ROWS) for i in range(0, len(x), SLICE_ROWS)]
    for part in parts:
        z[part, :-1] = np.clip((x[part] - mean) / scale, -8, 8)
    ridge = np.append(np.full(x.shape[1], penalty), 1e-6)
    w = np.zeros(z.shape[1])
    for _ in range(steps):
        p = sigmoid(z @ w)
        gradient = z.T @ (p - y) + ridge * w
        weight = (p * (1 - p) + 1e-9)[:, None]
        curvature = np.diag(ridge) + sum((z[part] * weight[part]).T @ z[part] for part in parts)
        step = np.linalg.solve(curvature, gradient)
        step *= min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return Logistic(mean, scale, w[:-1], float(w[-1]))


def sample_rows(frame: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows of ``frame``, or all if there are fewer, chosen by a hash of
    doc_id, so that every run takes the same ones."""
    n = frame.count()
    return frame if n <= rows else frame.where(F.pmod(F.xxhash64("doc_id"), F.lit(n)) < rows)
