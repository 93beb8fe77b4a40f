"""Linear scorers over hashed sparse features, fitted with numpy on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np


class SparseRows:
    """Rows of feature numbers, all of value 1 unless ``values`` are given."""

    def __init__(self, rows: Sequence[np.ndarray], values: Sequence[np.ndarray] | None = None):
        self.sizes = np.array([len(x) for x in rows], np.int64)
        self.flat = np.concatenate([np.empty(0, np.int32), *rows]).astype(np.int64)
        self.values = None if values is None else np.concatenate([np.empty(0), *values])
        self.row = np.repeat(np.arange(len(rows)), self.sizes)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        terms = weights[self.flat]
        return np.bincount(self.row, terms if self.values is None else terms * self.values, len(self.sizes))

    def spread(self, slopes: np.ndarray, width: int) -> np.ndarray:
        """For each feature, the sum of the slopes of the rows that have it."""
        terms = slopes[self.row]
        return np.bincount(self.flat, terms if self.values is None else terms * self.values, width)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def fit_linear(
    rows: SparseRows, slopes: Callable[[np.ndarray], np.ndarray], width: int, steps: int = 200, rate: float = 0.05, decay: float = 1e-4
) -> np.ndarray:
    """Weights, and the bias as the last of them, that minimise a risk by Adam.  ``slopes``
    gives the risk's derivative by each row's score."""
    weights, mean, square = np.zeros((3, width + 1))
    for step in range(1, steps + 1):
        slope = slopes(rows.dot(weights[:-1]) + weights[-1])
        gradient = np.append(rows.spread(slope, width), slope.sum())
        gradient[:-1] += decay * weights[:-1]
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights
