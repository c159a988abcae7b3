"""Sparse multinomial logistic regression on a bounded set of examples."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from gramloom.llm.arrays import lengths_to_offsets

_TEMPERATURES = np.geomspace(1 / 32, 32, 241)
_MIN_CALIBRATION_EXAMPLES = 20

# The column indices and values of a single row.
SparseRow = tuple[np.ndarray, np.ndarray]


class SparseRows(NamedTuple):
    """A CSR matrix: row ``i`` holds the entries from ``bounds[i]`` to ``bounds[i + 1]``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[SparseRow]) -> SparseRows:
        """Build a matrix from one or more sparse rows."""
        columns, values = zip(*rows)
        bounds = lengths_to_offsets(
            np.array([len(row_columns) for row_columns in columns])
        )
        return cls(bounds, np.concatenate(columns), np.concatenate(values))

    def owners(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum ``entries``, which has one value per stored entry, by row."""
        sums = np.add.reduceat(
            np.append(entries, entries.dtype.type(0)), self.bounds[:-1]
        )
        return np.where(np.diff(self.bounds) > 0, sums, 0)

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with each class's weights."""
        return np.column_stack(
            [
                self.sums(class_weights.take(self.columns) * self.values)
                for class_weights in weights
            ]
        )


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with per-coordinate learning rates and elastic-net regularization.

    A weight stays at exactly 0 until its accumulated gradient exceeds ``l1`` in magnitude (McMahan
    et al., "Ad Click Prediction: a View from the Trenches", 2013).
    """

    rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    steps: int = 1000
    batch_rows: int = 32

    def fit(
        self,
        rows: Sequence[SparseRow],
        labels: np.ndarray,
        num_classes: int,
        num_features: int,
    ) -> np.ndarray:
        """Fit the model and return a weight matrix of shape (``num_classes``, ``num_features``)."""
        linear_accum, squared_accum = np.zeros(
            (2, num_classes, num_features), np.float32
        )
        rng = np.random.default_rng(0)
        for _ in range(self.steps):
            batch_idx = rng.choice(
                len(labels), min(self.batch_rows, len(labels)), replace=False
            )
            batch = SparseRows.of([rows[i] for i in batch_idx])
            active_features, inverse = np.unique(batch.columns, return_inverse=True)
            old_squared = squared_accum[:, active_features]
            weights = self._weights(linear_accum[:, active_features], old_squared)
            errors = softmax(batch._replace(columns=inverse).logits(weights))
            errors[np.arange(len(batch_idx)), labels[batch_idx]] -= 1
            entry_grads = errors.T[:, batch.owners()] * batch.values
            gradient = np.stack(
                [
                    np.bincount(inverse, class_grads, len(active_features))
                    for class_grads in entry_grads
                ]
            )
            new_squared = old_squared + gradient**2
            linear_accum[:, active_features] += (
                gradient
                - (np.sqrt(new_squared) - np.sqrt(old_squared)) / self.rate * weights
            )
            squared_accum[:, active_features] = new_squared
        return self._weights(linear_accum, squared_accum)

    def _weights(
        self, linear_accum: np.ndarray, squared_accum: np.ndarray
    ) -> np.ndarray:
        soft_thresholded = np.sign(linear_accum) * np.maximum(
            np.abs(linear_accum) - self.l1, 0
        )
        return -soft_thresholded / (
            (self.smoothing + np.sqrt(squared_accum)) / self.rate + self.l2
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    return np.exp(_log_softmax(logits))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that maximizes held-out likelihood, or 1 if there are too few examples.

    As in Platt scaling, the labels are smoothed by spreading one pseudo-error over the examples.
    Otherwise a model that classifies them all correctly would be calibrated to full confidence.
    """
    num_examples, num_classes = logits.shape
    if num_examples < _MIN_CALIBRATION_EXAMPLES:
        return 1.0
    targets = (num_examples * np.eye(num_classes)[labels] + 1 / num_classes) / (
        num_examples + 1
    )
    log_likelihoods = [
        (targets * _log_softmax(logits / t)).sum() for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmax(log_likelihoods)])


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits.astype(np.float64) - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
