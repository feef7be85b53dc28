"""A factorisation machine for binary classification (Rendle, "Factorization Machines", 2010)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from airward.llm.words import counts_to_offsets, concat_ranges

_BATCH_ROWS = 64
_MIN_STEPS = 200
_LEARNING_RATE = 0.3
_INITIAL_SPREAD = 0.02
_INITIAL_ACCUMULATOR = 1e-4


class SparseRows(NamedTuple):
    """Feature vectors in CSR format. Row r spans `offsets[r]:offsets[r + 1]` and must have at least one entry."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def from_lists(cls, features: pa.ListArray, values: pa.ListArray) -> "SparseRows":
        """Build sparse rows from per-row lists of feature indices and values."""
        offsets = counts_to_offsets(features.value_lengths().to_numpy())
        return cls(offsets, features.flatten().to_numpy(), values.flatten().to_numpy())

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        counts = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = concat_ranges(self.offsets[row_indices], counts)
        return SparseRows(
            counts_to_offsets(counts),
            self.features[entry_indices],
            self.values[entry_indices],
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry values within each row, along the last axis."""
        return np.add.reduceat(entry_values, self.offsets[:-1], axis=-1)


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with linear weights in row 0 of `parameters` and latent factors in the remaining rows.

    The interaction weight of two features is the dot product of their factors. A constant feature serves as the bias.
    """

    parameters: np.ndarray

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.features, axis=1) * rows.values
        sums = rows.sums(terms).astype(np.float64)
        # Compute all pairwise interactions in linear time: (square of the sum - sum of the squares) / 2.
        interactions = (sums[1:] ** 2 - rows.sums(terms[1:] ** 2)).sum(axis=0) / 2
        return (1 + np.tanh((sums[0] + interactions) / 2)) / 2, terms, sums

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of label 1 for each row, in time linear in its number of features."""
        return self._forward(rows)[0]

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean logistic loss over the rows."""
        probabilities, terms, sums = self._forward(rows)
        counts = np.diff(rows.offsets)
        entry_grads = np.repeat(sums, counts, axis=1) - terms
        entry_grads[0] = 1
        entry_grads *= (
            np.repeat((probabilities - labels) / len(labels), counts) * rows.values
        )
        return np.stack(
            [
                np.bincount(rows.features, grad, self.parameters.shape[1])
                for grad in entry_grads
            ]
        )

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        penalties: np.ndarray,
        rank: int = 4,
        epochs: int = 3,
        seed: int = 0,
    ) -> "FactorizationMachine":
        """Fit with mini-batch AdaGrad and per-feature L2 penalties. A model fit on no rows always predicts 0.5."""
        if not len(labels):
            return cls(np.zeros((rank + 1, len(penalties)), np.float32))
        rng = np.random.default_rng(seed)
        model = cls(
            rng.normal(0, _INITIAL_SPREAD, (rank + 1, len(penalties))).astype(
                np.float32
            )
        )
        squared_grad_sum = np.full_like(model.parameters, _INITIAL_ACCUMULATOR)
        for _ in range(max(_MIN_STEPS, epochs * len(labels) // _BATCH_ROWS)):
            batch = rng.integers(len(labels), size=_BATCH_ROWS)
            gradient = model.gradient(rows.take(batch), labels[batch]).astype(
                np.float32
            )
            gradient += penalties * model.parameters
            squared_grad_sum += gradient**2
            model.parameters[:] -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
        return model
