"""A factorisation machine (Rendle, 2010) for binary classification on sparse features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

LEARNING_RATE = 0.1
L2_PENALTY = 1e-4
INIT_SCALE = 0.02

# Initial sum of squared gradients for AdaGrad, so that a feature seen once does not take a full step.
INITIAL_ACCUMULATOR = 1e-4


class SparseFeatures(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with `count` rows and no duplicate entries."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, values, self.count)


@dataclass
class FactorisationMachine:
    """A model with a bias, linear weights, and latent `factors` (rank x features) for pairwise feature interactions."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[SparseFeatures, np.ndarray]],
        num_features: int,
        rank: int,
        num_steps: int,
    ) -> FactorisationMachine:
        """Minimise the logistic loss with AdaGrad, cycling through batches of features and labels."""
        rng = np.random.default_rng(0)
        model = cls(
            0.0,
            np.zeros(num_features),
            rng.normal(0, INIT_SCALE if batches else 0, (rank, num_features)),
        )
        accumulator = np.full((rank + 1, num_features), INITIAL_ACCUMULATOR)
        for step in range(num_steps if batches else 0):
            features, labels = batches[step % len(batches)]
            active_features, bias_grad, grads = model.gradient(features, labels)
            grads += L2_PENALTY * np.vstack(
                [model.weights[active_features], model.factors[:, active_features]]
            )
            accumulator[:, active_features] += grads**2
            updates = LEARNING_RATE * grads / np.sqrt(accumulator[:, active_features])
            model.bias -= LEARNING_RATE * bias_grad
            model.weights[active_features] -= updates[0]
            model.factors[:, active_features] -= updates[1:]
        return model

    def logits(self, features: SparseFeatures) -> np.ndarray:
        return self._forward(features)[0]

    def probabilities(self, features: SparseFeatures) -> np.ndarray:
        return _sigmoid(self.logits(features))

    def gradient(
        self, features: SparseFeatures, labels: np.ndarray
    ) -> tuple[np.ndarray, float, np.ndarray]:
        """Return the active features and the mean loss gradients for the bias and for their weights (row 0) and factors."""
        logits, terms, sums = self._forward(features)
        errors = (_sigmoid(logits) - labels) / features.count
        active_features, inverse = np.unique(features.columns, return_inverse=True)
        weight_grads = errors[features.rows] * features.values
        entry_grads = [
            weight_grads,
            *(
                weight_grads * (total[features.rows] - term)
                for total, term in zip(sums, terms)
            ),
        ]
        return (
            active_features,
            errors.sum(),
            np.array(
                [
                    np.bincount(inverse, grads, len(active_features))
                    for grads in entry_grads
                ]
            ),
        )

    def _forward(
        self, features: SparseFeatures
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Compute the pairwise interactions in linear time as (squared sum - sum of squares) / 2.
        terms = self.factors.take(features.columns, axis=1) * features.values
        sums = np.array([features.row_sums(term) for term in terms])
        interactions = (
            (sums**2).sum(axis=0)
            - features.row_sums(np.einsum("fc,fc->c", terms, terms))
        ) / 2
        return (
            self.bias
            + features.row_sums(self.weights[features.columns] * features.values)
            + interactions,
            terms,
            sums,
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
