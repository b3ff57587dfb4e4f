"""A factorization machine (Rendle, 2010) for binary classification over sets of terms."""

from dataclasses import dataclass

import numpy as np

from gridgauge.llm.arrays import Ragged
from gridgauge.llm.odds import base_margin, sigmoid

_LEARNING_RATE = 0.3
_DROPOUT = 0.15
# L1 regularization drives a term's weight to zero when other terms explain the same examples.
_LASSO, _RIDGE, _FACTOR_RIDGE = 0.3, 0.1, 1.0


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log-odds as the sum of a bias, term weights and pairwise factor dot products."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        sets: Ragged,
        labels: np.ndarray,
        num_terms: int,
        rank: int = 4,
        epochs: int = 300,
    ) -> "FactorizationMachine":
        """Minimize the regularized logistic loss with full-batch Adam. Rank 0 is a linear model.

        If positives are the minority class, they are upweighted by the square root of the class
        ratio. Each epoch applies seeded term dropout, so texts with few signals are still detected.
        """
        rng = np.random.default_rng(0)
        initial_factors = rng.normal(0, 0.05, (rank, num_terms))
        model = cls(
            np.array([base_margin(labels)]), np.zeros(num_terms), initial_factors
        )
        parameters = (model.bias, model.weights, model.factors)
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
        for epoch in range(1, epochs + 1):
            learning_rate = _LEARNING_RATE * (1 - epoch / (epochs + 1))
            grads = model._slopes(
                sets.where(rng.random(len(sets.values)) >= _DROPOUT), labels
            )
            for param, grad, (first_moment, second_moment) in zip(
                parameters, grads, moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.05 * (grad**2 - second_moment)
                denominator = np.sqrt(second_moment / (1 - 0.95**epoch)) + 1e-8
                param -= learning_rate * first_moment / (1 - 0.9**epoch) / denominator
        return model

    def predict(self, sets: Ragged) -> np.ndarray:
        """Return the positive-class probability for each set of distinct term ids."""
        return self._forward(sets)[0]

    def _forward(self, sets: Ragged) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the probabilities and per-set factor sums.

        Pairwise interactions are computed as ``(square of the sum - sum of the squares) / 2``.
        """
        row_ids, num_rows = sets.owners, len(sets.sizes)
        unary_weights = self.weights - 0.5 * (self.factors**2).sum(axis=0)
        sums = [
            np.bincount(row_ids, factor[sets.values], num_rows)
            for factor in self.factors
        ]
        margins = self.bias + np.bincount(row_ids, unary_weights[sets.values], num_rows)
        return sigmoid(margins + 0.5 * sum(total**2 for total in sums)), sums

    def _slopes(self, sets: Ragged, labels: np.ndarray) -> tuple[np.ndarray, ...]:
        probs, sums = self._forward(sets)
        pos_weight = max(1, (1 - labels).sum() / max(labels.sum(), 1)) ** 0.5
        errors = (1 - labels) * probs - pos_weight * labels * (1 - probs)
        row_ids = sets.owners

        def sum_by_term(row_values: np.ndarray) -> np.ndarray:
            return np.bincount(sets.values, row_values[row_ids], len(self.weights))

        linear = sum_by_term(errors)
        pairwise = np.reshape(
            [sum_by_term(errors * total) for total in sums], self.factors.shape
        )
        return (
            errors.sum() + sigmoid(self.bias) - 0.5,
            linear + _LASSO * np.sign(self.weights) + _RIDGE * self.weights,
            pairwise + (_FACTOR_RIDGE - linear) * self.factors,
        )
