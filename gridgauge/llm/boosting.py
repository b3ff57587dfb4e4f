"""Histogram-based gradient-boosted trees for binary classification, stored in flat arrays."""

import math
from dataclasses import dataclass

import numpy as np

from gridgauge.llm.odds import base_margin, sigmoid

_MAX_BINS = 64
_FEATURE_FRACTION = 0.5
_L2_REGULARIZATION = 1.0
_MIN_LEAF_WEIGHT = 0.05


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row; node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes right if its feature value exceeds the threshold. Nodes that do not split have an
    infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 4,
        learning_rate: float = 0.2,
    ) -> "BoostedTrees":
        """Fit the ensemble with logistic loss, growing each tree level by level.

        Each tree uses a seeded random feature subset, so the model does not overfit to one feature
        that happens to separate a small training set. Ties go to the first candidate split.
        """
        edges = np.array([_compute_bin_edges(column) for column in samples.T])
        binned = np.array(
            [
                np.searchsorted(bin_edges, column)
                for bin_edges, column in zip(edges, samples.T)
            ]
        )
        n_internal = 2**depth - 1
        sample_indices = np.arange(len(samples))
        model = cls(
            base_margin(labels),
            np.zeros((n_trees, n_internal), np.int64),
            np.zeros((n_trees, n_internal)),
            np.zeros((n_trees, n_internal + 1)),
        )
        margins = np.full(len(samples), model.base)
        rng = np.random.default_rng(0)
        for tree in range(n_trees):
            probabilities = sigmoid(margins)
            gradients, hessians = probabilities - labels, probabilities * (
                1 - probabilities
            )
            nodes = np.zeros(len(samples), np.int64)
            feature_subset = rng.permutation(len(binned))[
                : math.ceil(_FEATURE_FRACTION * len(binned))
            ]
            for n_nodes in 2 ** np.arange(depth):
                best_indices, bins = _find_best_splits(
                    binned[feature_subset], nodes, n_nodes, gradients, hessians
                )
                features = feature_subset[best_indices]
                model.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = features
                model.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                    features, bins
                ]
                nodes = 2 * nodes + (
                    binned[features[nodes], sample_indices] > bins[nodes]
                )
            grad_sum, hess_sum = (
                np.bincount(nodes, weights, n_internal + 1)
                for weights in (gradients, hessians)
            )
            model.leaves[tree] = (
                -learning_rate * grad_sum / (hess_sum + _L2_REGULARIZATION)
            )
            margins += model.leaves[tree, nodes]
        return model

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1. Each level is vectorized over samples and trees."""
        tree_indices = np.arange(len(self.leaves))
        n_internal = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_indices)), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return sigmoid(
            self.base + self.leaves[tree_indices, nodes - n_internal].sum(axis=1)
        )


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Compute upper bin edges as midpoints at quantiles and the widest gaps, padded with infinity."""
    values = np.unique(column)
    edges = np.full(_MAX_BINS, np.inf)
    if len(values) > 1:
        quantiles = np.quantile(
            column, np.linspace(0, 1, _MAX_BINS - 9, endpoint=False)
        )
        widest_gaps = np.argsort(np.diff(values), kind="stable")[-8:]
        lower_indices = np.union1d(
            np.searchsorted(values, quantiles).clip(max=len(values) - 2), widest_gaps
        )
        edges[: len(lower_indices)] = (
            values[lower_indices] + values[lower_indices + 1]
        ) / 2
    return edges


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and the last bin assigned to its left child.

    Nodes where no split reduces the loss get the final bin, which sends all samples left.
    """
    flat_bins = binned + nodes * _MAX_BINS

    def compute_split_sums(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        histograms = [
            np.bincount(row, weights, n_nodes * _MAX_BINS).reshape(n_nodes, -1)
            for row in flat_bins
        ]
        left = np.stack(histograms, axis=1).cumsum(axis=2)
        return left, left[..., -1:] - left

    grad_left, grad_right = compute_split_sums(gradients)
    hess_left, hess_right = compute_split_sums(hessians)
    scores = grad_left**2 / (hess_left + _L2_REGULARIZATION) + grad_right**2 / (
        hess_right + _L2_REGULARIZATION
    )
    is_valid = np.minimum(hess_left, hess_right) >= _MIN_LEAF_WEIGHT
    gains = np.where(is_valid, scores - scores[..., -1:], 0).reshape(n_nodes, -1)
    features, bins = np.divmod(gains.round(9).argmax(axis=1), _MAX_BINS)
    return features, np.where(gains.max(axis=1) > 1e-6, bins, _MAX_BINS - 1)
