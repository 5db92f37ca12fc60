"""Gradient-boosted decision trees for binary classification.

The trees are oblivious (symmetric): all nodes at a level share the same split. A row's split
outcomes form the bits of its leaf index, so scoring a batch takes a few array operations per tree.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallyfold.llm.attention import sigmoid

_N_BINS = 16
_LEARNING_RATE, _LEAF_PENALTY = 0.3, 2.0
_ROWS_PER_TREE, _FEATURE_SHARE = 4_000, 0.5


class Tree(NamedTuple):
    """An oblivious tree: one split feature and threshold per level, and one value per leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaf_values: np.ndarray


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted tree ensemble. Inputs have shape ``(n_features, n_samples)``."""

    trees: tuple[Tree, ...]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds of class 1 for each sample."""
        total = np.zeros(features.shape[1], np.float32)
        for tree in self.trees:
            total += tree.leaf_values[
                _compute_leaf_indices(features, tree.features, tree.thresholds)
            ]
        return total


def fit_trees(
    features: np.ndarray, labels: np.ndarray, n_trees: int = 200, depth: int = 6
) -> BoostedTrees:
    """Fit deterministically by Newton boosting on the logistic loss. ``depth`` must be at most 8.

    Each tree's splits are selected from a feature subset and a row sample weighted towards large
    residuals. Leaf values are computed from all rows.
    """
    rng = np.random.default_rng(0)
    bin_edges = np.array([_compute_bin_thresholds(values) for values in features])
    bins = np.array(
        [np.searchsorted(*pair).astype(np.uint8) for pair in zip(bin_edges, features)]
    )
    log_odds, trees = np.zeros(len(labels)), []
    for _ in range(n_trees):
        probs = sigmoid(log_odds)
        residuals, hessians = labels - probs, probs * (1 - probs)
        importance = np.abs(residuals) + 0.1 * np.abs(residuals).mean() + 1e-12
        sample_probs = np.minimum(_ROWS_PER_TREE * importance / importance.sum(), 1)
        rows = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        feature_subset = rng.permutation(len(bins))[
            : max(round(_FEATURE_SHARE * len(bins)), 1)
        ]
        weighted = (
            residuals[rows] / sample_probs[rows],
            hessians[rows] / sample_probs[rows],
        )
        best_idx, split_bins = _find_best_splits(
            bins[feature_subset][:, rows], *weighted, depth
        )

        split_features = feature_subset[best_idx]
        thresholds = bin_edges[feature_subset[best_idx], split_bins]
        leaves = _compute_leaf_indices(features, split_features, thresholds)
        residual_sum, hessian_sum = (
            np.bincount(leaves, stat, 1 << depth) for stat in (residuals, hessians)
        )
        leaf_values = (
            _LEARNING_RATE * residual_sum / (hessian_sum + _LEAF_PENALTY)
        ).astype(np.float32)
        log_odds += leaf_values[leaves]
        trees.append(Tree(split_features, thresholds, leaf_values))
    return BoostedTrees(tuple(trees))


def _compute_leaf_indices(
    features: np.ndarray, split_features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    leaves = np.zeros(features.shape[1], np.uint8)
    for feature, threshold in zip(split_features, thresholds):
        leaves += leaves + (features[feature] > threshold)
    return leaves


def _compute_bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Compute bin edges: one bin for the minimum value and quantile bins for the rest."""
    min_value = values.min()
    above_min = values[values > min_value]
    quantiles = np.arange(1, _N_BINS - 1) / (_N_BINS - 1)
    return np.append(
        min_value,
        np.quantile(above_min if len(above_min) else values, quantiles, method="lower"),
    )


def _find_best_splits(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
):
    """Find each level's highest-gain split, as a feature index and the last bin on the left."""
    n_features = len(bins)
    flat_bins = bins + np.arange(n_features)[:, None] * _N_BINS
    weights = [np.tile(values, n_features) for values in (residuals, hessians)]
    leaves = np.zeros(bins.shape[1], np.int64)
    splits = []
    for level in range(depth):
        shape = (1 << level, n_features, _N_BINS)
        keys = (flat_bins + leaves * (n_features * _N_BINS)).ravel()
        cum_residual, cum_hessian = (
            np.bincount(keys, values, np.prod(shape)).reshape(shape).cumsum(axis=2)
            for values in weights
        )
        gain = cum_residual**2 / (cum_hessian + _LEAF_PENALTY)
        gain += (cum_residual[..., -1:] - cum_residual) ** 2 / (
            cum_hessian[..., -1:] - cum_hessian + _LEAF_PENALTY
        )
        feature, split_bin = divmod(int(gain.sum(axis=0)[:, :-1].argmax()), _N_BINS - 1)
        splits.append((feature, split_bin))
        leaves += leaves + (bins[feature] > split_bin)
    return np.array(splits).T
