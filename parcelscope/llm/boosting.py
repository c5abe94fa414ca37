"""Gradient-boosted decision trees for binary classification (Friedman, 2001).

Trees are grown level by level from histograms of binned features. They are stored as complete
binary trees in arrays for vectorised batch inference. The model is small enough to be fitted on a
sample and serialised with the task that parses the rows to be scored.
"""

from typing import NamedTuple

import numpy as np

_BINS = 32

# L2 regularisation shrinks the values of leaves with few samples.
_L2_PENALTY = 1.0


class Forest(NamedTuple):
    """Per-tree arrays of split features and thresholds, in level order, and leaf values."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each feature row."""
        values = samples.ravel()
        row_offsets = np.arange(len(samples)) * samples.shape[1]
        n_internal_nodes = self.features.shape[1]
        scores = np.zeros(len(samples))
        for features, thresholds, leaves in zip(*self):
            node = np.zeros(len(samples), np.int64)
            for _ in range(n_internal_nodes.bit_length()):
                node = (
                    2 * node
                    + 1
                    + (values[row_offsets + features[node]] > thresholds[node])
                )
            scores += leaves[node - n_internal_nodes]
        return scores


def _compute_split_gains(
    node: np.ndarray, bins: np.ndarray, derivatives: tuple, n_nodes: int
) -> np.ndarray:
    """Return the gain of splitting after each bin of one feature, indexed by (node, bin)."""
    histogram_idx = node * _BINS + bins
    cum_grad, cum_hess = [
        np.bincount(histogram_idx, weights, n_nodes * _BINS)
        .reshape(n_nodes, _BINS)
        .cumsum(axis=1)
        for weights in derivatives
    ]
    right_gain = (cum_grad[:, -1:] - cum_grad) ** 2 / (
        cum_hess[:, -1:] - cum_hess + _L2_PENALTY
    )
    return cum_grad**2 / (cum_hess + _L2_PENALTY) + right_gain


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> Forest:
    """Fit trees with logistic loss. Each samples half the features so that no feature dominates."""
    bin_edges = np.quantile(samples, np.linspace(0, 1, _BINS), axis=0, method="lower").T
    bin_edges[:, -1] = np.inf
    binned = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)],
        np.int8,
    )
    row_idx = np.arange(len(samples))
    scores = np.zeros(len(samples))
    trees = []
    for _ in range(n_trees):
        probability = 1 / (1 + np.exp(-scores))
        derivatives = labels - probability, probability * (1 - probability)
        feature_subset = rng.permutation(len(binned))[: (len(binned) + 1) // 2]
        node, features, thresholds = np.zeros(len(samples), np.int64), [], []
        for level in range(depth):
            gains = [
                _compute_split_gains(node, binned[k], derivatives, 2**level)
                for k in feature_subset
            ]
            subset_idx, split_bin = np.divmod(np.hstack(gains).argmax(axis=1), _BINS)
            feature = feature_subset[subset_idx]
            features.extend(feature)
            thresholds.extend(bin_edges[feature, split_bin])
            node = 2 * node + (binned[feature[node], row_idx] > split_bin[node])
        grad_sum, hess_sum = [
            np.bincount(node, weights, 2**depth) for weights in derivatives
        ]
        leaves = learning_rate * grad_sum / (hess_sum + _L2_PENALTY)
        scores += leaves[node]
        trees.append((features, thresholds, leaves))
    return Forest(*map(np.array, zip(*trees)))
