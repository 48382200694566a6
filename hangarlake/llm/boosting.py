"""Gradient-boosted trees for binary classification, in NumPy so that a task can score between two Python steps."""

from dataclasses import dataclass

import numpy as np

_BINS = 32
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of equal depth, one per row. Node ``i`` has children ``2i`` and ``2i + 1``; root is 1."""

    split_features: np.ndarray
    split_values: np.ndarray
    leaves: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds of each sample. ``features`` has shape ``(n_features, n_samples)``."""
        sample_idx = np.arange(features.shape[1])
        n_leaves = self.leaves.shape[1]
        scores = np.zeros(len(sample_idx))
        flat_features = features.ravel()
        for offsets, thresholds, leaves in zip(
            self.split_features * len(sample_idx), self.split_values, self.leaves
        ):
            node = np.ones(len(sample_idx), np.intp)
            for _ in range(n_leaves.bit_length() - 1):
                node = 2 * node + (
                    flat_features[offsets[node] + sample_idx] > thresholds[node]
                )
            scores += leaves[node - n_leaves]
        return scores


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 40,
    depth: int = 5,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, choosing splits from per-feature quantile histograms."""
    bin_edges = np.array(
        [np.quantile(row, np.arange(_BINS) / _BINS, method="lower") for row in features]
    )
    binned = [
        np.searchsorted(edges, row).astype(np.uint8)
        for edges, row in zip(bin_edges, features)
    ]
    shape = (n_trees, 1 << depth)
    model = BoostedTrees(
        np.zeros(shape, np.intp), np.zeros(shape, features.dtype), np.zeros(shape)
    )
    sample_idx = np.arange(len(labels))
    log_odds = np.zeros(len(labels))
    for split_features, split_values, leaves in zip(
        model.split_features, model.split_values, model.leaves
    ):
        probability = (1 + np.tanh(log_odds / 2)) / 2
        derivatives = labels - probability, probability * (1 - probability)
        node = np.ones(len(labels), np.intp)
        for width in 1 << np.arange(depth):
            gains = np.stack(
                [
                    _compute_split_gains(bins, node - width, width, derivatives)
                    for bins in binned
                ],
                axis=1,
            )
            feature, split_bin = np.divmod(
                gains.reshape(width, -1).argmax(axis=1), _BINS
            )
            split_features[width : 2 * width], split_values[width : 2 * width] = (
                feature,
                bin_edges[feature, split_bin],
            )
            node = 2 * node + (
                features[split_features[node], sample_idx] > split_values[node]
            )
        neg_gradient, hessian = (
            np.bincount(node - len(leaves), weights, len(leaves))
            for weights in derivatives
        )
        leaves[:] = learning_rate * neg_gradient / (hessian + _LEAF_PENALTY)
        log_odds += leaves[node - len(leaves)]
    return model


def _compute_split_gains(
    bins: np.ndarray,
    node: np.ndarray,
    width: int,
    derivatives: tuple[np.ndarray, np.ndarray],
) -> np.ndarray:
    """Compute the loss reduction, up to a constant, for each node in a level and each threshold of one feature."""
    histogram_idx = node * (_BINS + 1) + bins
    neg_gradient, hessian = (
        np.bincount(histogram_idx, weights, width * (_BINS + 1))
        .reshape(width, -1)
        .cumsum(axis=1)
        for weights in derivatives
    )
    left_gain = neg_gradient[:, :-1] ** 2 / (hessian[:, :-1] + _LEAF_PENALTY)
    return left_gain + (neg_gradient[:, -1:] - neg_gradient[:, :-1]) ** 2 / (
        hessian[:, -1:] - hessian[:, :-1] + _LEAF_PENALTY
    )
