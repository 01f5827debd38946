"""Gradient-boosted trees and isotonic calibration for a bounded sample of dense rows."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
_LEARNING_RATE = 0.15
_L2_PENALTY = 1.0
_MIN_LEAF_WEIGHT = 0.3


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, stored in level order, whose leaf values sum to a log-odds score."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, num_trees: int = 60, depth: int = 3
    ):
        """Minimize the logistic loss by Newton steps, choosing splits from quantile histograms."""
        quantiles = np.linspace(0, 1, _NUM_BINS + 1)[1:-1]
        # Use quantiles of the distinct values to preserve bin resolution for sparse features.
        edges = np.stack(
            [np.quantile(np.union1d(column, [0]), quantiles) for column in rows.T]
        )
        bins = np.stack(
            [np.searchsorted(bounds, column) for bounds, column in zip(edges, rows.T)],
            1,
        )
        edges = np.column_stack([edges, np.full(len(edges), np.inf)])

        prior = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
        margins = np.full(len(rows), prior)
        row_indices = np.arange(len(rows))
        features, splits = np.zeros((2, num_trees, 2**depth), int)
        leaves = np.zeros((num_trees, 2**depth))
        for tree in range(num_trees):
            probabilities = sigmoid(margins)
            residuals, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            node = np.zeros(len(rows), int)
            for width in 2 ** np.arange(depth):
                feature, split = _find_best_splits(
                    bins, node, width, residuals, hessians
                )
                features[tree, width : 2 * width], splits[tree, width : 2 * width] = (
                    feature,
                    split,
                )
                node = 2 * node + (bins[row_indices, feature[node]] > split[node])
            residual_sum, hessian_sum = (
                np.bincount(node, stat, 2**depth) for stat in (residuals, hessians)
            )
            leaves[tree] = _LEARNING_RATE * residual_sum / (hessian_sum + _L2_PENALTY)
            margins += leaves[tree, node]
        return cls(prior, features, edges[features, splits], leaves)

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        num_trees, num_leaves = self.leaves.shape
        tree = np.arange(num_trees)
        row = np.arange(len(rows))[:, None]
        node = np.ones((len(rows), num_trees), int)
        for _ in range(num_leaves.bit_length() - 1):
            node = 2 * node + (
                rows[row, self.features[tree, node]] > self.thresholds[tree, node]
            )
        return self.prior + self.leaves[tree, node - num_leaves].sum(axis=1)


@dataclass(frozen=True)
class IsotonicCalibrator:
    """A non-decreasing, piecewise linear map from scores to observed positive rates."""

    scores: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray):
        """Fit by pool adjacent violators (PAVA), merging blocks until positive rates increase."""
        unique_scores, inverse = np.unique(scores, return_inverse=True)
        blocks = []
        for score, positives, size in zip(
            unique_scores, np.bincount(inverse, labels), np.bincount(inverse)
        ):
            min_score = score
            while blocks and blocks[-1][2] * size >= positives * blocks[-1][3]:
                min_score, _, prev_positives, prev_size = blocks.pop()
                positives = positives + prev_positives
                size = size + prev_size
            blocks.append((min_score, score, positives, size))
        block_stats = np.array(blocks)
        return cls(
            block_stats[:, :2].ravel(),
            np.repeat(block_stats[:, 2] / block_stats[:, 3], 2),
        )

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.shares)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 1 / (1 + np.exp(-margins))


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's highest-gain feature and last left bin (the final bin if no split helps)."""
    shape = (num_nodes, bins.shape[1], _NUM_BINS)
    flat_indices = (
        (node[:, None] * shape[1] + np.arange(shape[1])) * _NUM_BINS + bins
    ).ravel()
    left_residual, left_hessian = (
        np.bincount(flat_indices, stat.repeat(shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for stat in (residuals, hessians)
    )
    right_residual = left_residual[..., -1:] - left_residual
    right_hessian = left_hessian[..., -1:] - left_hessian
    gain = left_residual**2 / (left_hessian + _L2_PENALTY) + right_residual**2 / (
        right_hessian + _L2_PENALTY
    )
    below_min_weight = np.minimum(left_hessian, right_hessian) < _MIN_LEAF_WEIGHT
    below_min_weight[..., -1] = False
    return np.divmod(
        np.where(below_min_weight, -1, gain).reshape(num_nodes, -1).argmax(axis=1),
        _NUM_BINS,
    )
