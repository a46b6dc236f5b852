"""Gradient-boosted decision trees with logistic loss (Friedman, 2001), fit on a bounded sample."""

from dataclasses import dataclass

import numpy as np

from pulsemill.llm.logistic import sigmoid

_BINS = 32
_LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row of each array. Node ``n`` has children ``2n, 2n + 1``.

    Attributes:
        features: Split feature index of each internal node; the root is node 1.
        cuts: Split threshold of each internal node; larger values go to the right child.
        leaves: Each leaf's contribution to the log-odds.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        trees: int = 50,
        depth: int = 5,
        learning_rate: float = 0.4,
    ) -> "BoostedTrees":
        """Fit the ensemble, growing each tree level by level from gradient and Hessian histograms."""
        bin_edges = np.array([_compute_bin_edges(column) for column in samples.T])
        bins = np.array(
            [edges.searchsorted(column) for edges, column in zip(bin_edges, samples.T)]
        )
        margins, fitted_trees = np.zeros(len(samples)), []
        for _ in range(trees):
            probabilities = sigmoid(margins)
            derivatives = labels - probabilities, probabilities * (1 - probabilities)
            features, split_bins = np.zeros((2, 2**depth), np.int64)
            node = np.ones(len(samples), np.int64)
            for level_start in 2 ** np.arange(depth):
                level = slice(level_start, 2 * level_start)
                features[level], split_bins[level] = _find_best_splits(
                    bins, node - level_start, level_start, derivatives
                )
                node = 2 * node + (
                    bins[features[node], np.arange(len(samples))] > split_bins[node]
                )
            residual_sums, hessian_sums = (
                np.bincount(node - 2**depth, derivative, 2**depth)
                for derivative in derivatives
            )
            leaves = learning_rate * residual_sums / (hessian_sums + _LEAF_L2_PENALTY)
            margins += leaves[node - 2**depth]
            fitted_trees.append((features, bin_edges[features, split_bins], leaves))
        return cls(*map(np.array, zip(*fitted_trees)))

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each sample."""
        margins = np.zeros(len(samples))
        row_indices = np.arange(len(samples))
        for features, thresholds, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.ones(len(samples), np.int64)
            for _ in range(len(leaves).bit_length() - 1):
                node = 2 * node + (
                    samples[row_indices, features[node]] > thresholds[node]
                )
            margins += leaves[node - len(leaves)]
        return margins


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper edge of each bin. Splitting at the last edge sends every sample left."""
    edges = np.quantile(
        np.unique(column), np.linspace(0, 1, _BINS - 1) ** 2, method="lower"
    )
    return np.append(edges, np.inf)


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    derivatives: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and bin with the highest split gain for each node in a level."""
    histogram_indices = node * _BINS + bins
    residual_sums, hessian_sums = (
        np.array(
            [
                np.bincount(indices, derivative, num_nodes * _BINS)
                for indices in histogram_indices
            ]
        )
        .reshape(len(bins), num_nodes, _BINS)
        .cumsum(axis=2)
        for derivative in derivatives
    )
    left_score = residual_sums**2 / (hessian_sums + _LEAF_L2_PENALTY)
    right_score = (residual_sums[..., -1:] - residual_sums) ** 2 / (
        hessian_sums[..., -1:] - hessian_sums + _LEAF_L2_PENALTY
    )
    return np.divmod(
        (left_score + right_score).swapaxes(0, 1).reshape(num_nodes, -1).argmax(axis=1),
        _BINS,
    )
