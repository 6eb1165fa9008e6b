"""Gradient-boosted trees and isotonic calibration, fit on a bounded sample of dense features.

The fitted models are a few small arrays, so they are serialized in the task closure and score
each batch in the same pass that computes its features.
"""

from typing import NamedTuple, Self

import numpy as np

TREES, DEPTH, LEARNING_RATE = 60, 3, 0.25
NUM_BINS = 32
# Added to each leaf's Hessian sum, which shrinks the weights of leaves with few samples.
L2_REGULARIZATION = 1.0
# A split must gain more than the best of about a hundred uninformative splits would by chance.
MIN_GAIN = 8.0


class BoostedTrees(NamedTuple):
    """Symmetric (oblivious) trees: all nodes in a level split on the same feature and threshold."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(cls, samples: np.ndarray, labels: np.ndarray) -> Self:
        """Minimize logistic loss with one Newton step per tree, using histogram-based splits."""
        bin_edges = np.array([_candidate_thresholds(column) for column in samples.T])
        binned = [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, samples.T)
        ]
        bias = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        features = np.zeros((TREES, DEPTH), int)
        thresholds = np.full((TREES, DEPTH), np.inf)
        leaves = np.zeros((TREES, 2**DEPTH))
        margins = np.full(len(samples), bias)
        for tree in range(TREES):
            probabilities = 1 / (1 + np.exp(-margins))
            grad_stats = labels - probabilities, probabilities * (1 - probabilities)
            leaf_ids = np.zeros(len(samples), int)
            for level in range(DEPTH):
                gains = np.array(
                    [
                        _split_gains(leaf_ids * NUM_BINS + bins, 2**level, grad_stats)
                        for bins in binned
                    ]
                )
                feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
                if gains[feature, split_bin] >= MIN_GAIN:
                    features[tree, level], thresholds[tree, level] = (
                        feature,
                        bin_edges[feature, split_bin],
                    )
                leaf_ids = 2 * leaf_ids + (
                    samples[:, feature] > thresholds[tree, level]
                )
            residual_sum, hessian_sum = (
                np.bincount(leaf_ids, stat, 2**DEPTH) for stat in grad_stats
            )
            leaves[tree] = (
                LEARNING_RATE * residual_sum / (hessian_sum + L2_REGULARIZATION)
            )
            margins += leaves[tree, leaf_ids]
        return cls(bias, features, thresholds, leaves)

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each sample."""
        leaf_ids = (samples[:, self.features] > self.thresholds) @ (
            2 ** np.arange(DEPTH)
        )[::-1]
        return self.bias + self.leaves[np.arange(TREES), leaf_ids].sum(axis=1)


class Calibration(NamedTuple):
    """A non-decreasing, piecewise-linear mapping from margins to observed positive rates."""

    margins: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> Self:
        """Fit isotonic regression by pooling adjacent violators (PAVA), with one knot per pool."""
        unique_margins, group_ids, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools = []
        for pool in np.column_stack(
            [counts, np.bincount(group_ids, labels), unique_margins * counts]
        ):
            while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
                pool = pool + pools.pop()
            pools.append(pool)
        pool_sizes, positive_counts, margin_sums = np.array(pools or [(1, 0, 0)]).T
        return cls(margin_sums / pool_sizes, positive_counts / pool_sizes)

    def chances(self, margins: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class for each margin."""
        return np.interp(margins, self.margins, self.rates)


def _candidate_thresholds(column: np.ndarray) -> np.ndarray:
    """Return split thresholds sampled evenly from the midpoints between distinct values."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    if not len(midpoints):
        return np.full(NUM_BINS - 1, np.inf)
    return midpoints[
        np.linspace(0, len(midpoints) - 1, NUM_BINS - 1).round().astype(int)
    ]


def _split_gains(
    histogram_indices: np.ndarray, num_leaves: int, grad_stats: tuple
) -> np.ndarray:
    """Return the gain of each candidate split of one feature, summed over all leaves."""
    cum_residual, cum_hessian = (
        np.bincount(histogram_indices, stat, num_leaves * NUM_BINS)
        .reshape(num_leaves, NUM_BINS)
        .cumsum(axis=1)
        for stat in grad_stats
    )
    left_score = cum_residual**2 / (cum_hessian + L2_REGULARIZATION)
    right_score = (cum_residual[:, -1:] - cum_residual) ** 2 / (
        cum_hessian[:, -1:] - cum_hessian + L2_REGULARIZATION
    )
    return (left_score + right_score - left_score[:, -1:]).sum(axis=0)[:-1]
