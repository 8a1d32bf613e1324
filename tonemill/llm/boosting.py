"""Gradient-boosted trees and isotonic calibration, fitted on a bounded sample and applied to batches in tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_LEAF_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 2.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Return ``_NUM_BINS`` thresholds spread evenly over the distinct values. The last is infinite, meaning no split."""
    distinct_values = np.unique(values)
    midpoints = (distinct_values[1:] + distinct_values[:-1]) / 2
    if len(midpoints) >= _NUM_BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, _NUM_BINS - 1).astype(int)
        ]
    return np.concatenate([midpoints, np.full(_NUM_BINS - len(midpoints), np.inf)])


@dataclass(frozen=True)
class _Tree:
    """A complete binary tree, stored as the split features and thresholds of each level plus the leaf values."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        rows = np.arange(len(features))
        nodes = np.zeros(len(features), np.int64)
        for split_features, thresholds in self.levels:
            nodes = 2 * nodes + (
                features[rows, split_features[nodes]] > thresholds[nodes]
            )
        return self.leaves[nodes]


def _grow_tree(
    bins: np.ndarray,
    thresholds: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
) -> _Tree:
    """Fit the tree for one Newton boosting step, growing it level by level from gradient and Hessian histograms."""
    num_rows, num_features = bins.shape
    rows, nodes, levels = np.arange(num_rows), np.zeros(num_rows, np.int64), []
    for level in range(depth):
        flat_bins = (
            (nodes[:, None] * num_features + np.arange(num_features)) * _NUM_BINS + bins
        ).ravel()
        histograms = (
            np.bincount(
                flat_bins,
                np.repeat(values, num_features),
                num_features * _NUM_BINS << level,
            )
            for values in (gradients, hessians)
        )
        g, h = (
            histogram.reshape(-1, num_features, _NUM_BINS).cumsum(axis=2)
            for histogram in histograms
        )
        gains = g**2 / (h + _LEAF_L2_PENALTY) + (g[..., -1:] - g) ** 2 / (
            h[..., -1:] - h + _LEAF_L2_PENALTY
        )
        gains[..., -1] += _MIN_SPLIT_GAIN
        split_features, split_bins = np.divmod(
            gains.reshape(1 << level, -1).argmax(axis=1), _NUM_BINS
        )
        levels.append((split_features, thresholds[split_features, split_bins]))
        nodes = 2 * nodes + (bins[rows, split_features[nodes]] > split_bins[nodes])
    g, h = (np.bincount(nodes, values, 1 << depth) for values in (gradients, hessians))
    return _Tree(levels, g / (h + _LEAF_L2_PENALTY))


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted tree ensemble that estimates the log-odds of label 1."""

    prior: float
    rate: float
    trees: list[_Tree]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 40,
        depth: int = 3,
        learning_rate: float = 0.25,
    ):
        thresholds = np.array([_bin_thresholds(column) for column in features.T])
        bins = np.column_stack(
            [
                np.searchsorted(bin_edges, column)
                for bin_edges, column in zip(thresholds, features.T)
            ]
        )
        model = cls(
            float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))),
            learning_rate,
            [],
        )
        margins = np.full(len(labels), model.prior)
        for _ in range(num_trees):
            probabilities = sigmoid(margins)
            model.trees.append(
                _grow_tree(
                    bins,
                    thresholds,
                    labels - probabilities,
                    probabilities * (1 - probabilities),
                    depth,
                )
            )
            margins += learning_rate * model.trees[-1].predict(features)
        return model

    def margins(self, features: np.ndarray) -> np.ndarray:
        return self.prior + self.rate * sum(
            tree.predict(features) for tree in self.trees
        )


@dataclass(frozen=True)
class IsotonicCalibrator:
    """Isotonic regression from scores to probabilities. Predicts 0.5 if fitted on no examples."""

    scores: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(
        cls, scores: np.ndarray, positive_counts: np.ndarray, total_counts: np.ndarray
    ) -> IsotonicCalibrator:
        """Fit with the pool adjacent violators algorithm, given the positive and total example counts per score."""
        distinct_scores, inverse = np.unique(scores, return_inverse=True)
        pools = []
        for score, positives, total in zip(
            distinct_scores,
            np.bincount(inverse, positive_counts),
            np.bincount(inverse, total_counts),
        ):
            min_score = score
            while pools and pools[-1][2] * total >= positives * pools[-1][3]:
                min_score, _, prev_positives, prev_total = pools.pop()
                positives = positives + prev_positives
                total = total + prev_total
            pools.append((min_score, score, positives, total))
        pool_stats = np.array(pools or [(0.0, 0.0, 1.0, 2.0)])
        return cls(
            pool_stats[:, :2].ravel(), np.repeat(pool_stats[:, 2] / pool_stats[:, 3], 2)
        )

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.chances)
