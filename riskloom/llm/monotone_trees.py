"""Gradient-boosted trees with log loss and per-feature monotonic constraints.

A split on a constrained feature is allowed only if its child values satisfy the constraint, and
their midpoint then bounds all leaves in each subtree. This makes every tree, and therefore the
ensemble, monotone for all inputs, not only for the training rows.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for ensemble size and regularization."""

    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.2
    bins: int = 128
    l2_penalty: float = 1.0
    min_leaf_rows: int = 2


class NodeArrays(NamedTuple):
    """A tree ensemble as flat node arrays. Rows go ``left`` if ``feature`` <= ``threshold``.

    Leaves point to themselves, so all rows can traverse all trees in ``depth`` vectorized steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Predict each row's log-odds by summing its leaf values across all trees."""
        node = np.tile(self.roots, (len(rows), 1))
        for _ in range(self.depth):
            goes_left = (
                np.take_along_axis(rows, self.feature[node], 1) <= self.threshold[node]
            )
            node = np.where(goes_left, self.left[node], self.right[node])
        return self.value[node].sum(axis=1)


def fit_monotone_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    directions: np.ndarray,
    boosting: BoostingSettings = BoostingSettings(),
) -> NodeArrays:
    """Fit a tree ensemble by Newton boosting.

    ``directions`` gives each feature's constraint: 1 (increasing), -1 (decreasing) or 0 (none).
    The first tree is a single leaf with the smoothed log-odds of label 1, or 0 for empty input.
    """
    base_score = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    nodes, roots = [(0, 0.0, 0, 0, base_score)], [0]
    if 0 < labels.sum() < len(labels):
        builder = _TreeBuilder(
            rows, directions, boosting, nodes, np.full(len(labels), base_score)
        )
        for _ in range(boosting.trees):
            probability = 1 / (1 + np.exp(-builder.log_odds))
            hessian = probability * (1 - probability)
            grad_stats = np.stack([labels - probability, hessian, np.ones(len(labels))])
            roots.append(
                builder.grow(np.arange(len(labels)), grad_stats, boosting.depth)
            )
    return NodeArrays(
        *map(np.array, zip(*nodes, strict=True)), np.array(roots), boosting.depth
    )


class _TreeBuilder:
    """Appends trees to ``nodes`` and keeps the training rows' ``log_odds`` up to date."""

    def __init__(
        self,
        rows: np.ndarray,
        directions: np.ndarray,
        boosting: BoostingSettings,
        nodes: list[tuple],
        log_odds: np.ndarray,
    ):
        self.rows = rows
        self.directions = directions
        self.boosting = boosting
        self.nodes, self.log_odds = nodes, log_odds
        bin_edges = np.quantile(
            rows, np.arange(1, boosting.bins) / boosting.bins, axis=0
        )
        self.bins = np.column_stack(list(map(np.searchsorted, bin_edges.T, rows.T)))

    def grow(
        self,
        row_indices: np.ndarray,
        grad_stats: np.ndarray,
        depth: int,
        bounds: tuple[float, float] = (-np.inf, np.inf),
    ) -> int:
        """Grow a subtree whose values stay within ``bounds``, and return its root node index."""
        split = self._best_split(row_indices, grad_stats, bounds) if depth else None
        if split is None:
            value, _ = self._leaf(grad_stats[:, row_indices].sum(axis=1), bounds)
            value *= self.boosting.learning_rate
            self.log_odds[row_indices] += value
            self.nodes.append((0, 0.0, len(self.nodes), len(self.nodes), value))
            return len(self.nodes) - 1

        feature, last_left_bin, midpoint = split
        goes_left = self.bins[row_indices, feature] <= last_left_bin
        child_rows = row_indices[goes_left], row_indices[~goes_left]
        threshold = (
            self.rows[child_rows[0], feature].max()
            + self.rows[child_rows[1], feature].min()
        ) / 2
        direction = self.directions[feature]
        lower = (bounds[0], midpoint)
        upper = (midpoint, bounds[1])
        child_bounds = {1: (lower, upper), -1: (upper, lower), 0: (bounds, bounds)}[
            direction
        ]
        left, right = (
            self.grow(indices, grad_stats, depth - 1, subtree_bounds)
            for indices, subtree_bounds in zip(child_rows, child_bounds, strict=True)
        )
        self.nodes.append((feature, threshold, left, right, 0.0))
        return len(self.nodes) - 1

    def _best_split(
        self,
        row_indices: np.ndarray,
        grad_stats: np.ndarray,
        bounds: tuple[float, float],
    ) -> tuple[int, int, float] | None:
        """Return the highest-gain split's feature, bin and midpoint of child values, or None."""
        num_features = self.bins.shape[1]
        num_bins = self.boosting.bins
        flat_bins = (
            self.bins[row_indices] + num_bins * np.arange(num_features)
        ).ravel()
        weights = grad_stats[:, row_indices].repeat(num_features, axis=1)
        histograms = [
            np.bincount(flat_bins, values, num_features * num_bins)
            for values in weights
        ]
        left = np.reshape(histograms, (3, num_features, num_bins)).cumsum(axis=2)
        right = left[:, :, -1:] - left
        (left_value, left_gain), (right_value, right_gain) = (
            self._leaf(child_sums, bounds) for child_sums in (left, right)
        )
        is_valid = np.minimum(left[2], right[2]) >= self.boosting.min_leaf_rows
        is_valid &= self.directions[:, None] * (right_value - left_value) >= 0
        gain = np.where(is_valid, left_gain + right_gain - left_gain[:, -1:], 0)
        best = np.unravel_index(gain.argmax(), gain.shape)
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gain[best] > 1e-9
            else None
        )

    def _leaf(
        self, sums: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within ``bounds`` and its loss reduction."""
        hessian = sums[1] + self.boosting.l2_penalty
        value = np.clip(sums[0] / hessian, *bounds)
        return value, value * (sums[0] - value * hessian / 2)
