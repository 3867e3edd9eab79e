"""Executor-side steps of level-wise tree training: build class histograms and select splits.

This module imports nothing from the package.
"""

from collections.abc import Iterator, Mapping, Sequence
from math import exp, factorial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_BITS = 16


class GrowthPlan(NamedTuple):
    """Tree training parameters. Each feature is a column and its range of candidate split codes.

    The first ``numbers`` columns hold ordered bins. Each node samples ``offered`` features.
    """

    features: Sequence[tuple[int, int, int]]
    numbers: int
    offered: int
    bootstrap: bool
    depth: int
    min_leaf: int
    least_gain: float
    class_weights: tuple[float, float]
    seed: int


class TreeState(NamedTuple):
    """A partially built tree in which node n has children 2n and 2n + 1.

    ``splits`` maps nodes to (feature, split code, gain). ``open_nodes`` maps nodes awaiting a split
    to their candidate features.
    """

    splits: dict[int, tuple[int, int, float]]
    votes: dict[int, float]
    open_nodes: dict[int, list[int]]


def code_columns(
    edges: Sequence[Sequence[float]],
    indicators: Sequence[Sequence[str]],
    table: pa.Table,
) -> np.ndarray:
    """Bin the leading numeric columns by ``edges`` and index the categorical ones that follow."""
    dtype = np.min_scalar_type(max(map(len, [*edges, *indicators])))
    codes = np.empty((len(edges) + len(indicators), len(table)), dtype)
    for column, column_edges in enumerate(edges):
        codes[column] = np.searchsorted(column_edges, table[column].to_numpy())
    for column, names in enumerate(indicators, start=len(edges)):
        codes[column] = (
            pc.index_in(table[column], pa.array(names)).fill_null(-1).to_numpy() + 1
        )
    return codes


def offer(plan: GrowthPlan, tree_id: int, node: int) -> list[int]:
    """Sample the candidate split features for a node."""
    rng = np.random.default_rng([plan.seed, tree_id, node])
    return sorted(rng.choice(len(plan.features), plan.offered, replace=False).tolist())


def count_classes(
    plan: GrowthPlan, trees: Mapping[int, TreeState], block: tuple
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each tree's class counts over its sampled rows.

    Each open node contributes its totals, followed by the counts per code of its candidate features.
    """
    codes, labels, row_weights, hashes = block
    labeled_codes = (
        2 * codes.astype(np.min_scalar_type(2 * int(codes.max()) + 1))
    ) | labels
    num_codes = {column: end for column, _, end in plan.features}
    poisson_cdf = np.cumsum([exp(-1) / factorial(k) for k in range(10)]) * 2**_HASH_BITS
    poisson_lookup = np.searchsorted(poisson_cdf, np.arange(2**_HASH_BITS)).astype(
        np.uint8
    )
    for tree_id, tree in trees.items():
        sample_counts = row_weights
        if plan.bootstrap:
            multiplier = (
                np.random.default_rng([plan.seed, tree_id]).integers(
                    2**64, dtype=np.uint64
                )
                | 1
            )
            sample_counts = _take_unchecked(
                poisson_lookup, (hashes * multiplier >> 64 - _HASH_BITS).view(np.int64)
            )
        counts = []
        for node, rows in _rows_by_open_node(
            plan, tree, codes, np.flatnonzero(sample_counts > 0)
        ):
            weights = _take_unchecked(sample_counts, rows).astype(float)
            features = [plan.features[feature] for feature in tree.open_nodes[node]]
            histograms = {
                column: np.bincount(
                    _take_unchecked(labeled_codes[column], rows),
                    weights,
                    2 * num_codes[column],
                )
                for column in {column for column, _, _ in features}
            }
            counts.append(histograms[features[0][0]].reshape(-1, 2).sum(axis=0))
            counts += [
                histograms[column][2 * start : 2 * end]
                for column, start, end in features
            ]
        yield tree_id, np.concatenate(counts, dtype=float).reshape(-1, 2)


def split_level(
    plan: GrowthPlan, trees: Mapping[int, TreeState], number: int, counts: np.ndarray
) -> tuple:
    """Split open nodes by maximum impurity decrease and return the new ``TreeState`` fields."""
    splits = dict(trees[number].splits)
    predictions = dict(trees[number].votes)
    open_nodes = {}
    weights = np.array(plan.class_weights)

    def positive_rate(class_counts: np.ndarray) -> np.ndarray:
        return (
            class_counts[..., 1]
            * weights[1]
            / np.where(class_counts.any(axis=-1), class_counts @ weights, 1)
        )

    for node, feature_ids in trees[number].open_nodes.items():
        candidates = [
            (f, code) for f in feature_ids for code in range(*plan.features[f][1:])
        ]
        totals = counts[0]
        histogram = counts[1 : len(candidates) + 1]
        counts = counts[len(candidates) + 1 :]
        predictions[node] = float(positive_rate(totals))
        split_features = [feature for feature, _ in candidates]
        cumulative = histogram.cumsum(axis=0)
        left = (
            cumulative
            - (cumulative - histogram)[np.searchsorted(split_features, split_features)]
        )
        right = totals - left
        gains = (
            (left @ weights)
            * (right @ weights)
            * (positive_rate(left) - positive_rate(right)) ** 2
        )
        gains *= np.minimum(left.sum(axis=1), right.sum(axis=1)) >= plan.min_leaf
        best = gains.argmax()
        node_weight = totals @ weights
        if plan.depth and gains[best] > plan.least_gain * node_weight**2:
            splits[node] = (*candidates[best], float(gains[best] / node_weight))
            for child, child_counts in enumerate(
                (left[best], right[best]), start=2 * node
            ):
                predictions[child] = float(positive_rate(child_counts))
                if child_counts.all() and child.bit_length() <= plan.depth:
                    open_nodes[child] = offer(plan, number, child)
    return splits, predictions, open_nodes


def _rows_by_open_node(
    plan: GrowthPlan, tree: TreeState, codes: np.ndarray, sampled_rows: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each open node, in order, with the indices of the sampled rows routed to it."""
    rows_by_node = {1: sampled_rows}

    def pop_node_rows(node: int) -> np.ndarray:
        if node not in rows_by_node:
            rows, (feature, split_code, _) = (
                pop_node_rows(node // 2),
                tree.splits[node // 2],
            )
            values = _take_unchecked(codes[plan.features[feature][0]], rows)
            is_left = (
                values <= split_code if feature < plan.numbers else values == split_code
            )
            rows_by_node[node & ~1], rows_by_node[node | 1] = rows.compress(
                is_left
            ), rows.compress(~is_left)
        return rows_by_node.pop(node)

    return ((node, pop_node_rows(node)) for node in tree.open_nodes)


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take values at indices known to be valid; bounds checking would double the run time."""
    return values.take(indices, mode="wrap")
