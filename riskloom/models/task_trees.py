"""Train decision trees within a single Spark task, on a size-limited table of binned rows.

Spark ML runs one job per level of each tree, which adds up to thousands of jobs in a hyperparameter
search. Trials and bagged trees are independent, so each can run as a single task instead. Splits,
leaves and boosting iterations follow Spark ML's rules.

This module imports nothing from the package.
"""

from collections.abc import Callable, Sequence
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MIN_GAIN = 1e-12

_IDLE_SHARE = 0.15
_ROWS_IN_CACHE = 16_000


class EncodedRows(NamedTuple):
    """Encoded training data, with one row of ``codes`` per feature column.

    The first ``numbers`` rows hold ordered numeric bins and the rest hold categorical levels. Each
    nonzero level corresponds to a one-hot indicator.
    """

    codes: np.ndarray
    numbers: int
    labels: np.ndarray
    folds: np.ndarray


class Tree(NamedTuple):
    """A tree stored in breadth-first order; the k-th internal node has children 2k - 1 and 2k.

    Leaves have ``column`` -1. A row goes left if its numeric bin is at most ``cut``, or if its
    categorical level equals ``cut``.
    """

    column: np.ndarray
    cut: np.ndarray
    vote: np.ndarray


def encode_rows(
    bins: pa.Array, indicators: pa.Array, levels: Sequence[int]
) -> np.ndarray:
    """Build the code matrix from each row's numeric bins and active indicator positions.

    ``levels`` gives the number of indicators in each categorical column.
    """
    offsets = np.cumsum([0, *levels])
    positions = pc.list_flatten(indicators).to_numpy()
    column = np.searchsorted(offsets, positions, side="right") - 1
    codes = np.zeros((len(levels), len(bins)))
    codes[column, pc.list_parent_indices(indicators).to_numpy()] = (
        positions - offsets[column] + 1
    )
    numeric_codes = pc.list_flatten(bins).to_numpy().reshape(len(bins), -1).T
    min_dtype = np.min_scalar_type(max([numeric_codes.max(initial=0), *levels]))
    return np.ascontiguousarray(np.vstack([numeric_codes, codes]), min_dtype)


def predict_tree(
    tree: Tree, codes: np.ndarray, num_numeric: int, start_nodes: np.ndarray | int = 0
) -> np.ndarray:
    """Return each row's leaf prediction, traversing from ``start_nodes`` (the root by default)."""
    return _predict_at_depths(
        tree, codes, num_numeric, [len(tree.column)], start_nodes
    )[0]


def fit_bagged_tree(
    rows: EncodedRows,
    weights: np.ndarray,
    min_leaf: int,
    depth: int,
    seed: Sequence[int],
) -> Tree:
    """Fit a tree on a bootstrap sample, considering about sqrt(n) of the n features per node."""
    rng = np.random.default_rng(seed)
    num_features = rows.numbers + int(rows.codes[rows.numbers :].max(axis=1).sum())
    draws = np.zeros(len(weights), np.int64)
    draws[weights > 0] = rng.poisson(1, np.count_nonzero(weights))
    sampler = _FeatureSampler(ceil(sqrt(num_features)) / num_features, rng)
    return _grow_tree(rows, draws, weights, rows.labels, min_leaf, depth, sampler)


def single_tree_votes(
    rows: EncodedRows, weights: np.ndarray, min_leaf: int, depths: Sequence[int]
) -> np.ndarray:
    """Fit one tree and predict the held-out (zero-weight) rows at each of ``depths``."""
    tree = _grow_tree(rows, weights > 0, weights, rows.labels, min_leaf, max(depths))
    return _predict_at_depths(
        tree, rows.codes.compress(weights == 0, axis=1), rows.numbers, depths
    )


def bagged_votes(
    rows: EncodedRows,
    weights: np.ndarray,
    min_leaf: int,
    trees: range,
    forests: Sequence[tuple[int, int]],
    seed: int,
) -> np.ndarray:
    """Return the contribution of the given trees to each forest's held-out predictions.

    ``trees`` is a range of tree indices and ``forests`` holds (size, depth) pairs.
    """
    held_out = rows.codes.compress(weights == 0, axis=1)
    sizes, depths = np.transpose(forests)
    votes = np.zeros((len(forests), held_out.shape[1]))
    for tree_idx in trees:
        in_forest = tree_idx < sizes
        tree = fit_bagged_tree(
            rows, weights, min_leaf, depths[in_forest].max(), [seed, tree_idx]
        )
        votes[in_forest] += _predict_at_depths(
            tree, held_out, rows.numbers, depths[in_forest]
        )
    return votes / sizes[:, None]


def boosted_votes(
    rows: EncodedRows,
    weights: np.ndarray,
    depth: int,
    rate: float,
    subsample: float,
    sizes: Sequence[int],
    seed: int,
) -> np.ndarray:
    """Run gradient boosting on log loss and return held-out probabilities per ensemble size."""
    rng = np.random.default_rng(seed)
    signed_labels = 2.0 * rows.labels - 1
    margin = 0.0
    residuals = signed_labels
    margins = {}
    for size in range(1, max(sizes) + 1):
        draws = (rng.random(len(weights)) < subsample) & (weights > 0)
        prediction = predict_tree(
            _grow_tree(rows, draws, weights, residuals, 1, depth),
            rows.codes,
            rows.numbers,
        )
        margin = margin + (rate if size > 1 else 1.0) * prediction
        residuals = 2 * (signed_labels - np.tanh(margin))
        if size in sizes:
            margins[size] = margin[weights == 0]
    return (1 + np.tanh([margins[size] for size in sizes])) / 2


class _FeatureSampler(NamedTuple):
    """Selects each feature as a split candidate at each node with probability ``share``."""

    share: float
    rng: np.random.Generator

    def draw(self, count: int) -> np.ndarray:
        return self.rng.random(count) < self.share


def _grow_tree(
    rows: EncodedRows,
    draws: np.ndarray,
    weights: np.ndarray,
    targets: np.ndarray,
    min_leaf: int,
    depth: int,
    sampler: _FeatureSampler | None = None,
) -> Tree:
    """Grow a regression tree on the sampled rows.

    Each row's weight and weighted target are packed into one complex number, so a single pass sums
    both. Rows that reach a leaf move to a trailing sentinel node until there are enough of them to
    justify the cost of filtering them out.
    """
    draws = draws if draws.any() else weights > 0
    sample_idx = np.flatnonzero(draws > 0)
    codes = _take_unchecked(rows.codes, sample_idx)
    draws = _take_unchecked(draws, sample_idx).astype(float)
    moments = (draws * _take_unchecked(weights, sample_idx)).astype(complex)
    moments.imag = moments.real * _take_unchecked(targets, sample_idx)
    num_bins = codes.max(axis=1).astype(int) + 1
    node = np.zeros(len(sample_idx), np.int64)
    num_nodes = 1
    levels = []
    while True:
        totals = _sum_by_cell(node, moments, num_nodes + 1)[:num_nodes]
        column, cut = np.full((2, num_nodes), -1, np.int32)
        levels.append(Tree(column, cut, totals.imag / totals.real))
        best_gain = MIN_GAIN * totals.real
        for col_idx, values in enumerate(codes if len(levels) <= depth else ()):
            arrays = [node, values, moments, *([draws] if min_leaf > 1 else [])]
            shape = num_nodes, num_bins[col_idx]
            split_node, code, left = _candidate_splits(
                arrays, shape, col_idx < rows.numbers, min_leaf, sampler
            )
            gains = _split_gains(left, totals.take(split_node))
            np.maximum.at(best_gain, split_node, gains)
            is_best = gains == best_gain[split_node]
            column[split_node[is_best]], cut[split_node[is_best]] = (
                col_idx,
                code[is_best],
            )

        column = np.append(column, -1)
        cut = np.append(cut, -1)
        right_child = 2 * np.cumsum(column >= 0) - 1
        if not (num_nodes := int(right_child[-1]) + 1):
            return Tree(*map(np.concatenate, zip(*levels, strict=True)))
        right_child[column < 0] = num_nodes + 1
        node = _make_row_router(codes, rows.numbers, column, cut, right_child)(
            np.arange(len(node)), node
        )
        if np.count_nonzero(node == num_nodes) > _IDLE_SHARE * len(node):
            active_idx, arrays = np.flatnonzero(node < num_nodes), (
                node,
                codes,
                moments,
                draws,
            )
            node, codes, moments, draws = (
                _take_unchecked(array, active_idx) for array in arrays
            )


def _predict_at_depths(
    tree: Tree,
    codes: np.ndarray,
    num_numeric: int,
    depths: Sequence[int],
    start_nodes: np.ndarray | int = 0,
) -> np.ndarray:
    """Return every row's prediction with the tree truncated at each of ``depths``."""
    is_internal = tree.column >= 0
    num_rows = codes.shape[1]
    right_child = np.where(
        is_internal, 2 * np.cumsum(is_internal), np.arange(len(is_internal)) + 1
    )
    route_rows = _make_row_router(
        codes, num_numeric, tree.column, tree.cut, right_child
    )
    predictions = np.empty((len(depths), num_rows), tree.vote.dtype)
    for start in range(0, num_rows, _ROWS_IN_CACHE):
        active_idx = np.arange(start, min(start + _ROWS_IN_CACHE, num_rows))
        node = np.broadcast_to(start_nodes, num_rows)[active_idx]
        final_node = np.empty_like(active_idx)
        level = 0
        for depth_idx in np.argsort(depths):
            while (
                level < depths[depth_idx]
                and (is_active := _take_unchecked(is_internal, node)).any()
            ):
                if np.count_nonzero(is_active) < len(node) / 2:
                    final_node[active_idx - start] = node
                    active_idx = active_idx.compress(is_active)
                    node = node.compress(is_active)
                node = route_rows(active_idx, node)
                level = level + 1
            final_node[active_idx - start] = node
            predictions[depth_idx, start : start + _ROWS_IN_CACHE] = _take_unchecked(
                tree.vote, final_node
            )
    return predictions


def _make_row_router(
    codes: np.ndarray,
    num_numeric: int,
    column: np.ndarray,
    cut: np.ndarray,
    right_child: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a function that routes rows to their child nodes. Rows at a leaf always go left.

    Codes are unsigned and wrap around, so one comparison tests for either a bin range or a level.
    """
    offsets = np.maximum(column, 0) * np.int64(codes.shape[1])
    low = np.where(column < num_numeric, 0, cut).astype(codes.dtype)
    span = cut.astype(codes.dtype) - low
    flat_codes = codes.ravel()

    def route_rows(rows: np.ndarray, node: np.ndarray) -> np.ndarray:
        values = _take_unchecked(flat_codes, _take_unchecked(offsets, node) + rows)
        return _take_unchecked(right_child, node) - (
            values - _take_unchecked(low, node) <= _take_unchecked(span, node)
        )

    return route_rows


def _candidate_splits(
    arrays: Sequence[np.ndarray],
    shape: tuple[int, int],
    is_ordered: bool,
    min_leaf: int,
    sampler: _FeatureSampler | None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the node, code and left-child moments of each valid split on one column.

    ``arrays`` holds the per-row nodes, codes, moments and sample counts. When ``min_leaf`` is 1,
    the sample counts are omitted and non-empty bins are counted instead.
    """
    num_nodes, num_bins = shape
    if sampler and is_ordered:
        selected_idx = np.flatnonzero(
            _take_unchecked(np.append(sampler.draw(num_nodes), False), arrays[0])
        )
        arrays = [_take_unchecked(array, selected_idx) for array in arrays]
    node, values, moments, *draws = arrays
    cells = node * num_bins
    num_cells = (num_nodes + 1) * num_bins
    cell_ids = None
    cells += values
    if num_cells > 32 * len(cells):
        cell_ids, cells = np.unique(cells, return_inverse=True)
        num_cells = len(cell_ids)
    histogram = _sum_by_cell(cells, moments, num_cells)
    non_empty = np.flatnonzero(histogram.real > 0)
    cell_ids = non_empty if cell_ids is None else cell_ids
    split_node, code = np.divmod(cell_ids[cell_ids < num_nodes * num_bins], num_bins)
    non_empty = non_empty[: len(split_node)]
    left = histogram.take(non_empty)
    count = (
        _sum_by_cell(cells, *draws, num_cells).take(non_empty)
        if draws
        else np.ones(len(split_node))
    )
    parent_count = np.bincount(split_node, count).take(split_node)
    is_eligible = True
    if is_ordered:
        first_idx = np.searchsorted(split_node, split_node)
        left, count = (
            (total := x.cumsum()) - (total - x).take(first_idx) for x in (left, count)
        )
    else:
        is_eligible = (code > 0) & (sampler.draw(len(code)) if sampler else True)
    valid_idx = np.flatnonzero(
        is_eligible & (np.minimum(count, parent_count - count) >= min_leaf)
    )
    return split_node.take(valid_idx), code.take(valid_idx), left.take(valid_idx)


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Index the last axis with known-valid indices; bounds checking would double the runtime."""
    return values.take(indices, axis=-1, mode="wrap")


def _sum_by_cell(cells: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros(size, values.dtype)
    np.add.at(sums, cells, values)
    return sums


def _split_gains(left: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """Compute the reduction in weighted squared error for each split."""
    right = parent - left
    numerator = (left.imag * right.real - right.imag * left.real) ** 2
    return numerator / (left.real * right.real * parent.real)
