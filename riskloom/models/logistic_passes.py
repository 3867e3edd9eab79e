"""Executor-side logistic regression: aggregate the loss and derivatives, and score held-out rows.

Coefficients are ordered as intercept, numeric features, then indicators. This module imports
nothing from the package.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Trial(NamedTuple):
    """A fit of one regularization ``candidate`` with ``fold`` held out, or on all rows if None."""

    candidate: int
    fold: int | None
    c: float
    class_weights: tuple[float, float]


class Block(NamedTuple):
    """Rows from one fold, with indicators run-length encoded as ``patterns`` and ``sizes``."""

    fold: int
    numbers: np.ndarray
    labels: np.ndarray
    copies: np.ndarray
    patterns: np.ndarray
    sizes: np.ndarray


def pack(numbers: int, table: pa.Table) -> Iterator[Block]:
    """Pack a table of folds, labels, row weights and feature arrays into blocks."""
    values = pc.list_flatten(table[3]).to_numpy().reshape(len(table), -1)
    return _build_blocks(table, values[:, :numbers], values[:, numbers:] != 0)


def pack_plain(numbers: int, levels: Sequence[int], table: pa.Table) -> Iterator[Block]:
    """Like ``pack``, but with one column per feature: numeric values, then category indices.

    ``levels`` gives the indicator count of each categorical column. Numeric features are downcast
    to float32 when the conversion is lossless.
    """
    values = np.empty((len(table), numbers))
    for column in range(numbers):
        values[:, column] = table[3 + column].to_numpy()
    with np.errstate(over="ignore"):
        downcast = values.astype(np.float32)
    indicators = [np.empty((len(table), 0), bool)]
    for column, num_levels in enumerate(levels, start=3 + numbers):
        indicators.append(
            table[column].to_numpy()[:, None] == np.arange(1, num_levels + 1)
        )
    return _build_blocks(
        table, downcast if (downcast == values).all() else values, np.hstack(indicators)
    )


def _build_blocks(
    table: pa.Table, numbers: np.ndarray, indicators: np.ndarray
) -> Iterator[Block]:
    folds, labels, row_weights = (column.to_numpy() for column in table.columns[:3])
    row_weights = row_weights.astype(np.min_scalar_type(row_weights.max()))
    order = np.lexsort([*np.packbits(indicators, axis=1).T, folds])
    for fold in np.unique(folds).tolist():
        rows = order[folds[order] == fold]
        patterns = indicators[rows]
        starts = np.flatnonzero(
            np.append(True, (patterns[1:] != patterns[:-1]).any(axis=1))
        )
        fold_arrays = (
            np.ascontiguousarray(numbers[rows].T),
            labels[rows] == 1,
            row_weights[rows],
        )
        yield Block(
            fold, *fold_arrays, patterns[starts], np.diff(starts, append=len(rows))
        )


def class_sizes(packed: tuple) -> Iterator[tuple[int, np.ndarray]]:
    """Yield a block's fold and its weighted row count per class."""
    block = Block(*packed)
    yield block.fold, np.bincount(block.labels, block.copies, 2).astype(np.int64)


def loss_sums(
    center: np.ndarray,
    trials: Sequence[Trial],
    points: Mapping[int, np.ndarray],
    packed: tuple,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the weighted log loss, gradient and flattened Hessian at each trial's coefficients."""
    block = Block(*packed)
    design = np.vstack([np.ones(len(block.labels)), block.numbers - center[:, None]])
    patterns = block.patterns.astype(float)
    starts = np.cumsum(block.sizes) - block.sizes
    signs = 1.0 - 2.0 * block.labels
    num_dense = len(design)
    for trial_id, coefs in points.items():
        if trials[trial_id].fold == block.fold:
            continue
        weights = np.take(trials[trial_id].class_weights, block.labels) * block.copies
        neg_margins = signs * (
            coefs[:num_dense] @ design
            + np.repeat(patterns @ coefs[num_dense:], block.sizes)
        )
        odds = np.exp(-np.abs(neg_margins))
        loss = weights @ (np.maximum(neg_margins, 0) + np.log1p(odds))
        residuals = weights * signs * np.maximum(odds, neg_margins > 0) / (1 + odds)
        weighted_design = design * (weights * odds / (1 + odds) ** 2)
        pattern_sums = np.add.reduceat(weighted_design, starts, axis=1)
        cross_hess = pattern_sums @ patterns
        indicator_hess = (patterns.T * pattern_sums[0]) @ patterns
        hessian = np.block(
            [[weighted_design @ design.T, cross_hess], [cross_hess.T, indicator_hess]]
        )
        gradient = design @ residuals, np.add.reduceat(residuals, starts) @ patterns
        yield trial_id, np.concatenate([[loss], *gradient, hessian.ravel()])


def predict_held_out(
    center: np.ndarray,
    coefs_by_trial: Mapping[Trial, np.ndarray],
    names: list[str],
    packed: tuple,
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate, fold, label, row weight and predicted probability of held-out rows.

    Rows with identical features get identical probabilities.
    """
    block, num_dense = Block(*packed), len(center) + 1
    for trial, coefs in coefs_by_trial.items():
        if trial.fold == block.fold:
            pattern_log_odds = coefs[0] + (block.patterns * coefs[num_dense:]).sum(
                axis=1
            )
            numeric_terms = (block.numbers - center[:, None]) * coefs[1:num_dense, None]
            log_odds = sum(numeric_terms, np.repeat(pattern_log_odds, block.sizes))
            keys = np.broadcast_arrays(
                trial.candidate, trial.fold, block.labels, block.copies
            )
            probability = np.exp(-np.logaddexp(0, -log_odds))
            yield pa.record_batch(
                [*[key.astype(np.int64) for key in keys], probability], names
            )
