"""Scalable level-wise tree training, with one class-count aggregation per level.

For every row, Spark ML caches four bytes per feature and several more per tree, and slows down
sharply once that exceeds memory. This implementation uses one byte per column per row in shared
storage, caches nothing, and derives each tree's bootstrap sample from a row hash.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.models.bagging import TREES, BaggedForest
from riskloom.models.features import FeatureSpace
from riskloom.models.level_passes import (
    TreeState,
    GrowthPlan,
    count_classes,
    offer,
    split_level,
)
from riskloom.models.passes import pack_blocks, sum_over_blocks
from riskloom.models.task_trees import MIN_GAIN
from riskloom.operators.ranking import row_weight
from riskloom.session import SEED, create_local_dataframe

_ROWS_PER_BLOCK = 250_000


def encode_blocks(
    df: DataFrame,
    space: FeatureSpace,
    bagging_keys: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """Encode rows in a binned feature space and store them as blocks.

    ``df`` must have a ``label`` column, and ``bagging_keys`` must uniquely identify each row.
    """
    feature_cols, encode = space.coder()

    def pack(table: pa.Table) -> Iterator[tuple]:
        labels, row_weights, hashes = (
            table[name].to_numpy() for name in ("label", "copies", "hash")
        )
        row_weights = row_weights.astype(np.min_scalar_type(row_weights.max()))
        yield encode(table), labels.astype(np.uint8), row_weights, hashes.view(
            np.uint64
        )

    projected_df = df.select(
        *feature_cols,
        "label",
        row_weight(df).alias("copies"),
        F.xxhash64(F.lit(seed), *bagging_keys).alias("hash"),
    )
    return pack_blocks(projected_df, pack, _ROWS_PER_BLOCK)


def compute_accuracy(blocks_df: DataFrame, forest: BaggedForest) -> float:
    """Return the forest's accuracy on the output of ``encode_blocks``."""
    predict_proba = forest.voter()

    def count_correct(block: tuple) -> Iterator[tuple[int, np.ndarray]]:
        codes, labels, row_weights, _ = block
        yield 0, np.bincount((predict_proba(codes) > 0.5) == labels, row_weights, 2)

    incorrect, correct = sum_over_blocks(blocks_df, count_correct)[0].tolist()
    return correct / (correct + incorrect)


def fit_trees_levelwise(
    blocks_df: DataFrame,
    space: FeatureSpace,
    depth: int,
    trees: int = 1,
    bagged: bool = False,
    min_leaf: int = 1,
    class_weights: tuple[float, float] = (1.0, 1.0),
    seed: int = SEED,
) -> tuple[BaggedForest, np.ndarray]:
    """Fit trees on the output of ``encode_blocks`` and return the forest and feature importances.

    If ``bagged``, train a random forest: each tree uses a bootstrap sample based on the bagging
    keys, and each node considers sqrt(n) of the n features. Otherwise, weight rows by ``copies``.
    """
    num_numeric, level_counts = space.shape
    features = [
        (column, 0, len(space.edges[name]) + 1)
        for column, name in enumerate(space.fills)
    ]
    for column, num_levels in enumerate(level_counts, start=num_numeric):
        features += [(column, level, level + 1) for level in range(1, num_levels + 1)]
    sampling = (ceil(sqrt(len(features))), True) if bagged else (len(features), False)
    plan = GrowthPlan(
        features, num_numeric, *sampling, depth, min_leaf, MIN_GAIN, class_weights, seed
    )

    states = {
        tree_id: TreeState({}, {}, {1: offer(plan, tree_id, 1)})
        for tree_id in range(trees)
    }
    while active_trees := {
        tree_id: tree for tree_id, tree in states.items() if tree.open_nodes
    }:
        steps = [
            partial(step, plan, active_trees) for step in (count_classes, split_level)
        ]
        updates = sum_over_blocks(blocks_df, *steps)
        states |= {tree_id: TreeState(*updates[tree_id]) for tree_id in active_trees}

    records, importances = [], np.zeros(len(features))
    for tree_id, (splits, predictions, _) in states.items():
        conditions = {
            node: (features[feature][0], code)
            for node, (feature, code, _) in splits.items()
        }
        nodes = [
            (*conditions.get(node, (-1, -1)), predictions[node])
            for node in sorted(predictions)
        ]
        records.append((tree_id, *map(list, zip(*nodes, strict=True))))
        total_gain = sum(gain for _, _, gain in splits.values())
        for feature, _, gain in splits.values():
            importances[feature] += gain / total_gain
    forest = BaggedForest(
        create_local_dataframe(blocks_df.sparkSession, records, TREES),
        num_numeric,
        level_counts,
    )
    return forest, importances / (importances.sum() or 1.0)
