"""Extract rules from a fitted decision tree, in original feature units and with support counts."""

from collections import Counter
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.models.bagging import BaggedForest
from riskloom.models.ensembles import export_only_tree, export_trees
from riskloom.models.features import FeatureSpace
from riskloom.models.forest_arrays import LEAF, ForestArrays
from riskloom.models.training_data import TrainingSet
from riskloom.operators.splits import SPLIT, TEST, TRAIN
from riskloom.schemas import LABEL_COL
from riskloom.session import create_local_dataframe

_RULES_SCHEMA = (
    "node_no bigint, feature string, threshold double, rule string, train_rows bigint, "
    "train_positives bigint, test_rows bigint, test_positives bigint, risk_share double"
)


class _Node(NamedTuple):
    feature: str | None
    threshold: float | None
    rule: str


def tree_rules(model: PipelineModel, data: TrainingSet) -> DataFrame:
    """Return one row per tree node with its rule and its train and test counts.

    Node n routes values at or below its threshold to 2n and the rest to 2n + 1. Counts come from
    applying the reported rules to both splits. ``risk_share`` weights both training classes
    equally. A model trained on a single class has no rules.
    """
    spark = data.rows.sparkSession
    tree = model.stages[-1]
    if not isinstance(tree, DecisionTreeRegressionModel | BaggedForest):
        return create_local_dataframe(spark, [], _RULES_SCHEMA)
    space = data.binned_space
    arrays = (
        export_only_tree(tree)
        if isinstance(tree, BaggedForest)
        else export_trees(spark, tree)
    )
    nodes = _unscale_nodes(arrays, space)

    def build_leaf_expr(node_id: int) -> Column:
        feature, threshold, _ = nodes[node_id]
        if feature is None:
            return F.lit(node_id)
        is_left = space.value_of(feature) <= threshold
        return F.when(is_left, build_leaf_expr(2 * node_id)).otherwise(
            build_leaf_expr(2 * node_id + 1)
        )

    node_counts = Counter()
    leaf_counts_df = data.rows.groupBy(
        build_leaf_expr(1).alias("leaf"), SPLIT, LABEL_COL
    ).agg(F.sum("copies"))
    for leaf, split, label, count in leaf_counts_df.collect():
        node_counts.update(
            {(leaf >> shift, split, label): count for shift in range(leaf.bit_length())}
        )

    def get_node_stats(node_id: int) -> tuple:
        train, test = (
            [node_counts[node_id, split, label] for label in (0, 1)]
            for split in (TRAIN, TEST)
        )
        negative, positive = (
            train[label] / node_counts[1, TRAIN, label] for label in (0, 1)
        )
        return (
            sum(train),
            train[1],
            sum(test),
            test[1],
            positive / (positive + negative),
        )

    return create_local_dataframe(
        spark,
        [(n, *nodes[n], *get_node_stats(n)) for n in sorted(nodes)],
        _RULES_SCHEMA,
    )


def _unscale_nodes(tree: ForestArrays, space: FeatureSpace) -> dict[int, _Node]:
    nodes = {}
    stack = [(1, tree.roots[0], [])]
    feature_names = space.names
    while stack:
        node_id, index, path = stack.pop()
        feature = threshold = None
        if tree.field[index] != LEAF:
            feature = feature_names[tree.field[index]]
            if feature in space.edges:
                threshold = space.edges[feature][int(tree.threshold[index])]
                left = f"{feature} <= {threshold}"
                right = f"{feature} > {threshold}"
            else:
                threshold, (column, _, level) = 0.5, feature.partition("=")
                left = f"{column} is not {level!r}"
                right = f"{column} is {level!r}"
            stack.append((2 * node_id, tree.left[index], [*path, left]))
            stack.append((2 * node_id + 1, tree.right[index], [*path, right]))
        nodes[node_id] = _Node(feature, threshold, " and ".join(path) or "all rows")
    return nodes
