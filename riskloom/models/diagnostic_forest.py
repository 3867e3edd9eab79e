"""Detect target leakage by fitting a random forest on all non-identifier columns."""

from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.models.features import IDENTIFIERS, VECTOR, FeatureSpace, features_except
from riskloom.models.layout import MIN_TREE_ROWS_PER_TASK, repartition_deterministically
from riskloom.models.level_trees import (
    compute_accuracy,
    encode_blocks,
    fit_trees_levelwise,
)
from riskloom.models.summaries import without_summary
from riskloom.models.training_data import binary_label_column
from riskloom.operators.splits import (
    SPLIT,
    TEST,
    TRAIN,
    hash_to_unit_interval,
    stratified_split,
)
from riskloom.schemas import LABEL_COL, TRANSACTION_ID_COL
from riskloom.session import SEED, checkpoint_dataframe

SUSPICIOUS_IMPORTANCE = 0.5

# For 100 trees, Spark ML caches about 2 KB per row.
_MAX_CACHED_ROWS = 500_000


class ForestDiagnostics(NamedTuple):
    """Impurity-based feature importances in descending order, with train and test accuracy."""

    importances: list[tuple[str, float]]
    train_accuracy: float | None
    test_accuracy: float | None


def fit_diagnostic_forest(
    df: DataFrame,
    trees: int = 100,
    depth: int = 10,
    max_rows: int = 0,
    max_cached_rows: int = _MAX_CACHED_ROWS,
) -> ForestDiagnostics:
    """Fit an unweighted random forest on a stratified 80% of the rows labelled 0 or 1.

    The row-level split is intentional: the goal is to expose leakage, not to estimate quality. A
    positive ``max_rows`` downsamples the training split to about that many rows for fitting only,
    sampling duplicates independently. Medians, category levels, the split and both accuracies
    always use the full data. Inputs above ``max_cached_rows`` use a level-wise learner that avoids
    caching, with no further sampling.
    ``df`` is scanned once: all later steps read the rows materialized by the split.
    """
    features = features_except(df, IDENTIFIERS)
    id_cols = [name for name in (TRANSACTION_ID_COL, "line_id") if name in df.columns]
    labelled_df = df.filter(F.col(LABEL_COL).isin(0, 1)).select(
        *id_cols, LABEL_COL, *features.columns
    )
    split_df = stratified_split(labelled_df, id_cols)
    row_count = split_df.count()
    if row_count < 2:
        return ForestDiagnostics([], None, None)
    key_cols = [*id_cols, "copy_no"]
    splits = {name: split_df.filter(F.col(SPLIT) == name) for name in (TRAIN, TEST)}
    train_df = splits[TRAIN]
    if 0 < max_rows < (train_count := train_df.count()):
        train_df = train_df.filter(
            hash_to_unit_interval(*key_cols) < max_rows / train_count
        )
        row_count = max_rows
    if row_count > max_cached_rows:
        feature_space = FeatureSpace.fit_binned(split_df, features)

        def encode_subset(subset_df: DataFrame) -> DataFrame:
            return encode_blocks(
                subset_df.select("*", binary_label_column()), feature_space, key_cols
            )

        blocks_by_split = {
            name: encode_subset(subset_df) for name, subset_df in splits.items()
        }
        train_blocks_df = (
            blocks_by_split[TRAIN]
            if train_df is splits[TRAIN]
            else encode_subset(train_df)
        )
        forest, importances = fit_trees_levelwise(
            train_blocks_df, feature_space, depth, trees, bagged=True
        )
        accuracy = {
            name: compute_accuracy(blocks_df, forest)
            for name, blocks_df in blocks_by_split.items()
        }
    else:
        feature_space = FeatureSpace.fit(split_df, features)
        partitioned_df = repartition_deterministically(
            train_df, key_cols, row_count, MIN_TREE_ROWS_PER_TASK
        )
        estimator = RandomForestClassifier(
            featureSubsetStrategy="sqrt", cacheNodeIds=True, seed=SEED
        )
        estimator.setParams(numTrees=trees, maxDepth=depth)
        encoded_df = checkpoint_dataframe(
            feature_space.encoder()
            .transform(partitioned_df)
            .select(binary_label_column(), VECTOR)
        )
        forest = without_summary(df.sparkSession, estimator.fit(encoded_df))
        importances = forest.featureImportances.toArray()
        accuracy_expr = F.avg(
            ((F.col("prediction") > 0.5) == (F.col(LABEL_COL) == 1)).cast("int")
        )
        encoded_df = feature_space.encoder().transform(split_df).drop(*features.columns)
        accuracy = dict(
            forest.transform(encoded_df).groupBy(SPLIT).agg(accuracy_expr).collect()
        )

    named_importances = zip(feature_space.names, map(float, importances), strict=True)
    ranked_importances = sorted(named_importances, key=lambda item: (-item[1], item[0]))
    return ForestDiagnostics(ranked_importances, accuracy[TRAIN], accuracy[TEST])
