"""Prepare labelled rows for training: split by customer, assign folds and encode features."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import sum_or_zero
from riskloom.models.features import (
    VECTOR,
    Features,
    FeatureSpace,
    safe_features,
    vector_parts,
)
from riskloom.models.layout import MIN_TREE_ROWS_PER_TASK, repartition_deterministically
from riskloom.models.logistic_passes import class_sizes, pack_plain
from riskloom.models.passes import pack_blocks, sum_over_blocks
from riskloom.models.task_trees import EncodedRows, encode_rows
from riskloom.operators.ranking import (
    row_weight,
    collapse_duplicates,
    explode_duplicates,
)
from riskloom.operators.splits import (
    SPLIT,
    TEST_SHARE,
    TRAIN,
    stratified_fold,
    count_customer_rows,
    hash_to_unit_interval,
    holdout_split,
)
from riskloom.schemas import CUSTOMER_ID_COL, LABEL_COL, TRANSACTION_ID_COL
from riskloom.session import (
    SEED,
    cached,
    checkpoint_dataframe,
    run_concurrently,
    staged,
)

FOLD = "fold"

# Deep trees grow with the number of training rows, and a model must fit in a single process.
MAX_TRAINING_ROWS = 500_000

_MIN_ROWS_TO_PACK = 50_000


def binary_label_column() -> Column:
    """Return the label column in Spark ML format.

    Declaring two classes in the metadata saves each fit a scan to count them.
    """
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    return F.col(LABEL_COL).cast("double").alias("label", metadata=label_metadata)


class ClassCounts(NamedTuple):
    """Row counts for labels 0 and 1, including duplicates."""

    negatives: int
    positives: int

    @property
    def total(self) -> int:
        return self.negatives + self.positives

    @property
    def has_both(self) -> bool:
        return self.negatives > 0 and self.positives > 0


@dataclass(frozen=True)
class Examples:
    """Estimator input: distinct feature vectors with ``label``, ``fold`` and ``copies`` columns.

    ``tally`` holds the source row counts per fold and label; ``encoder`` produced the vectors.
    """

    rows: DataFrame
    tally: Mapping[tuple[int, int], int]
    encoder: PipelineModel

    @classmethod
    def encode(cls, rows: DataFrame, encoder: PipelineModel) -> "Examples":
        """Encode rows that have a ``fold`` column once, for reuse in all subsequent fits.

        Rows with the same fold, label and first-stage encoder output collapse into one example.
        """
        derive_stage, *vector_stages = encoder.stages
        derived_df = derive_stage.transform(rows)
        keys = [
            FOLD,
            LABEL_COL,
            *[name for name in derived_df.columns if name not in rows.columns],
        ]
        with cached(
            derived_df.groupBy(keys).agg(F.sum(row_weight(rows)).alias("copies"))
        ) as distinct_df:
            groups = (
                distinct_df.groupBy(FOLD, LABEL_COL)
                .agg(F.sum("copies"), F.count("*"))
                .collect()
            )
            ordered_df = repartition_deterministically(
                distinct_df, keys, sum(size for *_, size in groups)
            )
            encoded_df = PipelineModel(vector_stages).transform(ordered_df)
            return cls(
                checkpoint_dataframe(
                    encoded_df.select(binary_label_column(), "copies", FOLD, VECTOR)
                ),
                {(fold, label): copies for fold, label, copies, _ in groups},
                encoder,
            )

    @property
    def counts(self) -> ClassCounts:
        """The number of rows in each class."""
        return ClassCounts(
            *[
                sum(n for (_, label), n in self.tally.items() if label == c)
                for c in (0, 1)
            ]
        )

    @property
    def width(self) -> int:
        """The length of the feature vectors."""
        return self.rows.schema[VECTOR].metadata["ml_attr"]["num_attrs"]

    def hold_out(self, fold: int) -> tuple["Examples", "Examples"]:
        """Return the training and validation examples, holding out ``fold`` for validation."""
        return self._where(lambda f: f != fold), self._where(lambda f: f == fold)

    def weighted(self, negative_weight: float, positive_weight: float) -> DataFrame:
        """Return the rows with a ``weight`` column: the class weight times ``copies``."""
        class_weight = F.when(F.col("label") == 1, positive_weight).otherwise(
            negative_weight
        )
        return self.rows.withColumn("weight", class_weight * F.col("copies"))

    def _where(self, keep: Callable[[int | Column], bool | Column]) -> "Examples":
        row_counts = {key: copies for key, copies in self.tally.items() if keep(key[0])}
        return replace(self, rows=self.rows.filter(keep(F.col(FOLD))), tally=row_counts)


@dataclass(frozen=True)
class TreeExamples(Examples):
    """One example per row, including duplicates, since leaf sizes and bootstraps count examples."""

    space: FeatureSpace

    @classmethod
    def draw(
        cls,
        rows: DataFrame,
        space: FeatureSpace,
        max_rows: int | None = None,
        seed: int = SEED,
    ) -> "TreeExamples":
        """Encode all rows, or a sample of about ``max_rows`` selected by a seeded hash.

        The rows must be deduplicated and have ``fold`` and ``copies`` columns.
        """
        total_rows = rows.agg(sum_or_zero("copies")).first()[0]
        fraction = min(1.0, max_rows / total_rows) if max_rows and total_rows else 1.0
        copies = F.floor(
            fraction * F.col("copies") + hash_to_unit_interval(*rows.columns, seed=seed)
        )
        sampled_df = rows.withColumn("copies", copies).filter(F.col("copies") > 0)
        if fraction < 1:
            sampled_df = staged(sampled_df)
        groups = sampled_df.groupBy(FOLD, LABEL_COL).agg(F.sum("copies")).collect()
        row_counts = {(fold, label): size for fold, label, size in groups}

        exploded_df = explode_duplicates(sampled_df)
        sample_size = sum(row_counts.values())
        ordered_df = repartition_deterministically(
            exploded_df, exploded_df.columns, sample_size, MIN_TREE_ROWS_PER_TASK
        )
        encoder = space.encoder()
        encoded_df = encoder.transform(ordered_df).withColumn("copies", F.lit(1))
        # Unbinned numeric features have no bin codes and could overflow an integer type.
        code_cols = vector_parts(*space.shape) if space.is_binned else []
        examples_df = encoded_df.select(
            binary_label_column(), "copies", FOLD, VECTOR, *code_cols
        )
        return cls(checkpoint_dataframe(examples_df), row_counts, encoder, space)

    def coded(self) -> EncodedRows:
        """Collect the binned examples to the driver, at about one byte per value.

        Only use this on size-limited samples.
        """
        table = self.rows.drop(VECTOR, "copies").toArrow()
        num_numeric, levels = self.space.shape
        labels, folds = (
            table[name].to_numpy().astype(np.int8) for name in ("label", FOLD)
        )
        codes = encode_rows(table["bins"], table["indicators"], levels)
        return EncodedRows(codes, num_numeric, labels, folds)


@dataclass(frozen=True)
class CountedExamples(Examples):
    """Distinct binned rows with their ``copies``, for an estimator that reads them only once."""

    space: FeatureSpace

    @classmethod
    def of(cls, rows: DataFrame, space: FeatureSpace) -> "CountedExamples":
        """Encode the rows lazily, without sorting or materializing them."""
        groups = rows.groupBy(FOLD, LABEL_COL).agg(F.sum("copies")).collect()
        encoder = space.encoder()
        encoded_df = encoder.transform(rows).select("*", binary_label_column())
        return cls(
            encoded_df,
            {(fold, label): size for fold, label, size in groups},
            encoder,
            space,
        )


@dataclass(frozen=True)
class PackedExamples(Examples):
    """Distinct rows packed into ``blocks`` for logistic regression, without materializing vectors.

    ``center`` holds a typical value for each numeric feature.
    """

    blocks: DataFrame
    center: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, space: FeatureSpace, size: int) -> "PackedExamples":
        """Pack about ``size`` rows into blocks in a deterministic order.

        Expects an unscaled feature space with low-cardinality categorical features.
        """
        values = [
            *map(space.value_of, space.fills),
            *map(space.level_number, space.indicators),
        ]
        values_df = rows.select(
            FOLD,
            LABEL_COL,
            "copies",
            *[value.alias(f"_value_{index}") for index, value in enumerate(values)],
            F.xxhash64(*rows.drop(FOLD).columns).alias("_order"),
        )
        ordered_df = repartition_deterministically(values_df, ["_order"], size).drop(
            "_order"
        )
        blocks = pack_blocks(
            ordered_df, partial(pack_plain, *space.shape), _MIN_ROWS_TO_PACK
        )
        sizes = sum_over_blocks(blocks, class_sizes)
        row_counts = {
            (fold, label): int(sizes[fold][label]) for fold in sizes for label in (0, 1)
        }
        encoder = space.encoder()
        encoded_df = encoder.transform(rows).select(
            binary_label_column(), "copies", FOLD, VECTOR
        )
        return cls(
            encoded_df,
            row_counts,
            encoder,
            blocks,
            np.array(list(space.fills.values())),
        )

    def hold_out(self, fold: int) -> tuple[Examples, Examples]:
        """Return both splits as plain ``Examples``, since the blocks contain every fold."""
        return Examples(self.rows, self.tally, self.encoder).hold_out(fold)


def split_customers(
    labelled_df: DataFrame, test_fraction: float = TEST_SHARE, seed: int = SEED
) -> tuple[DataFrame, Column]:
    """Return the customers with label, ``row_count`` and ``split``, plus the split expression."""
    customers = checkpoint_dataframe(count_customer_rows(labelled_df, LABEL_COL))
    split_expr = holdout_split(customers, test_fraction, seed)
    return customers.withColumn(SPLIT, split_expr), split_expr


@dataclass(frozen=True)
class TrainingSet:
    """The data and feature space shared by all model families, so they are compared fairly.

    ``rows`` holds the train and test splits, deduplicated with a ``copies`` count: however often a
    row repeats, it is stored as one row in one task and contributes through its weight.
    ``training`` is the train split, in stratified folds grouped by customer. Tree searches and
    ensembles train on at most about ``max_training_rows`` of it; every row is scored.
    """

    rows: DataFrame
    training: DataFrame
    space: FeatureSpace
    max_training_rows: int
    seed: int

    @classmethod
    def prepare(
        cls,
        labelled_df: DataFrame,
        features: Features | None = None,
        fit_on_train: bool = False,
        test_fraction: float = TEST_SHARE,
        seed: int = SEED,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> "TrainingSet":
        """Split and encode the rows labelled 0 or 1, using leakage-safe features by default.

        Medians and categorical levels are fitted on all labelled rows, or on the train split only
        if ``fit_on_train`` is set.
        """
        features = features or safe_features(labelled_df)
        projected_df = labelled_df.filter(F.col(LABEL_COL).isin(0, 1)).select(
            TRANSACTION_ID_COL, CUSTOMER_ID_COL, LABEL_COL, *features.columns
        )
        customers, split_expr = split_customers(projected_df, test_fraction, seed)
        fold_expr, distinct_df = run_concurrently(
            projected_df.sparkSession,
            [
                lambda: stratified_fold(
                    customers.filter(F.col(SPLIT) == TRAIN), seed=seed
                ),
                lambda: staged(
                    collapse_duplicates(projected_df).withColumn(SPLIT, split_expr)
                ),
            ],
        )
        train_df = distinct_df.filter(F.col(SPLIT) == TRAIN).withColumn(FOLD, fold_expr)
        space = FeatureSpace.fit(train_df if fit_on_train else distinct_df, features)
        return cls(distinct_df, train_df, space, max_training_rows, seed)

    @cached_property
    def size(self) -> int:
        """The number of rows in the train split, including duplicates."""
        return self.training.agg(sum_or_zero("copies")).first()[0]

    @cached_property
    def examples(self) -> Examples:
        """The train split, encoded without scaling or binning numeric features."""
        return Examples.encode(self.training, self.space.encoder())

    @cached_property
    def packed_examples(self) -> PackedExamples:
        """The same examples packed into blocks, for a train split too large to cache as vectors."""
        return PackedExamples.of(self.training, self.space, self.size)

    @cached_property
    def binned_space(self) -> FeatureSpace:
        """The binned feature space used by tree models."""
        return self.space.binned(self.training)

    @cached_property
    def tree_sample(self) -> TreeExamples:
        """The train split, capped at about ``max_training_rows`` and encoded for tree models."""
        max_rows = self.max_training_rows
        return TreeExamples.draw(self.training, self.binned_space, max_rows, self.seed)

    @cached_property
    def tree_rows(self) -> Examples:
        """The full train split, encoded for tree models."""
        if self.size <= self.max_training_rows:
            return self.tree_sample
        return CountedExamples.of(self.training, self.binned_space)
