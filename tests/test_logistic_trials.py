"""Tests for logistic regression tuning trials, which share passes over the training data."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from riskloom.models import families
from riskloom.models.families import LOGISTIC_REGRESSION
from riskloom.models.features import FeatureSpace
from riskloom.models.training_data import Examples
from riskloom.operators import metrics
from tests import brute_force

NUMERIC_FEATURES = {"amount": 0.0, "year": 0.0}
CATEGORY_LEVELS = {"channel": ["channel=1", "channel=2", "channel=3"]}


def encode(spark, numeric_features, category_levels):
    """Build encoded examples with up to two copies per row, unscaled amounts and a constant year."""
    row_id = F.col("id") % 400
    amount, channel, noise = (
        F.pmod(F.xxhash64(row_id, F.lit(n)), n) for n in (90, 4, 150)
    )
    df = spark.range(600).select(
        (row_id % 3).alias("fold"),
        (amount + 20 * channel > noise + 40).cast("int").alias("is_high_risk"),
        (amount**3).alias("amount"),
        F.lit(2024).alias("year"),
        channel.cast("string").alias("channel"),
    )
    return Examples.encode(
        df, FeatureSpace(numeric_features, {}, category_levels, {}).encoder()
    )


def assert_matches_reference_fits(family, examples, folds, tolerance):
    scores, rows = (
        family.held_out_scores(examples, folds).toPandas(),
        examples.rows.toPandas(),
    )
    scores, rows = (pdf.loc[pdf.index.repeat(pdf.copies)] for pdf in (scores, rows))
    vectors = np.array([v.toArray() for v in rows.features])
    labels = rows.label.to_numpy(int)
    design_matrix = np.column_stack(
        [np.ones(len(rows)), vectors - vectors.mean(axis=0)]
    )
    for fold in folds:
        held_out = rows.fold.to_numpy() == fold
        for candidate_index, params in enumerate(family.candidates()):
            coefficients = brute_force.fit_logistic_regression(
                design_matrix[~held_out], labels[~held_out], params["C"]
            )
            expected = (1 + np.tanh(design_matrix[held_out] @ coefficients / 2)) / 2
            actual = scores.risk_probability[
                (scores.candidate == candidate_index) & (scores.fold == fold)
            ]
            np.testing.assert_allclose(
                np.sort(actual), np.sort(expected), atol=tolerance
            )


def test_trials_converge_without_separate_fits(spark, monkeypatch):
    monkeypatch.setattr(LogisticRegression, "fit", None)
    examples = encode(spark, NUMERIC_FEATURES, CATEGORY_LEVELS)
    repartitioned = replace(examples, rows=examples.rows.repartition(3))
    assert_matches_reference_fits(LOGISTIC_REGRESSION, repartitioned, [0, 1, 2], 1e-4)


def test_trials_with_too_many_features_are_fitted_separately(spark, monkeypatch):
    monkeypatch.setattr(families, "MAX_NEWTON_FEATURES", 2)
    monkeypatch.setattr(families, "trial_scores", None)
    family = replace(LOGISTIC_REGRESSION, grid={"C": (1,)})
    assert_matches_reference_fits(family, encode(spark, {}, CATEGORY_LEVELS), [1], 1e-3)


@pytest.mark.parametrize(
    "features",
    [(NUMERIC_FEATURES, {}), ({}, CATEGORY_LEVELS)],
    ids=["numbers", "levels"],
)
def test_trials_share_passes_with_only_numeric_or_only_categorical_features(
    spark, monkeypatch, features
):
    monkeypatch.setattr(LogisticRegression, "fit", None)
    assert_matches_reference_fits(
        LOGISTIC_REGRESSION, encode(spark, *features), [2], 1e-4
    )


@pytest.fixture(scope="module")
def labelled(spark):
    """Return labelled rows with duplicates and with nulls in a numeric and a string column."""
    row_id = F.col("id") % 400
    amount, channel, noise = (
        F.pmod(F.xxhash64(row_id, F.lit(n)), n) for n in (90, 4, 150)
    )
    return spark.range(0, 600, 1, 2).select(
        row_id.cast("string").alias("transaction_id"),
        row_id.cast("string").alias("customer_id"),
        (amount + 20 * channel > noise + 40).cast("int").alias("is_high_risk"),
        F.when(row_id % 17 > 0, amount**3 / 7).alias("amount"),
        F.lit(2024).alias("year"),
        F.when(row_id % 13 > 0, channel.cast("string")).alias("channel"),
    )


def test_roc_auc_from_packed_arrays_matches_row_based_result(spark, monkeypatch):
    scores_df = spark.range(0, 5000, 1, 3).selectExpr(
        "string(id % 3) AS model",
        "pmod(xxhash64(id), 300) / 299 AS risk_probability",
        "int(id % 3 > 0 AND pmod(xxhash64(id), 300) > id % 400) AS is_high_risk",
        "if(id % 3 = 2, 1000000000, 1) * (1 + id % 4) AS copies",
    )
    expected = sorted(metrics.roc_auc(scores_df, ["model"]).collect())
    monkeypatch.setattr(metrics, "_SCORES_WORTH_PACKING", 100)
    monkeypatch.setattr(metrics, "in_range_blocks", None)
    assert sorted(metrics.roc_auc(scores_df, ["model"], 5000).collect()) == expected
