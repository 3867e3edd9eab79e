"""Tests for level-wise tree training on partitioned data."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from riskloom.models.diagnostic_forest import fit_diagnostic_forest
from riskloom.models.features import Features, FeatureSpace, vector_parts
from riskloom.models.task_trees import encode_rows


@pytest.fixture(scope="module")
def table(spark):
    """Return rows where large amounts and one channel are high risk, with every 20th label flipped."""
    amount, channel, noise = (F.pmod(F.xxhash64("id", F.lit(n)), n) for n in (10, 4, 7))
    is_high_risk = ((amount > 6) | (channel == 2)) != (F.col("id") % 20 == 0)
    return spark.range(0, 3000, 1, 3).select(
        F.col("id").cast("string").alias("transaction_id"),
        F.col("id").cast("string").alias("customer_id"),
        is_high_risk.cast("int").alias("is_high_risk"),
        amount.cast("double").alias("amount"),
        noise.cast("double").alias("noise"),
        channel.cast("string").alias("channel_id"),
    )


def test_uncached_forest_matches_cached_forest(table, monkeypatch):
    expected = fit_diagnostic_forest(table, trees=40, depth=4)
    monkeypatch.setattr(RandomForestClassifier, "fit", None)
    actual = fit_diagnostic_forest(table, trees=40, depth=4, max_cached_rows=100)
    assert dict(actual.importances) == pytest.approx(
        dict(expected.importances), abs=0.08
    )
    assert sum(importance for _, importance in actual.importances) == pytest.approx(1)
    assert actual[1:] == pytest.approx(expected[1:])
    assert 0.8 * actual.train_accuracy + 0.2 * actual.test_accuracy == pytest.approx(
        0.95
    )


def test_uncached_forest_is_independent_of_partitioning(table):
    options = {"trees": 5, "depth": 2, "max_cached_rows": 100}
    assert fit_diagnostic_forest(table, **options) == fit_diagnostic_forest(
        table.repartition(7), **options
    )


def test_uncached_forest_scans_input_once_without_assembling_vectors(
    spark, table, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(FeatureSpace, "encoder", None)
    actual = fit_diagnostic_forest(
        table.mapInArrow(count_rows, table.schema), 40, 4, max_cached_rows=100
    )
    assert 0.8 * actual.train_accuracy + 0.2 * actual.test_accuracy == pytest.approx(
        0.95
    )
    assert rows_read.value == 3000


def test_direct_column_encoding_matches_vector_encoder(table):
    space = FeatureSpace.fit(
        table, Features(["amount", "noise"], ["channel_id"])
    ).binned(table)
    edge_case_df = table.selectExpr(
        "CASE noise WHEN 0 THEN NULL WHEN 1 THEN double('NaN') ELSE amount * 1.5 - 2 END AS amount",
        "if(amount = 3, double('-Infinity'), noise) AS noise",
        "CASE amount WHEN 0 THEN NULL WHEN 1 THEN 'unseen' ELSE channel_id END AS channel_id",
    )
    input_columns, encode_batch = space.coder()
    encoded = (
        space.encoder()
        .transform(edge_case_df)
        .select(*vector_parts(*space.shape))
        .toArrow()
    )
    expected = encode_rows(*encoded.columns, space.shape[1])
    np.testing.assert_array_equal(
        encode_batch(edge_case_df.select(*input_columns).toArrow()), expected
    )
