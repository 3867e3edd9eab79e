"""Tests for model training and scoring in a session that has collected Observation metrics."""

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from riskloom.plans import chains, diagnostics
from tests.made_up import label, make_transaction
from tests.support import write_tables


@pytest.fixture(scope="module", autouse=True)
def observed(spark):
    observation = Observation()
    spark.range(3).observe(observation, F.count("*").alias("rows")).collect()
    assert observation.get == {"rows": 3}


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(40).selectExpr(
        "string(id) AS transaction_id",
        "int(id % 2) AS is_high_risk",
        "id % 2 * 9D AS amount",
    )


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    transactions = [
        make_transaction(n, f"c{n % 30}", 100.0 * (n % 2) + n % 30) for n in range(90)
    ]
    labels = [label(f"c{n}", n % 2) for n in range(30)]
    return write_tables(
        tmp_path_factory.mktemp("observed"), txns=transactions, risk_labels=labels
    )


def test_model_pipeline_scores_every_row(spark, data_dir):
    assert chains.transactions_to_risk_model(spark, data_dir).dropna().count() == 90


def test_leakage_report_flags_forest_test_accuracy(spark, data_dir):
    report_df = diagnostics.leakage_report(spark, data_dir)
    assert report_df.filter(F.col("check_name") == "test_accuracy").first().flagged


def test_diagnostic_forest_reports_test_accuracy(spark, data_dir):
    assert (
        diagnostics.leakage_forest_importances(spark, data_dir).first().test_accuracy
        == 1
    )
