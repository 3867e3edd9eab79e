"""Jobs that compute risk-based loan offers and their expected losses."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.loans import compute_expected_losses, recommend_loans
from riskloom.sources.tables import read_labels, read_transactions


def loan_amount_and_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a loan amount and duration for each customer under the default policy."""
    return recommend_loans(
        read_transactions(spark, data_dir), read_labels(spark, data_dir)
    )


def stressed_expected_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected loss on loan offers by duration, at baseline and in two stress scenarios."""
    return compute_expected_losses(loan_amount_and_duration(spark, data_dir))
