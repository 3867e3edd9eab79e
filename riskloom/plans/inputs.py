"""Loaders for the joined tables and saved models shared by several jobs."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.forest import Forest
from riskloom.models.linear import LinearModel
from riskloom.operators.cleaning import normalize_for_profiling
from riskloom.operators.features import enrich_transactions, with_time_features
from riskloom.operators.labels import filter_labelled_rows
from riskloom.operators.segments import Segmentation
from riskloom.schemas import (
    CALENDAR_COLUMNS,
    CUSTOMER_ID_COL,
    CUSTOMER_STATISTICS,
    LABEL_COL,
    TRANSACTION_SCHEMA,
)
from riskloom.sources.tables import (
    read_labels,
    read_with_stored_schema,
    read_table,
    read_transactions,
)


def load_labelled_transactions(
    spark: SparkSession, data_dir: str, target_col: str = LABEL_COL
) -> DataFrame:
    """Load the transactions of customers labelled 0 or 1, with time features and the label."""
    transactions = with_time_features(read_transactions(spark, data_dir))
    return filter_labelled_rows(transactions, read_labels(spark, data_dir, target_col))


def load_processed_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the processed transactions, left-joined to all label columns on customer ID."""
    return enrich_transactions(
        read_transactions(spark, data_dir), read_labels(spark, data_dir)
    )


def load_processed_with_all_columns(
    spark: SparkSession, data_dir: str, *required_columns: str
) -> DataFrame:
    """Load the same data as ``load_processed_with_labels``, plus any undeclared columns.

    Undeclared columns are the most likely source of target leakage. The labels table only needs
    the customer ID and ``required_columns``.
    """
    labels = normalize_for_profiling(
        read_with_stored_schema(
            spark, data_dir, "risk_labels", CUSTOMER_ID_COL, *required_columns
        )
    )
    enrichment_columns = [
        *CALENDAR_COLUMNS,
        *CUSTOMER_STATISTICS,
        *labels.drop(CUSTOMER_ID_COL).columns,
    ]
    transactions = read_with_stored_schema(
        spark, data_dir, "txns", *TRANSACTION_SCHEMA.names
    ).drop(*enrichment_columns)
    return enrich_transactions(normalize_for_profiling(transactions), labels)


def load_linear_model(spark: SparkSession, data_dir: str) -> LinearModel:
    """Load the saved linear model from ``data_dir``."""
    return LinearModel.from_table(read_table(spark, data_dir, "model_weights"))


def load_forest(spark: SparkSession, data_dir: str) -> Forest:
    """Load the saved forest model from ``data_dir``."""
    return Forest.from_table(read_table(spark, data_dir, "model_trees"))


def load_segmentation(spark: SparkSession, data_dir: str) -> Segmentation:
    """Load the saved customer segmentation from ``data_dir``."""
    return Segmentation.from_table(read_table(spark, data_dir, "segment_centers"))
