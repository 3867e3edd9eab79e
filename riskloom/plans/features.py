"""Jobs that derive transaction and customer features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.times import days_between, timestamp_literal
from riskloom.operators.cleaning import nullify_non_finite
from riskloom.operators.features import (
    compute_customer_moments,
    compute_customer_statistics,
    enrich_transactions,
    merge_moments,
    statistics_from_moments,
)
from riskloom.operators.history import PRIOR_COLUMNS, with_prior_statistics
from riskloom.operators.rfm import compute_monthly_rfm, compute_rfm
from riskloom.schemas import CUSTOMER_ID_COL, TIMESTAMP_COL, TRANSACTION_ID_COL
from riskloom.session import checkpoint_dataframe
from riskloom.sources.csv_exports import read_csv_table, write_csv_table
from riskloom.sources.files import fingerprint_files, list_files, literal_path
from riskloom.sources.outputs import VersionedOutput, OutputFolder
from riskloom.sources.tables import locate_table, read_transactions


def process_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add time features and customer statistics to every transaction, and write ``processed``."""
    transactions = read_transactions(spark, data_dir)
    return OutputFolder(spark, output_dir)["processed"].write(
        enrich_transactions(transactions)
    )


def export_processed_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the processed table as ``processed_csv`` for CSV consumers, and read it back."""
    processed = enrich_transactions(read_transactions(spark, data_dir))
    with OutputFolder(spark, output_dir)["processed_csv"].new_version() as path:
        write_csv_table(processed, path)
    return read_csv_table(spark, path, processed.schema)


def customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount and value statistics per customer."""
    return compute_customer_statistics(read_transactions(spark, data_dir))


def customer_rfm(
    spark: SparkSession, data_dir: str, snapshot: str = "2025-03-01"
) -> DataFrame:
    """Compute customer RFM, with recency as of both the latest transaction and ``snapshot``."""
    recency_at_snapshot = days_between(
        F.col("last_time"), timestamp_literal(snapshot)
    ).alias("recency_at_snapshot")
    return compute_rfm(read_transactions(spark, data_dir)).select(
        CUSTOMER_ID_COL,
        "last_time",
        "recency",
        recency_at_snapshot,
        "frequency",
        "monetary",
    )


def customer_rfm_monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill month-end snapshots of each customer's recency, frequency and monetary value."""
    return compute_monthly_rfm(read_transactions(spark, data_dir))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer statistics from rows before each transaction to avoid data leakage."""
    transactions = read_transactions(spark, data_dir).select(
        TRANSACTION_ID_COL, CUSTOMER_ID_COL, TIMESTAMP_COL, "amount"
    )
    return with_prior_statistics(transactions).select(
        TRANSACTION_ID_COL, CUSTOMER_ID_COL, *PRIOR_COLUMNS
    )


def apply_delivery(
    table: VersionedOutput, delivery: DataFrame, delivery_id: str
) -> DataFrame:
    """Merge new transactions into a stored customer table without rescanning the history.

    The table stores mergeable moments. Each version is tagged with its delivery ID, which makes
    the operation idempotent. Returns the statistics for the current table version.
    """
    if not table.has_applied(delivery_id):
        new_moments = compute_customer_moments(delivery)
        stored_moments = table.read() if table.current() else new_moments.limit(0)
        table.write(merge_moments(stored_moments, new_moments), delivery_id)
    return statistics_from_moments(table.read(), "outcome")


def refresh_customer_aggregates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    new_from: str = "2025-03-01",
) -> DataFrame:
    """Initialize ``customers`` from rows before ``new_from``, then merge the rest incrementally.

    Rows with a null timestamp count as history. The ``folded_files`` manifest tracks processed
    files. Later runs on the same output folder ignore ``new_from``: they read only new files and
    merge all their rows, including late-arriving ones. Raises ``ValueError`` if a processed file
    has been modified or deleted, since its rows could be double-counted.
    """
    transactions = read_transactions(spark, data_dir)
    files = checkpoint_dataframe(
        list_files(spark, locate_table(spark, data_dir, "txns"))
    )
    out = OutputFolder(spark, output_dir)
    delivery_id = fingerprint_files(files)
    table = out["customers"]
    manifest = out["folded_files"]
    if table.is_current(delivery_id):
        return statistics_from_moments(table.read(), "outcome")

    manifest_paths = [
        version.path for version in manifest.versions() if table.is_current(version.tag)
    ]
    if manifest_paths:
        processed_files = spark.read.parquet(manifest_paths[-1])
        if changed_file := processed_files.subtract(files).first():
            raise ValueError(
                f"{changed_file.path} has changed or gone; rebuild in a new output folder."
            )
        delivery = _read_parquet_files(files.subtract(processed_files), transactions)
    else:
        initial_rows = _read_parquet_files(files, transactions)
        is_new = F.col(TIMESTAMP_COL) >= timestamp_literal(new_from)
        table.write(
            compute_customer_moments(
                initial_rows.filter(~is_new | F.col(TIMESTAMP_COL).isNull())
            ),
            "history",
        )
        delivery = initial_rows.filter(is_new)

    # Write the manifest first. It only counts as committed once the table has the same tag.
    manifest.write(files, delivery_id)
    return apply_delivery(table, delivery, delivery_id)


def _read_parquet_files(files: DataFrame, schema_source: DataFrame) -> DataFrame:
    paths = [literal_path(row.path) for row in files.select("path").collect()]
    return nullify_non_finite(
        files.sparkSession.read.schema(schema_source.schema).parquet(*paths)
    )
