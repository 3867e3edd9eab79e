"""Jobs that profile the raw transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import profiling, sketches
from riskloom.operators.quantiles import exact_quartiles
from riskloom.schemas import (
    CUSTOMER_ID_COL,
    MONEY_COLUMNS,
    TIMESTAMP_COL,
    TRANSACTION_ID_COL,
    TRANSACTION_SCHEMA,
    get_columns_by_kind,
)
from riskloom.session import checkpoint_dataframe, run_concurrently
from riskloom.sources.outputs import OutputFolder
from riskloom.sources.tables import read_transactions

_NUMERIC_COLUMNS = get_columns_by_kind(TRANSACTION_SCHEMA, "number")
_CATEGORICAL_COLUMNS = [
    *get_columns_by_kind(TRANSACTION_SCHEMA, "text"),
    "pricing_strategy",
]


def eda_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize every column and write the data for standard EDA charts.

    Writes and returns ``summary``. Also writes ``preview``, ``top_categories``,
    ``histograms``, ``box_plots``, ``correlations`` and ``daily_counts``.
    """
    transactions = read_transactions(spark, data_dir)
    out = OutputFolder(spark, output_dir)

    def write_chart_tables() -> dict[str, DataFrame]:
        return out.write_all(
            top_categories=top_categories(spark, data_dir),
            preview=profiling.preview(
                transactions, [TIMESTAMP_COL, TRANSACTION_ID_COL]
            ),
            correlations=profiling.compute_correlation_matrix(
                transactions, _NUMERIC_COLUMNS
            ),
            daily_counts=daily_transaction_counts(spark, data_dir),
        )

    def compute_statistics() -> DataFrame:
        quartiles = exact_quartiles(transactions, _NUMERIC_COLUMNS)
        return checkpoint_dataframe(
            profiling.compute_column_statistics(transactions, quartiles)
        )

    chart_tables, statistics = run_concurrently(
        spark, [write_chart_tables, compute_statistics]
    )
    return out.write_all(
        summary=profiling.summarize_columns(statistics, chart_tables["top_categories"]),
        box_plots=profiling.get_box_plot_statistics(statistics, MONEY_COLUMNS),
        histograms=profiling.compute_histograms(
            transactions, MONEY_COLUMNS, statistics=statistics
        ),
    )["summary"]


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each categorical column, with their shares."""
    return profiling.compute_top_level_frequencies(
        read_transactions(spark, data_dir), _CATEGORICAL_COLUMNS
    )


def missing_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns with missing or non-finite values by descending missing count."""
    return profiling.summarize_missing_values(read_transactions(spark, data_dir))


def amount_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of amount and value, each with 50 equal-width bins."""
    return profiling.compute_histograms(
        read_transactions(spark, data_dir), MONEY_COLUMNS
    )


def box_plot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for amount and value."""
    monetary_values = read_transactions(spark, data_dir).select(*MONEY_COLUMNS)
    statistics = profiling.compute_column_statistics(
        monetary_values, exact_quartiles(monetary_values, MONEY_COLUMNS)
    )
    return profiling.get_box_plot_statistics(statistics, MONEY_COLUMNS)


def iqr_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions whose amount or value lies outside the IQR fences."""
    transactions = read_transactions(spark, data_dir)
    quartiles = exact_quartiles(transactions, MONEY_COLUMNS)
    return profiling.find_outlier_rows(
        transactions, MONEY_COLUMNS, quartiles, [TRANSACTION_ID_COL, CUSTOMER_ID_COL]
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations between all numeric columns."""
    return profiling.compute_correlation_matrix(
        read_transactions(spark, data_dir), _NUMERIC_COLUMNS
    )


def daily_transaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per calendar date."""
    return profiling.count_rows_by_date(
        read_transactions(spark, data_dir), TIMESTAMP_COL, "transaction_date"
    )


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and fraud rate overall and by provider, category, channel and pricing strategy."""
    columns = ("provider_id", "product_category", "channel_id", "pricing_strategy")
    return profiling.compute_fraud_rates(read_transactions(spark, data_dir), columns)


def duplicate_rows_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, both across all columns and ignoring transaction and batch IDs."""
    transactions = read_transactions(spark, data_dir)

    def count_duplicates_for_scope(scope: str, *ignored_columns: str) -> DataFrame:
        counts = profiling.count_duplicates(transactions, ignored_columns)
        return counts.select(F.lit(scope).alias("scope"), "*")

    return count_duplicates_for_scope("all_columns").unionByName(
        count_duplicates_for_scope("without_ids", TRANSACTION_ID_COL, "batch_id")
    )


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of amount and value, with exact min, max and outlier counts."""
    return sketches.approximate_summary(
        read_transactions(spark, data_dir), MONEY_COLUMNS
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality in one scan and flag likely ID columns."""
    return sketches.approximate_cardinalities(read_transactions(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters among accounts, subscriptions, customers and products in one scan."""
    columns = ("account_id", "subscription_id", CUSTOMER_ID_COL, "product_id")
    return sketches.find_heavy_hitters(read_transactions(spark, data_dir), columns)
