"""Transaction calendar features and customer spending statistics.

All functions expect amounts to be finite or null (see ``nullify_non_finite``). Duplicate rows are
included in the statistics.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import sum_or_zero
from riskloom.functions.times import time_features
from riskloom.operators.joins import join_lookup
from riskloom.schemas import CUSTOMER_ID_COL, MONEY_COLUMNS, TIMESTAMP_COL
from riskloom.session import estimate_size_bytes


def with_time_features(transactions: DataFrame) -> DataFrame:
    """Append hour, day, month, year, day of week and a weekend flag."""
    return transactions.withColumns(time_features(F.col(TIMESTAMP_COL)))


def compute_customer_moments(transactions: DataFrame) -> DataFrame:
    """Compute the counts, sums and squared deviations used to derive each customer's statistics.

    Unlike means and standard deviations, these can be merged incrementally with later batches.
    """
    moments = [F.count("*").alias("transaction_frequency")]
    for column in MONEY_COLUMNS:
        squared_deviations = F.coalesce(F.var_pop(column) * F.count(column), F.lit(0.0))
        moments += [
            F.count(column).alias(f"{column}_count"),
            sum_or_zero(column).alias(f"{column}_sum"),
            squared_deviations.alias(f"{column}_squares"),
        ]
    return (
        transactions.filter(F.col(CUSTOMER_ID_COL).isNotNull())
        .groupBy(CUSTOMER_ID_COL)
        .agg(
            *moments,
            F.min("amount").alias("amount_min"),
            F.max("amount").alias("amount_max"),
        )
    )


def merge_moments(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Merge two ``compute_customer_moments`` results as if their inputs were aggregated together.

    Squared deviations use the pairwise update of Chan, Golub and LeVeque (1979), which avoids the
    catastrophic cancellation of raw sums of squares. ``outcome`` records whether each row was
    inserted, updated or unchanged.
    """

    def get_column_pair(name: str) -> tuple[Column, Column]:
        return F.col(f"stored.{name}"), F.col(f"arrived.{name}")

    def sum_column_pair(name: str) -> Column:
        return sum(F.coalesce(col, F.lit(0)) for col in get_column_pair(name))

    merged = {"transaction_frequency": sum_column_pair("transaction_frequency")}
    for column in MONEY_COLUMNS:
        count_col = f"{column}_count"
        sum_col = f"{column}_sum"
        squares_col = f"{column}_squares"
        (old_count, new_count), (old_total, new_total) = get_column_pair(
            count_col
        ), get_column_pair(sum_col)
        delta = F.try_divide(new_total, new_count) - F.try_divide(old_total, old_count)
        correction = F.try_divide(
            delta * delta * old_count * new_count, old_count + new_count
        )
        merged[count_col], merged[sum_col] = sum_column_pair(
            count_col
        ), sum_column_pair(sum_col)
        merged[squares_col] = sum_column_pair(squares_col) + F.coalesce(
            correction, F.lit(0.0)
        )
    merged["amount_min"] = F.least(*get_column_pair("amount_min"))
    merged["amount_max"] = F.greatest(*get_column_pair("amount_max"))

    old_frequency, new_frequency = get_column_pair("transaction_frequency")
    merged["outcome"] = (
        F.when(old_frequency.isNull(), "inserted")
        .when(new_frequency.isNull(), "unchanged")
        .otherwise("updated")
    )
    joined_df = existing_df.alias("stored").join(
        incoming_df.alias("arrived"), CUSTOMER_ID_COL, "full"
    )
    return joined_df.select(
        CUSTOMER_ID_COL, *[expr.alias(name) for name, expr in merged.items()]
    )


def statistics_from_moments(moments: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Derive the ten customer statistics from ``moments``, followed by ``passthrough_cols``."""

    def mean(column: str) -> Column:
        return F.try_divide(f"{column}_sum", f"{column}_count")

    def stddev(column: str) -> Column:
        count = F.col(f"{column}_count")
        return F.when(count > 1, F.sqrt(F.col(f"{column}_squares") / (count - 1)))

    return moments.select(
        CUSTOMER_ID_COL,
        F.col("amount_sum").alias("total_transaction_amount"),
        mean("amount").alias("avg_transaction_amount"),
        stddev("amount").alias("std_transaction_amount"),
        F.col("amount_count").alias("transaction_count"),
        "amount_min",
        "amount_max",
        "value_sum",
        mean("value").alias("value_mean"),
        stddev("value").alias("value_std"),
        "transaction_frequency",
        *passthrough_cols,
    )


def compute_customer_statistics(transactions: DataFrame) -> DataFrame:
    """Compute each customer's amount sum, mean, sample standard deviation, count, min and max."""
    return statistics_from_moments(compute_customer_moments(transactions))


def enrich_transactions(
    transactions: DataFrame, labels: DataFrame | None = None
) -> DataFrame:
    """Append the six time features, the customer's ten statistics and any columns of ``labels``.

    The statistics are aggregated and joined back rather than computed over a window, which would
    put all rows of the largest customer into one task. Labels are joined to the statistics first,
    so the transactions go through a single join.
    """
    customers = compute_customer_statistics(transactions)
    lookup_bytes = None
    if labels is not None:
        lookup_bytes = estimate_size_bytes(customers, labels)
        customers = customers.join(labels, CUSTOMER_ID_COL, "left")
    return join_lookup(
        with_time_features(transactions),
        customers,
        [CUSTOMER_ID_COL],
        lookup_bytes=lookup_bytes,
    )


def build_scoring_requests(transactions: DataFrame) -> DataFrame:
    """Build one scoring request per customer, as of their latest transaction."""
    amount_count = F.count("amount")
    return (
        transactions.filter(F.col(CUSTOMER_ID_COL).isNotNull())
        .groupBy(CUSTOMER_ID_COL)
        .agg(
            sum_or_zero("amount").alias("total_transaction_amount"),
            F.avg("amount").alias("avg_transaction_amount"),
            amount_count.alias("transaction_count"),
            F.when(amount_count == 1, 0.0)
            .otherwise(F.stddev_samp("amount"))
            .alias("std_transaction_amount"),
            F.hour(F.max(TIMESTAMP_COL)).alias("transaction_hour"),
            F.month(F.max(TIMESTAMP_COL)).alias("transaction_month"),
        )
    )
