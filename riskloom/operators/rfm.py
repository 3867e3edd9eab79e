"""Recency, frequency and monetary value (RFM) of each customer."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import sum_or_zero
from riskloom.functions.times import days_between, timestamp_literal, month_start
from riskloom.schemas import CUSTOMER_ID_COL, TIMESTAMP_COL
from riskloom.session import staged

RFM_COLUMNS = ("recency", "frequency", "monetary")


def rfm_aggregates() -> list[Column]:
    """Return the RFM aggregates: latest timestamp, row count and sum of signed amounts."""
    return [
        F.max(TIMESTAMP_COL).alias("last_time"),
        F.count("*").alias("frequency"),
        sum_or_zero("amount").alias("monetary"),
    ]


def compute_rfm(
    transactions_df: DataFrame, snapshot: datetime | str | None = None
) -> DataFrame:
    """Compute RFM per customer, with recency in whole days up to ``snapshot``.

    The snapshot defaults to the latest timestamp in the table, including rows with no customer ID.
    It only sets the reference time for recency and does not filter rows. The aggregates are
    staged, so reusing the result does not rescan the transactions.
    """
    totals_df = staged(transactions_df.groupBy(CUSTOMER_ID_COL).agg(*rfm_aggregates()))
    snapshot_ts = (
        totals_df.agg(F.max("last_time")).scalar()
        if snapshot is None
        else timestamp_literal(snapshot)
    )
    return (
        totals_df.filter(F.col(CUSTOMER_ID_COL).isNotNull())
        .withColumn("recency", days_between(F.col("last_time"), snapshot_ts))
        .select(CUSTOMER_ID_COL, "last_time", *RFM_COLUMNS)
    )


def filter_dated_customer_rows(transactions_df: DataFrame) -> DataFrame:
    """Keep rows with a non-null customer ID and timestamp."""
    return transactions_df.filter(
        F.col(CUSTOMER_ID_COL).isNotNull() & F.col(TIMESTAMP_COL).isNotNull()
    )


def compute_rfm_as_of(
    transactions_df: DataFrame, snapshots: Sequence[datetime | str]
) -> DataFrame:
    """Compute point-in-time RFM per customer for a small number of snapshots.

    The ``known`` array has one entry per snapshot. Each entry uses only rows strictly before its
    snapshot and is null if there are none.
    """

    def build_rfm_struct(snapshot: Column) -> Column:
        is_prior = F.col(TIMESTAMP_COL) < snapshot
        metrics = F.struct(
            days_between(F.max(F.when(is_prior, F.col(TIMESTAMP_COL))), snapshot).alias(
                "recency"
            ),
            F.count_if(is_prior).alias("frequency"),
            sum_or_zero(F.when(is_prior, F.col("amount"))).alias("monetary"),
        )
        return F.when(F.count_if(is_prior) > 0, metrics)

    rfm_array = F.array(
        *[build_rfm_struct(timestamp_literal(snapshot)) for snapshot in snapshots]
    )
    return (
        filter_dated_customer_rows(transactions_df)
        .groupBy(CUSTOMER_ID_COL)
        .agg(rfm_array.alias("known"))
    )


def compute_monthly_rfm(transactions_df: DataFrame) -> DataFrame:
    """Compute month-end RFM for every month with transactions, from each customer's first month.

    Rows are aggregated per customer and month before the running totals, so a window partition has
    at most one row per month. Totals are forward-filled until the customer's next active month.
    """
    dated_df = filter_dated_customer_rows(transactions_df).withColumn(
        "first_snapshot", F.add_months(month_start(F.col(TIMESTAMP_COL)), 1)
    )
    snapshots_df = (
        dated_df.select("first_snapshot")
        .distinct()
        .agg(F.collect_list("first_snapshot"))
    )

    customer_window = Window.partitionBy(CUSTOMER_ID_COL).orderBy("first_snapshot")
    running_totals_df = (
        dated_df.groupBy(CUSTOMER_ID_COL, "first_snapshot")
        .agg(*rfm_aggregates())
        .withColumns(
            {
                "frequency": F.sum("frequency").over(customer_window),
                "monetary": F.sum("monetary").over(customer_window),
                "replaced": F.lead("first_snapshot").over(customer_window),
            }
        )
    )
    effective_snapshots = F.filter(
        "snapshots",
        lambda day: (day >= F.col("first_snapshot"))
        & (F.col("replaced").isNull() | (day < F.col("replaced"))),
    )
    snapshot_ts = F.col("snapshot_date").cast("timestamp_ntz")
    return (
        running_totals_df.withColumn("snapshots", snapshots_df.scalar())
        .withColumn("snapshot_date", F.explode(effective_snapshots))
        .withColumn("recency", days_between(F.col("last_time"), snapshot_ts))
        .select("snapshot_date", CUSTOMER_ID_COL, *RFM_COLUMNS)
    )
