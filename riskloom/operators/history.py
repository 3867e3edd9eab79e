"""Point-in-time customer statistics, as of just before each transaction."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.times import epoch_micros, whole_days
from riskloom.operators.joins import find_hot_keys, join_lookup, key_bucket
from riskloom.operators.ranking import with_preceding_totals
from riskloom.operators.rfm import filter_dated_customer_rows
from riskloom.schemas import CUSTOMER_ID_COL, TIMESTAMP_COL
from riskloom.session import cached, staged

PRIOR_COLUMNS = (
    "prior_frequency",
    "prior_total",
    "prior_avg",
    "prior_std",
    "prior_recency",
)


def with_prior_statistics(transactions: DataFrame) -> DataFrame:
    """Append statistics over the same customer's strictly earlier rows.

    Adds ``PRIOR_COLUMNS`` and ``prior_amounts``, the number of earlier rows with a non-null amount.
    Rows with the same timestamp are excluded from each other's history, and rows without a customer
    or timestamp are dropped. Most customers use a single window, and therefore one shuffle. Hot
    keys (customers too large for one task) use distributed running totals instead.
    """
    df = filter_dated_customer_rows(transactions).withColumn(
        "_moment", epoch_micros(F.col(TIMESTAMP_COL))
    )
    hot_keys_df = find_hot_keys(df, [CUSTOMER_ID_COL])
    if hot_keys_df is None:
        return _with_prior_statistics_windowed(df).drop("_moment")
    in_hot_bucket = key_bucket([CUSTOMER_ID_COL]) == F.col("_bucket")
    regular_df, skewed_df = (
        df.join(F.broadcast(hot_keys_df), in_hot_bucket, how)
        for how in ("anti", "semi")
    )
    return (
        _with_prior_statistics_windowed(regular_df)
        .unionByName(_with_prior_statistics_distributed(skewed_df))
        .drop("_moment")
    )


def _with_prior_statistics_windowed(df: DataFrame) -> DataFrame:
    prior_window = (
        Window.partitionBy(CUSTOMER_ID_COL)
        .orderBy("_moment")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {
            "prior_frequency": F.count("*").over(prior_window),
            "prior_amounts": F.count("amount").over(prior_window),
            "prior_total": F.coalesce(F.sum("amount").over(prior_window), F.lit(0.0)),
            "prior_avg": F.avg("amount").over(prior_window),
            "prior_std": F.stddev_samp("amount").over(prior_window),
            "prior_recency": whole_days(
                F.col("_moment") - F.max("_moment").over(prior_window)
            ),
        }
    )


def _with_prior_statistics_distributed(df: DataFrame) -> DataFrame:
    """Compute the prior statistics from running totals over one row per customer and timestamp.

    Deviations are centered on the customer's first amount. It is part of every non-empty history,
    so the variance avoids catastrophic cancellation between large, nearly equal sums of squares.
    """
    per_timestamp_df = df.groupBy(CUSTOMER_ID_COL, "_moment").agg(
        F.count("*").alias("rows"),
        F.count("amount").alias("amounts"),
        F.sum("amount").alias("total"),
        F.avg("amount").alias("mean"),
        F.var_pop("amount").alias("variance"),
    )
    with cached(per_timestamp_df) as cached_df:
        first_amounts_df = staged(
            cached_df.filter(F.col("amounts") > 0)
            .groupBy(CUSTOMER_ID_COL)
            .agg(F.min_by("mean", "_moment").alias("origin"))
        )
        offset = F.col("mean") - F.col("origin")
        running_totals_df = with_preceding_totals(
            join_lookup(cached_df, first_amounts_df, [CUSTOMER_ID_COL]),
            group=[CUSTOMER_ID_COL],
            order=["_moment"],
            sums={
                "prior_frequency": F.col("rows"),
                "prior_amounts": F.col("amounts"),
                "prior_total": F.col("total"),
                "offsets": F.col("amounts") * offset,
                "squares": F.col("amounts") * (F.col("variance") + offset * offset),
            },
            maxima={"prior_moment": F.col("_moment")},
        )

    count = F.col("prior_amounts")
    squared_deviations = F.greatest(
        F.col("squares") - F.col("offsets") ** 2 / count, F.lit(0.0)
    )
    prior_stats_df = running_totals_df.withColumns(
        {
            "prior_avg": F.try_divide("prior_total", count),
            "prior_std": F.when(count > 1, F.sqrt(squared_deviations / (count - 1))),
            "prior_recency": whole_days(F.col("_moment") - F.col("prior_moment")),
        }
    )
    join_keys = [CUSTOMER_ID_COL, "_moment"]
    return join_lookup(
        df,
        prior_stats_df.select(*join_keys, "prior_amounts", *PRIOR_COLUMNS),
        join_keys,
    )
