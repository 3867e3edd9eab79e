"""Measure distribution drift from a baseline with the population stability index (PSI).

PSI sums ``(p - q) * ln(p / q)`` over the bins. Counts are smoothed by adding 0.5, so the index stays
finite when a bin is empty in one of the two distributions.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.bins import PROBABILITY_BINS, bin_index, probability_bin
from riskloom.functions.numbers import sum_or_zero
from riskloom.functions.times import timestamp_literal, month_start
from riskloom.operators.cleaning import stack_columns
from riskloom.operators.quantiles import compute_quantile_edges
from riskloom.schemas import PROBABILITY_COL

_SMOOTHING = 0.5


def compute_score_drift(
    scores: DataFrame, group_cols: Sequence[str], period_col: str
) -> DataFrame:
    """Compute the PSI of each period's probability bins against the group's first period."""
    smoothed_total = F.count("*") + _SMOOTHING * PROBABILITY_BINS
    proportions = [
        (F.count_if(F.col("band") == band) + _SMOOTHING) / smoothed_total
        for band in range(PROBABILITY_BINS)
    ]
    psi_terms = F.zip_with("shares", "baseline", lambda p, q: (p - q) * F.ln(p / q))
    return (
        scores.withColumn("band", probability_bin(F.col(PROBABILITY_COL)))
        .groupBy(*group_cols, period_col)
        .agg(F.count("*").alias("scores"), F.array(*proportions).alias("shares"))
        .withColumn(
            "baseline",
            F.first("shares").over(Window.partitionBy(*group_cols).orderBy(period_col)),
        )
        .withColumn(
            "psi", F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term)
        )
        .select(*group_cols, period_col, "scores", "psi")
    )


def compute_feature_drift(
    df: DataFrame,
    time_col: str,
    baseline_end: datetime | str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Compute each feature's monthly PSI against a baseline of the rows before ``baseline_end``.

    Numeric features are binned at the baseline's deciles; each categorical level, and null, gets
    its own bin. Bins that are empty in both the baseline and the month are excluded. The result is
    empty if there are no baseline rows.
    """
    in_baseline = F.col(time_col) < timestamp_literal(baseline_end)
    dated_df = df.filter(F.col(time_col).isNotNull()).withColumn(
        "month", F.when(~in_baseline, month_start(F.col(time_col)))
    )
    periods = {row.month for row in dated_df.select("month").distinct().collect()}
    months = sorted(periods - {None}) if None in periods else []

    edges = compute_quantile_edges(dated_df.filter(in_baseline), numeric_cols)
    bin_exprs = {name: bin_index(F.col(name), edges[name]) for name in numeric_cols}
    bin_exprs |= {name: F.col(name) for name in categorical_cols}
    month_entry = F.when(F.col("month").isNotNull(), F.struct("month", "count"))
    bin_counts_df = (
        stack_columns(dated_df, bin_exprs, "string", "bin", keep=["month"])
        .groupBy(F.col("column_name").alias("feature"), "bin", "month")
        .count()
        .groupBy("feature", "bin")
        .agg(
            sum_or_zero(F.when(F.col("month").isNull(), F.col("count"))).alias(
                "before"
            ),
            F.map_from_entries(F.collect_list(month_entry)).alias("by_month"),
        )
    )
    non_empty_bins_df = (
        bin_counts_df.withColumn(
            "month_start", F.explode(F.lit(months).cast("array<date>"))
        )
        .withColumn(
            "now", F.coalesce(F.try_element_at("by_month", "month_start"), F.lit(0))
        )
        .filter(F.col("now") + F.col("before") > 0)
    )

    # Both distributions sum to 1, so their denominators cancel out of the log ratio and a
    # single aggregation is enough.
    current = F.col("now") + _SMOOTHING
    baseline = F.col("before") + _SMOOTHING
    log_ratio = F.ln(current / baseline)
    psi = F.sum(current * log_ratio) / F.sum(current) - F.sum(
        baseline * log_ratio
    ) / F.sum(baseline)
    return non_empty_bins_df.groupBy("feature", "month_start").agg(
        F.count("*").alias("bins"), F.greatest(psi, F.lit(0.0)).alias("psi")
    )
