"""Approximate profiling with mergeable sketches: single scan, bounded memory, no row shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.cleaning import aggregate_entries, stack_columns
from riskloom.operators.quantiles import Quartiles

ID_DISTINCT_RATIO = 0.9

_RANK_ACCURACY = 10_000
_SUMMARY_QUANTILES = {"q01": 0.01, "q25": 0.25, "median": 0.5, "q75": 0.75, "q99": 0.99}
_HLL_LOG_BUCKETS = 16


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Return observed values within 0.01% of each requested rank, omitting all-null columns."""
    sketches = [
        F.percentile_approx(
            F.col(name).cast("double"), list(probabilities), _RANK_ACCURACY
        )
        for name in columns
    ]
    column_quantiles = zip(columns, df.agg(*sketches).first(), strict=True)
    return {name: values for name, values in column_quantiles if values}


def approximate_medians(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Return each column's approximate median, or ``None`` if it has no non-null values."""
    quantiles = approximate_quantiles(df, columns, [0.5])
    return {name: quantiles[name][0] if name in quantiles else None for name in columns}


def approximate_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute approximate quantiles, then count outliers exactly in a second scan.

    Outliers are values outside the fences derived from the approximate quartiles.
    """
    column_quantiles = approximate_quantiles(
        df, columns, list(_SUMMARY_QUANTILES.values())
    )
    entries = []
    for name in columns:
        numeric_col = F.col(name).cast("double")
        values = column_quantiles.get(name, [0.0] * len(_SUMMARY_QUANTILES))
        quantiles = dict(zip(_SUMMARY_QUANTILES, values, strict=True))
        quartiles = Quartiles(*[quantiles[field] for field in Quartiles._fields])
        entries.append(
            {
                "column_name": name,
                "value_count": F.count(numeric_col),
                "min": F.min(numeric_col),
                "max": F.max(numeric_col),
                **quantiles,
                "outliers": F.count_if(
                    ~numeric_col.between(quartiles.low_fence, quartiles.high_fence)
                ),
            }
        )
    return aggregate_entries(df, entries).filter(F.col("value_count") > 0)


def approximate_cardinalities(df: DataFrame) -> DataFrame:
    """Estimate each column's distinct count with HyperLogLog (0.4% standard error)."""
    entries = []
    for name in df.columns:
        value_hash = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        estimate = F.hll_sketch_estimate(F.hll_sketch_agg(value_hash, _HLL_LOG_BUCKETS))
        entries.append(
            {
                "column_name": name,
                "row_count": F.count("*"),
                "non_null": F.count(name),
                "distinct_estimate": F.least(estimate, F.count(name)),
            }
        )
    return aggregate_entries(df, entries).withColumn(
        "high_cardinality",
        F.col("distinct_estimate") > ID_DISTINCT_RATIO * F.col("row_count"),
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.002
) -> DataFrame:
    """Find all values that occur in at least ``min_support`` of their column's non-null rows.

    A frequent-items sketch with m counters overcounts by at most 3.5/m of the rows. The sketch is
    sized to keep that error below a quarter of ``min_support``, and the reporting threshold is
    three quarters of it, so values below half of ``min_support`` are never returned.
    """
    num_counters = int(16 / min_support)
    num_candidates = int(2 / min_support) + 1
    top_k = F.call_function(
        "approx_top_k", F.col("level"), F.lit(num_candidates), F.lit(num_counters)
    )
    return (
        stack_columns(df, columns, "string", "level")
        .filter(F.col("level").isNotNull())
        .groupBy("column_name")
        .agg(top_k.alias("top"), F.count("*").alias("non_null"))
        .select(
            "column_name", "non_null", F.inline("top").alias("level", "count_estimate")
        )
        .filter(F.col("count_estimate") >= 0.75 * min_support * F.col("non_null"))
        .drop("non_null")
    )
