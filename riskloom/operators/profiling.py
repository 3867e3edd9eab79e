"""Exact descriptive statistics for data profiling and exploratory analysis.

All functions expect finite numbers (see ``nullify_non_finite``). Duplicate rows are included.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from riskloom.functions.cases import any_of, value_by_column_name
from riskloom.functions.numbers import double, pearson, ratio_or_zero, sum_or_zero
from riskloom.functions.windows import global_window
from riskloom.operators.cleaning import aggregate_entries, stack_columns
from riskloom.operators.encoding import count_levels, get_top_levels
from riskloom.operators.quantiles import Quartiles
from riskloom.schemas import classify_data_type
from riskloom.session import create_local_dataframe, staged

_NUMERIC_STATISTICS = ("mean", "std", "min", "q25", "median", "q75", "max")
_WHISKER_COLUMNS = ("low_whisker", "high_whisker")
_OUTLIER_COLUMNS = ("low_outliers", "high_outliers", "outliers")


def preview(df: DataFrame, order: Sequence[str], rows: int = 5) -> DataFrame:
    """Return the first rows sorted by the ``order`` columns present, or by the first column.

    The sort is required because a DataFrame has no inherent row order.
    """
    sort_keys = [name for name in order if name in df.columns] or df.columns[:1]
    return df.orderBy(*map(F.asc_nulls_last, sort_keys)).limit(rows)


def summarize_missing_values(df: DataFrame) -> DataFrame:
    """Summarize columns with nulls by descending null count, breaking ties by column order."""
    entries = [
        {
            "column_name": name,
            "missing_count": F.count("*") - F.count(name),
            "missing_pct": _percent_of_rows(F.count("*") - F.count(name)),
            "position": index,
        }
        for index, name in enumerate(df.columns)
    ]
    rank_window = global_window().orderBy(F.desc("missing_count"), "position")
    missing_df = aggregate_entries(df, entries).filter(F.col("missing_count") > 0)
    return missing_df.withColumn("position", F.row_number().over(rank_window))


def compute_top_level_frequencies(
    df: DataFrame, columns: Sequence[str], top_n: int = 10
) -> DataFrame:
    """Return each column's most frequent values and their share of its non-null rows."""
    level_counts_df = staged(count_levels(df, columns))
    totals_df = level_counts_df.groupBy("column_name").agg(
        F.sum("row_count").alias("non_null")
    )
    share = (F.col("row_count") / F.col("non_null")).alias("share")
    top_levels_df = get_top_levels(level_counts_df, top_n).join(
        totals_df, "column_name"
    )
    return top_levels_df.select("column_name", "position", "level", "row_count", share)


def compute_column_statistics(
    df: DataFrame, quartiles: Mapping[str, Quartiles]
) -> DataFrame:
    """Compute per-column null, distribution and outlier statistics in one pass, given quartiles."""
    entries = []
    for position, field in enumerate(df.schema, start=1):
        name = field.name
        kind = classify_data_type(field.dataType)
        entries.append(
            {
                "position": position,
                "column_name": name,
                "kind": kind,
                "row_count": F.count("*"),
                "non_null": F.count(name),
                "missing_pct": _percent_of_rows(F.count("*") - F.count(name)),
                "one_value": (
                    F.lit(False) if kind == "text" else F.min(name) == F.max(name)
                ),
                **_numeric_summary_exprs(
                    F.col(name) if kind == "number" else None, quartiles.get(name)
                ),
            }
        )
    return aggregate_entries(df, entries)


def summarize_columns(statistics: DataFrame, frequencies_df: DataFrame) -> DataFrame:
    """Join column statistics with the most frequent value of each text column.

    The inputs come from ``compute_column_statistics`` and ``compute_top_level_frequencies``.
    """
    top_values_df = frequencies_df.filter(F.col("position") == 1).select(
        "column_name",
        F.lit("text").alias("kind"),
        F.col("level").alias("top_value"),
        F.col("row_count").alias("top_count"),
    )
    is_constant = F.col("one_value") | (F.col("top_count") == F.col("non_null"))
    return statistics.join(top_values_df, ["column_name", "kind"], "left").select(
        *("position", "column_name", "kind", "row_count", "non_null", "missing_pct"),
        F.coalesce(is_constant, F.lit(False)).alias("is_constant"),
        *("top_value", "top_count", *_NUMERIC_STATISTICS, "outliers", "outlier_pct"),
    )


def compute_histograms(
    df: DataFrame,
    columns: Sequence[str],
    bins: int = 50,
    statistics: DataFrame | None = None,
) -> DataFrame:
    """Count values in equal-width bins between each column's min and max, including empty bins.

    The last bin includes its upper edge. A constant column gets a range of width 1 around it.
    Pass the output of ``compute_column_statistics`` as ``statistics`` to skip the min/max scan.
    """
    values_df = stack_columns(df, columns, "double", "number").dropna()
    if statistics is None:
        min_max_exprs = F.min("number").alias("min"), F.max("number").alias("max")
        statistics = values_df.groupBy("column_name").agg(*min_max_exprs)
    bounds = statistics.select("column_name", "min", "max").dropna().collect()
    ranges = {
        name: (lo, hi) if lo < hi else (lo - 0.5, hi + 0.5) for name, lo, hi in bounds
    }
    start = value_by_column_name({name: low for name, (low, _) in ranges.items()}).cast(
        "double"
    )
    width = value_by_column_name(
        {name: high - low for name, (low, high) in ranges.items()}
    ).cast("double")

    bin_no = F.floor(F.try_divide(bins * (F.col("number") - start), width))
    counts_df = (
        values_df.groupBy(
            "column_name", F.least(bin_no, F.lit(bins - 1)).cast("int").alias("bin_no")
        )
        .count()
        .groupBy("column_name")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "count"))).alias(
                "counts"
            )
        )
    )
    return counts_df.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        "column_name",
        "bin_no",
        (start + F.col("bin_no") * width / bins).alias("lower_edge"),
        (start + (F.col("bin_no") + 1) * width / bins).alias("upper_edge"),
        F.coalesce(F.try_element_at("counts", "bin_no"), F.lit(0)).alias("row_count"),
    )


def get_box_plot_statistics(statistics: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select quartiles, whiskers and outliers from the output of ``compute_column_statistics``.

    Columns with no non-null values are omitted.
    """
    selected_df = statistics.filter(
        F.col("column_name").isin(*columns) & (F.col("non_null") > 0)
    )
    outlier_columns = ("low_outliers", "high_outliers", "outlier_pct")
    return selected_df.select(
        "column_name", *Quartiles._fields, *_WHISKER_COLUMNS, *outlier_columns
    )


def find_outlier_rows(
    df: DataFrame,
    columns: Sequence[str],
    quartiles: Mapping[str, Quartiles],
    passthrough_columns: Sequence[str],
) -> DataFrame:
    """Return one row per input row and column whose value is strictly outside the Tukey fences."""

    def build_outlier_struct(name: str) -> Column:
        value = F.col(name).cast("double")
        col_quartiles = quartiles.get(name)
        low, high = map(
            double,
            (
                (col_quartiles.low_fence, col_quartiles.high_fence)
                if col_quartiles
                else (None, None)
            ),
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            value.alias("observed"),
            F.when(value < low, "low").when(value > high, "high").alias("side"),
            F.when(value < low, low).otherwise(high).alias("fence"),
        )

    outlier_checks = F.inline(F.array(*map(build_outlier_struct, columns)))
    return df.select(*passthrough_columns, outlier_checks).filter(
        F.col("side").isNotNull()
    )


def compute_pairwise_correlations(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute Pearson's ``r`` per column pair over the ``pair_count`` rows where both are non-null.

    The pairs are stacked and grouped to keep the aggregate narrow for any number of pairs.
    """
    pairs_df = create_local_dataframe(
        df.sparkSession,
        [(pair_id, *pair) for pair_id, pair in enumerate(pairs)],
        "pair int, column_a string, column_b string",
    )
    stack_args = []
    for pair_id, pair in enumerate(pairs):
        stack_args += [F.lit(pair_id), *[F.col(name).cast("double") for name in pair]]
    correlations_df = (
        df.select(F.stack(F.lit(len(pairs)), *stack_args).alias("pair", "x", "y"))
        .dropna()
        .groupBy("pair")
        .agg(
            F.count("*").alias("pair_count"), pearson(F.col("x"), F.col("y")).alias("r")
        )
    )
    return (
        pairs_df.join(correlations_df, "pair", "left")
        .drop("pair")
        .fillna({"pair_count": 0})
    )


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Pearson correlation matrix in long format, mirroring one computed triangle."""
    col_a = F.col("column_a")
    col_b = F.col("column_b")
    r = F.col("r")
    mirrored_pairs = F.array_distinct(
        F.array(F.array(col_a, col_b), F.array(col_b, col_a))
    )
    return (
        compute_pairwise_correlations(
            df, list(combinations_with_replacement(columns, 2))
        )
        .withColumn("r", F.when(col_a == col_b, F.round(r)).otherwise(r))
        .withColumn("order", F.explode(mirrored_pairs))
        .withColumns({"column_a": F.get("order", 0), "column_b": F.get("order", 1)})
        .drop("order")
    )


def count_rows_by_date(df: DataFrame, timestamp_col: str, date_col: str) -> DataFrame:
    """Count rows per calendar date, omitting dates with no rows."""
    return (
        df.filter(F.col(timestamp_col).isNotNull())
        .groupBy(F.col(timestamp_col).cast("date").alias(date_col))
        .agg(F.count("*").alias("row_count"))
    )


def compute_fraud_rates(
    transactions_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute volume and fraud rate per level, plus an ``all`` level for the whole table.

    The rate's denominator includes only rows with a known fraud result.
    """
    level_exprs = {name: F.col(name) for name in columns} | {"all": F.lit("all")}
    fraud_result = F.col("fraud_result")
    counts_df = (
        stack_columns(
            transactions_df, level_exprs, "string", "level", keep=["fraud_result"]
        )
        .filter(F.col("level").isNotNull())
        .groupBy("column_name", "level")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(fraud_result == 1).alias("frauds"),
            F.count_if(fraud_result.isin(0, 1)).alias("known"),
        )
    )
    return counts_df.select(
        "column_name",
        "level",
        "row_count",
        (F.col("row_count") / transactions_df.agg(F.count("*")).scalar()).alias(
            "share"
        ),
        "frauds",
        F.try_divide("frauds", "known").alias("fraud_rate"),
    )


def count_duplicates(df: DataFrame, exclude_columns: Sequence[str] = ()) -> DataFrame:
    """Return a one-row summary of duplicates, excluding first occurrences. Nulls compare equal."""
    copies = F.col("copies")
    total_rows = sum_or_zero(copies)
    duplicate_rows = sum_or_zero(copies - 1)
    return (
        df.groupBy(*[name for name in df.columns if name not in exclude_columns])
        .agg(F.count("*").alias("copies"))
        .agg(
            total_rows.alias("total_rows"),
            duplicate_rows.alias("duplicate_rows"),
            ratio_or_zero(100.0 * duplicate_rows, total_rows).alias("duplicate_pct"),
            F.count_if(copies > 1).alias("duplicate_groups"),
        )
    )


def count_distinct_values(
    df: DataFrame,
    by: Sequence[str] = (),
    related: Sequence[Sequence[str]] = (),
    decimals: int | None = None,
) -> DataFrame:
    """Compute each column's exact ``distinct_count`` and minimum (``least``), grouped by ``by``.

    ``related`` lists column groups with low combined cardinality. Each group is deduplicated
    first, which reduces work without affecting the counts. If ``decimals`` is set, doubles are
    compared at that precision to ignore floating-point summation error.
    """
    column_groups = [
        [name for name in df.columns if name in group] for group in related
    ]
    projections = [
        df.select(*by, *group).distinct() for group in column_groups if group
    ]
    projections.append(df.drop(*[name for group in column_groups for name in group]))
    count_dfs = [
        _count_distinct(proj, by, decimals)
        for proj in projections
        if len(proj.columns) > len(by)
    ]
    return reduce(DataFrame.unionByName, count_dfs)


def _count_distinct(
    df: DataFrame, by: Sequence[str], decimals: int | None
) -> DataFrame:
    """Count distinct values per column by unpivoting into one value column per data type.

    This keeps shuffled rows narrow. Multiple ``count_distinct`` calls would replicate every row
    at full width for each column.
    """
    columns = df.drop(*by).columns
    types = list(dict.fromkeys(df.schema[name].dataType for name in columns))
    value_columns = [f"slot_{index}" for index in range(len(types))]
    stack_args = []
    for name in columns:
        dtype = df.schema[name].dataType
        stack_args += [
            F.lit(name),
            *[F.col(name) if t == dtype else F.lit(None).cast(t) for t in types],
        ]
    values_df = df.select(
        *by,
        F.stack(F.lit(len(columns)), *stack_args).alias("column_name", *value_columns),
    )
    values_df = values_df.distinct()
    if decimals is not None and DoubleType() in types:
        double_col = value_columns[types.index(DoubleType())]
        values_df = values_df.withColumn(
            double_col, F.round(double_col, decimals)
        ).distinct()
    has_value = any_of(F.col(column).isNotNull() for column in value_columns)
    return values_df.groupBy(*by, "column_name").agg(
        F.count_if(has_value).alias("distinct_count"),
        F.coalesce(*[F.min(column).cast("string") for column in value_columns]).alias(
            "least"
        ),
    )


def _percent_of_rows(count: Column) -> Column:
    return F.try_divide(100.0 * count, F.count("*"))


def _numeric_summary_exprs(
    value: Column | None, quartiles: Quartiles | None
) -> dict[str, Column]:
    if value is None:
        null_exprs = dict.fromkeys(
            [*_NUMERIC_STATISTICS, *_WHISKER_COLUMNS, "outlier_pct"], double(None)
        )
        return null_exprs | dict.fromkeys(_OUTLIER_COLUMNS, F.lit(None).cast("long"))
    value = value.cast("double")
    q25, median, q75 = map(double, quartiles or (None, None, None))
    is_low = value < double(quartiles and quartiles.low_fence)
    is_high = value > double(quartiles and quartiles.high_fence)
    stat_exprs = (
        F.avg(value),
        F.stddev_samp(value),
        F.min(value),
        q25,
        median,
        q75,
        F.max(value),
    )
    return {
        **dict(zip(_NUMERIC_STATISTICS, stat_exprs, strict=True)),
        "low_whisker": F.least(F.min(F.when(~is_low, value)), q25),
        "high_whisker": F.greatest(F.max(F.when(~is_high, value)), q75),
        "outlier_pct": _percent_of_rows(F.count_if(is_low | is_high)),
        **dict(
            zip(
                _OUTLIER_COLUMNS,
                map(F.count_if, (is_low, is_high, is_low | is_high)),
                strict=True,
            )
        ),
    }
