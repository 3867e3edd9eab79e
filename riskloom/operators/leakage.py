"""Detect target leakage.

The checks expect a labelled DataFrame with finite numeric values. Each check covers all columns
in a single pass, regardless of the number of columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.windows import global_window
from riskloom.operators.cleaning import aggregate_entries
from riskloom.operators.profiling import (
    count_distinct_values,
    compute_pairwise_correlations,
)
from riskloom.operators.sketches import ID_DISTINCT_RATIO
from riskloom.schemas import (
    CALENDAR_COLUMNS,
    CATEGORY_COLUMNS,
    CUSTOMER_ID_COL,
    CUSTOMER_STATISTICS,
    LABEL_COL,
    TIMESTAMP_COL,
    TRANSACTION_ID_COL,
    get_columns_by_kind,
    classify_data_type,
)
from riskloom.session import run_concurrently, create_local_dataframe

# Identifier columns, which are not features.
ID_COLUMNS = (
    TRANSACTION_ID_COL,
    "batch_id",
    CUSTOMER_ID_COL,
    "subscription_id",
    TIMESTAMP_COL,
)

# Column name keywords that suggest the label itself or an outcome only known later.
LABEL_KEYWORDS = (
    "risk",
    "fraud",
    "flag",
    "score",
    "label",
    "target",
    "prediction",
    "class",
    "default",
    "churn",
)
OUTCOME_KEYWORDS = ("result", "status", "outcome", "decision", "verdict")

# Thresholds for the absolute correlation with the label.
WARNING_CORRELATION = 0.8
SUSPICIOUS_CORRELATION = 0.95
ALERT_CORRELATION = 0.99

# Column groups with low combined cardinality.
_RELATED_COLUMNS = (
    (CUSTOMER_ID_COL, *CUSTOMER_STATISTICS, "review_outcome", "limit_factor"),
    (
        *CATEGORY_COLUMNS,
        "currency_code",
        "country_code",
        "pricing_strategy",
        "fraud_result",
    ),
    CALENDAR_COLUMNS,
)


def find_keyword(
    column_name: str, keywords: Sequence[str] = LABEL_KEYWORDS + OUTCOME_KEYWORDS
) -> str | None:
    """Return the first keyword found in the column name, ignoring case."""
    return next(
        (keyword for keyword in keywords if keyword in column_name.lower()), None
    )


def compute_label_correlations(
    df: DataFrame, columns: Sequence[str] | None = None, label: str = LABEL_COL
) -> DataFrame:
    """Compute Pearson's ``r`` with the label for ``columns`` (default: all other numeric columns)."""
    if columns is None:
        columns = [
            name for name in get_columns_by_kind(df.schema, "number") if name != label
        ]
    if not columns:
        return create_local_dataframe(
            df.sparkSession, [], "column_name string, r double"
        )
    correlations_df = compute_pairwise_correlations(
        df, [(name, label) for name in columns]
    )
    return correlations_df.select(F.col("column_a").alias("column_name"), "r")


def get_top_correlations(
    df: DataFrame, top_n: int = 15, label: str = LABEL_COL
) -> DataFrame:
    """Return the numeric columns most correlated with the label, each with a leakage severity."""
    abs_correlation = F.abs("r")
    rank_window = global_window().orderBy(
        F.round(abs_correlation, 9).desc(),
        F.array_position(F.lit(df.columns), F.col("column_name")),
    )
    severity = (
        F.when(abs_correlation > ALERT_CORRELATION, "alert")
        .when(abs_correlation > WARNING_CORRELATION, "warning")
        .otherwise("none")
    )
    return (
        compute_label_correlations(df, label=label)
        .filter(F.col("r").isNotNull())
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select("column_name", "position", "r", severity.alias("severity"))
    )


def flag_suspicious_correlations(
    train_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each numeric feature's correlation with the label and flag likely leakage."""
    is_suspicious = F.coalesce(F.abs("r") > SUSPICIOUS_CORRELATION, F.lit(False))
    return compute_label_correlations(train_df, features).select(
        F.col("column_name").alias("feature"), "r", is_suspicious.alias("suspicious")
    )


def profile_classes(
    df: DataFrame, columns: Sequence[str] | None = None, label: str = LABEL_COL
) -> DataFrame:
    """Return each class's row count (``copies``) and whether each column is constant within it.

    Null labels form their own class. Comparing min and max avoids a distinct aggregation.
    """
    entries = [
        {
            "column_name": name,
            "class_value": F.min(name).cast("string"),
            "is_single": F.coalesce(F.min(name) == F.max(name), F.lit(False)),
            "copies": F.count("*"),
        }
        for name in columns or df.columns
    ]
    return aggregate_entries(df, entries, by=[label])


def separator_values(
    profile_df: DataFrame, label: str = LABEL_COL, min_classes: int = 2
) -> DataFrame:
    """Return the columns that are constant within every class, with their per-class values.

    Takes the output of ``profile_classes``. Globally constant columns also qualify.
    """
    classes_df = profile_df.filter(
        F.col(label).isNotNull() & (F.col("column_name") != label)
    )
    is_separator = F.bool_and("is_single") & (F.count("*") >= min_classes)
    separators_df = (
        classes_df.groupBy("column_name")
        .agg(is_separator.alias("separates"))
        .filter("separates")
    )
    separator_names = [row.column_name for row in separators_df.collect()]
    separator_values_df = classes_df.filter(F.col("column_name").isin(separator_names))
    return separator_values_df.select("column_name", label, "class_value")


def get_separator_names(separator_values_df: DataFrame) -> set[str]:
    """Collect the column names from the output of ``separator_values``."""
    return {
        row.column_name
        for row in separator_values_df.select("column_name").distinct().collect()
    }


def profile_class_separation(df: DataFrame, label: str = LABEL_COL) -> DataFrame:
    """Return each column's min and max per-class distinct count, and whether it is a separator.

    ``differs_across_classes`` distinguishes a true separator from a globally constant column.
    """
    spark = df.sparkSession
    columns = [name for name in df.columns if name != label]
    labelled_df = df.filter(F.col(label).isNotNull())
    separation_df = (
        count_distinct_values(labelled_df, by=[label])
        .groupBy("column_name")
        .agg(
            F.min("distinct_count").alias("min_distinct"),
            F.max("distinct_count").alias("max_distinct"),
            ((F.count("*") > 1) & F.bool_and(F.col("distinct_count") == 1)).alias(
                "is_separator"
            ),
            (F.min("least") != F.max("least")).alias("differs_across_classes"),
        )
        .withColumn(
            "differs_across_classes",
            F.col("is_separator") & F.col("differs_across_classes"),
        )
    )
    column_names_df = create_local_dataframe(
        spark, [(name,) for name in columns], "column_name string"
    )
    return (
        column_names_df.join(separation_df, "column_name", "left")
        .fillna(0)
        .fillna(False)
    )


def build_exclusion_list(
    df: DataFrame, separators: set[str], label: str = LABEL_COL
) -> DataFrame:
    """List the columns to exclude from a model: IDs, then keyword matches, then separators."""
    candidates = [name for name in df.columns if name != label]
    columns_by_reason = {
        "id": [name for name in ID_COLUMNS if name in candidates],
        "keyword": [name for name in candidates if find_keyword(name)],
        "separator": [name for name in candidates if name in separators],
    }
    reasons: dict[str, str] = {}
    for reason, names in columns_by_reason.items():
        reasons |= {name: reason for name in names if name not in reasons}
    rows = [
        (name, position, reasons[name])
        for position, name in enumerate(reasons, start=1)
    ]
    return create_local_dataframe(
        df.sparkSession, rows, "column_name string, position int, reason string"
    )


def inspect_columns(
    df: DataFrame,
    size: int,
    separators: set[str],
    label: str = LABEL_COL,
    decimals: int | None = None,
) -> DataFrame:
    """Return one row per column with its kind, distinct count and leakage indicators.

    ``size`` is the row count of ``df``. If ``decimals`` is set, doubles are compared at that precision.
    """

    def collect_distinct_counts() -> dict[str, int]:
        counts_df = count_distinct_values(
            df, related=_RELATED_COLUMNS, decimals=decimals
        )
        return dict(counts_df.select("column_name", "distinct_count").collect())

    def collect_correlations() -> dict[str, float]:
        has_label = label in df.columns
        return (
            dict(compute_label_correlations(df, label=label).collect())
            if has_label
            else {}
        )

    distinct_counts, correlations = run_concurrently(
        df.sparkSession, [collect_distinct_counts, collect_correlations]
    )
    rows = [
        (
            position,
            field.name,
            classify_data_type(field.dataType),
            distinct_counts.get(field.name, 0),
            distinct_counts.get(field.name, 0) > ID_DISTINCT_RATIO * size,
            find_keyword(field.name),
            correlations.get(field.name),
            field.name in separators,
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    schema = (
        "position int, column_name string, kind string, distinct_count bigint, "
        "high_cardinality boolean, keyword string, target_corr double, is_separator boolean"
    )
    return create_local_dataframe(df.sparkSession, rows, schema)
