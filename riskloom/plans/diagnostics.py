"""Jobs that detect label leakage in the labelled table."""

import logging
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.numbers import sum_or_zero
from riskloom.models.diagnostic_forest import (
    SUSPICIOUS_IMPORTANCE,
    fit_diagnostic_forest,
)
from riskloom.operators import leakage, profiling
from riskloom.operators.cleaning import normalize_for_profiling
from riskloom.operators.joins import join_lookup
from riskloom.operators.labels import label_distribution
from riskloom.operators.runs import TOO_GOOD_ACCURACY
from riskloom.plans.inputs import load_processed_with_all_columns
from riskloom.schemas import (
    CUSTOMER_ID_COL,
    LABEL_COL,
    TIMESTAMP_COL,
    TRANSACTION_ID_COL,
    get_columns_by_kind,
)
from riskloom.session import (
    checkpoint_dataframe,
    run_concurrently,
    create_local_dataframe,
    small_tasks,
    staged,
)
from riskloom.sources.outputs import OutputFolder
from riskloom.sources.tables import locate_table, read_labels, read_transactions

log = logging.getLogger(__name__)

_TOP_FEATURES = 10
_SUSPICIOUS_ACCURACY_GAP = 0.01
_SHAPE_SCHEMA = (
    "row_count bigint, column_count int, target string, target_found boolean"
)
_TARGET_BY_TABLE = {
    "risk_labels": LABEL_COL,
    "txns": "fraud_result",
    "score_log": LABEL_COL,
}

# Rounding to this precision removes floating-point differences caused by summation order.
_SUM_DECIMALS = 6


class _Finding(NamedTuple):
    check_name: str
    subject: str
    measure: float | None
    flagged: bool


def diagnose_leakage(
    df: DataFrame, out: OutputFolder, max_training_rows: int = 0
) -> DataFrame:
    """Run all leakage checks concurrently on a materialized table and return their ``findings``.

    Also writes ``issues`` (flag counts per check), ``features_to_remove`` and ``preview``.
    """
    feature_cols = [
        name for name in df.columns if name not in (*leakage.ID_COLUMNS, LABEL_COL)
    ]
    numeric_cols = [
        name
        for name in get_columns_by_kind(df.schema, "number")
        if name in feature_cols
    ]

    def check_duplicates() -> list[_Finding]:
        duplicate_count = profiling.count_duplicates(df).first().duplicate_rows
        return [
            _Finding("duplicates", "table", float(duplicate_count), duplicate_count > 0)
        ]

    def check_correlations() -> list[_Finding]:
        return [
            _Finding("correlation", name, r, abs(r or 0) > leakage.ALERT_CORRELATION)
            for name, r in leakage.compute_label_correlations(
                df, numeric_cols
            ).collect()
        ]

    def check_separators() -> list[_Finding]:
        profile = checkpoint_dataframe(leakage.profile_classes(df, numeric_cols))
        separators = leakage.get_separator_names(
            leakage.separator_values(profile, min_classes=1)
        )
        return [
            _Finding("separator", name, None, name in separators)
            for name in numeric_cols
        ]

    def check_column_names() -> list[_Finding]:
        return [
            _Finding(
                "name",
                name,
                None,
                bool(leakage.find_keyword(name, leakage.LABEL_KEYWORDS)),
            )
            for name in feature_cols
        ]

    def check_forest_metrics() -> list[_Finding]:
        importances, train_accuracy, test_accuracy = fit_diagnostic_forest(
            df, max_rows=max_training_rows
        )
        accuracy_gap = None if test_accuracy is None else train_accuracy - test_accuracy
        is_accuracy_suspicious = (
            test_accuracy is not None and test_accuracy > TOO_GOOD_ACCURACY
        )
        is_gap_suspicious = (
            accuracy_gap is not None and accuracy_gap < _SUSPICIOUS_ACCURACY_GAP
        )
        return [
            *[
                _Finding(
                    "importance", name, importance, importance > SUSPICIOUS_IMPORTANCE
                )
                for name, importance in importances[:_TOP_FEATURES]
            ],
            _Finding("test_accuracy", "forest", test_accuracy, is_accuracy_suspicious),
            _Finding(
                "accuracy_gap",
                "forest",
                accuracy_gap,
                is_gap_suspicious and not is_accuracy_suspicious,
            ),
        ]

    out["preview"].write(profiling.preview(df, [TIMESTAMP_COL, TRANSACTION_ID_COL]))
    results = run_concurrently(
        out.spark,
        [
            check_duplicates,
            check_correlations,
            check_separators,
            check_column_names,
            check_forest_metrics,
        ],
    )
    findings = create_local_dataframe(
        out.spark,
        [finding for result in results for finding in result],
        "check_name string, subject string, measure double, flagged boolean",
    )
    flagged_findings = findings.filter("flagged")
    suspect_features = flagged_findings.filter(
        F.col("check_name").isin("correlation", "name", "separator")
    )
    features_to_remove = (
        suspect_features.select("subject")
        .distinct()
        .sort("subject")
        .limit(_TOP_FEATURES)
    )
    return out.write_all(
        findings=findings,
        issues=flagged_findings.groupBy("check_name").agg(F.count("*").alias("flags")),
        features_to_remove=features_to_remove,
    )["findings"]


def inspect_table(
    df: DataFrame,
    out: OutputFolder,
    target_col: str = LABEL_COL,
    decimals: int | None = None,
) -> DataFrame:
    """Profile every column of a materialized table, then write and return the ``columns`` report.

    Also writes ``preview``, ``exclusions`` and ``shape``, which records whether the target exists.
    If so, one aggregation provides the row count, ``label_distribution`` and ``separator_values``.
    """
    has_target = target_col in df.columns
    separators = set()
    reports = {
        "preview": profiling.preview(df, [TIMESTAMP_COL, TRANSACTION_ID_COL], rows=3)
    }
    if has_target:
        profile = checkpoint_dataframe(leakage.profile_classes(df, label=target_col))
        target_profile = profile.filter(F.col("column_name") == target_col)
        reports["label_distribution"] = label_distribution(target_profile, target_col)
        reports["separator_values"] = leakage.separator_values(profile, target_col)
        separators = leakage.get_separator_names(reports["separator_values"])
        row_count = target_profile.agg(sum_or_zero("copies")).first()[0]
    else:
        log.warning("The table has no label column %s.", target_col)
        row_count = df.count()
    shape = [(row_count, len(df.columns), target_col, has_target)]
    return out.write_all(
        columns=leakage.inspect_columns(
            df, row_count, separators, target_col, decimals
        ),
        exclusions=leakage.build_exclusion_list(df, separators, target_col),
        shape=create_local_dataframe(out.spark, shape, _SHAPE_SCHEMA),
        **reports,
    )["columns"]


def diagnose_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_col: str = LABEL_COL,
) -> DataFrame:
    """Detect ID columns and label leakage in the Parquet table at ``data_dir``.

    All columns are inspected. A column is ``suspect`` if its name contains an outcome keyword, it
    separates the target classes, or it is almost perfectly correlated with the target. Writes
    ``duplicates`` in addition to the column inspection reports.
    """
    df = normalize_for_profiling(spark.read.parquet(data_dir))
    out = OutputFolder(spark, output_dir)
    column_report, _ = run_concurrently(
        spark,
        [
            lambda: inspect_table(df, out, target_col),
            lambda: out["duplicates"].write(profiling.count_duplicates(df)),
        ],
    )
    is_highly_correlated = F.coalesce(
        F.abs("target_corr") > leakage.ALERT_CORRELATION, F.lit(False)
    )
    is_suspect = (
        F.col("keyword").isNotNull() | F.col("is_separator") | is_highly_correlated
    )
    return column_report.select(
        "column_name",
        "position",
        F.lit(target_col in df.columns).alias("target_found"),
        *column_report.drop("column_name", "position").columns,
        (is_suspect & (F.col("column_name") != target_col)).alias("suspect"),
    )


def diagnose_stored_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``diagnose_table`` on the labels, transactions and score log, each with its target."""
    out = OutputFolder(spark, output_dir)

    def diagnose(table_name: str, target_col: str) -> DataFrame:
        report = diagnose_table(
            spark,
            locate_table(spark, data_dir, table_name),
            out[table_name].path,
            target_col,
        )
        return report.select(F.lit(table_name).alias("table_name"), "*")

    reports = run_concurrently(
        spark, [partial(diagnose, *entry) for entry in _TARGET_BY_TABLE.items()]
    )
    return reduce(DataFrame.unionByName, reports)


def leakage_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_training_rows: int = 0,
) -> DataFrame:
    """Check the labelled table for duplicates, leaky features and suspiciously high accuracy.

    A positive ``max_training_rows`` caps the forest's training set; all rows are still scored.
    """
    df = staged(load_processed_with_all_columns(spark, data_dir, LABEL_COL))
    return diagnose_leakage(df, OutputFolder(spark, output_dir), max_training_rows)


def column_inspection_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_col: str = LABEL_COL,
) -> DataFrame:
    """Profile the labelled table's columns and flag likely IDs, suspicious names and leakage."""
    df = staged(load_processed_with_all_columns(spark, data_dir))
    return inspect_table(df, OutputFolder(spark, output_dir), target_col, _SUM_DECIMALS)


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 numeric columns most correlated with the label, with their leakage severity."""
    return leakage.get_top_correlations(
        load_processed_with_all_columns(spark, data_dir, LABEL_COL)
    )


def perfect_separators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns with one value per class, distinguishing perfect separators from constants."""
    transactions = read_transactions(spark, data_dir)
    labels = read_labels(spark, data_dir)
    with small_tasks(transactions, labels):
        labelled_df = join_lookup(transactions, labels, [CUSTOMER_ID_COL], "inner")
        return checkpoint_dataframe(leakage.profile_class_separation(labelled_df))


def recommended_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered list of columns to exclude from training, with a reason for each."""
    df = load_processed_with_all_columns(spark, data_dir)
    if LABEL_COL not in df.columns:
        return leakage.build_exclusion_list(df, set())
    separator_values = leakage.separator_values(
        checkpoint_dataframe(leakage.profile_classes(df))
    )
    return leakage.build_exclusion_list(
        df, leakage.get_separator_names(separator_values)
    )


def leakage_forest_importances(
    spark: SparkSession, data_dir: str, max_training_rows: int = 0
) -> DataFrame:
    """Fit a forest on all columns and return its top 10 feature importances and its accuracy.

    A positive ``max_training_rows`` caps the training set; all rows are still scored.
    """
    df = load_processed_with_all_columns(spark, data_dir, LABEL_COL)
    importances, *accuracies = fit_diagnostic_forest(df, max_rows=max_training_rows)
    rows = [
        (position, name, importance, importance > SUSPICIOUS_IMPORTANCE, *accuracies)
        for position, (name, importance) in enumerate(
            importances[:_TOP_FEATURES], start=1
        )
    ]
    schema = (
        "position int, feature string, importance double, suspicious boolean, "
        "train_accuracy double, test_accuracy double"
    )
    return create_local_dataframe(spark, rows, schema)
