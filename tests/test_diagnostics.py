"""Tests for the leakage report and the side outputs of the inspection and exploration jobs."""

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from riskloom import session
from riskloom.models.diagnostic_forest import fit_diagnostic_forest
from riskloom.plans import diagnostics, exploration, exploration_sql
from riskloom.plans.diagnostics_sql import EXACT_LEAKAGE_FINDINGS, PERFECT_SEPARATORS
from riskloom.sources.tables import read_labels, read_transactions
from tests.support import assert_same_rows, collect_by_key, run_sql


def test_forest_importances_reveal_leaking_columns(spark, medium_dir):
    rows = sorted(diagnostics.leakage_forest_importances(spark, medium_dir).collect())
    importances = [row.importance for row in rows]
    assert [row.position for row in rows] == list(range(1, 11))
    assert importances == sorted(importances, reverse=True)
    assert 0 < sum(importances) <= 1
    assert rows[0].feature.startswith(("limit_factor", "review_outcome="))
    assert rows[0].test_accuracy >= 0.97


def test_sampled_fit_keeps_all_levels_and_scores_every_row(spark, monkeypatch):
    training_labels = []
    original_fit = RandomForestClassifier.fit

    def recording_fit(forest, train_df):
        training_labels.extend(row.label for row in train_df.collect())
        return original_fit(forest, train_df)

    monkeypatch.setattr(RandomForestClassifier, "fit", recording_fit)
    # Duplicate the only row with label 1 so that it makes up a third of the table.
    capped_id = F.least("id", F.lit(2000))
    df = spark.range(3000).select(
        capped_id.cast("string").alias("transaction_id"),
        (capped_id == 2000).cast("int").alias("is_high_risk"),
        F.least(capped_id, F.lit(50)).cast("string").alias("product_id"),
    )
    importances, *accuracies = fit_diagnostic_forest(df, trees=3, depth=0, max_rows=300)
    assert len(importances) == 50
    assert accuracies == pytest.approx([2 / 3, 2 / 3])
    assert len(training_labels) == pytest.approx(300, rel=0.2)
    assert sum(training_labels) == pytest.approx(100, rel=0.3)


def test_leakage_report_includes_exact_and_forest_findings(
    spark, awkward_dir, out, as_if_large
):
    report_df = diagnostics.leakage_report(spark, awkward_dir, out.path)
    is_exact = F.col("check_name").isin(
        "duplicates", "correlation", "separator", "name"
    )
    assert_same_rows(
        report_df.filter(is_exact), run_sql(awkward_dir, EXACT_LEAKAGE_FINDINGS)
    )

    accuracy_gap, *importances, accuracy = sorted(report_df.filter(~is_exact).collect())
    assert [row.check_name for row in importances] == ["importance"] * 10
    assert all(row.flagged == (row.measure > 0.5) for row in importances)
    assert accuracy.flagged == (accuracy.measure > 0.99)
    assert accuracy_gap.flagged == (
        accuracy_gap.measure < 0.01 and not accuracy.flagged
    )

    features_to_remove = {
        row.subject for row in out["features_to_remove"].read().collect()
    }
    assert features_to_remove == {"country_code", "fraud_result", "limit_factor"}
    assert dict(out["issues"].read().collect())["duplicates"] == 1


def test_inspection_reports_separator_values_per_class(spark, awkward_dir, out):
    diagnostics.column_inspection_report(spark, awkward_dir, out.path)
    separator_values = collect_by_key(
        out["separator_values"].read(), "column_name", "is_high_risk"
    )
    assert separator_values["review_outcome", 1].class_value == "class 1"
    assert out["shape"].read().first().column_count == 35
    assert out["preview"].read().count() == 3


def test_separator_detection_bounds_task_size(spark, awkward_dir, monkeypatch):
    sc = spark.sparkContext
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    size_bytes = session.estimate_size_bytes(read_transactions(spark, awkward_dir))
    monkeypatch.setattr(session, "_BYTES_PER_SMALL_TASK", size_bytes // 30)
    sc.setLocalProperty("spark.jobGroup.id", "separators")
    try:
        separators_df = diagnostics.perfect_separators(spark, awkward_dir)
        assert_same_rows(separators_df, run_sql(awkward_dir, PERFECT_SEPARATORS))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("separators"))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) >= 25
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def write_data_dir(data_dir, **tables):
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_inspection_reports_missing_label_column_without_adding_it(
    spark, bare_dir, tmp_path, out, caplog
):
    labels_df = read_labels(spark, bare_dir).drop("is_high_risk")
    data_dir = write_data_dir(
        tmp_path, txns=read_transactions(spark, bare_dir), risk_labels=labels_df
    )
    report = collect_by_key(
        diagnostics.column_inspection_report(spark, data_dir, out.path), "column_name"
    )
    assert len(report) == 34 and "is_high_risk" not in report
    assert out["shape"].read().first()[2:] == ("is_high_risk", False)
    assert "no label column" in caplog.text


def test_flags_leaking_column_not_declared_in_schema(spark, small_dir, tmp_path):
    labels_df = read_labels(spark, small_dir)
    leak_df = labels_df.select(
        "customer_id", (7 * F.col("is_high_risk")).alias("back.office")
    )
    txns_df = read_transactions(spark, small_dir).join(leak_df, "customer_id", "left")
    txns_df = txns_df.withColumn("notes", F.create_map(F.lit("by"), "channel_id"))
    data_dir = write_data_dir(tmp_path, txns=txns_df, risk_labels=labels_df)
    report = collect_by_key(
        diagnostics.column_inspection_report(spark, data_dir), "column_name"
    )
    assert report["back_office"].is_separator and not report["notes"].is_separator
    assert report["back_office"].target_corr == pytest.approx(1)


def test_eda_report_writes_data_for_each_chart(spark, awkward_dir, out):
    exploration.eda_report(spark, awkward_dir, out.path)
    chart_queries = {
        "top_categories": exploration_sql.TOP_CATEGORIES,
        "histograms": exploration_sql.AMOUNT_HISTOGRAMS,
        "box_plots": exploration_sql.BOX_PLOT_STATS,
        "correlations": exploration_sql.CORRELATION_MATRIX,
        "daily_counts": exploration_sql.DAILY_TRANSACTION_COUNTS,
    }
    for name, sql in chart_queries.items():
        assert_same_rows(out[name].read(), run_sql(awkward_dir, sql))
