"""Tests for the physical plan properties that determine performance on large tables."""

import re

import pytest

from riskloom.operators.features import enrich_transactions
from riskloom.plans import (
    diagnostics,
    exploration,
    features,
    labelling,
    monitoring,
    preprocessing,
    tracking,
)
from riskloom.plans.inputs import load_processed_with_labels
from riskloom.session import session_settings
from riskloom.sources.tables import read_transactions
from tests.support import get_physical_plan


def get_scanned_columns(df):
    scans = re.findall(r"FileScan parquet \[(.*?)\]", get_physical_plan(df))
    return {name for scan in scans for name in re.findall(r"(\w+)#", scan)}


def count_shuffles(df):
    return len(re.findall(r"\bExchange \w+", get_physical_plan(df)))


@pytest.mark.parametrize(
    ("job", "columns", "exchanges"),
    [
        (features.customer_aggregates, "customer_id amount value", 1),
        (exploration.daily_transaction_counts, "transaction_start_time", 1),
        (exploration.iqr_outlier_rows, "transaction_id customer_id amount value", 0),
        (preprocessing.robust_and_minmax_scale, "transaction_id amount value", 0),
    ],
)
def test_jobs_prune_columns_and_avoid_extra_shuffles(
    job, columns, exchanges, spark, small_dir
):
    result_df = job(spark, small_dir)
    assert get_scanned_columns(result_df) == set(columns.split())
    assert count_shuffles(result_df) == exchanges


def test_columns_are_pruned_through_salted_join(spark, small_dir, as_if_large):
    enriched_df = enrich_transactions(read_transactions(spark, small_dir))
    assert get_scanned_columns(enriched_df.select("batch_id", "value_sum")) == {
        "batch_id",
        "customer_id",
        "value",
    }


def test_statistics_and_labels_are_added_in_one_salted_join(
    spark, small_dir, as_if_large
):
    plan = get_physical_plan(load_processed_with_labels(spark, small_dir))
    assert len(re.findall(r"Join \[customer_id#\d+, _salt", plan)) == 1


def test_top_categories_applies_group_limit_before_shuffle(spark, small_dir):
    plan = get_physical_plan(exploration.top_categories(spark, small_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_filters_are_pushed_down_to_scan(spark, small_dir, capsys):
    tracking.best_run_per_experiment(spark, small_dir).explain("formatted")
    pushed_filters = " ".join(re.findall("PushedFilters.*", capsys.readouterr().out))
    assert "EqualTo(status,3)" in pushed_filters
    assert "EqualTo(metric_name,roc_auc)" in pushed_filters


def capture_executed_plans(spark, action):
    """Return the final physical plan of every query that ``action`` runs."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()

    def get_latest_execution_id():
        listener_bus.waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    spark.range(1).collect()
    baseline_id = get_latest_execution_id()
    action()
    executions = [
        status_store.execution(i)
        for i in range(baseline_id + 1, get_latest_execution_id() + 1)
    ]
    return [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


@pytest.mark.parametrize(
    ("job", "reads"),
    [
        (features.customer_rfm, 1),
        (labelling.rfm_cluster_count_sweep, 1),
        (diagnostics.column_inspection_report, 1),
        (exploration.eda_report, 8),
    ],
)
def test_jobs_limit_transaction_scans_without_caching(job, reads, spark, small_dir):
    plans = capture_executed_plans(spark, lambda: job(spark, small_dir).collect())
    assert sum("txns.parquet" in plan for plan in plans) == reads
    assert not any("InMemoryTableScan" in plan for plan in plans)


def test_large_roc_curve_joins_totals_without_shuffle(spark, small_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        plan = get_physical_plan(monitoring.roc_curve_points(spark, small_dir))
    assert "SortMergeJoin" not in plan and "_salt" not in plan
