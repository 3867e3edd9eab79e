"""Tests that approximate jobs stay within their error bounds."""

from collections import Counter

import numpy as np
import pytest

from riskloom.plans import exploration, monitoring, monitoring_sql, preprocessing
from riskloom.plans.inputs_sql import CLEAN
from riskloom.schemas import MONEY_COLUMNS
from tests.made_up import label, score
from tests.support import collect_by_key, run_sql, fetch_sql_rows, write_tables

QUANTILES = {"q01": 0.01, "q25": 0.25, "median": 0.5, "q75": 0.75, "q99": 0.99}


@pytest.fixture(params=["medium_dir", "awkward_dir", "bare_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def values(data_dir):
    """Return the non-null, finite values of every transaction column."""
    table = run_sql(data_dir, f"WITH {CLEAN} FROM clean")
    return {name: table[name].drop_null().to_pylist() for name in table.column_names}


def assert_near_rank(column_values, estimate, probability):
    column_values = np.array(column_values)
    assert (column_values < estimate).sum() <= (probability + 0.001) * len(
        column_values
    ) + 1
    assert (column_values <= estimate).sum() >= (probability - 0.001) * len(
        column_values
    ) - 1


def assert_auc_within_bounds(spark, data_dir):
    actual = collect_by_key(monitoring.approx_roc_auc(spark, data_dir), "model_name")
    expected_rows = fetch_sql_rows(data_dir, monitoring_sql.ROC_AUC_BY_MODEL)
    assert len(actual) == len(expected_rows)
    for expected in expected_rows:
        row = actual[expected["model_name"]]
        assert (row.positives, row.negatives) == (
            expected["positives"],
            expected["negatives"],
        )
        assert row.auc_low - 1e-12 <= expected["roc_auc"] <= row.auc_high + 1e-12
        assert row.auc_high - row.auc_low <= 0.004
        assert row.auc_estimate == pytest.approx(expected["roc_auc"], abs=0.002)


def test_approx_quantiles_are_within_rank_error(spark, data_dir, values):
    actual = collect_by_key(
        exploration.approx_numeric_summary(spark, data_dir), "column_name"
    )
    assert set(actual) == {name for name in MONEY_COLUMNS if values[name]}
    for name, row in actual.items():
        column_values, iqr_margin = values[name], 1.5 * (row.q75 - row.q25)
        assert (row.value_count, row.min, row.max) == (
            len(column_values),
            min(column_values),
            max(column_values),
        )
        assert row.outliers == sum(
            not row.q25 - iqr_margin <= x <= row.q75 + iqr_margin for x in column_values
        )
        for column, probability in QUANTILES.items():
            assert_near_rank(column_values, row[column], probability)


def test_missing_values_are_imputed_with_single_approx_median(spark, data_dir, values):
    rows = preprocessing.approx_median_impute(spark, data_dir).collect()
    for name in MONEY_COLUMNS:
        original_values = [row[name] for row in rows if not row[f"{name}_filled"]]
        assert sorted(original_values) == sorted(values[name])
        fill_values = {row[name] for row in rows if row[f"{name}_filled"]}
        assert len(fill_values) == (len(values[name]) < len(rows))
        if not values[name]:
            assert fill_values == {None}
        elif fill_values:
            assert_near_rank(values[name], *fill_values, 0.5)


def test_distinct_counts_are_within_five_percent(spark, data_dir, values):
    actual = collect_by_key(
        exploration.approx_column_cardinality(spark, data_dir), "column_name"
    )
    assert set(actual) == set(values)
    for name, row in actual.items():
        assert row.distinct_estimate <= row.non_null == len(values[name])
        assert row.distinct_estimate == pytest.approx(len(set(values[name])), rel=0.05)
        assert row.high_cardinality == (row.distinct_estimate > 0.9 * row.row_count)


def test_approx_frequent_values_finds_all_heavy_hitters_and_excludes_rare_values(
    spark, data_dir, values
):
    actual = collect_by_key(
        exploration.approx_frequent_values(spark, data_dir), "column_name", "level"
    )
    for name in ("account_id", "subscription_id", "customer_id", "product_id"):
        num_values = len(values[name])
        for level, count in Counter(values[name]).items():
            if (name, level) in actual:
                assert count >= 0.001 * num_values
                assert (
                    abs(actual.pop((name, level)).count_estimate - count)
                    <= 0.001 * num_values
                )
            else:
                assert count < 0.002 * num_values
    assert not actual


def test_auc_bounds_contain_exact_value(spark, data_dir):
    assert_auc_within_bounds(spark, data_dir)


def test_auc_bounds_stay_tight_for_nearly_identical_scores(spark, tmp_path):
    scores = [score(n, 0.5 + (n % 7 + n % 2) * 1e-12, f"c{n % 2}") for n in range(200)]
    labels = [label("c0", 0), label("c1", 1)]
    assert_auc_within_bounds(
        spark, write_tables(tmp_path, score_log=scores, risk_labels=labels)
    )
