"""Tests for customer and calendar features, using inputs small enough to verify by hand."""

import os
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from riskloom.operators.features import compute_customer_statistics, with_time_features
from riskloom.operators.history import with_prior_statistics
from riskloom.operators.rfm import compute_rfm
from riskloom.plans import features
from riskloom.plans.features import apply_delivery, process_transactions
from riskloom.schemas import CALENDAR_COLUMNS, CUSTOMER_STATISTICS
from tests.made_up import make_transaction
from tests.support import make_dataframe, assert_same_rows, collect_by_key, write_tables


def test_customer_statistics(spark):
    amounts = [
        ("a", 40.0),
        ("a", -10.0),
        ("a", None),
        ("b", 7.0),
        ("c", None),
        (None, 5.0),
    ]
    df = make_dataframe(
        spark, "txns", [make_transaction(n, *row) for n, row in enumerate(amounts)]
    )
    statistics_df = compute_customer_statistics(df)
    actual = collect_by_key(statistics_df, "customer_id")

    assert statistics_df.columns == ["customer_id", *CUSTOMER_STATISTICS]
    assert actual["a"][1:] == pytest.approx(
        (30, 15, 1250**0.5, 2, -10, 40, 50, 25, 450**0.5, 3)
    )
    assert actual["b"][1:] == (7, 7, None, 1, 7, 7, 7, 7, None, 1)
    assert actual["c"][1:] == (0, None, None, 0, None, None, 0, None, None, 1)
    assert len(actual) == 3


def test_weeks_start_on_monday_and_null_timestamp_is_not_weekend(spark):
    timestamps = [datetime(2024, 12, 29, 23, 59), datetime(2024, 12, 30), None]
    df = make_dataframe(
        spark, "txns", [make_transaction(n, time=ts) for n, ts in enumerate(timestamps)]
    )
    assert with_time_features(df).sort("transaction_id").select(
        *CALENDAR_COLUMNS
    ).collect() == [
        (23, 29, 12, 2024, 6, 1),
        (0, 30, 12, 2024, 0, 0),
        (None, None, None, None, None, 0),
    ]


@pytest.mark.parametrize(
    ("snapshot", "days"),
    [("2025-01-20", 9), ("2025-01-20 12:00:00", 10), ("2025-01-10", -1)],
)
def test_recency_counts_full_24_hour_periods_not_calendar_days(spark, snapshot, days):
    df = make_dataframe(
        spark, "txns", [make_transaction(1, time=datetime(2025, 1, 10, 12))]
    )
    assert compute_rfm(df, snapshot).first().recency == days


def test_prior_std_is_numerically_stable_for_high_volume_customer(spark, as_if_large):
    rows = [
        make_transaction(n, amount=1e12 + n % 2, time=datetime(2025, 1, 1, 0, n))
        for n in range(51)
    ]
    prior_stats_df = with_prior_statistics(make_dataframe(spark, "txns", rows))
    last_row = prior_stats_df.filter(F.col("prior_frequency") == 50).first()
    assert last_row.prior_std == pytest.approx((12.5 / 49) ** 0.5)


def test_apply_delivery_is_idempotent(spark, out):
    rows = [
        make_transaction(n, f"c{n % 4}", n * 1.5 if n % 5 else None) for n in range(30)
    ]
    deliveries = {"monday": rows[:3], "tuesday": rows[3:20], "wednesday": rows[20:]}
    for name in ("monday", "tuesday", "tuesday", "wednesday", "monday"):
        stored_df = apply_delivery(
            out["customers"], make_dataframe(spark, "txns", deliveries[name]), name
        )

    assert_same_rows(
        stored_df.drop("outcome"),
        compute_customer_statistics(make_dataframe(spark, "txns", rows)),
    )
    assert len(out["customers"].versions()) == 3


def test_incremental_refresh_merges_each_file_exactly_once(
    spark, tmp_path, out, monkeypatch
):
    def append_transactions(*rows):
        transactions = [
            make_transaction(*row, datetime(2025, month, 9)) for *row, month in rows
        ]
        write_tables(data_dir, txns=transactions)

    def refresh(**options):
        stored_df = features.refresh_customer_aggregates(
            spark, data_dir, out.path, **options
        )
        assert_same_rows(
            stored_df.drop("outcome"), features.customer_aggregates(spark, data_dir)
        )
        return dict(stored_df.select("customer_id", "outcome").collect())

    def simulate_failed_refresh():
        with monkeypatch.context() as patch, pytest.raises(TypeError):
            patch.setattr(features, "merge_moments", None)
            refresh()

    data_dir = str(tmp_path / "data")
    append_transactions((1, "a", 10.0, 1), (2, "a", 20.0, 3), (3, "b", 30.0, 2))
    simulate_failed_refresh()
    assert refresh() == {"a": "updated", "b": "unchanged"}
    append_transactions((4, "b", 15.0, 1))
    simulate_failed_refresh()
    append_transactions((5, "c", 25.0, 4))
    expected = {"a": "unchanged", "b": "updated", "c": "inserted"}
    assert refresh() == refresh() == refresh(new_from="2025-04-01") == expected

    os.utime(next(Path(data_dir).rglob("part-*")), (0, 0))
    with pytest.raises(ValueError, match="has changed"):
        refresh()


def test_job_raises_on_missing_column(spark, tmp_path):
    df = make_dataframe(spark, "txns", [make_transaction(1)]).drop("amount")
    df.write.parquet(str(tmp_path / "txns.parquet"))
    with pytest.raises(ValueError, match="lacks the columns amount"):
        features.customer_rfm(spark, str(tmp_path))


def test_process_transactions_overwrites_previous_output(
    spark, small_dir, bare_dir, out
):
    process_transactions(spark, small_dir, out.path)
    result_df = process_transactions(spark, bare_dir, out.path)
    assert len(result_df.columns) == 32
    assert_same_rows(out["processed"].read(), result_df)
