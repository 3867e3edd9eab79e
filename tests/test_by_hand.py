"""Tests for WoE, drift, calibration, segment migration and upserts against hand-computed results."""

from datetime import date, datetime
from math import log

import pytest

from riskloom.plans import evidence, ingestion, labelling, monitoring
from tests.made_up import make_csv_line, make_csv_record, label, score, make_transaction
from tests.support import collect_by_key, write_tables

DECEMBER = datetime(2024, 12, 30)
FEBRUARY = datetime(2025, 2, 3)
MARCH = datetime(2025, 3, 30)
LABELS = [label("good", 0), label("bad", 1)]


@pytest.fixture(scope="module")
def evidence_dir(tmp_path_factory):
    """Write a dataset where amounts 1, 2 and 3 have good/bad row counts of 4/0, 1/3 and 3/1."""
    rows = [("good", a) for a in (1, 1, 1, 1, 2, 3, 3, 3)] + [
        ("bad", a) for a in (2, 2, 2, 3)
    ]
    transactions = [make_transaction(number, *row) for number, row in enumerate(rows)]
    return write_tables(
        tmp_path_factory.mktemp("evidence"), txns=transactions, risk_labels=LABELS
    )


def test_weights_of_evidence_and_information_value(spark, evidence_dir):
    bins = collect_by_key(evidence.woe_bins(spark, evidence_dir), "feature", "bin_no")
    expected_woe = [log(4.5), log(1 / 6), log(1.5)]
    assert [bins["amount", bin_no].woe for bin_no in (1, 2, 3)] == pytest.approx(
        expected_woe
    )
    amount_row = collect_by_key(
        evidence.information_value(spark, evidence_dir), "feature"
    )["amount"]
    expected_iv = (
        7 / 16 * expected_woe[0] - 5 / 8 * expected_woe[1] + 1 / 8 * expected_woe[2]
    )
    assert amount_row[1:] == (3, pytest.approx(expected_iv), 1)


def test_merges_bins_that_violate_monotonicity(spark, evidence_dir):
    merged_df = evidence.monotonic_woe_bins(spark, evidence_dir).filter(
        "feature = 'amount'"
    )
    assert sorted(merged_df.collect()) == [
        ("amount", 1, 1, "rising", 0, 4, pytest.approx(log(4.5))),
        ("amount", 2, 3, "rising", 4, 4, pytest.approx(log(0.5))),
    ]


def test_score_drift_and_calibration(spark, tmp_path):
    scores = [score(1, 0.3, "bad"), score(1, 0.3, "bad"), score(2, 0.35, "good")]
    scores += [
        score(3, 0.3, "good", time=FEBRUARY),
        score(4, 1.0, "bad", time=FEBRUARY),
    ]
    data_dir = write_tables(tmp_path, score_log=scores, risk_labels=LABELS)
    drift_by_month = collect_by_key(
        monitoring.score_drift_psi(spark, data_dir), "month_start"
    )
    assert drift_by_month[date(2025, 2, 1)].psi == pytest.approx(
        (log(5 / 3) + log(3)) / 7
    )
    bands = collect_by_key(monitoring.probability_calibration(spark, data_dir), "band")
    assert bands[3][2:] == pytest.approx(
        (3, 1, 0.95 / 3, 1 / 3, (0.49 + 0.1225 + 0.09) / 3)
    )
    assert bands[9][2:] == (1, 1, 1, 1, 0)


def test_feature_drift(spark, tmp_path):
    rows = [
        make_transaction(1),
        make_transaction(2),
        make_transaction(3, time=FEBRUARY, channel_id="app"),
    ]
    drift_df = monitoring.feature_drift_psi(spark, write_tables(tmp_path, txns=rows))
    drift_by_feature = collect_by_key(drift_df, "feature")
    assert drift_by_feature["channel_id"][2:] == (2, pytest.approx(7 / 12 * log(15)))
    assert drift_by_feature["amount"][2:] == (1, 0)


def test_migration_between_active_and_dormant_segments(spark, tmp_path):
    activity = [
        ("a", DECEMBER),
        ("a", MARCH),
        ("b", DECEMBER),
        ("c", DECEMBER),
        ("new", MARCH),
    ]
    center_defaults = dict(
        frequency=0.0, monetary=0.0, frequency_scale=1.0, monetary_scale=1.0
    )
    data_dir = write_tables(
        tmp_path,
        txns=[
            make_transaction(n, customer, time=time)
            for n, (customer, time) in enumerate(activity)
        ],
        segment_centers=[
            dict(cluster_id=n, recency=90.0 * n, recency_scale=1.0, **center_defaults)
            for n in (0, 1)
        ],
    )
    transitions = sorted(labelling.segment_migration(spark, data_dir).collect())
    assert transitions == [(0, 0, 1, 1 / 3), (0, 1, 2, 2 / 3)]


def test_merge_upserts_latest_valid_record(spark, tmp_path):
    lines = [
        make_csv_line(1, make_csv_record(1, amount=7), day=2),
        make_csv_line(2, make_csv_record(1, amount=8), day=1),
        make_csv_line(3, make_csv_record(2)),
        make_csv_line(4, make_csv_record(3, amount="much")),
        make_csv_line(5, make_csv_record(4, amount=None)),
    ]
    data_dir = write_tables(
        tmp_path, txns=[make_transaction(n) for n in (1, 2, 2, 3)], csv_lines=lines
    )
    merged_df = ingestion.merge_csv_into_transactions(spark, data_dir)
    assert sorted(
        merged_df.select("transaction_id", "amount", "outcome").collect()
    ) == [
        ("t1", 7, "updated"),
        ("t2", 100, "unchanged"),
        ("t3", 100, "unchanged"),
        ("t4", None, "inserted"),
    ]
