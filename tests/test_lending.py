"""Tests for loan offers and their expected losses."""

from datetime import timedelta

import pytest

from riskloom.operators.loans import (
    DEFAULT_POLICY,
    Scenario,
    compute_expected_losses,
    recommend_loans,
)
from riskloom.plans import lending
from riskloom.session import create_local_dataframe
from tests.made_up import START_TIME, label, make_transaction
from tests.support import make_dataframe, collect_by_key, fetch_sql_rows


def test_recommend_loans_applies_each_policy_rule(spark):
    def make_history(customer, amount, days=(0, 180), **fields):
        timestamps = [START_TIME + timedelta(day) for day in days]
        return [
            make_transaction(f"{customer} {ts}", customer, amount, ts, **fields)
            for ts in timestamps
        ]

    peers = [f"peer {i}" for i in range(30)]
    rows = [
        row
        for customer in ("risky", *peers)
        for row in make_history(customer, 30_000.0)
    ]
    rows += (
        make_history("redelivered", 30_000.0) * 3
        + make_history("rich", 1e12)
        + make_history("refunds", -9e4)
    )
    rows += make_history("fraud", 9e4, fraud_result=1) + make_history(
        "gone", 9e4, days=(0, 10)
    )
    rows += [make_transaction(1, "timeless", time=None), make_transaction(2, None)]
    labels = [label("risky", 1), *[label(peer, 0) for peer in peers]]
    offers_df = recommend_loans(
        make_dataframe(spark, "txns", rows),
        make_dataframe(spark, "risk_labels", labels),
    )
    actual = collect_by_key(offers_df, "customer_id")

    decline_reasons = {
        customer: row.decision
        for customer, row in actual.items()
        if row.decision != "offer"
    }
    assert decline_reasons == {
        "risky": "too_risky",
        "refunds": "too_little_spending",
        "fraud": "too_little_spending",
        "gone": "inactive",
        "timeless": "no_history",
    }
    typical_offer = actual["peer 0"]
    assert (typical_offer.monthly_spend, typical_offer.duration_months) == (10_000, 12)
    assert (
        typical_offer.loan_amount
        == 0.3 * 10_000 * 12 * (1 - typical_offer.risk_probability) // 100 * 100
    )
    assert actual["redelivered"][1:] == typical_offer[1:]
    assert actual["rich"].loan_amount == DEFAULT_POLICY.max_amount


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_every_customer_gets_offer_or_decline_reason(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = collect_by_key(
        lending.loan_amount_and_duration(spark, data_dir), "customer_id"
    )
    assert set(actual) == {
        row["customer_id"] for row in fetch_sql_rows(data_dir, "FROM txns")
    } - {None}
    for row in actual.values():
        assert 0 < row.risk_probability < 1
        assert (
            (row.decision == "offer")
            == (row.loan_amount > 0)
            == (row.duration_months > 0)
        )


def test_stress_scenario_multiplies_default_odds(spark):
    offers_df = create_local_dataframe(
        spark,
        [
            ("offer", 0.2, 900.0, 6),
            ("offer", 0.5, 300.0, 6),
            ("too_risky", 0.9, 0.0, 0),
        ],
        "decision string, risk_probability double, loan_amount double, duration_months int",
    )
    (loss,) = compute_expected_losses(
        offers_df, [Scenario("doubled", 2.0, 0.5)]
    ).collect()
    assert loss[1:] == pytest.approx((6, 2, 1200, 250, 250 / 1200))


def test_loss_rate_increases_with_scenario_severity(spark, medium_dir):
    report_df = lending.stressed_expected_loss(spark, medium_dir)
    losses = collect_by_key(report_df, "scenario", "duration_months")
    rates = [
        losses[scenario, 6].loss_rate for scenario in ("baseline", "adverse", "severe")
    ]
    assert 0 < rates[0] < rates[1] < rates[2] < 1
