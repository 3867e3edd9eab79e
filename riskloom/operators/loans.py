"""Recommend loans from customer spending and risk, and estimate their expected losses."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.bins import bin_index
from riskloom.functions.cases import first_match
from riskloom.functions.numbers import sum_or_zero
from riskloom.functions.risk import credit_score
from riskloom.functions.times import days_between
from riskloom.functions.windows import global_window
from riskloom.schemas import (
    CUSTOMER_ID_COL,
    LABEL_COL,
    PROBABILITY_COL,
    TIMESTAMP_COL,
    TRANSACTION_ID_COL,
)
from riskloom.session import checkpoint_dataframe

_DAYS_PER_MONTH = 30

# Peer groups are defined by bins of recency (days inactive) and frequency (transaction count).
_RECENCY_EDGES = (7, 14, 30, 60, 90, 120)
_FREQUENCY_EDGES = (1, 2, 4, 8, 16, 32)
_PRIOR_CUSTOMERS = 20


@dataclass(frozen=True)
class LoanPolicy:
    """Lending rules. ``months_by_risk`` pairs a probability upper bound with the maximum term."""

    instalment_share: float = 0.3
    months_by_risk: tuple[tuple[float, int], ...] = ((0.1, 12), (0.25, 6), (0.5, 3))
    months_per_month_known: int = 2
    max_recency: int = 90
    amount_step: float = 100.0
    max_amount: float = 5_000_000.0


class Scenario(NamedTuple):
    """An economic stress scenario: a multiplier on the odds of default and a loss given default."""

    scenario: str
    odds_factor: float
    loss_given_default: float


# Illustrative defaults; lenders should supply their own values.
DEFAULT_POLICY = LoanPolicy()
DEFAULT_SCENARIOS = (
    Scenario("baseline", 1.0, 0.6),
    Scenario("adverse", 1.5, 0.7),
    Scenario("severe", 2.5, 0.85),
)


def recommend_loans(
    transactions_df: DataFrame,
    labels_df: DataFrame,
    policy: LoanPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return one row per customer with a loan offer, or the decline reason in ``decision``.

    The instalment is a share of monthly purchases, discounted by the probability of high risk.
    The term decreases with that probability and is capped at the policy's multiple of customer
    tenure. Duplicate rows, refunds and fraudulent transactions are excluded from purchases.
    """
    valid_labels_df = labels_df.filter(F.col(LABEL_COL).isin(0, 1)).select(
        CUSTOMER_ID_COL, LABEL_COL
    )
    customers_df = _with_peer_risk(
        checkpoint_dataframe(
            _aggregate_spending(transactions_df).join(
                valid_labels_df, CUSTOMER_ID_COL, "left"
            )
        )
    )

    risk = F.col(PROBABILITY_COL)
    max_term = first_match(
        (risk < upper_bound, months) for upper_bound, months in policy.months_by_risk
    )
    term_months = F.least(
        max_term, F.floor(F.col("months_known") * policy.months_per_month_known)
    )
    affordable_amount = (
        policy.instalment_share * F.col("monthly_spend") * (1 - risk) * term_months
    )
    amount_steps = F.floor(
        F.least(affordable_amount, F.lit(policy.max_amount)) / policy.amount_step
    )
    decision = (
        F.when(F.col("recency").isNull(), "no_history")
        .when((F.col(LABEL_COL) == 1) | max_term.isNull(), "too_risky")
        .when(F.col("recency") > policy.max_recency, "inactive")
        .when(amount_steps == 0, "too_little_spending")
        .otherwise("offer")
    )
    is_offer = F.col("decision") == "offer"
    return customers_df.withColumn("decision", decision).select(
        CUSTOMER_ID_COL,
        "monthly_spend",
        PROBABILITY_COL,
        credit_score(risk).alias("credit_score"),
        "decision",
        F.when(is_offer, amount_steps * policy.amount_step)
        .otherwise(0.0)
        .alias("loan_amount"),
        F.when(is_offer, term_months).otherwise(0).cast("int").alias("duration_months"),
    )


def compute_expected_losses(
    offers_df: DataFrame, scenarios: Sequence[Scenario] = DEFAULT_SCENARIOS
) -> DataFrame:
    """Sum probability of default x loss given default x exposure, per scenario and duration.

    Uses the probability of high risk as a proxy for default and assumes every offer is fully drawn.
    """
    scenario_structs = [
        F.struct(
            *[F.lit(value).alias(name) for name, value in scenario._asdict().items()]
        )
        for scenario in scenarios
    ]
    risk = F.col(PROBABILITY_COL)
    exposure = F.col("loan_amount")
    stressed_risk = (
        risk * F.col("odds_factor") / (1 - risk + risk * F.col("odds_factor"))
    )
    return (
        offers_df.filter(F.col("decision") == "offer")
        .select("*", F.inline(F.array(*scenario_structs)))
        .groupBy("scenario", "duration_months")
        .agg(
            F.count("*").alias("loans"),
            F.sum(exposure).alias("exposure"),
            F.sum(stressed_risk * F.col("loss_given_default") * exposure).alias(
                "expected_loss"
            ),
        )
        .withColumn("loss_rate", F.col("expected_loss") / F.col("exposure"))
    )


def _aggregate_spending(transactions_df: DataFrame) -> DataFrame:
    as_of_time = transactions_df.agg(F.max(TIMESTAMP_COL)).scalar()
    is_purchase = (F.col("amount") > 0) & ~F.col("fraud_result").eqNullSafe(1)
    tenure_days = days_between(F.col("first_time"), as_of_time)
    return (
        transactions_df.filter(F.col(CUSTOMER_ID_COL).isNotNull())
        .select(
            TRANSACTION_ID_COL,
            CUSTOMER_ID_COL,
            TIMESTAMP_COL,
            F.when(is_purchase, F.col("amount")).alias("purchase"),
        )
        .distinct()
        .groupBy(CUSTOMER_ID_COL)
        .agg(
            F.min(TIMESTAMP_COL).alias("first_time"),
            F.max(TIMESTAMP_COL).alias("last_time"),
            F.count("*").alias("frequency"),
            sum_or_zero("purchase").alias("purchases"),
        )
        .withColumn("recency", days_between(F.col("last_time"), as_of_time))
        .withColumn(
            "months_known", F.greatest(tenure_days / _DAYS_PER_MONTH, F.lit(1.0))
        )
        .withColumn("monthly_spend", F.col("purchases") / F.col("months_known"))
    )


def _with_peer_risk(customers_df: DataFrame) -> DataFrame:
    """Estimate risk as the high-risk rate of labelled peers, smoothed towards the global rate."""
    peer_group = F.array(
        bin_index(F.col("recency"), _RECENCY_EDGES),
        bin_index(F.col("frequency"), _FREQUENCY_EDGES),
    )
    binned_df = customers_df.withColumn("peers", peer_group)
    window = global_window()
    global_rate = (F.sum("risky").over(window) + 0.5) / (
        F.sum("labelled").over(window) + 1
    )
    smoothed_rate = (F.col("risky") + _PRIOR_CUSTOMERS * global_rate) / (
        F.col("labelled") + _PRIOR_CUSTOMERS
    )
    peer_rates_df = (
        binned_df.groupBy("peers")
        .agg(
            sum_or_zero(LABEL_COL).alias("risky"), F.count(LABEL_COL).alias("labelled")
        )
        .select("peers", smoothed_rate.alias(PROBABILITY_COL))
    )
    # Safe to broadcast: the bin edges allow at most 56 peer groups.
    return binned_df.join(F.broadcast(peer_rates_df), "peers")
