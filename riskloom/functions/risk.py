"""Column expressions for risk categories, credit scores and scoring request validation."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.numbers import is_finite
from riskloom.schemas import REQUEST_FIELDS, REQUEST_RANGES, INTEGER_REQUEST_FIELDS

DECISION_THRESHOLD = 0.5

# Scorecard scaling: anchor point, points to double the odds (PDO) and score bounds.
ANCHOR_PROBABILITY = 0.23
ANCHOR_SCORE = 720
POINTS_TO_DOUBLE_ODDS = 50
MIN_SCORE = 300
MAX_SCORE = 850


def is_probability(value: Column) -> Column:
    """Check that ``value`` is in [0, 1], which excludes the null, NaN and -1 from failed calls."""
    return value.between(0.0, 1.0)


def risk_category(probability: Column) -> Column:
    """Return ``High Risk`` at or above the threshold and ``Low Risk`` below, preserving nulls."""
    return F.when(probability >= DECISION_THRESHOLD, "High Risk").when(
        probability < DECISION_THRESHOLD, "Low Risk"
    )


def score_points(log_odds: Column) -> Column:
    """Convert the log-odds of high risk to an unrounded credit score."""
    anchor_log_odds = math.log(ANCHOR_PROBABILITY / (1 - ANCHOR_PROBABILITY))
    return ANCHOR_SCORE - POINTS_TO_DOUBLE_ODDS * (
        log_odds - anchor_log_odds
    ) / math.log(2)


def credit_score(probability: Column) -> Column:
    """Return the clamped integer score, which gains fixed points as the odds of low risk double."""
    points = score_points(F.ln(probability) - F.ln(1.0 - probability))
    return (
        F.when((probability <= 0) | (points > MAX_SCORE), MAX_SCORE)
        .when((probability >= 1) | (points < MIN_SCORE), MIN_SCORE)
        .otherwise(F.rint(points).cast("int"))
    )


def request_errors(get_col: Callable[[str], Column] = F.col) -> Column:
    """Return an array of ``field:code`` validation errors, at most one per field; empty if valid.

    ``get_col`` resolves a request field by name, so nested requests can be validated too.
    """
    return F.array_compact(
        F.array(*[_field_error(name, get_col(name)) for name in REQUEST_FIELDS])
    )


def is_valid_request() -> Column:
    """Return true where ``request_errors`` would be empty, without building the array."""
    return F.coalesce(
        *[_field_error(name, F.col(name)) for name in REQUEST_FIELDS]
    ).isNull()


def _field_error(name: str, value: Column) -> Column:
    error = F.when(value.isNull(), f"{name}:missing").when(
        ~is_finite(value), f"{name}:not_finite"
    )
    if name in INTEGER_REQUEST_FIELDS:
        error = error.when(value != F.rint(value), f"{name}:not_whole")
    if name in REQUEST_RANGES:
        error = error.when(
            ~value.between(*REQUEST_RANGES[name]), f"{name}:out_of_range"
        )
    return error
