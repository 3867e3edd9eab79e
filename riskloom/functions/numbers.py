"""Numeric expressions that treat invalid values as missing and never fail under ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def double(value: float | None) -> Column:
    """Return a literal typed as double, even when ``value`` is null."""
    return F.lit(value).cast("double")


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinite values. Spark orders NaN above positive infinity."""
    return F.abs(value.cast("double")) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return F.when(is_finite(value), value)


def sum_or_zero(column: Column | str) -> Column:
    """Sum ``column``, returning 0 for a group with no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability. Extreme values saturate at 0 and 1."""
    return 1.0 / (1.0 + F.exp(-log_odds))


def softplus(x: Column) -> Column:
    """Compute ``ln(1 + exp(x))`` without overflow."""
    return F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))


def pearson(x: Column, y: Column) -> Column:
    """Compute Pearson's r as an aggregate, or null if undefined. Both inputs must be non-null.

    The built-in ``corr`` divides by zero on a constant column. Constant columns are detected by
    min and max, because a variance merged across partitions may not be exactly 0.
    """
    both_non_constant = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(both_non_constant, r / F.greatest(F.abs(r), F.lit(1.0)))
