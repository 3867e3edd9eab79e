"""Calendar arithmetic on ``timestamp_ntz`` that does not depend on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND
_SATURDAY = 5


def timestamp_literal(value: datetime | str) -> Column:
    """Return a ``timestamp_ntz`` literal such as ``2025-03-01`` or ``2025-03-01 12:00:00``."""
    return F.lit(str(value)).cast("timestamp_ntz")


def epoch_micros(timestamp: Column) -> Column:
    """Convert ``timestamp`` to microseconds since the Unix epoch."""
    seconds = (timestamp - timestamp_literal("1970-01-01")).cast("decimal(18,6)")
    return (seconds * _MICROS_PER_SECOND).cast("long")


def whole_days(micros: Column) -> Column:
    """Convert microseconds to whole days by floor division, so minus twelve hours gives -1."""
    micros_per_day = F.lit(_MICROS_PER_DAY)
    return F.call_function(
        "div", micros - F.pmod(micros, micros_per_day), micros_per_day
    )


def days_between(start: Column, end: Column) -> Column:
    """Count whole 24-hour periods, rather than calendar days, from ``start`` to ``end``."""
    return whole_days(epoch_micros(end) - epoch_micros(start))


def month_start(timestamp: Column) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(timestamp.cast("date"), "month")


def time_features(timestamp: Column) -> dict[str, Column]:
    """Return six calendar features. Monday is day 0; the weekend flag is 0 for a null timestamp."""
    date = timestamp.cast("date")
    return {
        "transaction_hour": F.hour(timestamp),
        "transaction_day": F.dayofmonth(date),
        "transaction_month": F.month(date),
        "transaction_year": F.year(date),
        "transaction_dayofweek": F.weekday(date),
        "transaction_weekend": F.when(F.weekday(date) >= _SATURDAY, 1).otherwise(0),
    }
