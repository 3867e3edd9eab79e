"""Text and array column expressions shared by several operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

_SCAN_BLOCK_SIZE = 32


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression inside an array lambda for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact even for values beyond double precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def array_sum(numbers: Column) -> Column:
    """Sum an integer array, returning 0 if it is empty."""
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)


def running_sums(numbers: Column, levels: int = 2) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Spark has no array scan, and summing each prefix separately takes quadratic time. Instead, each
    element sums only within its own block and adds the cumulative total of the preceding blocks.
    Those totals are computed recursively, ``levels`` deep.
    """

    def scan_naive(values: Column) -> Column:
        return F.transform(values, lambda _, i: array_sum(F.slice(values, 1, i + 1)))

    def scan_blockwise(values: Column) -> Column:
        def sum_prefix(i: Column, totals: Column) -> Column:
            preceding_sum = F.coalesce(
                F.get(totals, (i / _SCAN_BLOCK_SIZE).cast("int") - 1), F.lit(0)
            )
            return preceding_sum + array_sum(
                F.slice(values, i - i % _SCAN_BLOCK_SIZE + 1, i % _SCAN_BLOCK_SIZE + 1)
            )

        starts = F.sequence(F.lit(0), F.size(values), F.lit(_SCAN_BLOCK_SIZE))
        block_sums = F.transform(
            starts,
            lambda start: array_sum(F.slice(values, start + 1, _SCAN_BLOCK_SIZE)),
        )
        return let(
            running_sums(block_sums, levels - 1),
            lambda totals: F.transform(values, lambda _, i: sum_prefix(i, totals)),
        )

    return let(numbers, scan_blockwise if levels else scan_naive)
