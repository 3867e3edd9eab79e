"""Column expressions for binning numeric values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

PROBABILITY_BINS = 10


def bin_index(value: Column, edges: Sequence[float]) -> Column:
    """Return the number of ascending ``edges`` strictly below ``value``, preserving nulls."""
    case_expr = F.when(value.isNull(), F.lit(None).cast("int"))
    for index, edge in enumerate(edges):
        case_expr = case_expr.when(value <= edge, index)
    return case_expr.otherwise(len(edges))


def probability_bin(probability: Column) -> Column:
    """Return the equal-width probability bin, 0 to 9, with inclusive lower edges.

    Comparing against the edges avoids the floating-point error of multiplying by ten.
    """
    edges = [index / PROBABILITY_BINS for index in range(1, PROBABILITY_BINS)]
    return sum((probability >= edge).cast("int") for edge in edges)
