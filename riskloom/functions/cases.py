"""Build ``CASE`` expressions from possibly empty collections of fitted values."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(branches: Iterable[tuple[Column, object]]) -> Column:
    """Return the first matching branch's value, or null. Chain ``.otherwise`` to set a default."""
    case_expr = F.when(F.lit(False), None)
    for condition, value in branches:
        case_expr = case_expr.when(condition, value)
    return case_expr


def translate(column: str, mapping: Mapping[object, object]) -> Column:
    """Map the values of ``column`` to constants or expressions using a small mapping."""
    return first_match((F.col(column) == key, value) for key, value in mapping.items())


def value_by_column_name(mapping: Mapping[str, object]) -> Column:
    """Look up a value by the ``column_name`` of an unpivoted row."""
    return translate("column_name", mapping)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR, returning false if there are none."""
    result = F.lit(False)
    for condition in conditions:
        result |= condition
    return result
