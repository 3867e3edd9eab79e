"""Impute missing values with each column's median or mode."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import double, finite_or_null
from riskloom.operators.encoding import count_levels, get_most_frequent_levels
from riskloom.operators.quantiles import exact_medians
from riskloom.session import run_concurrently


def fill_numeric(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Replace nulls, NaN and infinities. Columns are cast to double, as a median may be fractional."""
    return df.withColumns(
        {
            name: F.coalesce(finite_or_null(F.col(name)), double(value))
            for name, value in fill_values.items()
        }
    )


def fill_categorical(df: DataFrame, fill_values: Mapping[str, str]) -> DataFrame:
    """Replace nulls in string columns. Empty strings are not treated as missing."""
    return df.withColumns(
        {
            name: F.coalesce(F.col(name).cast("string"), F.lit(value))
            for name, value in fill_values.items()
        }
    )


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the mode of each column that has one, breaking ties by ascending code point order."""
    return get_most_frequent_levels(count_levels(df, columns)) if columns else {}


def impute(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Impute with exact medians and modes computed over all rows. All-null columns stay null."""
    medians, modes = run_concurrently(
        df.sparkSession,
        [
            lambda: exact_medians(df, numeric_cols),
            lambda: compute_modes(df, categorical_cols),
        ],
    )
    return fill_categorical(fill_numeric(df, medians), modes)
