"""Fit standard, robust and min-max scaling parameters."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskloom.functions.numbers import double
from riskloom.operators.quantiles import exact_quartiles


class Scaling(NamedTuple):
    """Parameters for ``(x - center) / scale``.

    A scale of 0 is treated as 1. The result is null if ``center`` is ``None``.
    """

    center: float | None
    scale: float | None

    def apply(self, column: Column) -> Column:
        """Rescale a column."""
        return (column - double(self.center)) / (self.scale or 1.0)


NULL_SCALING = Scaling(None, None)


def fit_standard_scalings(df: DataFrame, columns: Sequence[str]) -> dict[str, Scaling]:
    """Fit on the mean and population standard deviation. Constant columns scale to exactly 0."""
    return {
        name: (
            Scaling(stats.min, 0.0)
            if stats.min == stats.max
            else Scaling(stats.mean, stats.std)
        )
        for name, stats in _summarize(df, columns).items()
    }


def fit_min_max_scalings(df: DataFrame, columns: Sequence[str]) -> dict[str, Scaling]:
    """Fit scalings that map each column's minimum to 0 and maximum to 1."""
    return {
        name: (
            NULL_SCALING
            if stats.min is None
            else Scaling(stats.min, stats.max - stats.min)
        )
        for name, stats in _summarize(df, columns).items()
    }


def fit_robust_scalings(df: DataFrame, columns: Sequence[str]) -> dict[str, Scaling]:
    """Fit on the median and interquartile range, which are robust to outliers."""
    quartiles = exact_quartiles(df, columns)
    return {
        name: (
            Scaling(quartiles[name].median, quartiles[name].spread)
            if name in quartiles
            else NULL_SCALING
        )
        for name in columns
    }


def scaled_columns(scalings: Mapping[str, Scaling], suffix: str) -> list[Column]:
    """Return the scaled column expressions, each aliased as ``<column>_<suffix>``."""
    return [
        scaling.apply(F.col(name)).alias(f"{name}_{suffix}")
        for name, scaling in scalings.items()
    ]


def _summarize(df: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    def build_stats_struct(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.struct(
            F.min(value).alias("min"),
            F.max(value).alias("max"),
            F.avg(value).alias("mean"),
            F.stddev_pop(value).alias("std"),
        ).alias(name)

    return df.agg(*map(build_stats_struct, columns)).first().asDict() if columns else {}
