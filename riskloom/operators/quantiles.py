"""Exact quantiles without sorting the rows or collecting a column in a single task.

Spark's exact ``percentile`` holds every distinct value of a column in one buffer. This module
counts values in ordered buckets instead. The counts identify the bucket containing each target
rank, and the next scan subdivides only those buckets, until the rank is the minimum or maximum of
its bucket. Only bucket counts are shuffled, their number is independent of the row count, and all
columns and ranks share the same two or three scans.

Rows are weighted by the ``copies`` column if it exists.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from fractions import Fraction
from functools import partial
from itertools import accumulate, count
from math import ceil, floor
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskloom.functions.numbers import is_finite, sum_or_zero
from riskloom.operators.bucket_passes import BUCKET_SCHEMA, Ranges, count_buckets
from riskloom.operators.cleaning import stack_columns
from riskloom.operators.ranking import row_weight
from riskloom.session import create_local_dataframe

_BUCKETS_PER_DOUBLING = 32
_MIN_EXPONENT = -1075
_SUBDIVISIONS = 4096
_DIGITS_PER_SCAN = 3

# Stacking produces one row per value, so wider tables are counted per column in Arrow arrays.
_MAX_STACKED_COLUMNS = 6


class _Bucket(NamedTuple):
    least: Any
    greatest: Any
    rows: int


class Quartiles(NamedTuple):
    """A column's quartiles and the Tukey outlier fences derived from them."""

    q25: float
    median: float
    q75: float

    @property
    def spread(self) -> float:
        return self.q75 - self.q25

    @property
    def low_fence(self) -> float:
        return self.q25 - 1.5 * self.spread

    @property
    def high_fence(self) -> float:
        return self.q75 + 1.5 * self.spread


class RankedValues(NamedTuple):
    """The size of a series and its values at the requested zero-based ranks."""

    size: int
    at: dict[int, Any]


def select_ranks(
    values: DataFrame,
    rank_selector: Callable[[Mapping[Any, int]], Mapping[Any, Iterable[int]]],
) -> dict[Any, RankedValues]:
    """Find the values at the requested ranks of each series.

    The first two columns are the series key and the value (a finite double or a hex digest).
    ``rank_selector`` takes the size of every non-empty series and returns the zero-based ranks to
    find in each.
    """
    values = values.toDF("series", "value", *values.columns[2:])
    buckets = _count_buckets(values, _initial_bucket(values, "value"))
    return _resolve_ranks(buckets, rank_selector, partial(_subdivide_buckets, values))


def _resolve_ranks(
    buckets: Mapping[Any, list[_Bucket]],
    rank_selector: Callable[[Mapping[Any, int]], Mapping[Any, Iterable[int]]],
    subdivide: Callable[[set[tuple[Any, Any, Any]], int], Mapping[Any, list[_Bucket]]],
) -> dict[Any, RankedValues]:
    """Subdivide the initial ``buckets`` of all series until every requested rank is resolved."""
    sizes = {
        series: sum(bucket.rows for bucket in histogram)
        for series, histogram in buckets.items()
    }
    result = {series: RankedValues(size, {}) for series, size in sizes.items()}
    # Map each unresolved rank to its bucket and its offset within that bucket.
    pending = {
        (series, rank): _locate_rank(buckets[series], rank)
        for series, ranks in rank_selector(sizes).items()
        for rank in ranks
    }
    for scan in count(2):
        for (series, rank), (bucket, offset) in list(pending.items()):
            if offset in (0, bucket.rows - 1) or bucket.least == bucket.greatest:
                result[series].at[rank] = bucket.greatest if offset else bucket.least
                del pending[series, rank]
        if not pending:
            break
        target_ranges = {
            (series, b.least, b.greatest) for (series, _), (b, _) in pending.items()
        }
        buckets = subdivide(target_ranges, scan)
        for (series, rank), (bucket, offset) in pending.items():
            sub_buckets = [
                b for b in buckets[series] if bucket.least <= b.least <= bucket.greatest
            ]
            pending[series, rank] = _locate_rank(sub_buckets, offset)
    return result


def exact_quantiles(
    frame: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute quantiles of the finite values, interpolating linearly at position ``p * (n - 1)``.

    Columns with no finite values are omitted.
    """

    def get_positions(size: int) -> list[Fraction]:
        return [Fraction(str(p)) * (size - 1) for p in probabilities]

    order_stats = _select_column_ranks(
        frame,
        columns,
        lambda size: [
            round_fn(p) for p in get_positions(size) for round_fn in (floor, ceil)
        ],
    )
    return {
        column: [
            _interpolate(ranked, position) for position in get_positions(ranked.size)
        ]
        for column, ranked in order_stats.items()
    }


def exact_medians(frame: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column, or ``None`` if it has no finite values."""
    quantiles = exact_quantiles(frame, columns, [0.5])
    return {
        column: quantiles[column][0] if column in quantiles else None
        for column in columns
    }


def exact_quartiles(frame: DataFrame, columns: Sequence[str]) -> dict[str, Quartiles]:
    """Return the exact quartiles of each column that has finite values."""
    quantiles = exact_quantiles(frame, columns, [0.25, 0.5, 0.75])
    return {column: Quartiles(*values) for column, values in quantiles.items()}


def compute_quantile_edges(
    frame: DataFrame, columns: Sequence[str], bins: int = 10
) -> dict[str, list[float]]:
    """Return each column's distinct equal-frequency bin edges, taken from its observed values."""
    order_stats = _select_column_ranks(
        frame, columns, lambda size: [k * (size - 1) // bins for k in range(1, bins)]
    )
    return {
        c: sorted(set(order_stats[c].at.values())) if c in order_stats else []
        for c in columns
    }


def medians_and_edges(
    frame: DataFrame, columns: Sequence[str], bins: int = 10
) -> dict[str, tuple[float, list[float]]]:
    """Compute each column's median and its bin edges after median imputation, in one search.

    The edges match ``compute_quantile_edges`` on the imputed column. Columns with no finite values
    are omitted.
    """
    total_rows = frame.agg(sum_or_zero(row_weight(frame))).first()[0]
    edge_ranks = [k * (total_rows - 1) // bins for k in range(1, bins)]

    def get_observed_ranks(size: int) -> list[int]:
        """Map edge ranks to ranks among the observed values, skipping imputed positions.

        Imputed values would sort after the lower half and shift the remaining ranks up.
        """
        half = (size + 1) // 2
        num_missing = total_rows - size
        return [
            r - num_missing * (r >= half)
            for r in edge_ranks
            if not half <= r < half + num_missing
        ]

    order_stats = _select_column_ranks(
        frame, columns, lambda n: [(n - 1) // 2, n // 2, *get_observed_ranks(n)]
    )
    result = {}
    for column, ranked in order_stats.items():
        median = _interpolate(ranked, Fraction(ranked.size - 1, 2))
        edges = [ranked.at[rank] for rank in get_observed_ranks(ranked.size)]
        result[column] = median, sorted(
            {*edges, *[median] * (len(edge_ranks) - len(edges))}
        )
    return result


def _interpolate(ranked: RankedValues, position: Fraction) -> float:
    low = ranked.at[floor(position)]
    high = ranked.at[ceil(position)]
    return low + (high - low) * float(position % 1)


def _select_column_ranks(
    frame: DataFrame,
    columns: Sequence[str],
    ranks_for_size: Callable[[int], Iterable[int]],
) -> dict[str, RankedValues]:
    if not columns:
        return {}

    def get_target_ranks(sizes: Mapping[str, int]) -> dict[str, Iterable[int]]:
        return {name: ranks_for_size(size) for name, size in sizes.items()}

    def subdivide(
        wanted: set[tuple[str, float, float]], _scan: int
    ) -> dict[str, list[_Bucket]]:
        ranges = defaultdict(list)
        for name, lower, upper in sorted(wanted):
            ranges[name].append((lower, upper))
        return _count_column_buckets(frame, ranges)

    if len(columns) > _MAX_STACKED_COLUMNS:
        order_stats = _resolve_ranks(
            _count_column_buckets(frame, dict.fromkeys(columns, ())),
            get_target_ranks,
            subdivide,
        )
    else:
        weight_columns = {"copies"}.intersection(frame.columns)
        values_df = (
            stack_columns(frame, columns, "double", "number", weight_columns)
            .filter(is_finite(F.col("number")))
            .select("column_name", "number", row_weight(frame).alias("copies"))
        )
        order_stats = select_ranks(values_df, get_target_ranks)
    return {column: order_stats[column] for column in columns if column in order_stats}


def _count_column_buckets(
    frame: DataFrame, ranges: Mapping[str, Ranges]
) -> dict[str, list[_Bucket]]:
    """Compute bucket counts per column within its ``ranges``, or over all values if it has none."""
    names, buckets = list(ranges), defaultdict(list)
    value_exprs = [
        F.col(name).cast("double").alias(f"_{index}")
        for index, name in enumerate(names)
    ]
    counts_df = (
        frame.select(*value_exprs, row_weight(frame).alias("copies"))
        .mapInArrow(partial(count_buckets, list(ranges.values())), BUCKET_SCHEMA)
        .groupBy("series", "bucket")
        .agg(F.min("least"), F.max("greatest"), F.sum("size"))
    )
    for series, _, *bucket in counts_df.collect():
        buckets[names[series]].append(_Bucket(*bucket))
    return {name: sorted(histogram) for name, histogram in buckets.items()}


def _has_digests(values: DataFrame) -> bool:
    return isinstance(values.schema["value"].dataType, StringType)


def _initial_bucket(values: DataFrame, column: str) -> Column:
    value = F.col(column)
    return (
        F.substring(value, 1, _DIGITS_PER_SCAN)
        if _has_digests(values)
        else _magnitude_bucket(value)
    )


def _subdivide_buckets(
    values: DataFrame, wanted: Collection[tuple[Any, Any, Any]], scan: int
) -> dict[Any, list[_Bucket]]:
    """Compute sub-bucket counts within the ``wanted`` buckets (at most one per target rank)."""
    value, lower, upper = map(F.col, ("value", "least", "greatest"))
    schema = values.select(
        "series", value.alias("least"), value.alias("greatest")
    ).schema
    ranges_df = create_local_dataframe(values.sparkSession, wanted, schema).withColumn(
        "first_bucket", _initial_bucket(values, "least")
    )
    in_range_df = (
        values.filter(F.col("series").isin(list({series for series, _, _ in wanted})))
        .withColumn("first_bucket", _initial_bucket(values, "value"))
        .join(F.broadcast(ranges_df), ["series", "first_bucket"])
        .filter(value.between(lower, upper))
    )
    if _has_digests(values):
        return _count_buckets(
            in_range_df, F.substring(value, 1, scan * _DIGITS_PER_SCAN)
        )
    sub_bucket = F.floor((value - lower) / (upper - lower) * _SUBDIVISIONS)
    return _count_buckets(in_range_df, lower, sub_bucket)


def _count_buckets(values: DataFrame, *bucket_keys: Column) -> dict[Any, list[_Bucket]]:
    counts_df = values.groupBy("series", *bucket_keys).agg(
        F.min("value"), F.max("value"), F.sum(row_weight(values))
    )
    buckets = defaultdict(list)
    for series, *_, lower, upper, row_count in counts_df.collect():
        buckets[series].append(_Bucket(lower, upper, row_count))
    return {series: sorted(histogram) for series, histogram in buckets.items()}


def _locate_rank(buckets: Sequence[_Bucket], rank: int) -> tuple[_Bucket, int]:
    cumulative_counts = list(accumulate(bucket.rows for bucket in buckets))
    index = bisect_right(cumulative_counts, rank)
    return buckets[index], rank - cumulative_counts[index] + buckets[index].rows


def _magnitude_bucket(number: Column) -> Column:
    """Assign logarithmic buckets, which suit heavy tails and need no prior min/max scan."""
    log_bucket = F.floor(
        (F.log2(F.abs(number)) - _MIN_EXPONENT) * _BUCKETS_PER_DOUBLING
    )
    return F.when(number > 0, log_bucket).when(number < 0, -log_bucket).otherwise(0)
