"""Executor-side histogram bucketing for computing quantiles of many columns in a shared scan."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from riskloom.functions.batches import rebatch

BUCKET_SCHEMA = "series long, bucket long, least double, greatest double, size long"

Ranges = Sequence[tuple[float, float]]

_VALUES_PER_BATCH = 4_000_000
_SUBDIVISIONS = 1024

# Dropping these low bits keeps a double's sign, its exponent and 32 buckets per power of two.
_BUCKET_SHIFT_BITS = 47


def count_buckets(
    ranges: Sequence[Ranges], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the min, max and count of each non-empty bucket, per column index.

    The last input column must be ``copies``. Each column's sorted ``ranges`` are subdivided into
    buckets. If a column has no ranges, its finite values are bucketed by magnitude.
    """
    field_names = [field.split()[0] for field in BUCKET_SCHEMA.split(",")]
    for table in rebatch(batches, _VALUES_PER_BATCH // len(ranges)):
        copies = table["copies"].to_numpy()
        for col_idx, col_ranges in enumerate(ranges):
            # Adding zero normalizes -0.0 to 0.0.
            values = table[col_idx].to_numpy() + 0.0
            row_idx, buckets = (
                _bucket_within_ranges(values, col_ranges)
                if col_ranges
                else _bucket_by_magnitude(values)
            )
            values, counts = values[row_idx], np.bincount(
                buckets, copies[row_idx]
            ).astype(np.int64)
            minima, maxima = np.full(len(counts), np.inf), np.full(len(counts), -np.inf)
            np.minimum.at(minima, buckets, values)
            np.maximum.at(maxima, buckets, values)
            non_empty = np.flatnonzero(counts)
            stats = [array[non_empty] for array in (minima, maxima, counts)]
            yield pa.record_batch(
                [np.full(len(non_empty), col_idx), non_empty, *stats], field_names
            )


def _bucket_by_magnitude(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    row_idx = np.flatnonzero(np.isfinite(values))
    return row_idx, (values[row_idx].view(np.uint64) >> _BUCKET_SHIFT_BITS).view(
        np.int64
    )


def _bucket_within_ranges(
    values: np.ndarray, ranges: Ranges
) -> tuple[np.ndarray, np.ndarray]:
    lower, upper = np.transpose(ranges)
    range_idx = np.searchsorted(lower, values, side="right") - 1
    row_idx = np.flatnonzero((range_idx >= 0) & (values <= upper[range_idx]))
    range_idx = range_idx[row_idx]
    sub_bucket = (
        (values[row_idx] - lower[range_idx])
        / (upper - lower)[range_idx]
        * _SUBDIVISIONS
    )
    return row_idx, range_idx * (_SUBDIVISIONS + 1) + sub_bucket.astype(np.int64)
