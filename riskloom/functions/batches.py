"""Combine a task's Arrow batches into larger tables to amortize NumPy call overhead."""

from collections.abc import Iterable, Iterator

import pyarrow as pa


def rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Yield non-empty tables of about ``size`` rows, preserving row order."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= size:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer)
