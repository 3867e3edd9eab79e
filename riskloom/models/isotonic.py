"""Pool adjacent violators algorithm (PAVA) over the sorted scores of one partition.

This module runs inside Spark tasks and imports nothing from the package.
"""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa


class _IsotonicBlock(NamedTuple):
    model: str
    lowest: float
    positives: int
    size: int

    def reaches(self, positives: int, size: int) -> bool:
        """Check if the positive rate is at least ``positives / size``, using integer arithmetic."""
        return self.positives * size >= positives * self.size


def pool_violators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each model's adjacent rows until their positive rates are strictly increasing.

    Each row holds the model, minimum probability, positive count and total count. Rows merged
    within a contiguous range are also merged in the full dataset, so partitions can be pooled
    independently and their results pooled again.
    """
    blocks, schema = [], None
    for batch in batches:
        schema = batch.schema
        for model, min_score, positives, size in zip(
            *batch.to_pydict().values(), strict=True
        ):
            while (
                blocks
                and blocks[-1].model == model
                and blocks[-1].reaches(positives, size)
            ):
                _, min_score, prev_positives, prev_size = blocks.pop()
                positives = positives + prev_positives
                size = size + prev_size
            blocks.append(_IsotonicBlock(model, min_score, positives, size))
    if blocks:
        yield pa.record_batch(list(zip(*blocks, strict=True)), schema=schema)
