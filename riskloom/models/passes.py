"""Distributed map and aggregate operations over rows packed once into blocks of arrays.

Algorithms that need only additive statistics use these to train many models in a single pass.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import checkpoint_dataframe


def pack_blocks(
    df: DataFrame, pack_fn: Callable[[pa.Table], Iterable], size: int
) -> DataFrame:
    """Apply ``pack_fn`` to chunks of about ``size`` rows and checkpoint the resulting blocks."""

    def chunk_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[pa.RecordBatch]]:
        chunk = []
        for batch in batches:
            if sum(map(len, chunk)) >= size:
                yield chunk
                chunk = []
            chunk.append(batch)
        if any(map(len, chunk)):
            yield chunk

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            for block in pack_fn(pa.Table.from_batches(chunk)):
                yield pa.record_batch([[pickle.dumps(tuple(block))]], ["block"])

    return checkpoint_dataframe(df.mapInArrow(pack_partition, "block binary"))


def map_blocks(
    blocks_df: DataFrame,
    map_fn: Callable[[tuple], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to each deserialized block and return the resulting rows."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch["block"]):
            yield from map_fn(pickle.loads(block.as_buffer()))

    return blocks_df.mapInArrow(map_partition, schema)


def sum_over_blocks(
    blocks_df: DataFrame,
    stats_fn: Callable[[tuple], Iterable[tuple[int, np.ndarray]]],
    finalize_fn: Callable[[int, np.ndarray], Any] | None = None,
) -> dict[int, Any]:
    """Sum the arrays that ``stats_fn`` yields for each block, grouped by model ID.

    Each task pre-aggregates its blocks before the shuffle. Partial sums are merged in partition
    order for reproducibility. If given, ``finalize_fn`` is applied to each total before collection.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for block in (block for batch in batches for block in batch["block"]):
            for model_id, stats in stats_fn(pickle.loads(block.as_buffer())):
                sums[model_id] = sums.get(model_id, 0) + stats
        for model_id, total in sums.items():
            yield pa.record_batch(
                [[model_id], [pickle.dumps(total)]], ["model", "total"]
            )

    def merge_partial_sums(sums: pa.Table) -> pa.Table:
        model_id = sums["model"][0].as_py()
        total = sum(
            pickle.loads(part.as_buffer()) for part in sums.sort_by("task")["total"]
        )
        result = finalize_fn(model_id, total) if finalize_fn else total
        return pa.table({"model": [model_id], "total": [pickle.dumps(result)]})

    schema = "model long, total binary"
    partial_sums_df = blocks_df.mapInArrow(sum_partition, schema).withColumn(
        "task", F.spark_partition_id()
    )
    totals_df = partial_sums_df.groupBy("model").applyInArrow(
        merge_partial_sums, schema
    )
    return {model_id: pickle.loads(total) for model_id, total in totals_df.collect()}
