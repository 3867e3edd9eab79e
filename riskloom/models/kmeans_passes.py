"""Per-partition k-means steps that advance multiple runs in a single pass.

This module runs inside Spark tasks and imports nothing from the package.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

DRAW_SCHEMA = "run long, delay double, point array<double>"


def draw_centers(
    batches: Iterator[pa.RecordBatch], runs: Mapping[int, np.ndarray], seed: int
) -> Iterator[pa.RecordBatch]:
    """Sample this partition's candidate for each run's next center using k-means++.

    Each point gets an exponentially distributed key (``delay``) whose rate is its squared distance
    to the nearest existing center. Taking the minimum key across partitions therefore samples a
    point with probability proportional to that squared distance.
    """
    points = _load_points(batches)
    for run, centers in runs.items() if points.size else ():
        rng = np.random.default_rng(
            [seed, run, len(centers), TaskContext.get().partitionId()]
        )
        rates = (
            _squared_distances(points, centers).min(axis=0)
            if len(centers)
            else np.ones_like(points[0])
        )
        candidates = np.flatnonzero(rates)
        if candidates.size:
            keys = rng.exponential(size=candidates.size) / rates[candidates]
            point = points[:, candidates[keys.argmin()]]
            yield pa.record_batch(
                {"run": [run], "delay": [keys.min()], "point": [point]}
            )


def sum_clusters(
    batches: Iterator[pa.RecordBatch], runs: Mapping[int, np.ndarray], names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the count, cost and coordinate sums of the points nearest each center in each run."""
    points, run_stats = _load_points(batches), []
    for run, centers in runs.items() if points.size else ():
        distances = _squared_distances(points, centers)
        assignments = distances.argmin(axis=0)
        summands = (None, distances.min(axis=0), *points)
        sums = [np.bincount(assignments, values, len(centers)) for values in summands]
        run_stats.append([np.full(len(centers), run), np.arange(len(centers)), *sums])
    if run_stats:
        columns = [np.concatenate(column) for column in zip(*run_stats, strict=True)]
        yield pa.record_batch(columns, names=["run", "cluster", "size", "cost", *names])


def _load_points(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Load a whole partition as a (dimensions, points) array. The caller must bound its size."""
    arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    return np.hstack(arrays) if arrays else np.empty(0)


def _squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return sum((x - c[:, None]) ** 2 for x, c in zip(points, centers.T, strict=True))
