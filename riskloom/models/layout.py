"""Partitioning and concurrency helpers for model training."""

from collections.abc import Callable, Iterable, Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import T, run_concurrently

PARALLEL_FITS_SETTING = "spark.riskloom.parallelFits"
DEFAULT_PARALLEL_FITS = 8

MIN_TREE_ROWS_PER_TASK = 12_500

_MAX_ROWS_PER_PARTITION = 250_000
_SMALL_PARTITIONS = 8


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], size: int, target_rows_per_task: int = 100_000
) -> DataFrame:
    """Repartition ``size`` rows by unique ``keys`` and sort within partitions.

    Spark ML's random numbers depend on the partition and row position, so a seed alone does not
    make a fit reproducible. The partition count depends only on the row count, not on the file
    layout or cluster, and stays low for small inputs, where scheduling dominates each iteration.
    """
    num_partitions = max(
        1,
        min(ceil(size / target_rows_per_task), _SMALL_PARTITIONS),
        ceil(size / _MAX_ROWS_PER_PARTITION),
    )
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


def fit_in_parallel(spark: SparkSession, fit_fns: Iterable[Callable[[], T]]) -> list[T]:
    """Run fits concurrently. Each caches a copy of the data, so lower parallelism saves memory."""
    parallelism = int(spark.conf.get(PARALLEL_FITS_SETTING, str(DEFAULT_PARALLEL_FITS)))
    return run_concurrently(spark, fit_fns, parallelism)
