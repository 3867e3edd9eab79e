"""Spark session setup and helpers for jobs that make multiple passes over their data."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

SEED = 42

_SCRATCH_PROPERTY = "riskloom.scratch"
_BYTES_PER_SPLIT = 2 * 1024**2
_BYTES_PER_SMALL_TASK = 8 * 1024**2
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the project defaults. Under ``spark-submit``, leave ``master`` unset."""
    builder = SparkSession.builder.appName("riskloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_tasks(*tables: DataFrame) -> Iterator[None]:
    """Temporarily scale the partition count with the size of ``tables`` to keep tasks small.

    Intended for aggregations that keep several hash table entries per row and so use far more
    memory than the compressed input size.
    """
    spark = tables[0].sparkSession
    current_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        current_partitions, 2 * estimate_size_bytes(*tables) // _BYTES_PER_SMALL_TASK
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": str(_BYTES_PER_SMALL_TASK),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(_BYTES_PER_SMALL_TASK),
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    with session_settings(spark, settings):
        yield


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    Only a local session may fall back to a temporary directory. On a cluster, that directory
    would exist on a single node and be lost if the node failed.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="riskloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch directory path in shared storage."""
    return f"{get_shared_dir(spark)}/riskloom-{uuid.uuid4().hex}"


def checkpoint_dataframe(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to shared storage so that it survives executor loss.

    Preserves partitioning and row order, which seeded estimators need for reproducibility.
    """
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def staged(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet in shared storage and read it back.

    Similar to ``checkpoint_dataframe``, but large tables benefit from compression and pruning.
    """
    spark = frame.sparkSession
    scratch_dir = spark.sparkContext.getLocalProperty(_SCRATCH_PROPERTY)
    staging_dir = (
        f"{scratch_dir}/{uuid.uuid4().hex}" if scratch_dir else new_scratch_path(spark)
    )
    frame.write.parquet(staging_dir)
    return spark.read.schema(frame.schema).parquet(staging_dir)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Redirect ``staged`` tables to a new scratch directory that is deleted on exit.

    Write any results before exiting the block. Applies only to the current thread and the
    actions it submits through ``run_concurrently``.
    """
    sc = spark.sparkContext
    scratch_dir = new_scratch_path(spark)
    previous_dir = sc.getLocalProperty(_SCRATCH_PROPERTY)
    sc.setLocalProperty(_SCRATCH_PROPERTY, scratch_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_PROPERTY, previous_dir)
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` and unpersist it on exit, unless it was already cached."""
    storage_level = frame.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield frame
        return
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def estimate_size_bytes(*tables: DataFrame) -> int:
    """Return the optimizer's estimate of the total size of ``tables`` in bytes."""
    plans = [table._jdf.queryExecution().optimizedPlan() for table in tables]
    return sum(int(str(plan.stats().sizeInBytes())) for plan in plans)


def measure_json_bytes(table: DataFrame) -> int:
    """Measure a summary table's JSON size in bytes, as the optimizer's estimate is unreliable."""
    return table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a table by its unique ``key`` if it is too small for one file split per core.

    The shuffle is worthwhile before expensive per-row work. Larger tables are returned unchanged.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(rows) < parallelism * _BYTES_PER_SPLIT
    return rows.repartition(parallelism, key) if is_small else rows


def collect_bounded(frame: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect model parameters to the driver, raising if there are more than ``max_rows`` rows."""
    rows = frame.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"Found more than {max_rows:,} {description}.")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame of fitted parameters that Spark can read without a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], at_once: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    pool = ThreadPoolExecutor(at_once)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
