"""Create file streams and run them until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from riskloom.schemas import TABLE_SCHEMAS
from riskloom.session import session_settings
from riskloom.sources.outputs import OutputFolder
from riskloom.sources.tables import table_path

BATCH_BYTES_SETTING = "spark.riskloom.stream.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 256 * 1024**3

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's existing and new unversioned files in micro-batches of bounded size."""
    # Use the batch reader to fail fast on a missing table, which the stream would silently ignore.
    schema = (
        spark.read.schema(TABLE_SCHEMAS[name])
        .parquet(table_path(data_dir, name))
        .schema
    )
    max_batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    # File streams require a directory or glob; braces form a glob that also matches a single file.
    path_glob = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(path_glob)


def run_available_now(
    writer: DataStreamWriter, out: OutputFolder, checkpoint_name: str
) -> None:
    """Process all input that has arrived since the named checkpoint, then stop.

    Scheduled runs keep the output up to date without an always-on cluster. State grows with the
    data, so it is stored in RocksDB unless the session configures another state store provider.
    """
    writer = writer.option(
        "checkpointLocation", f"{out.path}/_checkpoints/{checkpoint_name}"
    )
    state_store = out.spark.conf.get(
        _STATE_STORE_SETTING, _ROCKSDB_STATE_STORE_PROVIDER
    )
    with session_settings(out.spark, {_STATE_STORE_SETTING: state_store}):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
