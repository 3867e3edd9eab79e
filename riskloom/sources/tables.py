"""Read the input tables with their declared schemas.

A data directory stores each table as ``<name>.parquet`` (a file or directory) or as the versioned
output of an upstream job, so one job's output directory can be the next job's data directory.
A missing table or column raises an error before the job writes anything.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.cleaning import nullify_non_finite
from riskloom.schemas import CUSTOMER_ID_COL, LABEL_COL, TABLE_SCHEMAS
from riskloom.sources.files import path_exists
from riskloom.sources.outputs import VersionedOutput

# Maps input table names to the equivalent outputs of the labelling jobs.
_FALLBACK_TABLES = {"txns": "processed", "risk_labels": "customer_labels"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's unversioned Parquet files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def locate_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve a table's path: its latest version, then unversioned files, then fallback table."""
    current_version = VersionedOutput(spark, f"{data_dir}/{name}").current()
    if current_version:
        return current_version.path
    unversioned_path = table_path(data_dir, name)
    if name not in _FALLBACK_TABLES or path_exists(spark, unversioned_path):
        return unversioned_path
    fallback_version = VersionedOutput(
        spark, f"{data_dir}/{_FALLBACK_TABLES[name]}"
    ).current()
    return fallback_version.path if fallback_version else unversioned_path


def require_columns(df: DataFrame, names: Iterable[str], source: str) -> DataFrame:
    """Return ``df`` if it has every column in ``names``, or raise an error naming ``source``."""
    existing_cols = {name.lower() for name in df.columns}
    if missing := [name for name in names if name.lower() not in existing_cols]:
        raise ValueError(f"{source} lacks the columns {', '.join(missing)}.")
    return df


def read_with_stored_schema(
    spark: SparkSession, data_dir: str, name: str, *required_cols: str
) -> DataFrame:
    """Read a table with its stored schema, checking that ``required_cols`` are present."""
    path = locate_table(spark, data_dir, name)
    return require_columns(spark.read.parquet(path), required_cols, path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's declared columns, failing on missing ones that Spark would fill with nulls."""
    path = locate_table(spark, data_dir, name)
    require_columns(spark.read.parquet(path), TABLE_SCHEMAS[name].names, path)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transactions, replacing NaN and infinite amounts with null."""
    return nullify_non_finite(read_table(spark, data_dir, "txns"))


def read_labels(
    spark: SparkSession, data_dir: str, target_col: str = LABEL_COL
) -> DataFrame:
    """Read the customer labels and any review columns, replacing non-finite values with null.

    A custom ``target_col`` replaces ``is_high_risk`` and is returned under that name.
    """
    labels_df = nullify_non_finite(
        read_with_stored_schema(
            spark, data_dir, "risk_labels", CUSTOMER_ID_COL, target_col
        )
    )
    if target_col == LABEL_COL:
        return labels_df
    target = F.col(target_col).try_cast("double")
    return labels_df.withColumn(
        LABEL_COL, F.when(target.isin(0, 1), target.cast("int"))
    ).drop(target_col)
