"""File utilities that work on any file system Spark supports."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list data files with their ``path``, ``length`` and ``modified`` time."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select(
        "path", "length", F.unix_micros("modificationTime").alias("modified")
    )


def fingerprint_path(spark: SparkSession, path: str) -> str:
    """Fingerprint an input from its file paths, sizes and modification times.

    No file content is read. Restartable jobs tag their stages with this fingerprint, so a stage
    is reused only if its input is unchanged.
    """
    return fingerprint_files(list_files(spark, path))


def fingerprint_files(files_df: DataFrame) -> str:
    """Compute the same fingerprint as ``fingerprint_path`` from an existing file listing."""
    digest_df = files_df.agg(F.hex(F.bit_xor(F.xxhash64(*files_df.columns))))
    return f"input-{digest_df.first()[0] or 'empty'}"


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
