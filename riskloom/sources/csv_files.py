"""Read a directory of transaction CSV files, resolving columns from each file's header.

Unlike line-based input, files may have any column order, extra columns and newlines inside quoted
fields. Multiline CSV is not splittable, so each file is read by a single task.
"""

import csv
from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.csv_exports import (
    CSV_DIALECT,
    FILE_VALUE_PATTERNS,
    HEADERS,
    validate_and_cast_records,
)
from riskloom.sources.files import literal_path


def parse_files(spark: SparkSession, path: str) -> DataFrame:
    """Parse the CSV files at ``path`` into the same output schema as ``parse_lines``.

    Raises immediately if there are no files or a header is missing a declared column. Each file's
    modification time is used as its delivery time.
    """
    dfs = [
        _read_files_with_header(spark, *group)
        for group in _group_files_by_header(spark, path).items()
    ]
    if not dfs:
        raise FileNotFoundError(f"There are no CSV files at {path}.")
    records_df = reduce(DataFrame.unionByName, dfs)
    indexed_df = records_df.withColumn("line_id", F.monotonically_increasing_id())
    return validate_and_cast_records(indexed_df, FILE_VALUE_PATTERNS)


def _group_files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group file paths by header line, reading only the first split of each file."""
    headers_df = (
        spark.read.text(path, lineSep="\n")
        .filter(F.col("_metadata.file_block_start") == 0)
        .select(
            "_metadata.file_path",
            "value",
            F.monotonically_increasing_id().alias("place"),
        )
        .groupBy("file_path")
        .agg(F.min_by("value", "place"))
    )
    files_by_header = defaultdict(list)
    for file_path, header in sorted(headers_df.collect()):
        files_by_header[header].append(unquote(file_path))
    return files_by_header


def _read_files_with_header(
    spark: SparkSession, header: str, files: list[str]
) -> DataFrame:
    """Read the declared fields as strings from files that share a header."""
    header_names = next(csv.reader([header.removesuffix("\r")]), [])
    if missing := [name for name in HEADERS.values() if name not in header_names]:
        raise ValueError(
            f"The header of {files[0]} lacks the columns {', '.join(missing)}."
        )
    positional_cols = [f"field_{position}" for position in range(len(header_names))]
    raw_df = spark.read.options(
        **CSV_DIALECT,
        multiLine=True,
        nullValue="\0",
        columnNameOfCorruptRecord="broken",
    ).csv(
        [*map(literal_path, files)],
        ", ".join(f"{name} string" for name in [*positional_cols, "broken"]),
    )

    fields = [F.col(name) for name in positional_cols]
    if header.endswith("\r"):
        fields[-1] = F.regexp_replace(fields[-1], r"\r\z", "")
    modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return raw_df.select(
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.convert_timezone(None, F.lit("UTC"), modified_at).alias("delivered_at"),
        F.coalesce("broken", F.array_join(F.array(*fields), ",", "")).alias("raw_line"),
        F.col("broken").isNull().alias("is_record"),
        *[
            F.nullif(fields[header_names.index(header_name)], F.lit("")).alias(name)
            for name, header_name in HEADERS.items()
        ],
    ).filter(F.col("is_record") | F.col("raw_line").rlike(r"\S"))
