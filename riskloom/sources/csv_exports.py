"""Read, validate and write transaction CSV exports.

Spark's CSV reader repairs malformed quoting, trims numbers and does not report why it rejected a
line. These exports feed lending decisions, so each line is strictly validated with JVM expressions,
and rejected lines retain their raw text and a reject reason.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StructField,
    StructType,
    TimestampNTZType,
)

from riskloom.functions.cases import any_of
from riskloom.functions.numbers import finite_or_null
from riskloom.schemas import (
    TIMESTAMP_COL,
    TRANSACTION_ID_COL,
    TRANSACTION_SCHEMA,
    get_columns_by_kind,
)

DISPOSITION_COL = "disposition"

HEADERS = {name: name.title().replace("_", "") for name in TRANSACTION_SCHEMA.names}
_HEADER_PREFIX = f"{HEADERS[TRANSACTION_ID_COL]},"
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# An RFC 4180 field. Possessive quantifiers keep matching linear on very long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(TRANSACTION_SCHEMA) - 1}}}\z"
)

# Accepted number and timestamp formats.
_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


class Spelling(NamedTuple):
    """Regex patterns that raw decimal and timestamp strings must match."""

    decimal: str
    timestamp: str


LINE_VALUE_PATTERNS = Spelling(
    rf"\A(?:{_NUMBER_PATTERN}|NaN|-?inf)\z",
    rf"\A{_DATE_PATTERN}(?: {_TIME_PATTERN}|T{_TIME_PATTERN}Z)\z",
)
FILE_VALUE_PATTERNS = Spelling(
    rf"\A(?:{_NUMBER_PATTERN}|NaN|-?inf|-?Infinity)\z",
    rf"\A{_DATE_PATTERN}[ T]{_TIME_PATTERN}(?:\.\d{{1,6}})?Z?\z",
)


def write_csv_table(df: DataFrame, path: str, append: bool = False) -> None:
    """Write ``df`` in the CSV export format to a new directory, or ``append`` to an existing one."""
    timestamp_casts = {
        name: F.col(name).cast("string")
        for name in get_columns_by_kind(df.schema, "time")
    }
    export_df = df.withColumns(timestamp_casts).withColumnsRenamed(HEADERS)
    export_df.write.options(**CSV_DIALECT).csv(path, "append" if append else "error")


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv_table``, failing on records that do not match ``schema``.

    A dedicated null marker stops Spark from also reading quoted empty strings as null.
    """
    reader = spark.read.options(
        **CSV_DIALECT, multiLine=True, mode="FAILFAST", nullValue="\0"
    )
    return reader.csv(path, schema)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse batch or streaming CSV lines without a shuffle, skipping headers and empty lines.

    ``reject_reason`` is the first of ``bad_record``, ``missing_id``, ``bad_number`` and
    ``bad_time`` that applies. Accepted lines have typed fields; rejected lines have null fields
    and retain ``raw_line``. ``disposition`` is ``accepted`` or ``quarantined``, so a single
    partitioned write can separate the two.
    """
    line = F.col("raw_line")
    raw_df = (
        lines_df.filter((line != "") & ~line.startswith(_HEADER_PREFIX))
        .withColumn("fields", _split_csv_line(line))
        .withColumn(
            "is_record", F.array_size("fields").eqNullSafe(len(TRANSACTION_SCHEMA))
        )
        .withColumns(
            {
                name: _unquote(F.get("fields", position))
                for position, name in enumerate(TRANSACTION_SCHEMA.names)
            }
        )
    )
    return validate_and_cast_records(raw_df, LINE_VALUE_PATTERNS)


def validate_and_cast_records(raw_df: DataFrame, patterns: Spelling) -> DataFrame:
    """Validate and cast string fields. The input's ``is_record`` column flags well-formed rows."""
    validated_df = (
        raw_df.withColumnsRenamed(
            {name: _raw_column_name(name) for name in TRANSACTION_SCHEMA.names}
        )
        .withColumns(
            {field.name: _cast_field(field, patterns) for field in TRANSACTION_SCHEMA}
        )
        .withColumn("reject_reason", _get_reject_reason())
    )
    is_accepted = F.col("reject_reason").isNull()
    return validated_df.select(
        "line_id",
        "file_name",
        "delivered_at",
        "reject_reason",
        F.when(~is_accepted, F.col("raw_line")).alias("raw_line"),
        *[
            F.when(is_accepted, _normalize_field(field)).alias(field.name)
            for field in TRANSACTION_SCHEMA
        ],
        F.when(is_accepted, "accepted").otherwise("quarantined").alias(DISPOSITION_COL),
    )


def get_accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted, typed transactions with their line ID and delivery time."""
    return parsed_df.filter(F.col(DISPOSITION_COL) == "accepted").select(
        "line_id", "delivered_at", *TRANSACTION_SCHEMA.names
    )


def get_quarantined_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their source file, raw text and reject reason."""
    return parsed_df.filter(F.col(DISPOSITION_COL) == "quarantined").select(
        "line_id", "file_name", "delivered_at", "raw_line", "reject_reason"
    )


def _raw_column_name(column: str) -> str:
    return f"{column}_text"


def _split_csv_line(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), quoted_fields
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _cast_field(field: StructField, patterns: Spelling) -> Column:
    """Cast a raw string to the field's type, returning null if it is empty or malformed."""
    raw_value = F.col(_raw_column_name(field.name))
    if isinstance(field.dataType, IntegerType):
        return F.when(raw_value.rlike(_INTEGER_PATTERN), raw_value.try_cast("int"))
    if isinstance(field.dataType, DoubleType):
        return F.when(raw_value.rlike(patterns.decimal), raw_value.try_cast("double"))
    if isinstance(field.dataType, TimestampNTZType):
        timestamp = F.rtrim(raw_value, F.lit("Z")).try_cast("timestamp_ntz")
        return F.when(raw_value.rlike(patterns.timestamp), timestamp)
    return raw_value


def _normalize_field(field: StructField) -> Column:
    value = F.col(field.name)
    return finite_or_null(value) if isinstance(field.dataType, DoubleType) else value


def _get_reject_reason() -> Column:
    def is_malformed(column: str) -> Column:
        return F.col(_raw_column_name(column)).isNotNull() & F.col(column).isNull()

    numeric_cols = get_columns_by_kind(TRANSACTION_SCHEMA, "number")
    return (
        F.when(~F.col("is_record"), "bad_record")
        .when(F.col(TRANSACTION_ID_COL).isNull(), "missing_id")
        .when(any_of(map(is_malformed, numeric_cols)), "bad_number")
        .when(is_malformed(TIMESTAMP_COL), "bad_time")
    )
