"""Row-level cleaning and reshaping helpers shared by many operators."""

import re
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, MapType, StructType

from riskloom.functions.numbers import finite_or_null


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    float_cols = [
        f.name for f in df.schema if isinstance(f.dataType, DoubleType | FloatType)
    ]
    return df.withColumns({name: finite_or_null(F.col(name)) for name in float_cols})


def normalize_for_profiling(df: DataFrame) -> DataFrame:
    """Prepare a table for profiling: nullify non-finite values and convert nested ones to JSON.

    Dots and backticks in column names become underscores, as Spark would parse them as syntax.
    """
    renamed_df = df.toDF(*[re.sub("[.`]", "_", name) for name in df.columns])
    nested_types = ArrayType | MapType | StructType
    nested_cols = [
        field.name
        for field in renamed_df.schema
        if isinstance(field.dataType, nested_types)
    ]
    return nullify_non_finite(renamed_df).withColumns(
        {name: F.to_json(name) for name in nested_cols}
    )


def stack_columns(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, Column],
    value_type: str,
    value_name: str,
    keep: Collection[str] = (),
) -> DataFrame:
    """Unpivot to one row per input row and ``column_name``, to process all columns in one pass."""
    exprs = (
        columns
        if isinstance(columns, Mapping)
        else {name: F.col(name) for name in columns}
    )
    typed_df = df.select(
        *keep, *[expr.cast(value_type).alias(n) for n, expr in exprs.items()]
    )
    return typed_df.unpivot(list(keep), list(exprs), "column_name", value_name)


def aggregate_entries(
    df: DataFrame, entries: Sequence[Mapping[str, object]], by: Sequence[str] = ()
) -> DataFrame:
    """Run aggregations that share a schema in one pass, returning one row per entry and group.

    Each entry maps output column names to aggregate expressions or to literals that identify it.
    """
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in entry.items()])
        for entry in entries
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*structs).alias("entries"))
        .select(*by, F.inline("entries"))
    )
