"""Label, one-hot and dummy encodings for categorical columns of any cardinality.

``StringIndexer`` collects all levels in one process, which rules out high-cardinality columns such
as account IDs. Here the levels stay in a DataFrame: they are indexed by a distributed sort and
joined back to the rows. Strings are compared exactly and sorted by code point.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.cases import value_by_column_name
from riskloom.operators.cleaning import stack_columns
from riskloom.operators.joins import join_lookup
from riskloom.operators.ranking import with_row_numbers, top_n_per_group

_BYTES_PER_ENTRY = 48


def count_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per ``column_name`` and non-null ``level``, for all columns in one pass."""
    return (
        stack_columns(df, columns, "string", "level")
        .filter(F.col("level").isNotNull())
        .groupBy("column_name", "level")
        .agg(F.count("*").alias("row_count"))
    )


def get_top_levels(levels: DataFrame, n: int) -> DataFrame:
    """Return each column's ``n`` most frequent levels, ranked by ``position``.

    Ties are broken by code point order.
    """
    counts_df = levels.select("column_name", "level", "row_count")
    return top_n_per_group(
        counts_df, ["column_name"], [F.desc("row_count"), "level"], n
    )


def get_most_frequent_levels(levels: DataFrame) -> dict[str, str]:
    """Return the mode of each column from a table of level counts."""
    return {row.column_name: row.level for row in get_top_levels(levels, 1).collect()}


def assign_level_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign each level a dense, zero-based ``code`` within its column."""
    return with_row_numbers(
        count_levels(df, columns), ["column_name"], ["level"], "code"
    )


def assign_level_positions(levels: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign each level a global, zero-based ``position``, following the order of ``columns``."""
    column_order = value_by_column_name(
        {name: index for index, name in enumerate(columns)}
    )
    return with_row_numbers(levels, [], [column_order, "level"], "position")


def get_reference_levels(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, str | None]:
    """Return each column's minimum level, which a drop-first encoding omits."""
    return (
        df.agg(*[F.min(c).alias(c) for c in columns]).first().asDict()
        if columns
        else {}
    )


def build_dummy_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a table of uniquely named dummy features, one per level except each column's first.

    ``clean_name`` replaces non-alphanumeric characters with underscores. When clean names collide
    (case-insensitively, as in Spark), ``feature_name`` appends the position and a hash of the
    level, so that it cannot collide with another level's unsuffixed name either.
    """
    reference_level = value_by_column_name(get_reference_levels(df, columns))
    dummies = assign_level_positions(
        count_levels(df, columns).filter(F.col("level") != reference_level), columns
    )
    clean_name = F.regexp_replace(
        F.concat_ws("_", "column_name", "level"), r"[^\p{L}\p{N}]", "_"
    )
    named_df = dummies.withColumn("clean_name", clean_name).withColumn(
        "folded", F.lower(F.upper(F.lower("clean_name")))
    )
    name_counts_df = named_df.groupBy("folded").agg(F.count("*").alias("uses"))
    suffixed_name = F.concat_ws(
        "_", "clean_name", "position", F.lower(F.hex(F.xxhash64("level")))
    )
    return join_lookup(named_df, name_counts_df, ["folded"]).select(
        "column_name",
        "level",
        "position",
        F.col("row_count").alias("ones"),
        "clean_name",
        F.when(F.col("uses") == 1, F.col("clean_name"))
        .otherwise(suffixed_name)
        .alias("feature_name"),
    )


def look_up_levels(
    df: DataFrame, levels: DataFrame, value_col: str, output_cols: Mapping[str, str]
) -> DataFrame:
    """Append the ``value_col`` of each row's level, or null if the level has no match.

    ``output_cols`` maps input columns to output columns. Lookup sizes are estimated per column, so
    small lookups are broadcast even when ``levels`` also holds a high-cardinality column.
    """
    size_expr = F.sum(F.octet_length("level") + _BYTES_PER_ENTRY)
    bytes_by_column = dict(levels.groupBy("column_name").agg(size_expr).collect())
    for column, output_col in output_cols.items():
        lookup_df = levels.filter(F.col("column_name") == column).select(
            F.col("level").alias("_level"), F.col(value_col).alias(output_col)
        )
        keyed_df = df.withColumn("_level", F.col(column).cast("string"))
        df = join_lookup(
            keyed_df,
            lookup_df,
            ["_level"],
            lookup_bytes=bytes_by_column.get(column) or 0,
        )
    return df.drop("_level")


def with_active_positions(
    df: DataFrame, levels: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Append a sparse one-hot encoding: its ``width`` and the row's ``active`` positions.

    Nulls and values missing from ``levels`` produce no active position.
    """
    output_cols = {column: f"_position_{index}" for index, column in enumerate(columns)}
    active_positions = F.array_compact(F.array(*output_cols.values())).cast(
        "array<int>"
    )
    return (
        look_up_levels(df, levels, "position", output_cols)
        .withColumns(
            {"width": F.lit(levels.count()).cast("int"), "active": active_positions}
        )
        .drop(*output_cols.values())
    )


def with_dummy_positions(
    df: DataFrame, dummies: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace ``columns`` with ``dummies``: the 64-bit positions of the active dummy features."""
    output_cols = {column: f"_position_{index}" for index, column in enumerate(columns)}
    return (
        look_up_levels(df, dummies, "position", output_cols)
        .withColumn("dummies", F.array_compact(F.array(*output_cols.values())))
        .drop(*columns, *output_cols.values())
    )


def indicator_names(reference_levels: Mapping[str, str | None]) -> Column:
    """List a row's levels as ``column=level``, omitting nulls and each column's reference level."""
    names = [
        F.when(F.col(column) != F.lit(level), F.concat(F.lit(f"{column}="), column))
        for column, level in reference_levels.items()
    ]
    return F.array_compact(F.array(*names)).cast("array<string>")
