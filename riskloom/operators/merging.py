"""Upsert changes into a table with unique keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_changes(
    target_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert whole rows by key and append an ``outcome`` column. No rows are deleted.

    Both sides have one row per key, so the join cannot be skewed. The outcome is ``inserted``,
    ``updated`` when any column differs (null-safe comparison), or ``unchanged``.
    """
    value_cols = [name for name in target_df.columns if name not in keys]
    old_row, new_row = F.col("_old"), F.col("_new")
    joined_df = target_df.select(*keys, F.struct(*value_cols).alias("_old")).join(
        changes_df.select(*keys, F.struct(*value_cols).alias("_new")),
        list(keys),
        "full",
    )
    outcome = (
        F.when(old_row.isNull(), "inserted")
        .when(new_row.isNull() | old_row.eqNullSafe(new_row), "unchanged")
        .otherwise("updated")
    )
    merged_df = joined_df.select(
        *keys, F.coalesce(new_row, old_row).alias("_row"), outcome.alias("outcome")
    )
    return merged_df.select(*keys, "_row.*", "outcome").select(
        *target_df.columns, "outcome"
    )
