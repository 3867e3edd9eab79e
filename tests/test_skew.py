"""Tests that a hot key with a third of the rows is spread across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskloom.operators import joins
from riskloom.operators.joins import (
    HOT_KEY_ROWS_SETTING,
    find_hot_keys,
    join_lookup,
    key_bucket,
)
from riskloom.operators.ranking import number_duplicates, with_preceding_totals
from riskloom.session import session_settings
from tests.support import assert_same_rows, get_physical_plan

ROWS = 30_000


@pytest.fixture
def skewed(spark, as_if_large):
    """Yield a DataFrame split equally between key 0, null keys and evenly distributed keys."""
    key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 3 == 1, F.col("id") % 2000 + 1
    )
    settings = {HOT_KEY_ROWS_SETTING: "200", "spark.sql.shuffle.partitions": "16"}
    with session_settings(spark, settings):
        yield spark.range(0, ROWS, 1, 40).withColumn("key", key)


def max_partition_fraction(df):
    partition_counts_df = df.groupBy(F.spark_partition_id()).count()
    return partition_counts_df.agg(F.max("count")).first()[0] / ROWS


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_spreads_hot_and_null_keys_across_partitions(spark, skewed, how):
    lookup_df = spark.range(1500).select(
        F.col("id").alias("key"), (-F.col("id")).alias("found")
    )
    joined_df = join_lookup(skewed, lookup_df, ["key"], how)
    assert_same_rows(
        joined_df, skewed.join(lookup_df, "key", how).select(*joined_df.columns)
    )
    assert max_partition_fraction(joined_df) < 0.15


def test_only_hot_keys_are_salted(skewed):
    hot_rows_df = skewed.join(
        find_hot_keys(skewed, ["key"]), key_bucket(["key"]) == F.col("_bucket")
    )
    assert {row.key for row in hot_rows_df.collect()} == {0}
    assert find_hot_keys(skewed, ["id"]) is None


def test_all_hot_keys_are_salted_when_they_outnumber_buckets(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(joins, "_KEY_BUCKETS", 4)
    df = skewed.withColumn("key", F.col("id") % 20)
    lookup_df = spark.range(20).selectExpr("int(id) AS key", "id AS found")
    partition_id = F.spark_partition_id()
    joined_pdf = (
        join_lookup(df, lookup_df, ["key"]).withColumn("task", partition_id).toPandas()
    )
    assert find_hot_keys(df, ["key"]).count() == 4
    assert len(joined_pdf) == ROWS and (joined_pdf.found == joined_pdf.key).all()
    assert joined_pdf.groupby("key").task.nunique().min() > 3


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    df, small_lookup_df, large_lookup_df = (
        spark.range(size) for size in (10**7, 100, 10**9)
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookup(df, small_lookup_df, ["id"])
    )
    assert "Broadcast" not in get_physical_plan(
        join_lookup(df, large_lookup_df, ["id"])
    )


def test_running_totals_match_window_function_without_partition_skew(skewed):
    df = skewed.fillna(-1)
    actual_df = with_preceding_totals(
        df,
        ["key"],
        [F.desc("id")],
        {"total": F.col("id")},
        {"highest": F.col("id") % 977},
    )
    window = Window.partitionBy("key").orderBy(F.desc("id"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.withColumns(
        {
            "total": F.coalesce(F.sum("id").over(preceding_window), F.lit(0)),
            "highest": F.max(F.col("id") % 977).over(preceding_window),
        }
    )
    assert_same_rows(actual_df, expected_df)
    assert max_partition_fraction(actual_df.where(F.col("total") >= 0)) < 0.25


def test_duplicate_rows_are_numbered_across_partitions(skewed):
    df = skewed.select("key")
    numbered_df = number_duplicates(df, per_task=300)
    copy_no = (
        F.row_number().over(Window.partitionBy("key").orderBy("key")).cast("long") - 1
    )
    assert_same_rows(numbered_df, df.withColumn("copy_no", copy_no))
    assert max_partition_fraction(numbered_df) < 0.25
