"""Tests for split sizes, class balance and determinism."""

from collections import Counter
from math import ceil

import pytest
from pyspark.sql import functions as F

from riskloom.operators.splits import holdout_split
from riskloom.plans import splitting
from tests.made_up import make_edge_case_tables
from tests.support import assert_same_rows, run_sql, write_tables

LABELLED_IDS_SQL = """
SELECT transaction_id, customer_id, is_high_risk
FROM txns JOIN risk_labels USING (customer_id) WHERE is_high_risk IN (0, 1)
"""


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "bare_dir"])
def test_row_split_has_exact_sizes_per_class(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    split = splitting.stratified_row_split(spark, data_dir).toArrow()
    assert_same_rows(split.drop_columns("split"), run_sql(data_dir, LABELLED_IDS_SQL))

    rows = split.to_pylist()
    test_counts = Counter(row["is_high_risk"] for row in rows if row["split"] == "test")
    assert test_counts.total() == ceil(len(rows) / 5)
    for label, class_size in Counter(row["is_high_risk"] for row in rows).items():
        assert (
            abs(test_counts[label] - test_counts.total() * class_size / len(rows)) <= 1
        )


def test_row_split_is_independent_of_row_order_and_file_layout(
    spark, awkward_dir, tmp_path
):
    reversed_dir = write_tables(
        tmp_path, **{name: rows[::-1] for name, rows in make_edge_case_tables().items()}
    )
    splits = [
        splitting.stratified_row_split(spark, path)
        for path in (awkward_dir, reversed_dir)
    ]
    assert_same_rows(*splits)


def test_holdout_has_exact_size_and_is_spread_across_id_range(spark):
    customers_df = spark.range(100_003).withColumn(
        "customer_id", F.format_string("c%06d", "id")
    )
    test_df = customers_df.filter(holdout_split(customers_df) == "test")
    test_count, lower_half_count = test_df.agg(
        F.count("*"), F.count_if(F.col("id") < 50_000)
    ).first()
    assert test_count == 20_001
    assert lower_half_count == pytest.approx(10_000, rel=0.05)


def test_holdout_writes_each_customer_to_a_single_split(spark, awkward_dir, out):
    customers_df = splitting.customer_holdout_split(spark, awkward_dir, out.path)
    grouped_transactions = out["transactions"].read().groupBy("customer_id", "split")
    counts_df = grouped_transactions.agg(F.count("*").alias("row_count")).select(
        *customers_df.columns
    )
    assert_same_rows(counts_df, customers_df)


def test_prepare_training_data_warns_of_target_leakage(spark, tmp_path, out, caplog):
    tables = make_edge_case_tables()
    labels = {row["customer_id"]: row["is_high_risk"] for row in tables["risk_labels"]}
    tables["txns"] = [
        row | {"value": labels.get(row["customer_id"])} for row in tables["txns"]
    ]
    splitting.prepare_training_data(spark, write_tables(tmp_path, **tables), out.path)

    assert "Feature value correlates" in caplog.text
    assert out["split_summary"].read().count() == 4
    feature_names = [
        row.feature_name.lower() for row in out["feature_names"].read().collect()
    ]
    assert len(set(feature_names)) == len(feature_names)
