"""Tests for dummy variable naming and reuse of a fitted preprocessor."""

import unicodedata
from collections import Counter

import numpy as np

from riskloom.operators.preprocessing import Preprocessor
from riskloom.plans import preprocessing
from riskloom.schemas import CATEGORY_COLUMNS
from riskloom.session import create_local_dataframe
from riskloom.sources.tables import read_transactions
from tests.support import assert_same_rows, collect_by_key, fetch_sql_rows

DUMMY_COLUMNS = ("account_id", "currency_code", *CATEGORY_COLUMNS)


def test_dummy_encoding_drops_first_level_and_assigns_unique_names(
    spark, awkward_dir, out, as_if_large
):
    actual = collect_by_key(
        preprocessing.dummy_encode_drop_first(spark, awkward_dir, out.path), "position"
    )
    rows = fetch_sql_rows(awkward_dir, "FROM txns")
    expected = []
    for column in DUMMY_COLUMNS:
        level_counts = Counter(row[column] for row in rows if row[column] is not None)
        for level in sorted(level_counts)[1:]:
            name = f"{column}_{level}"
            clean_name = "".join(
                c if unicodedata.category(c)[0] in "LN" else "_" for c in name
            )
            expected.append(
                (column, level, len(expected), level_counts[level], clean_name)
            )
    assert [actual[position][:5] for position in sorted(actual)] == expected

    name_counts = Counter(row.clean_name.lower() for row in actual.values())
    assert max(name_counts.values()) > 1
    assert len({row.feature_name.lower() for row in actual.values()}) == len(actual)
    for row in actual.values():
        assert row.feature_name.startswith(row.clean_name)
        assert (row.feature_name == row.clean_name) == (
            name_counts[row.clean_name.lower()] == 1
        )

    positions = {dummy[:2]: dummy[2] for dummy in expected}
    expected_rows = [
        (
            row["transaction_id"],
            [positions[item] for item in row.items() if item in positions],
        )
        for row in rows
    ]
    written_rows = out["encoded"].read().select("transaction_id", "dummies").collect()
    assert sorted(written_rows) == sorted(expected_rows)


def test_saved_preprocessor_reproduces_job_encoding(spark, awkward_dir, out):
    encoded_df = preprocessing.one_hot_encode(spark, awkward_dir, out.path)
    reencoded_df = preprocessing.load_preprocessor(out).transform(
        read_transactions(spark, awkward_dir)
    )
    assert_same_rows(reencoded_df.select(*encoded_df.columns), encoded_df)


def test_vectors_put_numeric_features_first_and_ignore_unseen_levels(spark):
    schema = "size double, colour string, shape string"
    train_rows = [
        (1.0, "red", "box"),
        (3.0, "red", "box"),
        (1.0, "blue", None),
        (3.0, None, "box"),
    ]
    preprocessor = Preprocessor.fit(
        create_local_dataframe(spark, train_rows, schema), ["size"], ["colour", "shape"]
    )
    test_df = create_local_dataframe(
        spark, [(None, None, "ball"), (5.0, "green", None)], schema
    )
    vectors = [
        row.features.toArray()
        for row in preprocessor.to_vectors(test_df).sort("size").collect()
    ]
    np.testing.assert_allclose(vectors, [[0, 0, 1, 0], [3, 0, 0, 1]])
