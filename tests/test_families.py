"""Tests for hyperparameter grids and the optimizations that share trees across candidates."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.models import training_data
from riskloom.models.families import (
    BOOSTED_TREES,
    DECISION_TREE,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
)
from riskloom.models.features import Features, safe_features
from riskloom.models.training_data import TrainingSet
from riskloom.operators.features import enrich_transactions
from riskloom.plans.inputs import load_labelled_transactions
from riskloom.schemas import CALENDAR_COLUMNS, CATEGORY_COLUMNS
from riskloom.session import staged
from riskloom.sources.tables import read_transactions


@pytest.fixture(scope="module")
def data(spark, small_dir):
    return TrainingSet.prepare(load_labelled_transactions(spark, small_dir))


@pytest.fixture(scope="module")
def separable(spark):
    """Return 20,000 perfectly separable rows: 200 identical rows for each of 100 customers."""
    customer = F.col("id") % 100
    return spark.range(20_000).select(
        customer.alias("transaction_id"),
        customer.cast("string").alias("customer_id"),
        (customer % 2).cast("int").alias("is_high_risk"),
        (customer % 2 * 10.0).alias("amount"),
    )


@pytest.mark.parametrize(
    "family", [RANDOM_FOREST, BOOSTED_TREES], ids=lambda family: family.name
)
def test_random_search_samples_ten_distinct_candidates(family):
    assert len({tuple(params.items()) for params in family.candidates()}) == 10
    assert (
        family.candidates()
        == family.candidates()
        != replace(family, seed=1).candidates()
    )


def test_safe_features_excludes_id_and_leakage_columns(spark, small_dir):
    leakage_columns = dict.fromkeys(
        ["is_high_risk", "cluster_id", "recency", "monetary"], F.lit(0)
    )
    df = enrich_transactions(read_transactions(spark, small_dir)).withColumns(
        leakage_columns
    )
    assert safe_features(df) == Features(
        ["amount", "value", "pricing_strategy", *CALENDAR_COLUMNS],
        ["currency_code", *CATEGORY_COLUMNS],
    )
    assert "account_id" in safe_features(df, keep=["account_id"]).categorical


def test_each_training_customer_is_in_exactly_one_fold(data):
    folds = data.training.select("customer_id", "fold").distinct().collect()
    train_customers = (
        data.rows.where(F.col("split") == "train")
        .select("customer_id")
        .distinct()
        .collect()
    )
    assert sorted(row.customer_id for row in folds) == sorted(
        row.customer_id for row in train_customers
    )
    assert {row.fold for row in folds} == {0, 1, 2}


def test_max_training_rows_downsamples_for_forest_but_not_decision_tree(separable):
    training_set = TrainingSet.prepare(separable, max_training_rows=1_000)
    assert training_set.tree_sample.rows.count() == pytest.approx(1_000, rel=0.03)
    assert (
        RANDOM_FOREST.final_examples(training_set).counts.total
        == training_set.tree_sample.rows.count()
    )
    assert DECISION_TREE.final_examples(training_set).counts.total == 16_000


def test_tree_sample_is_staged_once(separable, monkeypatch):
    training_set = TrainingSet.prepare(separable, max_training_rows=1_000)
    staged_counts = []

    def staged_spy(df):
        staged_counts.append(df.agg(F.sum("copies")).first()[0])
        return staged(df)

    monkeypatch.setattr(training_data, "staged", staged_spy)
    assert [training_set.tree_sample.rows.count()] == staged_counts


def test_logistic_fit_raises_when_not_converged(data):
    with pytest.raises(RuntimeError, match="did not converge"):
        LOGISTIC_REGRESSION.fit({"C": 1}, data.examples, maxIter=1)


def test_training_set_avoids_caching_and_counts_duplicates_in_medians(
    separable, monkeypatch
):
    df = separable.union(separable.where(F.col("transaction_id") == 1))
    monkeypatch.setattr(type(df), "persist", None)
    training_set = TrainingSet.prepare(df)
    assert training_set.space.fills == {"amount": 10.0}
    assert tuple(training_set.rows.agg(F.count("*"), F.sum("copies")).first()) == (
        100,
        20_200,
    )


def test_tree_trial_votes_are_shuffled_as_arrays(separable, monkeypatch):
    examples = TrainingSet.prepare(separable).tree_sample
    mapped_dfs = []
    grid = {"n_estimators": (30,), "max_depth": (1, 2), "min_samples_leaf": (1,)}
    map_in_arrow = type(separable).mapInArrow

    def map_in_arrow_spy(*args):
        mapped_dfs.append(map_in_arrow(*args))
        return mapped_dfs[-1]

    monkeypatch.setattr(type(separable), "mapInArrow", map_in_arrow_spy)
    scores = replace(RANDOM_FOREST, grid=grid).held_out_scores(examples, [1]).toPandas()
    assert len(scores) == 2 * examples.hold_out(1)[1].counts.total
    np.testing.assert_allclose(scores.risk_probability, scores.is_high_risk, atol=1e-12)
    assert [votes_df.count() for votes_df in mapped_dfs] == [4]
