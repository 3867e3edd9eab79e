"""Tests for exact quantiles, using NumPy as the reference."""

from math import inf, nan

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from riskloom.operators import quantiles
from riskloom.operators.quantiles import (
    exact_quantiles,
    exact_medians,
    medians_and_edges,
    compute_quantile_edges,
)
from riskloom.session import create_local_dataframe

PROBABILITIES = [0, 0.01, 0.25, 0.5, 0.75, 0.99, 1]

RNG = np.random.default_rng(1)
DISTRIBUTIONS = {
    "heavy tails": RNG.standard_cauchy(20_000) * 1000,
    "nearly equal": 1e9 + RNG.integers(0, 5000, 20_000) * 2.0**-20,
    "one value in a third": np.append(np.full(7000, 500.0), RNG.normal(500, 1, 13_000)),
    "ever closer together": 1 + 0.5 ** RNG.uniform(0, 50, 20_000),
}


def numbers(spark, values):
    return create_local_dataframe(spark, [(value,) for value in values], "x double")


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_exact_quantiles_match_numpy(spark, shape):
    actual = exact_quantiles(numbers(spark, DISTRIBUTIONS[shape]), ["x"], PROBABILITIES)
    np.testing.assert_allclose(
        actual["x"], np.quantile(DISTRIBUTIONS[shape], PROBABILITIES), rtol=1e-12
    )


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=60)
)
@example([5e-324, -5e-324, 0.0, -0.0, 1.7e308, -1.7e308, 1.6999e308, 1.69999e308])
def test_quantile_edges_match_order_statistics(spark, values):
    sorted_values = sorted(values)
    expected = sorted(
        {sorted_values[k * (len(values) - 1) // 10] for k in range(1, 10)}
    )
    assert compute_quantile_edges(numbers(spark, values), ["x"]) == {"x": expected}


def test_median_ignores_non_finite_values_and_is_none_for_all_null_column(spark):
    rows = [(value, None) for value in (1.0, 2.0, 4.0, 10.0, None, nan, inf, inf)]
    df = create_local_dataframe(spark, rows, "x double, empty int")
    assert exact_medians(df, ["x", "empty"]) == {"x": 3.0, "empty": None}


def test_median_is_weighted_by_copies_column(spark):
    df = create_local_dataframe(
        spark, [(1.0, 1), (2.0, 1), (9.0, 3)], "x double, copies bigint"
    )
    assert exact_medians(df, ["x"]) == {"x": 9.0}


def test_wide_table_medians_and_imputed_edges_are_computed_without_unpivoting(
    spark, monkeypatch
):
    rng, num_rows = np.random.default_rng(2), 20_000
    columns = {name.replace(" ", "_"): values for name, values in DISTRIBUTIONS.items()}
    columns["extremes"] = rng.choice(
        [5e-324, -5e-324, 0.0, -0.0, 1.7e308, -1.7e308], num_rows
    )
    for name, missing_rate in (("few_gaps", 0.01), ("many_gaps", 0.6), ("empty", 1)):
        non_finite = rng.choice([nan, inf, -inf], num_rows)
        columns[name] = np.where(
            rng.random(num_rows) < missing_rate, non_finite, rng.normal(size=num_rows)
        )
    copies = rng.integers(1, 4, num_rows)
    schema = ", ".join(
        [*[f"{name} double" for name in columns], "nulls int", "copies long"]
    )
    rows = zip(*columns.values(), [None] * num_rows, copies, strict=True)
    df = create_local_dataframe(spark, rows, schema).repartition(3)

    monkeypatch.setattr(quantiles, "stack_columns", None)
    actual = medians_and_edges(df, [*columns, "nulls"], 32)
    assert list(actual) == list(columns)[:-1]
    for name, (median, edges) in actual.items():
        values = np.repeat(columns[name], copies)
        assert median == pytest.approx(
            np.median(values[np.isfinite(values)]), rel=1e-15, abs=0
        )
        imputed = np.sort(np.where(np.isfinite(values), values, median))
        assert edges == sorted(
            {imputed[k * (len(imputed) - 1) // 32] for k in range(1, 32)}
        )
