"""Tests for isotonic recalibration against the max-min formula for the least-squares fit."""

import random
from bisect import bisect_right

import pytest

from riskloom.plans.monitoring import recalibrate_probabilities
from tests.made_up import label, score
from tests.support import collect_by_key, write_tables


def reference_isotonic_value(labelled_scores, probability):
    thresholds = sorted({prediction for prediction, _ in labelled_scores})
    index = max(bisect_right(thresholds, probability) - 1, 0)

    def positive_rate(low, high):
        outcomes = [
            outcome
            for prediction, outcome in labelled_scores
            if low <= prediction <= high
        ]
        return sum(outcomes) / len(outcomes)

    return max(
        min(positive_rate(low, high) for high in thresholds[index:])
        for low in thresholds[: index + 1]
    )


def test_calibrated_scores_match_isotonic_reference(spark, tmp_path, as_if_large):
    rng, rows = random.Random(0), []
    for score_id in range(200):
        probability = rng.randint(2, 14) / 16
        customer = rng.choice(
            [None, *["bad" if rng.random() < probability else "good"] * 4]
        )
        rows.append(score(score_id, probability, customer, model=f"m{score_id % 2}"))
    rows += [
        score(200 + n, p, None, "m0")
        for n, p in enumerate((0.0, 0.3, 0.5 - 1e-12, 1.0))
    ]
    uncalibratable_rows = [
        score(300, 0.5, None, "other"),
        score(301, -1.0, "bad", "m0"),
        score(302, None),
    ]
    data_dir = write_tables(
        tmp_path,
        score_log=rows * 2 + uncalibratable_rows,
        risk_labels=[label("good", 0), label("bad", 1)],
    )

    scores_by_id = collect_by_key(
        recalibrate_probabilities(spark, data_dir), "score_id"
    )
    assert scores_by_id.pop(300).calibrated_probability is None and len(
        scores_by_id
    ) == len(rows)
    for row in scores_by_id.values():
        labelled_scores = [
            (other.risk_probability, other.customer_id == "bad")
            for other in scores_by_id.values()
            if other.model_name == row.model_name and other.customer_id
        ]
        assert row.calibrated_probability == pytest.approx(
            reference_isotonic_value(labelled_scores, row.risk_probability)
        )


def test_empty_score_log_produces_no_calibration_curves(spark, empty_dir, out):
    assert recalibrate_probabilities(spark, empty_dir, out.path).isEmpty()
    assert out["calibration_curves"].read().isEmpty()
