"""Tests for Shapley values, the credit score scale and the side outputs of scoring."""

from functools import cache
from itertools import pairwise, permutations
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from riskloom.functions.risk import credit_score
from riskloom.schemas import REQUEST_FIELDS


def expected_tree_prediction(nodes, tree_id, node_id, request, known_features):
    """Traverse a tree, averaging both branches at splits on features not in ``known_features``."""
    node = nodes[tree_id, node_id]
    children = [nodes.get((tree_id, 2 * node_id + branch)) for branch in (0, 1)]
    if (
        node["feature"] not in REQUEST_FIELDS
        or node["threshold"] is None
        or None in children
    ):
        return node["risk_share"]
    if node["feature"] in known_features:
        branch = request[node["feature"]] > node["threshold"]
        return expected_tree_prediction(
            nodes, tree_id, 2 * node_id + branch, request, known_features
        )
    predictions = [
        expected_tree_prediction(
            nodes, tree_id, child["node_no"], request, known_features
        )
        for child in children
    ]
    row_counts = [child["train_rows"] for child in children]
    return fmean(predictions, row_counts if min(row_counts) > 0 else None)


def brute_force_shapley_values(nodes, request):
    """Return the base value and each feature's mean marginal contribution over all permutations."""
    tree_ids = [tree_id for tree_id, node_id in nodes if node_id == 1]

    @cache
    def evaluate_coalition(coalition):
        return fmean(
            expected_tree_prediction(nodes, tree_id, 1, request, coalition)
            for tree_id in tree_ids
        )

    contributions = {name: [] for name in REQUEST_FIELDS}
    for permutation in permutations(REQUEST_FIELDS):
        for position, name in enumerate(permutation):
            coalition = frozenset(permutation[:position])
            contributions[name].append(
                evaluate_coalition(coalition | {name}) - evaluate_coalition(coalition)
            )
    return evaluate_coalition(frozenset()), {
        name: fmean(values) for name, values in contributions.items()
    }


def test_credit_score_decreases_as_risk_increases(spark):
    scored_df = spark.range(1001).select("id", credit_score(F.col("id") / 1000))
    scores = [score for _, score in sorted(scored_df.collect())]
    assert (scores[0], scores[230], scores[1000]) == (850, 720, 300)
    assert all(safer >= riskier for safer, riskier in pairwise(scores))
    assert all(scores[i] > scores[i + 50] for i in range(50, 901))
