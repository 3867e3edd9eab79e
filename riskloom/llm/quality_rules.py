"""Filter documents for quality using two fixed rules and boosted trees over text statistics.

The trees replace a list of hand-tuned thresholds. Monotonic constraints keep them just as
predictable: more symbols, uppercase text or repetition can never raise a document's score.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import sigmoid
from riskloom.llm.monotone_trees import BoostingSettings, NodeArrays, fit_monotone_trees
from riskloom.llm.sampling import binary_labels, sample_features
from riskloom.llm.text_statistics import FEATURES, compute_text_statistics
from riskloom.session import staged

# The score is non-increasing (-1) or non-decreasing (1) in these features; others are unconstrained.
MONOTONE_CONSTRAINTS = {
    "symbol_share": -1,
    "capital_share": -1,
    "distinct_share": 1,
    "echo_share": -1,
    "repeat_share": -1,
    "dup_line_share": -1,
}


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_training_rows: int = 20_000,
    boosting: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Return each document's statistics, ``base_failed``, ``quality_score`` and ``kept`` flag.

    A document fails the base rules if it is too short (including null and empty texts) or too
    repetitive. Otherwise it is kept if it scores at least 0.5. The trees are fitted on at most
    ``max_training_rows`` labelled documents, sampled by id hash; without labels every score is 0.5.
    The texts are read once.
    """
    text_stats = staged(compute_text_statistics(docs))
    sample = sample_features(
        text_stats,
        binary_labels(labels, label_column),
        list(FEATURES),
        max_training_rows,
    )
    directions = np.array([MONOTONE_CONSTRAINTS.get(name, 0) for name in FEATURES])
    trees = fit_monotone_trees(*sample, directions, boosting)

    num_words = F.col("n_words")
    base_failed = (num_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * num_words
    )
    return (
        text_stats.withColumns(
            {"base_failed": base_failed, "log_odds": _log_odds(trees)}
        )
        .withColumn("quality_score", sigmoid(F.col("log_odds")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("log_odds") >= 0))
        .drop("log_odds")
    )


def _log_odds(trees: NodeArrays) -> Column:
    @F.arrow_udf("double")
    def predict_log_odds(features: pa.Array) -> pa.Array:
        return pa.array(
            trees.log_odds(features.flatten().to_numpy().reshape(-1, len(FEATURES)))
        )

    return predict_log_odds(F.array(*FEATURES))
