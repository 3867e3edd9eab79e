"""Evaluate predicted risk probabilities against labels for any number of models at once.

The input has ``risk_probability``, ``is_high_risk`` and the ``by`` grouping columns, which must
not be null. If a ``copies`` column is present, it is used as the row weight.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.functions.bins import probability_bin
from riskloom.functions.numbers import ratio_or_zero, sum_or_zero
from riskloom.functions.risk import DECISION_THRESHOLD
from riskloom.functions.windows import preceding_rows_window
from riskloom.operators.joins import join_lookup
from riskloom.operators.pair_passes import COUNTS, count_pairs, cut_scores
from riskloom.operators.ranking import (
    BLOCK,
    row_weight,
    in_range_blocks,
    latest_per_key,
    with_preceding_totals,
)
from riskloom.schemas import LABEL_COL, PROBABILITY_COL
from riskloom.session import SEED, checkpoint_dataframe, measure_json_bytes

METRIC_NAMES = ("accuracy", "precision", "recall", "f1_score", "roc_auc")

_AUC_BINS = 4096

_SCORES_WORTH_PACKING = 1_000_000
_SCORES_PER_BLOCK = 2_000_000
_SAMPLED_PER_BLOCK = 200


def compute_confusion_metrics(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion matrix counts, accuracy, precision, recall and F1.

    A metric with a zero denominator is 0. A probability of exactly 0.5 predicts class 0,
    matching the classifier's own prediction.
    """
    predicted_positive = F.col(PROBABILITY_COL) > DECISION_THRESHOLD
    actual_positive = F.col(LABEL_COL) == 1
    conditions = {
        "tp": predicted_positive & actual_positive,
        "fp": predicted_positive & ~actual_positive,
        "tn": ~predicted_positive & ~actual_positive,
        "fn": ~predicted_positive & actual_positive,
    }
    tp, fp, tn, fn = map(F.col, conditions)
    return (
        scores.groupBy(*by)
        .agg(
            *[
                _count_rows_where(scores, condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
        .withColumns(
            {
                "accuracy": ratio_or_zero(tp + tn, tp + fp + tn + fn),
                "precision": ratio_or_zero(tp, tp + fp),
                "recall": ratio_or_zero(tp, tp + fn),
                "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
            }
        )
    )


def roc_auc(scores: DataFrame, by: Sequence[str] = (), size: int = 0) -> DataFrame:
    """Compute exact ROC-AUC and ``accuracy``. Ties count as half; AUC is 0 if a class is missing.

    Scores are aggregated by distinct value and range-partitioned into blocks. Positive-negative
    pairs are counted within each block, then across blocks using one summary row per block. The
    counts are decimals because the number of pairs can overflow a 64-bit integer.

    Pass the approximate row count as ``size`` when the scores are grouped, have no nulls and are
    cheap to scan twice. Large inputs are then shuffled as packed arrays instead of rows, with the
    same result.
    """
    use_packed = by and size > _SCORES_WORTH_PACKING
    block_counts = (
        _count_pairs_per_block_packed(scores, by, size)
        if use_packed
        else _count_pairs_per_block(scores, by)
    )
    return _merge_score_ranges(block_counts, by, BLOCK, "right").select(
        *by,
        "positives",
        "negatives",
        _auc_from_pair_counts(F.col("half_wins")).alias("roc_auc"),
        ratio_or_zero(F.col("right"), F.col("positives") + F.col("negatives")).alias(
            "accuracy"
        ),
    )


def approximate_roc_auc(
    scores: DataFrame, by: Sequence[str], max_width: float = 0.004
) -> DataFrame:
    """Estimate ROC-AUC from a fixed histogram, with guaranteed bounds at most ``max_width`` apart.

    Only pairs within the same bin have an unknown order. The lower bound treats them all as
    discordant and the upper bound as concordant. Groups whose scores are concentrated in too few
    bins to satisfy ``max_width`` fall back to the exact computation.
    """
    probability = F.col(PROBABILITY_COL)
    all_tied = F.min(probability) == F.max(probability)
    pair_count = _pair_count("positives", "negatives")
    histogram = (
        scores.groupBy(*by, F.floor(probability * _AUC_BINS).alias("bin"))
        .agg(*_class_counts(scores), all_tied.alias("all_tied"))
        .withColumn("half_wins", F.when(F.col("all_tied"), pair_count).otherwise(0))
        .withColumn("open_pairs", F.when(F.col("all_tied"), 0).otherwise(pair_count))
    )
    unresolved_pair_weights = {"auc_estimate": 1, "auc_low": 0, "auc_high": 2}
    estimates = checkpoint_dataframe(
        _merge_score_ranges(histogram, by, "bin", "open_pairs").select(
            *by,
            "positives",
            "negatives",
            *[
                _auc_from_pair_counts(
                    F.col("half_wins") + weight * F.col("open_pairs")
                ).alias(name)
                for name, weight in unresolved_pair_weights.items()
            ],
        )
    )
    within_tolerance = F.col("auc_high") - F.col("auc_low") < max_width
    fallback_keys = estimates.filter(~within_tolerance).select(*by)
    lookup_bytes = measure_json_bytes(fallback_keys)
    if not lookup_bytes:
        return estimates
    exact_auc = roc_auc(
        join_lookup(scores, fallback_keys, by, "inner", lookup_bytes=lookup_bytes), by
    ).select(
        *by,
        "positives",
        "negatives",
        *[F.col("roc_auc").alias(name) for name in unresolved_pair_weights],
    )
    return estimates.filter(within_tolerance).unionByName(exact_auc)


def compute_roc_curve(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ROC curve points, using each distinct probability as an inclusive threshold."""
    cumulative_counts = with_preceding_totals(
        _count_per_probability(scores, by),
        by,
        [F.desc(PROBABILITY_COL)],
        {"positives_above": F.col("positives"), "negatives_above": F.col("negatives")},
    )
    total_exprs = [
        F.sum(name).alias(f"all_{name}") for name in ("positives", "negatives")
    ]
    totals = checkpoint_dataframe(cumulative_counts.groupBy(*by).agg(*total_exprs))
    tp = F.col("positives_above") + F.col("positives")
    fp = F.col("negatives_above") + F.col("negatives")
    return join_lookup(
        cumulative_counts, totals, by, "inner", measure_json_bytes(totals)
    ).select(
        *by,
        F.col(PROBABILITY_COL).alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        ratio_or_zero(tp, F.col("all_positives")).alias("tpr"),
        ratio_or_zero(fp, F.col("all_negatives")).alias("fpr"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
    )


def find_best_thresholds(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the point on each ROC curve that maximizes TPR minus FPR.

    That maximum is the Kolmogorov-Smirnov statistic ``ks``. Ties go to the highest threshold.
    """
    curve = compute_roc_curve(scores, by).withColumn("ks", F.col("tpr") - F.col("fpr"))
    with_rounded_ks = curve.withColumn("lead", F.rint(F.col("ks") * 1e12))
    return latest_per_key(with_rounded_ks, by, ["lead", "threshold"]).drop("lead")


def compute_calibration(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute mean probability, observed rate and Brier score per probability bin of width 0.1."""
    probability = F.col(PROBABILITY_COL)
    label = F.col(LABEL_COL)
    weight = row_weight(scores)

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    return scores.groupBy(*by, probability_bin(probability).alias("band")).agg(
        F.sum(weight).alias("scores"),
        F.sum(weight * label).alias("positives"),
        weighted_mean(probability).alias("mean_probability"),
        weighted_mean(label).alias("observed_rate"),
        weighted_mean((probability - label) * (probability - label)).alias("brier"),
    )


def compute_performance_by_period(
    scores: DataFrame, by: Sequence[str], period: str
) -> DataFrame:
    """Compute accuracy, ROC-AUC and the change from baseline AUC for each period.

    The baseline is the first period that contains both classes.
    """
    auc = F.when(F.least("positives", "negatives") > 0, F.col("roc_auc"))
    baseline_auc = F.first(auc, ignorenulls=True).over(
        Window.partitionBy(*by).orderBy(period)
    )
    return roc_auc(scores, [*by, period]).select(
        *by,
        period,
        (F.col("positives") + F.col("negatives")).alias("scores"),
        "positives",
        "accuracy",
        "roc_auc",
        (auc - baseline_auc).alias("auc_change"),
    )


def _count_rows_where(scores: DataFrame, condition: Column) -> Column:
    return sum_or_zero(F.when(condition, row_weight(scores)))


def _class_counts(scores: DataFrame) -> list[Column]:
    return [
        _count_rows_where(scores, F.col(LABEL_COL) == 1).alias("positives"),
        _count_rows_where(scores, F.col(LABEL_COL) == 0).alias("negatives"),
    ]


def _count_per_probability(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    return scores.groupBy(*by, PROBABILITY_COL).agg(*_class_counts(scores))


def _count_pairs_per_block(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    blocks = in_range_blocks(_count_per_probability(scores, by), [*by, PROBABILITY_COL])
    true_positives = F.when(
        F.col(PROBABILITY_COL) > DECISION_THRESHOLD, F.col("positives")
    )
    score_counts = blocks.withColumns(
        {
            "half_wins": _pair_count("positives", "negatives"),
            "right": F.coalesce(true_positives, "negatives"),
        }
    )
    return _merge_score_ranges(score_counts, [*by, BLOCK], PROBABILITY_COL, "right")


def _count_pairs_per_block_packed(
    scores: DataFrame, by: Sequence[str], size: int
) -> DataFrame:
    """Count pairs like ``_count_pairs_per_block``, but shuffle the scores as packed arrays.

    Block boundaries are estimated from a sample. They affect only where a pair is counted, not
    the final result.
    """
    num_blocks = max(
        scores.sparkSession.sparkContext.defaultParallelism, size // _SCORES_PER_BLOCK
    )
    sample = scores.select(PROBABILITY_COL).sample(
        min(1.0, num_blocks * _SAMPLED_PER_BLOCK / size), SEED
    )
    boundaries = sample.approxQuantile(
        PROBABILITY_COL, [n / num_blocks for n in range(num_blocks)], 0.1 / num_blocks
    )
    count_exprs = [
        F.when(F.col(LABEL_COL) == label, row_weight(scores)).otherwise(0).alias(name)
        for name, label in (("_positives", 1), ("_negatives", 0))
    ]
    key_schema = scores.select(*by, F.lit(0).cast("long").alias(BLOCK)).schema
    packed_schema, counts_schema = (
        StructType([*key_schema, *StructType.fromDDL(ddl)])
        for ddl in ("piece binary", COUNTS)
    )
    return (
        scores.select(*by, F.col(PROBABILITY_COL).alias("_score"), *count_exprs)
        .mapInArrow(partial(cut_scores, list(by), BLOCK, boundaries), packed_schema)
        .repartition(num_blocks, *by, BLOCK)
        .groupBy(*by, BLOCK)
        .applyInArrow(
            lambda block: count_pairs(DECISION_THRESHOLD, block), counts_schema
        )
    )


def _pair_count(left: str, right: str) -> Column:
    return F.col(left).cast("decimal(18,0)") * F.col(right).cast("decimal(18,0)")


def _merge_score_ranges(
    range_counts: DataFrame, by: Sequence[str], order: str, *extra_cols: str
) -> DataFrame:
    """Merge the counts of ascending score ranges.

    Each positive forms a concordant pair with every negative in a lower range.
    """
    preceding_negatives = F.coalesce(
        F.sum("negatives").over(preceding_rows_window(by, [order])), F.lit(0)
    )
    return (
        range_counts.withColumn("earlier", preceding_negatives)
        .withColumn(
            "half_wins", F.col("half_wins") + 2 * _pair_count("positives", "earlier")
        )
        .groupBy(*by)
        .agg(
            *[
                sum_or_zero(c).alias(c)
                for c in ("positives", "negatives", "half_wins", *extra_cols)
            ]
        )
    )


def _auc_from_pair_counts(half_wins: Column) -> Column:
    doubled_pair_count = 2 * _pair_count("positives", "negatives")
    return ratio_or_zero(half_wins.cast("double"), doubled_pair_count.cast("double"))
