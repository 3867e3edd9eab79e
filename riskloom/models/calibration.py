"""Calibrate served probabilities with exact isotonic regression, for multiple models at once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.models.isotonic import pool_violators
from riskloom.schemas import LABEL_COL, PROBABILITY_COL

MODEL = "model_name"
CALIBRATED = "calibrated_probability"

_RANGE_JOIN_BINS = 1024


def fit_curves(labelled_scores_df: DataFrame) -> DataFrame:
    """Fit a non-decreasing step function per model; each step covers ``[lowest, next_lowest)``.

    The first step has no lower bound and the last has no upper bound. Pool adjacent violators
    (PAVA) first runs in parallel on range partitions of the distinct probabilities, so only the
    few remaining pools are shuffled to a single task per model for the final merge.
    """
    points_df = labelled_scores_df.groupBy(MODEL, PROBABILITY_COL).agg(
        F.sum(LABEL_COL).alias("positives"), F.count("*").alias("scores")
    )

    def pool_within_partitions(partitioned_df: DataFrame) -> DataFrame:
        sorted_df = partitioned_df.sortWithinPartitions(MODEL, PROBABILITY_COL)
        return sorted_df.mapInArrow(pool_violators, partitioned_df.schema)

    steps_df = pool_within_partitions(
        pool_within_partitions(
            points_df.repartitionByRange(MODEL, PROBABILITY_COL)
        ).repartition(MODEL)
    )
    step_window = Window.partitionBy(MODEL).orderBy(PROBABILITY_COL)
    return steps_df.select(
        MODEL,
        F.when(F.row_number().over(step_window) > 1, F.col(PROBABILITY_COL)).alias(
            "lowest"
        ),
        F.lead(PROBABILITY_COL).over(step_window).alias("next_lowest"),
        (F.col("positives") / F.col("scores")).alias(CALIBRATED),
        "scores",
    )


def apply_curves(scores_df: DataFrame, curves_df: DataFrame) -> DataFrame:
    """Append ``calibrated_probability``, which is null for a model without a curve.

    Each step is exploded into the narrow probability bins it overlaps. This turns the range join
    into an equi-join that typically checks only one or two steps per row.
    """

    def to_bin(probability: Column) -> Column:
        return F.floor(probability * _RANGE_JOIN_BINS)

    lower_bound = F.col("lowest")
    upper_bound = F.col("next_lowest")
    probability = F.col(PROBABILITY_COL)
    steps_df = curves_df.fillna(
        {"lowest": 0.0, "next_lowest": 1 + 1 / _RANGE_JOIN_BINS}
    ).select(
        F.col(MODEL).alias("curve"),
        F.explode(F.sequence(to_bin(lower_bound), to_bin(upper_bound))).alias("band"),
        lower_bound,
        upper_bound,
        CALIBRATED,
    )
    keys_match = (F.col(MODEL) == F.col("curve")) & (
        to_bin(probability) == F.col("band")
    )
    join_condition = (
        keys_match & (probability >= lower_bound) & (probability < upper_bound)
    )
    return scores_df.join(steps_df, join_condition, "left").select(
        *scores_df.columns, CALIBRATED
    )
