"""Jobs that evaluate served scores against the labels and monitor score and feature drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.risk import is_probability
from riskloom.functions.times import month_start
from riskloom.functions.windows import global_window
from riskloom.models.calibration import apply_curves, fit_curves
from riskloom.operators import metrics
from riskloom.operators.drift import compute_feature_drift, compute_score_drift
from riskloom.operators.labels import filter_labelled_rows
from riskloom.schemas import (
    CATEGORY_COLUMNS,
    CUSTOMER_ID_COL,
    LABEL_COL,
    MONEY_COLUMNS,
    PROBABILITY_COL,
    TIMESTAMP_COL,
)
from riskloom.sources.outputs import OutputFolder
from riskloom.sources.tables import read_labels, read_table, read_transactions

_MODEL_KEYS = ("model_name",)
_MONTH = "month_start"


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 from each model's logged scores."""
    return metrics.compute_confusion_metrics(
        _load_labelled_scores(spark, data_dir), _MODEL_KEYS
    )


def roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC-AUC and flag the best, breaking ties by ascending name."""
    ranking_window = global_window().orderBy(F.desc("roc_auc"), *_MODEL_KEYS)
    aucs = metrics.roc_auc(_load_labelled_scores(spark, data_dir), _MODEL_KEYS).drop(
        "accuracy"
    )
    return aucs.withColumn("is_best", F.row_number().over(ranking_window) == 1)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC-AUC from a histogram, with guaranteed bounds at most 0.004 apart."""
    return metrics.approximate_roc_auc(
        _load_labelled_scores(spark, data_dir), _MODEL_KEYS
    )


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's true and false positive rates and precision at every threshold."""
    return metrics.compute_roc_curve(
        _load_labelled_scores(spark, data_dir), _MODEL_KEYS
    )


def best_cutoff_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's best class-separating threshold and its Kolmogorov-Smirnov statistic."""
    return metrics.find_best_thresholds(
        _load_labelled_scores(spark, data_dir), _MODEL_KEYS
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed high-risk rate per bin."""
    return metrics.compute_calibration(
        _load_labelled_scores(spark, data_dir), _MODEL_KEYS
    )


def recalibrate_probabilities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recalibrate each model's served probabilities to match the observed high-risk rates.

    Each model's curve is fitted on the labelled customers and written to ``calibration_curves``.
    """
    fitted_curves = fit_curves(_load_labelled_scores(spark, data_dir))
    curves = OutputFolder(spark, output_dir)["calibration_curves"].write(fitted_curves)
    scores = _load_served_scores(spark, data_dir).select(
        "score_id", *_MODEL_KEYS, CUSTOMER_ID_COL, PROBABILITY_COL
    )
    return apply_curves(scores.distinct(), curves)


def monthly_model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's monthly accuracy and ROC-AUC to detect performance degradation."""
    return metrics.compute_performance_by_period(
        _load_labelled_scores(spark, data_dir, _MONTH), _MODEL_KEYS, _MONTH
    )


def score_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly population stability index of each model's scores against its first month."""
    scores = _load_served_scores(spark, data_dir).select(
        "score_id", *_MODEL_KEYS, _MONTH, PROBABILITY_COL
    )
    return compute_score_drift(scores.distinct(), _MODEL_KEYS, _MONTH)


def feature_drift_psi(
    spark: SparkSession, data_dir: str, baseline_end: str = "2025-01-01"
) -> DataFrame:
    """Compute each transaction feature's monthly population stability index against a baseline."""
    categorical_columns = (*CATEGORY_COLUMNS, "pricing_strategy")
    transactions = read_transactions(spark, data_dir)
    return compute_feature_drift(
        transactions, TIMESTAMP_COL, baseline_end, MONEY_COLUMNS, categorical_columns
    )


def _load_served_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logged scores, excluding failed scoring calls."""
    return (
        read_table(spark, data_dir, "score_log")
        .filter(is_probability(F.col(PROBABILITY_COL)))
        .withColumn(_MONTH, month_start(F.col("scored_at")))
    )


def _load_labelled_scores(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    """Load the served scores of labelled customers, deduplicating repeated log entries."""
    labelled = filter_labelled_rows(
        _load_served_scores(spark, data_dir), read_labels(spark, data_dir)
    )
    return labelled.select(
        "score_id", *_MODEL_KEYS, *keep, PROBABILITY_COL, LABEL_COL
    ).distinct()
