"""Out-of-time validation of the logistic model on held-out customers and unseen months."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.times import month_start
from riskloom.functions.windows import preceding_rows_window
from riskloom.models.families import LOGISTIC_REGRESSION
from riskloom.models.features import FeatureSpace, safe_features
from riskloom.models.layout import fit_in_parallel
from riskloom.models.training_data import FOLD, Examples, split_customers
from riskloom.models.tuning import fit_model, predict
from riskloom.operators.metrics import roc_auc
from riskloom.operators.splits import SPLIT, TRAIN
from riskloom.schemas import CUSTOMER_ID_COL, LABEL_COL, PROBABILITY_COL, TIMESTAMP_COL
from riskloom.session import create_local_dataframe, staged

MONTH = "month_start"

_RESULT_SCHEMA = (
    f"{MONTH} date, train_rows bigint, test_rows bigint, positives bigint, "
    "mean_probability double, roc_auc double"
)


def backtest_by_month(labelled_df: DataFrame, c: float = 1.0) -> DataFrame:
    """For each month, fit on training customers' earlier rows and evaluate on test customers.

    Medians, scaling, category levels and class weights are computed from the earlier rows only.
    Rows with a null timestamp are ignored. A month is skipped if it has no test rows or if the
    preceding training data does not contain both classes.
    """
    spark = labelled_df.sparkSession
    features = safe_features(labelled_df)
    month = F.col(MONTH)
    is_training = F.col(SPLIT) == TRAIN
    month_expr = month_start(F.col(TIMESTAMP_COL)).alias(MONTH)
    df = staged(
        labelled_df.select(CUSTOMER_ID_COL, LABEL_COL, month_expr, *features.columns)
    )
    df = df.withColumn(SPLIT, split_customers(df)[1]).filter(month.isNotNull())

    def fit_and_score_month(test_month: date) -> DataFrame:
        train_df = df.filter(is_training & (month < test_month)).withColumn(
            FOLD, F.lit(0)
        )
        feature_space = FeatureSpace.fit(train_df, features, standardize=True)
        examples = Examples.encode(train_df, feature_space.encoder())
        model = fit_model(LOGISTIC_REGRESSION, {"C": c}, examples)
        train_count = F.lit(examples.counts.total).cast("long").alias("train_rows")
        predictions_df = predict(model, df.filter(~is_training & (month == test_month)))
        return predictions_df.select(MONTH, train_count, LABEL_COL, PROBABILITY_COL)

    prior_class_mask = F.bit_or("classes").over(preceding_rows_window([], [MONTH]))
    months_df = (
        df.groupBy(MONTH)
        .agg(
            F.bool_or(~is_training).alias("tested"),
            F.bit_or(F.when(is_training, F.col(LABEL_COL) + 1)).alias("classes"),
        )
        .select(MONTH, F.col("tested") & (F.bit_count(prior_class_mask) == 2))
    )
    fit_jobs = [
        partial(fit_and_score_month, start)
        for start, is_usable in months_df.collect()
        if is_usable
    ]
    if not fit_jobs:
        return create_local_dataframe(spark, [], _RESULT_SCHEMA)
    scores_df = staged(reduce(DataFrame.unionByName, fit_in_parallel(spark, fit_jobs)))
    return (
        scores_df.groupBy(MONTH, "train_rows")
        .agg(
            F.count("*").alias("test_rows"),
            F.avg(PROBABILITY_COL).alias("mean_probability"),
        )
        .join(roc_auc(scores_df, [MONTH]), MONTH)
        .select(
            MONTH, "train_rows", "test_rows", "positives", "mean_probability", "roc_auc"
        )
    )
