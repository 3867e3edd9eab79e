"""Audit reports for class-balanced logistic regression on standardized features."""

from statistics import fmean

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import softplus
from riskloom.models.families import LOGISTIC_REGRESSION
from riskloom.models.features import FeatureSpace, safe_features
from riskloom.models.training_data import FOLD, Examples
from riskloom.models.tuning import cross_validate
from riskloom.operators.splits import hashed_fold
from riskloom.schemas import LABEL_COL
from riskloom.session import cached, create_local_dataframe

_CONVERGENCE_TOLERANCE = 1e-9


def logistic_coefficients(labelled_df: DataFrame, c: float = 1.0) -> DataFrame:
    """Return each term's coefficient and the final objective; empty if either class is missing.

    The objective is half the sum of squared coefficients (excluding the intercept) plus ``c`` times
    the weighted log loss. It is recomputed from the data rather than taken from the optimizer.
    """
    spark = labelled_df.sparkSession
    schema = "term string, coefficient double, objective double"
    feature_space, examples = _standardized_examples(labelled_df)
    if not examples.counts.has_both:
        return create_local_dataframe(spark, [], schema)

    model = LOGISTIC_REGRESSION.fit({"C": c}, examples, tol=_CONVERGENCE_TOLERANCE)
    log_odds = vector_to_array(F.col("rawPrediction"))[1]
    loss = F.sum(F.col("weight") * (softplus(log_odds) - F.col("label") * log_odds))
    weighted_df = examples.weighted(*LOGISTIC_REGRESSION.class_weights(examples.counts))
    coefficients = model.coefficients.toArray()
    objective = (
        coefficients @ coefficients / 2
        + c * model.transform(weighted_df).agg(loss).first()[0]
    )
    terms = zip(
        ["intercept", *feature_space.names],
        [model.intercept, *coefficients],
        strict=True,
    )
    return create_local_dataframe(spark, [(*term, objective) for term in terms], schema)


def logistic_grid_report(labelled_df: DataFrame) -> DataFrame:
    """Report held-out ROC-AUC per ``c`` and fold; ties in mean AUC go to the smallest ``c``."""
    _, examples = _standardized_examples(labelled_df)
    aucs_by_c = {
        settings["C"]: aucs
        for settings, aucs in cross_validate(LOGISTIC_REGRESSION, examples)
    }
    best_c = max(sorted(aucs_by_c), key=lambda c: fmean(aucs_by_c[c]))
    rows = []
    for c, aucs in aucs_by_c.items():
        for fold, auc in enumerate(aucs):
            split_sizes = [split.counts.total for split in examples.hold_out(fold)]
            rows.append((c, fold, *split_sizes, auc, fmean(aucs), c == best_c))
    schema = (
        "c double, fold int, train_rows bigint, held_out_rows bigint, "
        "roc_auc double, mean_auc double, is_best boolean"
    )
    return create_local_dataframe(labelled_df.sparkSession, rows, schema)


def _standardized_examples(labelled_df: DataFrame) -> tuple[FeatureSpace, Examples]:
    features = safe_features(labelled_df)
    with cached(
        labelled_df.select(hashed_fold().alias(FOLD), LABEL_COL, *features.columns)
    ) as df:
        feature_space = FeatureSpace.fit(df, features, standardize=True)
        return feature_space, Examples.encode(df, feature_space.encoder())
