"""Jobs that create train/test splits and cross-validation folds."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models.features import Features, safe_features
from riskloom.models.training_data import FOLD, split_customers
from riskloom.operators.encoding import (
    build_dummy_features,
    get_reference_levels,
    indicator_names,
)
from riskloom.operators.imputation import fill_numeric
from riskloom.operators.leakage import flag_suspicious_correlations
from riskloom.operators.quantiles import exact_medians
from riskloom.operators.splits import (
    SPLIT,
    TRAIN,
    stratified_fold,
    count_customer_rows,
    holdout_split,
    split_summary,
    stratified_split,
)
from riskloom.plans.inputs import load_labelled_transactions
from riskloom.schemas import CUSTOMER_ID_COL, LABEL_COL, TRANSACTION_ID_COL
from riskloom.session import cached, checkpoint_dataframe, run_concurrently
from riskloom.sources.outputs import OutputFolder
from riskloom.sources.tables import read_labels, read_transactions

log = logging.getLogger(__name__)


def prepare_training_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build leakage-safe features from labelled transactions, with a customer-level split.

    Writes and returns ``training_data``. Also writes ``feature_names`` (a sanitized, unique name
    for each indicator), ``split_summary`` (customer counts, row counts and class proportions per
    split) and ``correlation_check``. Logs a warning for each training feature whose correlation
    with the label is suspiciously high.
    """
    labelled = load_labelled_transactions(spark, data_dir)
    features = safe_features(labelled)
    out = OutputFolder(spark, output_dir)
    with cached(
        labelled.select(
            TRANSACTION_ID_COL, CUSTOMER_ID_COL, LABEL_COL, *features.columns
        )
    ) as rows:
        (customers, imputed), reference_levels, dummy_features = run_concurrently(
            spark,
            [
                lambda: _split_and_impute(rows, features),
                lambda: get_reference_levels(rows, features.categorical),
                lambda: build_dummy_features(rows, features.categorical),
            ],
        )
        indicators = indicator_names(reference_levels).alias("indicators")
        training_data = out.write_all(
            training_data=imputed.select(
                TRANSACTION_ID_COL,
                CUSTOMER_ID_COL,
                LABEL_COL,
                SPLIT,
                *features.numeric,
                indicators
            ),
            feature_names=dummy_features,
            split_summary=split_summary(customers),
        )["training_data"]

    correlations = out["correlation_check"].write(
        _check_training_correlations(training_data, features)
    )
    for row in correlations.filter("suspicious").collect():
        log.warning("Feature %s correlates with the label at %.4f.", row.feature, row.r)
    return training_data


def train_correlation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the imputed numeric features with the label on the training split only."""
    labelled = load_labelled_transactions(spark, data_dir)
    features = safe_features(labelled)
    with cached(labelled.select(CUSTOMER_ID_COL, LABEL_COL, *features.numeric)) as rows:
        _, imputed = _split_and_impute(rows, features)
        return checkpoint_dataframe(_check_training_correlations(imputed, features))


def customer_holdout_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Hold out 20% of customers for testing and write ``transactions`` partitioned by split."""
    transactions = read_transactions(spark, data_dir).filter(
        F.col(CUSTOMER_ID_COL).isNotNull()
    )
    customers = checkpoint_dataframe(count_customer_rows(transactions))
    split_expr = holdout_split(customers)
    table = OutputFolder(spark, output_dir)["transactions"]
    table.write(transactions.withColumn(SPLIT, split_expr), partition_by=[SPLIT])
    return customers.withColumn(SPLIT, split_expr)


def split_summary_and_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers and rows per split and class, and compute balanced class weights."""
    customers = _load_labelled_customers(spark, data_dir)
    return split_summary(customers.withColumn(SPLIT, holdout_split(customers)))


def stratified_row_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled rows 80/20, stratified by label."""
    rows = load_labelled_transactions(spark, data_dir).select(
        TRANSACTION_ID_COL, CUSTOMER_ID_COL, LABEL_COL
    )
    return stratified_split(rows, [TRANSACTION_ID_COL]).drop("copy_no")


def customer_cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled customers to three stratified cross-validation folds."""
    customers = _load_labelled_customers(spark, data_dir)
    return customers.withColumn(FOLD, stratified_fold(customers))


def _load_labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and transaction count for each labelled customer.

    Aggregating first leaves one row per customer on both sides of the join.
    """
    labels = read_labels(spark, data_dir).filter(F.col(LABEL_COL).isin(0, 1))
    customers = count_customer_rows(read_transactions(spark, data_dir)).join(
        labels, CUSTOMER_ID_COL
    )
    return checkpoint_dataframe(
        customers.select(CUSTOMER_ID_COL, LABEL_COL, "row_count")
    )


def _split_and_impute(
    rows: DataFrame, features: Features
) -> tuple[DataFrame, DataFrame]:
    (customers, split_expr), medians = run_concurrently(
        rows.sparkSession,
        [lambda: split_customers(rows), lambda: exact_medians(rows, features.numeric)],
    )
    return customers, fill_numeric(rows, medians).withColumn(SPLIT, split_expr)


def _check_training_correlations(rows: DataFrame, features: Features) -> DataFrame:
    return flag_suspicious_correlations(
        rows.filter(F.col(SPLIT) == TRAIN), features.numeric
    )
