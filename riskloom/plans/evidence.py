"""Jobs that compute weight of evidence (WoE) and information value against the risk label."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.scorecard import SCORECARD_FEATURES, WEIGHT_COLUMNS
from riskloom.operators.features import with_time_features
from riskloom.operators.woe import (
    fit_bins,
    compute_information_values,
    make_bins_monotonic,
    with_woe,
)
from riskloom.plans.inputs import load_labelled_transactions
from riskloom.schemas import TRANSACTION_ID_COL
from riskloom.sources.outputs import OutputFolder
from riskloom.sources.tables import read_transactions


def woe_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each feature over the labelled rows and compute every bin's weight of evidence."""
    return fit_bins(load_labelled_transactions(spark, data_dir), *SCORECARD_FEATURES)


def woe_encode_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """WoE-encode all transactions, including unlabelled ones, and write the fitted ``bins``."""
    bins = OutputFolder(spark, output_dir)["bins"].write(woe_bins(spark, data_dir))
    transactions = with_time_features(read_transactions(spark, data_dir))
    encoded_df = with_woe(transactions, bins, *SCORECARD_FEATURES)
    return encoded_df.select(TRANSACTION_ID_COL, *WEIGHT_COLUMNS)


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by information value against the risk label."""
    return compute_information_values(woe_bins(spark, data_dir))


def monotonic_woe_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each numeric feature's decile bins until its WoE is monotonic."""
    labelled_df = load_labelled_transactions(spark, data_dir)
    return make_bins_monotonic(fit_bins(labelled_df, SCORECARD_FEATURES.numeric, ()))
