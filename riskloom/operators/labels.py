"""Join customer labels to rows and compute the label distribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.windows import global_window
from riskloom.operators.joins import join_lookup
from riskloom.operators.ranking import row_weight
from riskloom.schemas import CUSTOMER_ID_COL, LABEL_COL


def with_labels(df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Left join all label columns on customer ID, preserving the row count."""
    return join_lookup(df, labels_df, [CUSTOMER_ID_COL])


def filter_labelled_rows(df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Keep the rows whose customer is labelled 0 or 1, and append only the label column."""
    valid_labels_df = labels_df.filter(F.col(LABEL_COL).isin(0, 1)).select(
        CUSTOMER_ID_COL, LABEL_COL
    )
    return join_lookup(df, valid_labels_df, [CUSTOMER_ID_COL], "inner")


def label_distribution(df: DataFrame, label: str = LABEL_COL) -> DataFrame:
    """Return each class's row count and share of labelled rows. Null labels get a null share."""
    labelled_count = F.when(F.col(label).isNotNull(), F.col("row_count"))
    return (
        df.groupBy(label)
        .agg(F.sum(row_weight(df)).alias("row_count"))
        .withColumn(
            "share", labelled_count / F.sum(labelled_count).over(global_window())
        )
    )
