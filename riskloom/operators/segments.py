"""RFM customer segmentation and the proxy risk label derived from it.

No loan default labels are available, so the least engaged segment is used as a proxy for high risk.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.windows import global_window
from riskloom.operators.rfm import RFM_COLUMNS, compute_rfm_as_of
from riskloom.schemas import CUSTOMER_ID_COL, LABEL_COL, TABLE_SCHEMAS
from riskloom.session import collect_bounded, create_local_dataframe

CLUSTER = "cluster_id"

_MAX_SEGMENTS = 1_000


class Segment(NamedTuple):
    """A cluster centroid in unscaled RFM units, with per-feature scales for computing distances."""

    cluster_id: int
    center: tuple[float, ...]
    scales: tuple[float, ...]

    def squared_distance(self, get_feature: Callable[[str], Column]) -> Column:
        """Return the scaled squared Euclidean distance to the centroid.

        A null feature is treated as 0 and a zero scale as 1.
        """
        scaled_diffs = [
            (F.coalesce(get_feature(name), F.lit(0)) - center) / (scale or 1.0)
            for name, center, scale in zip(
                RFM_COLUMNS, self.center, self.scales, strict=True
            )
        ]
        return sum(diff * diff for diff in scaled_diffs)


@dataclass(frozen=True)
class Segmentation:
    """A fitted clustering model. Cluster assignment is a column expression and needs no join."""

    segments: tuple[Segment, ...]

    @classmethod
    def from_table(cls, centers_df: DataFrame) -> "Segmentation":
        """Load the model from a DataFrame with the ``segment_centers`` schema."""
        segments = [
            Segment(
                row[CLUSTER],
                tuple(row[name] for name in RFM_COLUMNS),
                tuple(row[f"{name}_scale"] for name in RFM_COLUMNS),
            )
            for row in collect_bounded(centers_df, _MAX_SEGMENTS, "segments")
        ]
        return cls(tuple(sorted(segments)))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a DataFrame that ``from_table`` can load."""
        rows = [
            (cluster_id, *center, *scales)
            for cluster_id, center, scales in self.segments
        ]
        return create_local_dataframe(spark, rows, TABLE_SCHEMAS["segment_centers"])

    def nearest(self, get_feature: Callable[[str], Column] = F.col) -> Column:
        """Return a struct of the nearest segment's ``squared_distance`` and ``cluster_id``.

        Ties are broken by the lowest cluster ID.
        """
        candidates = [
            F.struct(
                segment.squared_distance(get_feature).alias("squared_distance"),
                F.lit(segment.cluster_id).cast("long").alias(CLUSTER),
            )
            for segment in self.segments
        ]
        null_struct = F.lit(None).cast(
            f"struct<squared_distance: double, {CLUSTER}: bigint>"
        )
        return F.least(null_struct, *candidates) if candidates else null_struct

    def assign(self, customers_df: DataFrame) -> DataFrame:
        """Append each customer's ``cluster_id``."""
        return customers_df.withColumn(CLUSTER, self.nearest()[CLUSTER])


def profile_segments(assignments_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute mean RFM and a risk score per non-empty segment, and flag the riskiest as high risk.

    The score increases with higher recency and lower frequency and monetary value, each normalized
    by its maximum across segments. A segment with a null score is never flagged. ``extra_aggs``
    are additional per-segment aggregates.
    """
    all_segments = global_window()
    recency, frequency, monetary = (
        F.try_divide(f"mean_{name}", F.max(f"mean_{name}").over(all_segments))
        for name in RFM_COLUMNS
    )
    mean_exprs = [F.avg(name).alias(f"mean_{name}") for name in RFM_COLUMNS]
    risk_rank = F.row_number().over(
        all_segments.orderBy(F.desc_nulls_last("risk_score"), CLUSTER)
    )
    return (
        assignments_df.filter(F.col(CLUSTER).isNotNull())
        .groupBy(CLUSTER)
        .agg(F.count("*").alias("customers"), *mean_exprs, *extra_aggs)
        .withColumn("risk_score", recency + (1 - frequency) + (1 - monetary))
        .withColumn(
            LABEL_COL, ((risk_rank == 1) & F.col("risk_score").isNotNull()).cast("int")
        )
    )


def compute_review_agreement(
    assignments_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Return each segment's proxy label and the share of reviewed customers whose label matches."""
    reviews_df = labels_df.filter(F.col(LABEL_COL).isin(0, 1)).select(
        CUSTOMER_ID_COL, F.col(LABEL_COL).alias("review")
    )
    observed_rate = F.col("observed_rate")
    return profile_segments(
        assignments_df.join(reviews_df, CUSTOMER_ID_COL, "left"),
        F.count("review").alias("reviewed"),
        F.avg("review").alias("observed_rate"),
    ).select(
        *(CLUSTER, LABEL_COL, "customers", "reviewed", "observed_rate"),
        F.when(F.col(LABEL_COL) == 1, observed_rate)
        .otherwise(1 - observed_rate)
        .alias("agreement"),
    )


def assign_proxy_labels(assignments_df: DataFrame, profile_df: DataFrame) -> DataFrame:
    """Label each customer 1 if ``profile_df`` flags their segment as high risk, otherwise 0."""
    high_risk_row = profile_df.filter(F.col(LABEL_COL) == 1).select(CLUSTER).first()
    is_high_risk = (
        F.col(CLUSTER) == high_risk_row[CLUSTER] if high_risk_row else F.lit(False)
    )
    return assignments_df.select(
        CUSTOMER_ID_COL, CLUSTER, is_high_risk.cast("int").alias(LABEL_COL)
    )


def count_segment_transitions(
    transactions_df: DataFrame,
    segmentation: Segmentation,
    start: datetime | str,
    end: datetime | str,
) -> DataFrame:
    """Count customers by their segments at ``start`` and ``end``.

    Only customers with a transaction before ``start`` are included.
    """
    start_rfm = F.col("known")[0]
    end_rfm = F.col("known")[1]
    from_cluster_size = F.sum("customers").over(Window.partitionBy("from_cluster"))
    return (
        compute_rfm_as_of(transactions_df, [start, end])
        .filter(start_rfm.isNotNull() & F.lit(bool(segmentation.segments)))
        .groupBy(
            segmentation.nearest(start_rfm.getField)[CLUSTER].alias("from_cluster"),
            segmentation.nearest(end_rfm.getField)[CLUSTER].alias("to_cluster"),
        )
        .agg(F.count("*").alias("customers"))
        .withColumn("share", F.col("customers") / from_cluster_size)
    )
