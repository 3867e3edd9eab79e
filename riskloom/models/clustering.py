"""Cluster customers by standardized recency, frequency and monetary value."""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.models.kmeans_passes import DRAW_SCHEMA, draw_centers, sum_clusters
from riskloom.models.layout import repartition_deterministically
from riskloom.operators.rfm import RFM_COLUMNS
from riskloom.operators.scaling import Scaling, scaled_columns, fit_standard_scalings
from riskloom.operators.segments import CLUSTER, Segment, Segmentation
from riskloom.schemas import CUSTOMER_ID_COL
from riskloom.session import SEED, checkpoint_dataframe, create_local_dataframe

SEGMENTS = 3
RESTARTS = 16

_MAX_ITERATIONS = 300

# A run has converged once an iteration's relative cost reduction falls below this threshold.
_TOLERANCE = 2e-5


def rfm_scalings(customers_df: DataFrame) -> dict[str, Scaling]:
    """Fit standard scaling for each RFM column, treating missing values as 0."""
    return fit_standard_scalings(customers_df.fillna(0, list(RFM_COLUMNS)), RFM_COLUMNS)


def with_standardized_rfm(
    customers_df: DataFrame, scalings: Mapping[str, Scaling]
) -> DataFrame:
    """Append ``recency_z``, ``frequency_z`` and ``monetary_z``."""
    return customers_df.fillna(0, list(RFM_COLUMNS)).select(
        "*", *scaled_columns(scalings, "z")
    )


def fit_segmentations(
    customers_df: DataFrame,
    scalings: Mapping[str, Scaling],
    sizes: Sequence[int] = (SEGMENTS,),
    restarts: int = RESTARTS,
    seed: int = SEED,
) -> dict[int, Segmentation]:
    """Fit k-means++ with multiple restarts and keep the lowest-cost run for each k in ``sizes``.

    All runs for all k share each pass over the data. Segments are numbered by centroid, most
    recently active first, so their IDs do not depend on which run is selected. A result has fewer
    than k segments only if there are fewer than k distinct customer points.
    """
    row_count = customers_df.count()
    if row_count == 0:
        return {k: Segmentation(()) for k in sizes}
    scaled_df = with_standardized_rfm(
        repartition_deterministically(customers_df, [CUSTOMER_ID_COL], row_count),
        scalings,
    )
    points_df = checkpoint_dataframe(
        scaled_df.select(*[f"{name}_z" for name in RFM_COLUMNS])
    )

    initial_centers = _seed_centers(points_df, max(sizes), restarts, seed)
    results = _run_lloyd(
        points_df, [centers[:k] for k in sizes for centers in initial_centers]
    )
    best_results = [
        min(results[start : start + restarts])
        for start in range(0, len(results), restarts)
    ]
    return {
        k: _to_segmentation(centers, scalings)
        for k, (_, centers) in zip(sizes, best_results, strict=True)
    }


def cluster_costs(
    customers_df: DataFrame,
    scalings: Mapping[str, Scaling],
    segmentations: Mapping[int, Segmentation],
) -> DataFrame:
    """Compute each cluster's standardized centroid, size and sum of squared distances in one pass.

    Values of k with too few distinct customer points are omitted.
    """
    assignments = [
        F.struct(F.lit(k).alias("k"), segmentation.nearest().alias("nearest"))
        for k, segmentation in segmentations.items()
    ]
    costs_df = (
        customers_df.select(F.inline(F.array(*assignments)))
        .groupBy("k", F.col("nearest")[CLUSTER].cast("int").alias(CLUSTER))
        .agg(
            F.count("*").alias("customers"),
            F.sum("nearest.squared_distance").alias("cost"),
        )
    )
    segments_by_k = {
        k: model.segments
        for k, model in segmentations.items()
        if len(model.segments) == k
    }
    centers_df = create_local_dataframe(
        customers_df.sparkSession,
        [
            (k, cluster_id, *center)
            for k in segments_by_k
            for cluster_id, center, _ in segments_by_k[k]
        ],
        f"k int, {CLUSTER} int, " + ", ".join(f"{name} double" for name in RFM_COLUMNS),
    )
    return costs_df.join(centers_df, ["k", CLUSTER]).select(
        "k", CLUSTER, *scaled_columns(scalings, "z"), "customers", "cost"
    )


def _seed_centers(
    points_df: DataFrame, k: int, restarts: int, seed: int
) -> list[np.ndarray]:
    """Sample up to ``k`` distinct initial centers per restart; smaller k values use a prefix."""
    centers_by_run = dict.fromkeys(
        range(restarts), np.empty((0, len(points_df.columns)))
    )
    for _ in range(k):
        candidates_df = points_df.mapInArrow(
            partial(draw_centers, runs=centers_by_run, seed=seed), DRAW_SCHEMA
        )
        new_centers = (
            candidates_df.groupBy("run").agg(F.min_by("point", "delay")).collect()
        )
        centers_by_run = centers_by_run | {
            run: np.vstack([centers_by_run[run], point]) for run, point in new_centers
        }
    return list(centers_by_run.values())


def _run_lloyd(
    points_df: DataFrame, initial_centers: list[np.ndarray]
) -> list[tuple[float, list[list[float]]]]:
    """Apply Lloyd's algorithm to all runs at once and return each run's cost and sorted centers."""
    columns = points_df.columns
    coordinate_schema = ", ".join(f"{name} double" for name in columns)
    schema = f"run long, cluster long, size long, cost double, {coordinate_schema}"
    active_runs = dict(enumerate(initial_centers))
    results = {}
    for _ in range(_MAX_ITERATIONS):
        partial_sums_df = points_df.mapInArrow(
            partial(sum_clusters, runs=active_runs, names=columns), schema
        )
        nonempty_df = (
            partial_sums_df.groupBy("run", "cluster")
            .sum("size", "cost", *columns)
            .filter("`sum(size)` > 0")
        )
        cluster_stats = np.array(sorted(nonempty_df.collect()))
        previous_runs = active_runs
        active_runs = {}
        for run, centers in previous_runs.items():
            _, cluster_ids, counts, costs, *coordinate_sums = cluster_stats[
                cluster_stats[:, 0] == run
            ].T
            new_centers = np.column_stack(coordinate_sums) / counts[:, None]
            cost_reduction = counts @ (
                (new_centers - centers[cluster_ids.astype(int)]) ** 2
            ).sum(axis=1)
            results[run] = costs.sum() - cost_reduction, sorted(new_centers.tolist())
            if cost_reduction > _TOLERANCE * costs.sum() > 0:
                active_runs[run] = new_centers
        if not active_runs:
            break
    return [results[run] for run in range(len(initial_centers))]


def _to_segmentation(
    centers: Sequence[Sequence[float]], scalings: Mapping[str, Scaling]
) -> Segmentation:
    ordered_scalings = [scalings[name] for name in RFM_COLUMNS]
    segments = [
        Segment(
            cluster_id,
            tuple(
                scaling.center + z * scaling.scale
                for z, scaling in zip(center, ordered_scalings, strict=True)
            ),
            tuple(scaling.scale for scaling in ordered_scalings),
        )
        for cluster_id, center in enumerate(centers)
    ]
    return Segmentation(tuple(segments))
