"""Tests for customer segmentation and proxy labels against a reference k-means++ implementation."""

import numpy as np
import pytest

from riskloom.models.clustering import _run_lloyd
from riskloom.operators.rfm import RFM_COLUMNS
from riskloom.operators.segments import Segmentation
from riskloom.plans import labelling
from riskloom.plans.features import customer_rfm
from riskloom.plans.features_sql import CUSTOMER_RFM
from riskloom.session import create_local_dataframe
from tests import brute_force
from tests.made_up import make_transaction
from tests.support import assert_same_rows, run_sql, write_tables

STANDARDIZED_COLUMNS = [f"{name}_z" for name in RFM_COLUMNS]

parametrize_datasets = pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])


def load_customers_and_points(data_dir):
    customers_pdf = (
        run_sql(data_dir, CUSTOMER_RFM)
        .to_pandas()
        .set_index("customer_id")
        .sort_index()
    )
    return customers_pdf, brute_force.standardize(
        customers_pdf[list(RFM_COLUMNS)].fillna(0).to_numpy(float)
    )


def assert_near_optimal_inertia(points, cluster_ids):
    assert set(cluster_ids) == {0, 1, 2}
    centroids = [
        points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(3)
    ]
    distances = brute_force.squared_distances(points, centroids)
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.99
    inertia = distances[np.arange(len(points)), cluster_ids].sum()
    assert inertia <= 1.05 * brute_force.best_kmeans_inertia(points, 3)


@parametrize_datasets
def test_clusters_are_near_optimal_and_reproducible_from_saved_centers(
    spark, request, tables, out
):
    data_dir = request.getfixturevalue(tables)
    clustered_df = labelling.rfm_clusters(spark, data_dir, out.path)
    clustered_pdf = clustered_df.toPandas().set_index("customer_id").sort_index()
    _, points = load_customers_and_points(data_dir)
    np.testing.assert_allclose(clustered_pdf[STANDARDIZED_COLUMNS], points, atol=1e-9)
    assert_near_optimal_inertia(points, clustered_pdf.cluster_id.to_numpy())

    segmentation = Segmentation.from_table(out["segment_centers"].read())
    reassigned_df = segmentation.assign(customer_rfm(spark, data_dir)).select(
        "customer_id", "cluster_id"
    )
    assert dict(reassigned_df.collect()) == clustered_pdf.cluster_id.to_dict()


@parametrize_datasets
def test_least_engaged_cluster_is_labelled_high_risk(spark, request, tables, out):
    data_dir = request.getfixturevalue(tables)
    labelled_df = labelling.build_proxy_labels(spark, data_dir, out.path)
    expected_ids = run_sql(data_dir, "SELECT transaction_id, customer_id FROM txns")
    assert_same_rows(labelled_df.select(*expected_ids.column_names), expected_ids)

    labels_pdf = labelled_df.toPandas().drop(columns="transaction_id").drop_duplicates()
    assert labels_pdf[labels_pdf.customer_id.isna()].isna().all(axis=None)
    customers_pdf, points = load_customers_and_points(data_dir)
    customers_pdf = customers_pdf.join(
        labels_pdf.dropna().set_index("customer_id").astype(int), validate="1:1"
    )
    assert_near_optimal_inertia(points, customers_pdf.cluster_id.to_numpy())

    cluster_means = customers_pdf.groupby("cluster_id")[list(RFM_COLUMNS)].mean()
    risk_scores = (cluster_means / cluster_means.max()) @ np.array([1, -1, -1])
    assert (
        customers_pdf.is_high_risk == (customers_pdf.cluster_id == risk_scores.idxmax())
    ).all()
    assert len(out["labelled"].read().columns) == 33
    assert sum(
        row.row_count for row in out["label_distribution"].read().collect()
    ) == len(expected_ids)


def test_clusters_do_not_depend_on_row_order_or_file_layout(spark, small_dir, tmp_path):
    rows = run_sql(small_dir, "FROM txns ORDER BY md5(transaction_id)").to_pylist()
    shuffled_dir = write_tables(tmp_path, files=5, txns=rows)
    assert_same_rows(
        *[
            labelling.rfm_clusters(spark, data_dir)
            for data_dir in (small_dir, shuffled_dir)
        ]
    )


def test_sweep_reports_near_optimal_clusters_for_every_k(spark, small_dir):
    _, points = load_customers_and_points(small_dir)
    sweep_pdf = labelling.rfm_cluster_count_sweep(spark, small_dir).toPandas()
    assert set(sweep_pdf.k) == set(range(2, 9))
    for k, clusters_pdf in sweep_pdf.sort_values("cluster_id").groupby("k"):
        distances = brute_force.squared_distances(
            points, clusters_pdf[STANDARDIZED_COLUMNS]
        )
        assignments = distances.argmin(axis=1)
        assert list(clusters_pdf.cluster_id) == list(range(k))
        assert list(clusters_pdf.customers) == list(np.bincount(assignments))
        costs = np.bincount(assignments, distances.min(axis=1))
        np.testing.assert_allclose(clusters_pdf.cost, costs, atol=1e-9)
        assert costs.sum() <= 1.15 * brute_force.best_kmeans_inertia(points, k)


def test_restart_can_reach_lowest_cost_after_plateau(spark):
    points_df = create_local_dataframe(
        spark, [(3.0,), (10.0,), (14.0,), (20.0,), (31.0,)], "x double"
    )
    fits = _run_lloyd(
        points_df, [np.array([[11.8], [30.8]]), np.array([[6.3], [21.5]])]
    )
    assert [cost for cost, _ in fits] == pytest.approx([152.75, 122.5])


def test_cluster_count_is_capped_at_distinct_point_count(spark, tmp_path):
    rows = [make_transaction(n, f"c{n}", 10.0 if n else 99.0) for n in range(12)]
    data_dir = write_tables(tmp_path, txns=rows)
    cluster_sizes_df = (
        labelling.rfm_clusters(spark, data_dir).groupBy("cluster_id").count()
    )
    assert dict(cluster_sizes_df.collect()) == {0: 11, 1: 1}
    sweep_df = labelling.rfm_cluster_count_sweep(spark, data_dir, largest=3)
    assert [row.k for row in sweep_df.collect()] == [2, 2]
