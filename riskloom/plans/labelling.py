"""Jobs that segment customers and derive the proxy risk label."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models.clustering import (
    SEGMENTS,
    cluster_costs,
    fit_segmentations,
    rfm_scalings,
    with_standardized_rfm,
)
from riskloom.operators.features import enrich_transactions
from riskloom.operators.labels import label_distribution, with_labels
from riskloom.operators.rfm import RFM_COLUMNS, compute_rfm
from riskloom.operators.segments import (
    CLUSTER,
    Segmentation,
    assign_proxy_labels,
    compute_review_agreement,
    count_segment_transitions,
    profile_segments,
)
from riskloom.plans.inputs import load_segmentation
from riskloom.schemas import CUSTOMER_ID_COL, LABEL_COL, TRANSACTION_ID_COL
from riskloom.session import SEED, create_local_dataframe
from riskloom.sources.outputs import OutputFolder
from riskloom.sources.tables import read_labels, read_transactions


def label_customers(
    transactions: DataFrame,
    out: OutputFolder,
    segmentation: Segmentation | None = None,
    segments: int = SEGMENTS,
    seed: int = SEED,
) -> DataFrame:
    """Assign each customer a segment and proxy label, fitting a segmentation if none is provided.

    Writes ``segment_centers``, ``segment_profile`` (each segment's means, risk score and high-risk
    flag) and ``customer_labels``, which is returned.
    """
    customers = compute_rfm(transactions)
    if segmentation is None:
        segmentations = fit_segmentations(
            customers, rfm_scalings(customers), [segments], seed=seed
        )
        segmentation = segmentations[segments]
    assignments = segmentation.assign(customers)
    outputs = out.write_all(
        segment_centers=segmentation.to_table(out.spark),
        segment_profile=profile_segments(assignments),
    )
    return out["customer_labels"].write(
        assign_proxy_labels(assignments, outputs["segment_profile"])
    )


def write_label_distribution(labelled: DataFrame, out: OutputFolder) -> None:
    """Write the transaction count per label to ``label_distribution``."""
    out["label_distribution"].write(label_distribution(labelled))


def build_proxy_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_clusters: int = SEGMENTS,
    random_state: int = SEED,
) -> DataFrame:
    """Cluster customers, flag the least engaged cluster as high risk and label each transaction.

    Writes ``processed`` and ``labelled``, which has the same rows with ``is_high_risk`` added.
    """
    transactions = read_transactions(spark, data_dir)
    out = OutputFolder(spark, output_dir)
    processed = out["processed"].write(enrich_transactions(transactions))
    labels = label_customers(processed, out, segments=n_clusters, seed=random_state)
    labelled = with_labels(processed, labels)
    write_label_distribution(out["labelled"].write(labelled.drop(CLUSTER)), out)
    return labelled.select(
        TRANSACTION_ID_COL, CUSTOMER_ID_COL, F.col(CLUSTER).cast("int"), LABEL_COL
    )


def label_with_saved_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label transactions using the saved segmentation without refitting, and write ``labelled``."""
    transactions = read_transactions(spark, data_dir)
    segmentation = load_segmentation(spark, data_dir)
    out = OutputFolder(spark, output_dir)
    labels = label_customers(transactions, out, segmentation)
    labelled = out["labelled"].write(with_labels(transactions, labels))
    write_label_distribution(labelled, out)
    return labelled.select(TRANSACTION_ID_COL, CUSTOMER_ID_COL, CLUSTER, LABEL_COL)


def rfm_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_clusters: int = SEGMENTS,
    random_state: int = SEED,
) -> DataFrame:
    """Segment customers with k-means, and write ``rfm_scaling`` and ``segment_centers``."""
    customers = compute_rfm(read_transactions(spark, data_dir))
    scalings = rfm_scalings(customers)
    fitted = fit_segmentations(customers, scalings, [n_clusters], seed=random_state)
    segmentation = fitted[n_clusters]
    fitted = [(name, *scaling) for name, scaling in scalings.items()]
    OutputFolder(spark, output_dir).write_all(
        rfm_scaling=create_local_dataframe(
            spark, fitted, "measure string, mean double, deviation double"
        ),
        segment_centers=segmentation.to_table(spark),
    )
    return with_standardized_rfm(segmentation.assign(customers), scalings).select(
        CUSTOMER_ID_COL,
        *[f"{name}_z" for name in RFM_COLUMNS],
        F.col(CLUSTER).cast("int"),
    )


def rfm_cluster_count_sweep(
    spark: SparkSession, data_dir: str, largest: int = 8
) -> DataFrame:
    """Compute the clustering cost for each k from 2 to ``largest`` to assess the choice of k=3."""
    customers = compute_rfm(read_transactions(spark, data_dir))
    scalings = rfm_scalings(customers)
    segmentations = fit_segmentations(customers, scalings, range(2, largest + 1))
    return cluster_costs(customers, scalings, segmentations)


def segment_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to the saved segments, profile each segment and flag the high-risk one."""
    customers = compute_rfm(read_transactions(spark, data_dir))
    return profile_segments(load_segmentation(spark, data_dir).assign(customers))


def segment_migration(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-01-01",
    end: str = "2025-04-01",
) -> DataFrame:
    """Count customer transitions between the saved segments to track proxy label drift."""
    transactions = read_transactions(spark, data_dir)
    return count_segment_transitions(
        transactions, load_segmentation(spark, data_dir), start, end
    )


def proxy_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the agreement rate between proxy and reviewed labels for each saved segment."""
    customers = compute_rfm(read_transactions(spark, data_dir))
    assignments = load_segmentation(spark, data_dir).assign(customers)
    return compute_review_agreement(assignments, read_labels(spark, data_dir))
