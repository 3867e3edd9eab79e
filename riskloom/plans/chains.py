"""Resumable end-to-end pipelines.

Each stage commits its table, tagged with the fingerprint of the input files, and passes the
written output to the next stage. A failed stage stops the pipeline. A rerun with the same input
and output directory skips committed stages; if the input has changed, all stages are recomputed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models.clustering import SEGMENTS
from riskloom.models.families import LOGISTIC_REGRESSION
from riskloom.models.training_data import TrainingSet
from riskloom.models.tuning import evaluate
from riskloom.operators.features import enrich_transactions
from riskloom.operators.labels import with_labels
from riskloom.operators.segments import CLUSTER
from riskloom.operators.splits import SPLIT
from riskloom.plans.ingestion import ingest_lines
from riskloom.plans.labelling import label_customers, write_label_distribution
from riskloom.plans.training import train_family
from riskloom.schemas import (
    CUSTOMER_ID_COL,
    LABEL_COL,
    PROBABILITY_COL,
    TRANSACTION_ID_COL,
    TRANSACTION_SCHEMA,
)
from riskloom.session import SEED
from riskloom.sources.csv_exports import DISPOSITION_COL, get_accepted_records
from riskloom.sources.csv_files import parse_files
from riskloom.sources.files import fingerprint_path
from riskloom.sources.outputs import OutputFolder
from riskloom.sources.tables import locate_table, read_table, read_transactions


def raw_csv_to_labelled_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_clusters: int = SEGMENTS,
    random_state: int = SEED,
) -> DataFrame:
    """Ingest raw CSV lines and build the ``records``, ``processed`` and ``labelled`` tables."""
    lines = read_table(spark, data_dir, "csv_lines")
    fingerprint = fingerprint_path(spark, locate_table(spark, data_dir, "csv_lines"))
    out = OutputFolder(spark, output_dir)
    records = get_accepted_records(ingest_lines(lines, out, fingerprint)).drop(
        "delivered_at"
    )
    return _label_transactions(records, out, fingerprint, n_clusters, random_state)


def csv_files_to_labelled_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_clusters: int = SEGMENTS,
    random_state: int = SEED,
) -> DataFrame:
    """Build the ``labelled`` table from a directory of CSV files with any column order.

    Invalid records are quarantined in ``records`` with their file name and rejection reason. A
    missing directory or column fails the job before any output is written.
    """
    parsed_df = parse_files(spark, data_dir)
    fingerprint = fingerprint_path(spark, data_dir)
    out = OutputFolder(spark, output_dir)
    records = out["records"].write_once(
        fingerprint, lambda: parsed_df, partition_by=[DISPOSITION_COL]
    )
    transactions = get_accepted_records(records).select(*TRANSACTION_SCHEMA.names)
    return _label_transactions(transactions, out, fingerprint, n_clusters, random_state)


def transactions_to_risk_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive proxy labels from raw transactions, then tune and save a logistic ``model``.

    Returns the predicted probability for every transaction with a customer ID.
    """
    transactions = read_transactions(spark, data_dir)
    fingerprint = fingerprint_path(spark, locate_table(spark, data_dir, "txns"))
    out = OutputFolder(spark, output_dir)
    labelled_df = _label_transactions(transactions, out, fingerprint)

    # The model is committed last, so if it is current, so are the run record and predictions.
    if out["model"].is_current(fingerprint):
        predictions = out[f"predictions/{LOGISTIC_REGRESSION.name}"].read()
        metrics = evaluate(predictions)
    else:
        training_set = TrainingSet.prepare(labelled_df)
        tuning_result, predictions, metrics = train_family(
            LOGISTIC_REGRESSION, training_set, out, fingerprint
        )
        out["model"].save_model(tuning_result.model, fingerprint)

    clusters = (
        out["customer_labels"]
        .read()
        .select(CUSTOMER_ID_COL, F.col(CLUSTER).cast("int"))
    )
    test_auc = F.lit(metrics["roc_auc"]).alias("test_auc")
    return with_labels(predictions, clusters).select(
        TRANSACTION_ID_COL,
        CUSTOMER_ID_COL,
        CLUSTER,
        LABEL_COL,
        SPLIT,
        PROBABILITY_COL,
        test_auc,
    )


def _label_transactions(
    transactions: DataFrame,
    out: OutputFolder,
    fingerprint: str,
    segments: int = SEGMENTS,
    seed: int = SEED,
) -> DataFrame:
    processed_df = out["processed"].write_once(
        fingerprint, lambda: enrich_transactions(transactions)
    )

    def build_labelled_table() -> DataFrame:
        labels = label_customers(processed_df, out, segments=segments, seed=seed)
        return with_labels(
            processed_df, labels.withColumn(CLUSTER, F.col(CLUSTER).cast("int"))
        )

    labelled_df = out["labelled"].write_once(
        f"{fingerprint}-k{segments}-seed{seed}", build_labelled_table
    )
    write_label_distribution(labelled_df, out)
    return labelled_df
