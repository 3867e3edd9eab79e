"""Deterministic, size-limited sampling of labelled documents for classifier training."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.corpus import DOC_ID, TEXT
from riskloom.session import staged

LABEL = "label"


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``label`` per document, ignoring null ids and non-binary or conflicting labels."""
    value = F.col(column).cast("int")
    return (
        labels.filter(F.isnotnull(DOC_ID) & value.isin(0, 1))
        .groupBy(DOC_ID)
        .agg(F.min(value).alias(LABEL), F.max(value).alias("highest"))
        .filter(F.col(LABEL) == F.col("highest"))
        .drop("highest")
    )


def sample_features(
    df: DataFrame, labels: DataFrame, features: list[str], max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect features and labels for the ``max_rows`` labelled rows with the lowest id hashes."""
    labelled = df.select(DOC_ID, *features).join(labels, DOC_ID)
    sample = labelled.orderBy(F.xxhash64(DOC_ID), *features).limit(max_rows).toArrow()
    matrix = np.column_stack([sample[name].to_numpy() for name in features])
    return matrix.astype(float), sample[LABEL].to_numpy()


def sample_texts(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Sample full texts and their labels by id hash, giving each class half of both limits.

    The ids are sampled first to avoid shuffling texts outside the sample.
    """
    matched_labels = staged(
        labels.join(docs.select(DOC_ID).distinct(), DOC_ID, "left_semi")
    )
    negatives, positives = (
        matched_labels.filter(F.col(LABEL) == label)
        .orderBy(F.xxhash64(DOC_ID))
        .limit(max_documents // 2)
        for label in (0, 1)
    )
    sort_key = F.xxhash64(DOC_ID, TEXT).alias("order")
    candidates = staged(
        docs.select(DOC_ID, TEXT)
        .join(F.broadcast(negatives.unionByName(positives)), DOC_ID)
        .filter(F.octet_length(TEXT).between(1, max_bytes // 2))
        .select(sort_key, LABEL, F.make_valid_utf8(TEXT).alias(TEXT))
        .distinct()
    )
    cumulative_bytes = F.sum(F.octet_length(TEXT)).over(
        Window.partitionBy(LABEL).orderBy("order")
    )
    within_budget = candidates.select("order", cumulative_bytes.alias("spent")).filter(
        F.col("spent") <= max_bytes // 2
    )
    sample = (
        candidates.join(within_budget, "order", "left_semi").toArrow().sort_by("order")
    )
    return sample[TEXT].combine_chunks(), sample[LABEL].to_numpy()
