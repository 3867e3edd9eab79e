"""Turn raw documents into a training mix: filter, deduplicate, decontaminate, mask and mix.

Each stage consumes the full output of the previous one. Its result is written to shared storage as
Parquet and read back, so executor loss never recomputes an earlier stage. The stages handle edge
cases as their operators in ``riskloom.llm`` do, and pass extra columns through.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.corpus import (
    DOC_ID,
    TEXT,
    read_corpus_table,
    read_documents,
    read_training_labels,
)
from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.jobs import STANDARD_MIX
from riskloom.llm.mixing import mix_sources
from riskloom.llm.pii import mask_personal_data
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.llm.toxicity import drop_toxic, train_toxicity_model
from riskloom.session import build_session, repartition_if_small, scratch_space
from riskloom.sources.files import fingerprint_files, list_files
from riskloom.sources.outputs import OutputFolder
from riskloom.sources.tables import table_path

INPUTS = ("documents", "labels", "benchmark")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled data in ``sf_dir`` and drop toxic documents.

    Nothing is dropped unless the labels include both classes.
    """
    model = train_toxicity_model(
        read_documents(spark, sf_dir), read_training_labels(spark, sf_dir)
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars`` if present. No documents are dropped."""
    masked_df = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn("n_chars", F.length(TEXT).cast("long"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample each source to its target weight, then shuffle into shards."""
    return mix_sources(docs, STANDARD_MIX)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_items),
    ("pii", redact_personal_data),
    ("source_mixing", mix_to_target_weights),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir`` and return the training mix.

    Each stage's result is saved under its name in the output folder. A rerun with the same input
    and output folder skips completed stages.
    """
    input_files = [list_files(spark, table_path(sf_dir, name)) for name in INPUTS]
    fingerprint = fingerprint_files(reduce(DataFrame.union, input_files))
    docs = read_corpus_table(spark, sf_dir, "documents")
    output = OutputFolder(spark, output_dir)
    for name, stage in STAGES:
        apply_stage = partial(stage, spark, repartition_if_small(docs, DOC_ID), sf_dir)
        with scratch_space(spark):
            docs = output[name].write_once(fingerprint, apply_stage)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument("data_dir", help="folder with documents, labels and benchmark")
    parser.add_argument("output_dir", help="folder for the result of each stage")
    options = parser.parse_args()
    run_pipeline(build_session(), options.data_dir, options.output_dir)


if __name__ == "__main__":
    main()
