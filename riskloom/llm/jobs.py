"""Jobs that run each corpus operator with default settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.corpus import (
    DOC_ID,
    TEXT,
    in_fold,
    is_label_held_out,
    read_corpus_table,
    read_documents,
    read_training_labels,
)
from riskloom.llm.decontamination import contamination_report
from riskloom.llm.language_model import LanguageModel
from riskloom.llm.licenses import scan_licenses
from riskloom.llm.mixing import MixConfig, mix_report
from riskloom.llm.pii import find_personal_data
from riskloom.llm.pii_formats import FORMATS
from riskloom.llm.quality_rules import score_quality
from riskloom.llm.simhash import MAX_DISTANCE, SHINGLE_WORDS, near_duplicate_groups
from riskloom.llm.site_quality import classify_quality
from riskloom.llm.toxicity import THRESHOLD, train_toxicity_model
from riskloom.llm.url_filter import ALLOW, BLOCK, RULES_SCHEMA, classify_urls
from riskloom.llm.urls import url_host, url_section
from riskloom.session import create_local_dataframe

# Each site rule is a (verdict, host, path) tuple.
SITE_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)

# Source weights cycle through 5, 2, 1. The target size of the mix equals the corpus size.
STANDARD_MIX = MixConfig(weights=(5, 2, 1))


def group_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Compute the SimHash fingerprint and near-duplicate group id of each document."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words, max_distance
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def filter_page_urls(
    spark: SparkSession, data_dir: str, blocklist: str | None = None
) -> DataFrame:
    """Classify page URLs using the site rules and an optional ``blocklist`` (URL text files)."""
    blocked_urls = spark.read.text(blocklist).toDF("url") if blocklist else None
    rules = create_local_dataframe(spark, SITE_RULES, RULES_SCHEMA)
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), rules, blocked_urls
    )


def score_toxicity(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels for evaluation."""
    docs = read_documents(spark, data_dir)
    model = train_toxicity_model(docs, read_training_labels(spark, data_dir))
    return docs.select(
        DOC_ID,
        is_label_held_out().alias("held_out"),
        model.score(F.col(TEXT)).alias("score"),
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag documents that pass the base rules and the boosted trees."""
    scored = score_quality(
        read_documents(spark, data_dir), read_training_labels(spark, data_dir)
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select(DOC_ID, *count_cols, "base_failed", "kept", "quality_score")


def report_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses whose names or notices it contains.

    The base columns cover name matches only. ``score`` is 1 for a name match, and otherwise the
    highest notice containment.
    """

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    n_name_matches = F.size("phrases").cast("long")
    return scan_licenses(read_documents(spark, data_dir)).select(
        DOC_ID,
        "n_words",
        n_name_matches.alias("n_base"),
        F.array_min("phrases.start").cast("long").alias("first_word"),
        F.array_max("phrases.start").cast("long").alias("last_word"),
        format_labels(F.col("phrases.label")).alias("base_labels"),
        format_labels(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.greatest(
            (n_name_matches > 0).cast("double"), F.array_max("notices.containment")
        ).alias("score"),
    )


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's well-formed PII spans, and list all spans as ``kind:start:end``.

    ``base_sha256`` hashes only the well-formed spans, which do not depend on other documents.
    """

    def format_spans(spans_col: str) -> Column:
        parts = F.transform(
            spans_col, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def count_valid_spans(kind: str) -> Column:
        return F.size(F.filter("well_formed", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return find_personal_data(read_documents(spark, data_dir)).select(
        DOC_ID,
        *[count_valid_spans(kind).alias(f"n_{kind}") for kind in FORMATS],
        F.sha2(format_spans("well_formed"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the standard source mix."""
    return mix_report(read_documents(spark, data_dir), STANDARD_MIX)


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a verbatim or modified ``benchmark`` item."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return contamination_report(read_documents(spark, data_dir), benchmark)


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an n-gram model on 90% of the documents, then score the full corpus."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 10)
    model = LanguageModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        DOC_ID,
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def classify_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and its site's reputation.

    The site key is the host and first directory of ``url``, or source and language if that column
    is missing.
    """
    docs = read_documents(spark, data_dir)
    if "url" in docs.columns:
        site_key = url_host(F.col("url")), url_section(F.col("url"))
    else:
        site_key = F.col("source"), F.col("lang")
    return classify_quality(docs, read_training_labels(spark, data_dir), *site_key)
