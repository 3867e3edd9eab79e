"""Read corpus tables and build join keys that tolerate null or duplicate ids."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.session import repartition_if_small
from riskloom.sources.tables import table_path

DOC_ID = "doc_id"
TEXT = "text"
KEY = "key"

# The key's type when read back from storage. A type mismatch in a join would add a shuffle.
_KEY_TYPE = f"struct<{DOC_ID}: bigint, digest: bigint>"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet`` from the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning small inputs so even one file split uses all cores."""
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents"), DOC_ID)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for classifier training, excluding the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_label_held_out())


def is_label_held_out() -> Column:
    """Check whether a document is in the evaluation holdout set (one of three folds)."""
    return in_fold(1, 3)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``num_folds`` is ``fold``; false for null ids."""
    return (F.crc32(F.col(DOC_ID).cast("string")) % num_folds).eqNullSafe(fold)


def document_key(*extra_cols: str) -> Column:
    """Build a compact join key from the id and a hash of the text and ``extra_cols``.

    The key is never null and distinguishes different texts that share an id.
    """
    hash_inputs = [
        expr for name in (TEXT, *extra_cols) for expr in (F.col(name), F.isnull(name))
    ]
    return F.struct(F.col(DOC_ID), F.xxhash64(*hash_inputs)).cast(_KEY_TYPE).alias(KEY)


def key_documents(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each document as a ``key`` and a ``row`` struct, avoiding column name collisions."""
    return docs.select(document_key(*extra_cols), F.struct("*").alias("row"))


def deduplicate_by_key(keyed_df: DataFrame) -> DataFrame:
    """Deterministically keep one row per key from the output of ``key_documents``.

    Spark drops duplicates within each partition before the shuffle, so hot keys cause no skew.
    """
    tiebreaker = F.to_json(F.col("row").dropFields(TEXT))
    row_number = F.row_number().over(Window.partitionBy(KEY).orderBy(tiebreaker))
    return (
        keyed_df.withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .drop("place")
    )
