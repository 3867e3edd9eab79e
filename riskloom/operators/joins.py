"""Many-to-one joins that handle skewed join keys.

Adaptive query execution only splits a skewed join when both sides come directly from a shuffle.
The typical join here, rows to their own aggregates, does not have that plan shape, so hot keys are
salted explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.cases import any_of
from riskloom.session import SEED, estimate_size_bytes

HOT_KEY_ROWS_SETTING = "spark.riskloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

_KEY_BUCKETS = 2**20
_MAX_SALT_BUCKETS = 16_384
_SAMPLED_ROWS_PER_SALT_BUCKET = 100


def key_bucket(keys: Sequence[str]) -> Column:
    """Return the hash bucket that identifies a join key in the hot key table."""
    return F.pmod(
        F.xxhash64(*[F.col(key).cast("string") for key in keys]), F.lit(_KEY_BUCKETS)
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hash ``_bucket`` and salt count (``_slices``) of keys too large for one task.

    Hash bucketing keeps the result small enough to broadcast regardless of the number of hot keys;
    a key that collides with a hot key is simply salted too. Counts are estimated from a sample and
    affect only partitioning, never the join result. Returns ``None`` if there are no hot keys.
    """
    spark = rows.sparkSession
    rows_per_salt = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT_BUCKET / rows_per_salt)
    hot_keys_df = (
        rows.select(*keys)
        .dropna()
        .sample(fraction, SEED)
        .groupBy(*keys)
        .agg(F.ceil(F.count("*") / (fraction * rows_per_salt)).alias("slices"))
        .filter(F.col("slices") > 1)
        .groupBy(key_bucket(keys).alias("_bucket"))
        .agg(F.least(F.max("slices"), F.lit(_MAX_SALT_BUCKETS)).alias("_slices"))
    )
    arrow_table = hot_keys_df.toArrow()
    return spark.createDataFrame(arrow_table) if len(arrow_table) else None


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Append the columns of ``lookup_df``, which has one row per key, using a left or inner join.

    The lookup is broadcast only if its size is within ``spark.sql.autoBroadcastJoinThreshold``.
    Pass ``lookup_bytes`` if the size has been measured; otherwise the optimizer's estimate is used.
    A larger lookup falls back to a shuffle join with hot keys salted across tasks.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A lookup join is 'left' or 'inner', not {how!r}.")
    keys = list(keys)
    if _can_broadcast(lookup_df, lookup_bytes):
        joined_df = rows.join(F.broadcast(lookup_df), keys, how)
    else:
        joined_df = _salted_join(rows, lookup_df, keys, how)
    return joined_df.select(
        *rows.columns, *[name for name in lookup_df.columns if name not in keys]
    )


def _can_broadcast(lookup_df: DataFrame, size: int | None) -> bool:
    threshold = (
        lookup_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (estimate_size_bytes(lookup_df) if size is None else size) <= threshold


def _salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Perform a shuffle join, salting the rows of hot keys with their input partition ID.

    This salt also distributes duplicate rows and, unlike a random salt, is stable across task
    retries. Rows with a null join key never match, so they can use the full salt range.
    """
    hot_keys_df = find_hot_keys(rows, keys)

    def with_salt_count(df: DataFrame) -> DataFrame:
        if hot_keys_df is None:
            return df.withColumn("_slices", F.lit(1))
        joined_df = df.join(
            F.broadcast(hot_keys_df), key_bucket(keys) == F.col("_bucket"), "left"
        )
        return joined_df.drop("_bucket").fillna({"_slices": 1})

    has_null_key = any_of(F.col(key).isNull() for key in keys)
    salt_count = F.when(has_null_key, _MAX_SALT_BUCKETS).otherwise(F.col("_slices"))
    salted_df = with_salt_count(rows).withColumn(
        "_salt", F.spark_partition_id() % salt_count
    )
    replicated_df = with_salt_count(lookup_df).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
    )
    return salted_df.drop("_slices").join(
        replicated_df.drop("_slices"), [*keys, "_salt"], how
    )
