"""Deterministic, exact-size train/test splits and folds, independent of row order and file layout.

Each customer or row gets a seeded MD5 digest, and each split or fold is a range of digests. Only
the boundary digests need to be found. Assignment is then a per-row expression, so applying a
split requires no sort or join.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.cases import translate
from riskloom.operators.quantiles import select_ranks
from riskloom.operators.ranking import number_duplicates
from riskloom.schemas import CUSTOMER_ID_COL, LABEL_COL
from riskloom.session import SEED

SPLIT = "split"
TRAIN = "train"
TEST = "test"
TEST_SHARE = 0.2
FOLDS = 3


def seeded_digest(*columns: Column | str, seed: int = SEED) -> Column:
    """Return the lowercase hex MD5 of the seed and column values, joined by hyphens."""
    return F.md5(F.concat_ws("-", F.lit(str(seed)), *columns))


def hash_to_unit_interval(*columns: str, seed: int = SEED) -> Column:
    """Hash the seed and columns to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 24) / float(2**40)


def count_customer_rows(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each customer's ``row_count``. ``extra_columns`` must be constant per customer."""
    return (
        df.filter(F.col(CUSTOMER_ID_COL).isNotNull())
        .groupBy(CUSTOMER_ID_COL, *extra_columns)
        .agg(F.count("*").alias("row_count"))
    )


def holdout_split(
    customers: DataFrame, test_fraction: float = TEST_SHARE, seed: int = SEED
) -> Column:
    """Build an expression that assigns exactly ceil(test_fraction * n) customers to ``test``.

    ``customers`` must have one row per customer. The expression works on any table with a
    ``customer_id`` column and returns null for a null ID.
    """
    digest = seeded_digest(CUSTOMER_ID_COL, seed=seed)
    boundaries = select_ranks(
        customers.select(F.lit(0), digest),
        lambda sizes: {
            series: [_test_size(n, test_fraction) - 1] for series, n in sizes.items()
        },
    )
    test_cutoff = max(boundaries[0].at.values()) if boundaries else ""
    return F.when(
        F.col(CUSTOMER_ID_COL).isNotNull(), _split_name(digest <= test_cutoff)
    )


def stratified_fold(
    customers: DataFrame, num_folds: int = FOLDS, seed: int = SEED
) -> Column:
    """Build a customer fold expression. Within each class, fold sizes differ by at most one."""
    digest = seeded_digest(CUSTOMER_ID_COL, seed=seed)

    def get_fold_end_ranks(size: int) -> list[int]:
        return [
            ceil(Fraction(size * fold, num_folds)) - 1 for fold in range(1, num_folds)
        ]

    boundaries = select_ranks(
        customers.select(LABEL_COL, digest),
        lambda sizes: {c: get_fold_end_ranks(n) for c, n in sizes.items()},
    )
    fold_by_label = {
        label: sum(
            (digest > ranked.at[rank]).cast("int")
            for rank in get_fold_end_ranks(ranked.size)
        )
        for label, ranked in boundaries.items()
    }
    return translate(LABEL_COL, fold_by_label).cast("int")


def hashed_fold(num_folds: int = FOLDS, seed: int = SEED) -> Column:
    """Assign folds by hashing the customer ID, so assignments are stable as customers are added."""
    id_hash = F.conv(
        F.substring(seeded_digest(CUSTOMER_ID_COL, seed=seed), 1, 8), 16, 10
    ).cast("long")
    return (id_hash % num_folds).cast("int")


def stratified_split(
    df: DataFrame,
    key_columns: Sequence[str],
    test_fraction: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column with exactly ceil(test_fraction * n) test rows, stratified by label.

    Rows that match on ``key_columns`` must be exact duplicates. Each duplicate is sampled
    separately and identified by the added ``copy_no`` column.
    """
    numbered_df = number_duplicates(df)
    digest = seeded_digest("copy_no", *key_columns, seed=seed)

    def get_test_cutoff_ranks(sizes: Mapping[int, int]) -> dict[int, list[int]]:
        quotas = _allocate_proportionally(
            _test_size(sum(sizes.values()), test_fraction), sizes
        )
        return {label: [quota - 1] for label, quota in quotas.items() if quota}

    boundaries = select_ranks(
        numbered_df.select(LABEL_COL, digest), get_test_cutoff_ranks
    )
    test_cutoffs = {
        label: max(ranked.at.values(), default="")
        for label, ranked in boundaries.items()
    }
    return numbered_df.withColumn(
        SPLIT, _split_name(digest <= translate(LABEL_COL, test_cutoffs))
    )


def split_summary(customers: DataFrame) -> DataFrame:
    """Compute customer counts, row counts and class weights per split and class.

    ``customers`` holds each customer's split, label and ``row_count``. ``balanced_weight`` gives
    the classes in a split equal total weight; ``scale_pos_weight`` does so by scaling only label 1.
    """
    split_window = Window.partitionBy(SPLIT)
    row_count = F.col("row_count")
    split_total = F.sum(row_count).over(split_window)
    positives = F.sum(row_count * F.col(LABEL_COL)).over(split_window)
    negatives_per_positive = F.try_divide(split_total - positives, positives)
    return (
        customers.groupBy(SPLIT, LABEL_COL)
        .agg(F.count("*").alias("customers"), F.sum(row_count).alias("row_count"))
        .withColumns(
            {
                "share": row_count / split_total,
                "balanced_weight": split_total
                / (row_count * F.count("*").over(split_window)),
                "scale_pos_weight": F.coalesce(negatives_per_positive, F.lit(1.0)),
            }
        )
    )


def _split_name(is_test: Column) -> Column:
    return F.when(is_test, TEST).otherwise(TRAIN)


def _test_size(size: int, fraction: float) -> int:
    if not 0 < fraction < 1:
        raise ValueError(
            f"The test share must lie strictly between 0 and 1, not {fraction}."
        )
    return ceil(Fraction(str(fraction)) * size)


def _allocate_proportionally(
    sample_size: int, sizes: Mapping[int, int]
) -> dict[int, int]:
    """Allocate ``sample_size`` in proportion to ``sizes`` using the largest remainder method."""
    total = sum(sizes.values())
    quotas = {label: sample_size * size // total for label, size in sizes.items()}
    labels_by_remainder = sorted(
        sizes, key=lambda label: (-(sample_size * sizes[label] % total), label)
    )
    for label in labels_by_remainder[: sample_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas
