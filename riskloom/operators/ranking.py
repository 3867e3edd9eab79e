"""Running totals and row numbers over groups that are too large for one task.

A window shuffles an entire group to one task. To avoid this, rows are range-partitioned into blocks
first: windows run within each block, and only one summary row per block is ordered across blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.windows import preceding_rows_window
from riskloom.session import create_local_dataframe, staged

BLOCK = "_block"

_MAX_LOCAL_COPIES = 8
_COPIES_PER_TASK = 100_000


def in_range_blocks(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows into evenly sized blocks whose IDs increase with ``order``.

    Partition boundaries are resampled on each execution, so stage the result before reusing it.
    """
    return rows.repartitionByRange(*order).withColumn(BLOCK, F.spark_partition_id())


def with_preceding_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima within each group, excluding the current row.

    ``group`` columns must be non-null and ``order`` must be unique within a group. For the first
    row of a group, sums are 0 and maxima are null.
    """
    agg_specs = {name: (F.sum, value) for name, value in sums.items()}
    agg_specs |= {name: (F.max, value) for name, value in (maxima or {}).items()}
    blocks_df = staged(in_range_blocks(rows, [*group, *order]))

    # Only a block's first group can have rows in earlier blocks, so this yields at most one row
    # per block.
    preceding_blocks = preceding_rows_window(group, [BLOCK])
    offsets_df = (
        blocks_df.groupBy(*group, BLOCK)
        .agg(
            *[agg_fn(value).alias(name) for name, (agg_fn, value) in agg_specs.items()]
        )
        .withColumns(
            {
                n: agg_fn(n).over(preceding_blocks)
                for n, (agg_fn, _) in agg_specs.items()
            }
        )
        .dropna(how="all", subset=list(agg_specs))
    )
    offset_rows = offsets_df.collect()
    if offset_rows:
        local_offsets_df = create_local_dataframe(
            rows.sparkSession, offset_rows, offsets_df.schema
        )
        joined_df = blocks_df.join(
            F.broadcast(local_offsets_df), [*group, BLOCK], "left"
        )
    else:
        joined_df = blocks_df.withColumns(dict.fromkeys(agg_specs, F.lit(None)))

    preceding_rows = preceding_rows_window([*group, BLOCK], order)
    totals = {}
    for name, (agg_fn, value) in agg_specs.items():
        within_block = agg_fn(value).over(preceding_rows)
        if name in sums:
            totals[name] = F.coalesce(name, F.lit(0)) + F.coalesce(
                within_block, F.lit(0)
            )
        else:
            totals[name] = F.greatest(name, within_block)
    return joined_df.withColumns(totals).select(*rows.columns, *agg_specs)


def with_row_numbers(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add consecutive zero-based row numbers per group. ``order`` must be unique within a group."""
    return with_preceding_totals(rows, group, order, {output_col: F.lit(1)})


def top_n_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with a one-based ``position``.

    Spark applies this limit in every input partition before the shuffle, so a group's task
    receives at most ``top_n`` rows from each.
    """
    position = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= top_n)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``, pre-aggregating hot keys before the shuffle."""
    other_columns = [name for name in rows.columns if name not in (*keys, *order)]
    latest_df = rows.groupBy(*keys).agg(
        F.max(F.struct(*order, *other_columns)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*rows.columns)


def collapse_duplicates(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, recording each row's occurrence count in ``copies``."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))


def row_weight(rows: DataFrame) -> Column:
    """Return the row weight: the ``copies`` column if it exists, otherwise 1."""
    return F.col("copies") if "copies" in rows.columns else F.lit(1)


def number_duplicates(rows: DataFrame, per_task: int = _COPIES_PER_TASK) -> DataFrame:
    """Add a zero-based ``copy_no`` to distinguish duplicate rows, independent of input order."""
    return explode_duplicates(staged(collapse_duplicates(rows)), per_task)


def explode_duplicates(
    counts_df: DataFrame, per_task: int = _COPIES_PER_TASK
) -> DataFrame:
    """Repeat each row ``copies`` times, replacing that column with a zero-based ``copy_no``.

    To avoid skew, heavily duplicated rows are first repartitioned in chunks of ``per_task``.
    """
    columns = counts_df.drop("copies").columns
    last_copy_no = F.col("copies") - 1
    is_skewed = F.col("copies") > _MAX_LOCAL_COPIES
    repartitioned_df = (
        counts_df.filter(is_skewed)
        .withColumn(
            "_start", F.explode(F.sequence(F.lit(0), last_copy_no, F.lit(per_task)))
        )
        .repartition(
            counts_df.sparkSession.sparkContext.defaultParallelism, *columns, "_start"
        )
    )
    chunks_df = (
        counts_df.filter(~is_skewed)
        .withColumn("_start", F.lit(0))
        .unionByName(repartitioned_df)
    )
    copy_numbers = F.sequence(
        "_start", F.least(F.col("_start") + per_task - 1, last_copy_no)
    )
    return chunks_df.select(*columns, F.explode(copy_numbers).alias("copy_no"))
