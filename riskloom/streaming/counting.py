"""Streaming aggregations that deduplicate redelivered rows, however late they arrive."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.sources.outputs import OutputFolder
from riskloom.streaming.runner import run_available_now
from riskloom.streaming.sinks import MergingSink


def aggregate_deduplicated_stream(
    stream_df: DataFrame,
    group_cols: Sequence[str],
    measures: Mapping[str, Column],
    out: OutputFolder,
    name: str,
) -> DataFrame:
    """Update and return table ``name`` with per-group sums of ``measures`` over distinct rows.

    Rows must include their ID so that only redeliveries are duplicates. No watermark is set, since
    it would drop late rows or evict old IDs; the state holds one small entry per distinct row.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task. An aggregation combines
    them map-side instead: a row is new if its earliest and latest batch timestamps are equal.
    """

    def sum_by_group(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
        return df.groupBy(*group_cols).agg(
            *[F.sum(expr).alias(alias) for alias, expr in exprs.items()]
        )

    def merge_totals(totals_df: DataFrame) -> DataFrame:
        return sum_by_group(totals_df, {alias: F.col(alias) for alias in measures})

    sink = MergingSink(
        out[name],
        sum_by_group(stream_df, measures).schema,
        merge_totals,
        compact_after=1,
    )

    def aggregate_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        sink.apply(sum_by_group(batch_df.filter("is_new"), measures), batch_id)

    flagged_df = (
        stream_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    run_available_now(
        flagged_df.writeStream.outputMode("update").foreachBatch(aggregate_new_rows),
        out,
        name,
    )
    return sink.read()
