"""Streaming jobs for incoming transactions. Late-arriving rows are never dropped."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.times import days_between
from riskloom.operators.cleaning import nullify_non_finite
from riskloom.operators.ranking import latest_per_key
from riskloom.operators.rfm import RFM_COLUMNS, rfm_aggregates
from riskloom.plans.ingestion import latest_records
from riskloom.schemas import (
    CUSTOMER_ID_COL,
    TIMESTAMP_COL,
    TRANSACTION_ID_COL,
    TRANSACTION_SCHEMA,
)
from riskloom.session import cached
from riskloom.sources.csv_exports import (
    get_accepted_records,
    parse_lines,
    get_quarantined_lines,
)
from riskloom.sources.outputs import OutputFolder
from riskloom.streaming.counting import aggregate_deduplicated_stream
from riskloom.streaming.runner import run_available_now, stream_table
from riskloom.streaming.sinks import MergingSink


def stream_ingest_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming CSV records into ``transactions`` and write invalid lines to ``quarantine``.

    Each transaction keeps its latest record by delivery time, regardless of processing order.
    """
    parsed_df = parse_lines(stream_table(spark, data_dir, "csv_lines"))
    out = OutputFolder(spark, output_dir)
    sink = MergingSink(
        out["transactions"], get_accepted_records(parsed_df).schema, latest_records
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            out["quarantine"].write_once(
                f"batch-{batch_id}", lambda: get_quarantined_lines(batch_df)
            )
            sink.apply(latest_records(get_accepted_records(batch_df)), batch_id)

    run_available_now(
        parsed_df.writeStream.foreachBatch(process_batch), out, "transactions"
    )
    return sink.read().select(*TRANSACTION_SCHEMA.names, "line_id")


def read_quarantine(out: OutputFolder) -> DataFrame:
    """Read all lines rejected by ``stream_ingest_csv``, which writes one version per batch."""
    return out.spark.read.parquet(
        *[version.path for version in out["quarantine"].versions()]
    )


def stream_customer_rfm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each customer's RFM and amount statistics in ``customers``.

    Each batch writes only the customers it updated. Recency changes for all customers over time,
    so it is computed on read. Rows with a null customer ID are kept as one group because they
    may contain the latest timestamp.
    """
    amount_aggs = {
        "avg_transaction_amount": F.avg,
        "std_transaction_amount": F.stddev_samp,
    }
    transactions_df = nullify_non_finite(stream_table(spark, data_dir, "txns"))
    totals_df = transactions_df.groupBy(CUSTOMER_ID_COL).agg(
        *rfm_aggregates(),
        *[agg_fn("amount").alias(name) for name, agg_fn in amount_aggs.items()],
    )
    out = OutputFolder(spark, output_dir)
    get_latest_totals = partial(
        latest_per_key, keys=[CUSTOMER_ID_COL], order=["frequency"]
    )
    sink = MergingSink(out["customers"], totals_df.schema, get_latest_totals)
    run_available_now(
        totals_df.writeStream.outputMode("update").foreachBatch(sink.apply),
        out,
        "customers",
    )

    customers_df = sink.read()
    max_timestamp = customers_df.agg(F.max("last_time")).scalar()
    return (
        customers_df.filter(F.col(CUSTOMER_ID_COL).isNotNull())
        .withColumn("recency", days_between(F.col("last_time"), max_timestamp))
        .select(CUSTOMER_ID_COL, "last_time", *RFM_COLUMNS, *amount_aggs)
    )


def stream_daily_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update ``daily_counts`` with distinct transaction and fraud counts by transaction date."""
    transactions_df = (
        stream_table(spark, data_dir, "txns")
        .filter(F.col(TIMESTAMP_COL).isNotNull())
        .select(
            TRANSACTION_ID_COL,
            F.col(TIMESTAMP_COL).cast("date").alias("transaction_date"),
            "fraud_result",
        )
    )
    is_fraud = F.col("fraud_result").eqNullSafe(1)
    measures = {"transaction_count": F.lit(1), "frauds": is_fraud.cast("int")}
    out = OutputFolder(spark, output_dir)
    return aggregate_deduplicated_stream(
        transactions_df, ["transaction_date"], measures, out, "daily_counts"
    )
