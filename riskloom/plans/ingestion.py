"""Jobs that ingest CSV exports into the transaction table."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.merging import merge_changes
from riskloom.operators.ranking import latest_per_key
from riskloom.schemas import TRANSACTION_ID_COL, TRANSACTION_SCHEMA
from riskloom.session import repartition_if_small
from riskloom.sources.csv_exports import (
    DISPOSITION_COL,
    get_accepted_records,
    parse_lines,
)
from riskloom.sources.outputs import OutputFolder
from riskloom.sources.tables import read_table, read_transactions


def ingest_lines(lines: DataFrame, out: OutputFolder, tag: str = "") -> DataFrame:
    """Parse CSV lines once and write ``records``, partitioned into accepted and quarantined."""
    parsed = parse_lines(repartition_if_small(lines, "line_id"))
    return out["records"].write_once(
        tag, lambda: parsed, partition_by=[DISPOSITION_COL]
    )


def latest_records(records: DataFrame) -> DataFrame:
    """Return the latest delivered record per transaction, which supersedes all earlier ones."""
    return latest_per_key(records, [TRANSACTION_ID_COL], ["delivered_at", "line_id"])


def ingest_transaction_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid CSV records into a typed table and quarantine the rest with a reject reason.

    Returns one row per line, excluding headers and empty lines. Records are not deduplicated.
    """
    parsed = ingest_lines(
        read_table(spark, data_dir, "csv_lines"), OutputFolder(spark, output_dir)
    )
    return parsed.select("line_id", "reject_reason", *TRANSACTION_SCHEMA.names)


def merge_csv_into_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert CSV records into the transaction table, keeping one row per transaction ID.

    Writes a new version of ``transactions`` to the output folder. The inputs are not modified,
    and the previous version remains intact if the job is interrupted.
    """
    target = read_transactions(spark, data_dir).dropDuplicates([TRANSACTION_ID_COL])
    out = OutputFolder(spark, output_dir)
    parsed = ingest_lines(read_table(spark, data_dir, "csv_lines"), out)
    changes = latest_records(get_accepted_records(parsed))
    return out["transactions"].write(
        merge_changes(target, changes, [TRANSACTION_ID_COL])
    )
