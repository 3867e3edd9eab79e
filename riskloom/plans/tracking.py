"""Experiment tracking jobs that summarize and rank training runs."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.runs import best_runs, summarize_runs, upsert_runs
from riskloom.sources.outputs import OutputFolder
from riskloom.sources.tables import read_table


def load_run_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert runs with their parameters and metrics into ``run_summary``, keyed by run ID."""
    summary = summarize_runs(*_read_run_store(spark, data_dir))
    table = OutputFolder(spark, output_dir)["run_summary"]
    return table.write(
        upsert_runs(table.read(), summary) if table.current() else summary
    )


def best_run_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each experiment's best finished run by ROC-AUC."""
    return best_runs(*_read_run_store(spark, data_dir))


def _read_run_store(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "train_runs"), read_table(
        spark, data_dir, "run_metrics"
    )
