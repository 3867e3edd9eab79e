"""Tests for repeated loads of the run store."""

from riskloom.plans.tracking import load_run_store
from tests.made_up import make_metric, make_run
from tests.support import write_tables


def test_finished_run_permanently_replaces_running_record(spark, tmp_path, out):
    early_dir = write_tables(
        tmp_path / "early",
        train_runs=[make_run("a", 1), make_run("b", 4)],
        run_metrics=[],
    )
    late_dir = write_tables(
        tmp_path / "late",
        train_runs=[make_run("a", 3)],
        run_metrics=[make_metric("a", "roc_auc", 0.8)],
    )
    for data_dir in (early_dir, late_dir, late_dir, early_dir):
        runs_df = load_run_store(spark, data_dir, out.path).select(
            "run_id", "status_name", "roc_auc"
        )
    assert sorted(runs_df.collect()) == [("a", "finished", 0.8), ("b", "failed", None)]
