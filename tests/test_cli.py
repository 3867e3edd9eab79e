"""Tests for the command-line interface."""

import pytest

from riskloom.cli import discover_jobs, main
from riskloom.plans.features import customer_rfm
from tests.support import assert_same_rows


def test_result_is_saved_under_job_name(spark, small_dir, out):
    main(["customer_rfm", small_dir, out.path, "--snapshot", "2025-06-01"])
    assert_same_rows(
        out["customer_rfm"].read(), customer_rfm(spark, small_dir, "2025-06-01")
    )


def test_passes_output_dir_to_job_that_writes_tables(spark, small_dir, out, capsys):
    main(["process_transactions", small_dir, out.path, "--show", "2"])
    assert out["processed"].current() is not None
    assert "transaction_weekend" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job", "in", "out"],
        ["score_transactions", "in", "out"],
        ["customer_rfm", "in", "out", "--conf", "no-value"],
        ["rfm_cluster_count_sweep", "in", "out", "--largest", "many"],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())
