"""Tests for versioned outputs and for how jobs handle missing inputs."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from riskloom.cli import discover_jobs
from riskloom.session import run_concurrently, scratch_space, staged
from riskloom.streaming.scores import stream_score_requests
from tests.made_up import make_degenerate_tables
from tests.support import run_job, write_tables


def test_failed_write_leaves_previous_version_readable(spark, out):
    table = out["numbers"]
    table.write(spark.range(3))
    failing_expr = F.assert_true(F.col("id") < 90, "stopped midway")
    with pytest.raises(Exception, match="stopped midway"):
        table.write(spark.range(100).filter(failing_expr.isNull()))
    assert table.read().count() == 3

    table.write(spark.range(5))
    assert table.read().count() == 5
    assert [version.number for version in table.versions()] == [1, 2]


def test_write_once_is_idempotent_per_tag(spark, out):
    table = out["numbers"]
    assert table.write_once("from a/b_c", lambda: spark.range(3)).count() == 3
    assert table.write_once("from a/b_c", pytest.fail).count() == 3
    assert table.write_once("other", lambda: spark.range(4)).count() == 4


def test_read_before_first_commit_raises(out):
    with pytest.raises(FileNotFoundError):
        out["nothing"].read()


@pytest.mark.parametrize(
    "job",
    [
        stream_score_requests,
    ],
)
def test_scoring_raises_when_model_tables_are_missing(job, spark, tmp_path, out):
    tables = {
        name: rows
        for name, rows in make_degenerate_tables().items()
        if not name.startswith("model")
    }
    with pytest.raises(AnalysisException, match="model_"):
        run_job(job, spark, write_tables(tmp_path, **tables), out)
    assert not Path(out.path).exists()


def test_scratch_space_deletes_only_files_staged_in_its_scope(spark):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    outer_df = staged(spark.range(3))
    with scratch_space(spark):
        (inner_df,) = run_concurrently(spark, [lambda: staged(outer_df)])
        assert inner_df.count() == 3
    assert not any(path.exists() for path in get_input_paths(inner_df))
    assert outer_df.count() == staged(outer_df).count() == 3
