"""Tests that streaming results match batch results regardless of batch size, arrival order and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.plans.ingestion_sql import INGEST_TRANSACTION_CSV
from riskloom.session import session_settings, create_local_dataframe
from riskloom.streaming import scores, scores_sql, transactions, transactions_sql
from riskloom.streaming.runner import BATCH_BYTES_SETTING
from riskloom.streaming.sinks import MergingSink
from tests.made_up import make_edge_case_tables, weights
from tests.support import assert_same_rows, run_sql, write_tables

UPSERT_STREAMS = {
    transactions.stream_ingest_csv: ("csv_lines", transactions_sql.STREAM_INGEST_CSV),
    transactions.stream_customer_rfm: ("txns", transactions_sql.STREAM_CUSTOMER_RFM),
    transactions.stream_daily_counts: ("txns", transactions_sql.STREAM_DAILY_COUNTS),
    scores.stream_score_monitor: ("score_log", scores_sql.STREAM_SCORE_MONITOR),
}


@pytest.fixture
def one_file_per_batch(spark):
    with session_settings(
        spark, {BATCH_BYTES_SETTING: "1", "spark.sql.shuffle.partitions": "2"}
    ):
        yield


@pytest.mark.parametrize("job", UPSERT_STREAMS, ids=lambda job: job.__name__)
def test_batch_replay_after_crash_is_idempotent(
    job, spark, tmp_path, out, monkeypatch, one_file_per_batch
):
    table, sql = UPSERT_STREAMS[job]
    rows = make_edge_case_tables()[table][::-1]
    data_dir = write_tables(tmp_path / "in", **{table: rows[:70]})
    assert_same_rows(job(spark, data_dir, out.path), run_sql(data_dir, sql))

    def commit_and_crash(sink, changes, batch_id, commit=MergingSink.apply):
        commit(sink, changes, batch_id)
        raise OSError("lost before the checkpoint was written")

    write_tables(data_dir, files=2, **{table: rows[70:]})
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(MergingSink, "apply", commit_and_crash)
        job(spark, data_dir, out.path)
    assert_same_rows(job(spark, data_dir, out.path), run_sql(data_dir, sql))


def test_requests_are_scored_exactly_once_across_restarts(
    spark, tmp_path, out, one_file_per_batch
):
    rows = make_edge_case_tables()["score_requests"]
    data_dir = write_tables(tmp_path / "in", model_weights=weights())
    for new_requests in (rows[:50], rows[50:], []):
        write_tables(data_dir, files=2, score_requests=new_requests)
        responses_df = scores.stream_score_requests(spark, data_dir, out.path)
        assert_same_rows(
            responses_df, run_sql(data_dir, scores_sql.STREAM_SCORE_REQUESTS)
        )


def test_invalid_lines_from_all_batches_are_quarantined(
    spark, awkward_dir, out, one_file_per_batch
):
    transactions.stream_ingest_csv(spark, awkward_dir, out.path)
    quarantined_df = transactions.read_quarantine(out).select(
        "line_id", "reject_reason"
    )
    sql = f"SELECT line_id, reject_reason FROM ({INGEST_TRANSACTION_CSV}) WHERE reject_reason > ''"
    assert_same_rows(quarantined_df, run_sql(awkward_dir, sql))


def test_compaction_preserves_merged_result(spark, out):
    def make_changes(batch_id):
        return create_local_dataframe(
            spark, [(batch_id % 2, 1)], "key int, total bigint"
        )

    def sum_by_key(df):
        return df.groupBy("key").sum("total").toDF("key", "total")

    sink = MergingSink(
        out["totals"], make_changes(0).schema, sum_by_key, compact_after=3
    )
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        sink.apply(make_changes(batch_id), batch_id)
    assert dict(sink.read().collect()) == {0: 3, 1: 2}
    tags = [version.tag for version in out["totals"].versions()]
    assert tags == ["full-0", "changes-1", "changes-2", "full-3", "changes-4"]
