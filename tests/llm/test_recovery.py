"""Test that deduplication and mixing are deterministic when lost shuffle output is recomputed."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from riskloom.llm.mixing import MixConfig, mix_sources
from riskloom.llm.simhash import drop_near_duplicates
from tests.llm.made_up import make_corpus, collect_sorted_tuples, generate_text

ROWS = [(n, generate_text(n % 150), f"source{n % 4}") for n in range(200)]
RECIPE = MixConfig((5, 2, 1), block_words=200, blocks_per_shard=16)


@contextmanager
def losing_shuffles(spark):
    """Simulate loss of the only worker once per job and yield the affected job IDs."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = jvm_context.env().blockManager().blockManagerId().host()
    job_ids, stop_event = set(), Event()

    def inject_worker_loss():
        while not stop_event.wait(0.002):
            if new_job_ids := set(tracker.getActiveJobsIds()) - job_ids:
                jvm_context.dagScheduler().workerRemoved(
                    "worker", host, "lost for the test"
                )
                job_ids.update(new_job_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_loss)
        try:
            yield job_ids
        finally:
            stop_event.set()
        future.result()


def get_retried_stages(spark, job_ids):
    tracker = spark.sparkContext.statusTracker()
    stages = [
        tracker.getStageInfo(stage_id)
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return [stage for stage in stages if stage and stage.currentAttemptId > 0]


def test_shuffle_loss_does_not_change_output_documents_or_order(spark):
    def deduplicate_and_mix():
        mixed_df = mix_sources(drop_near_duplicates(make_corpus(spark, ROWS)), RECIPE)
        return collect_sorted_tuples(mixed_df, "shard", "position", "doc_id", "epoch")

    baseline = deduplicate_and_mix()
    with losing_shuffles(spark) as job_ids:
        recovered = deduplicate_and_mix()
    assert get_retried_stages(spark, job_ids)
    assert baseline and recovered == baseline
