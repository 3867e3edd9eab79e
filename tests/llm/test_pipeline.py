"""Test the effect of each pipeline stage and check that Spark-native operators use no Python UDFs."""

import re

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from riskloom.session import create_local_dataframe, staged
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    make_corpus,
    generate_toxic_text,
    make_label_table,
    collect_sorted_tuples,
    generate_text,
)
from tests.support import get_physical_plan

# The question and email address are synthetic.
QUESTION = "Which river flows through the old town and past the mill before it reaches the sea?"
ROWS = [
    (n, generate_toxic_text(n) if n % 3 == 0 else generate_text(n), f"source{n % 4}")
    for n in range(240)
]
ROWS += [
    (300, ROWS[1][1].replace("\n", "  "), "source0"),
    (301, f"{generate_text(301)} {QUESTION}", "source0"),
    (302, f"{generate_text(302)} jo@mail.example", "source0"),
    *EDGE_CASE_DOCUMENTS,
]


def write_corpus(spark, data_dir, rows):
    tables = {
        "documents": make_corpus(spark, rows),
        "labels": make_label_table(
            spark, "toxic", [(n, int(n % 3 == 0)) for n in range(200)]
        ),
        "benchmark": create_local_dataframe(
            spark, [(1, QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.fixture
def written_plans(monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


def test_each_stage_drops_or_modifies_only_expected_rows(
    spark, tmp_path, written_plans
):
    data_dir, docs = write_corpus(spark, tmp_path, ROWS), make_corpus(spark, ROWS)
    columns = docs.columns
    affected_ids = {}
    uses_python = {}
    for name, stage in corpus_pipeline.STAGES:
        written_plans.clear()
        input_docs, docs = docs, staged(stage(spark, docs, data_dir))
        assert docs.columns[: len(columns)] == columns
        affected_ids[name] = {
            doc_id
            for doc_id, _ in set(collect_sorted_tuples(input_docs))
            - set(collect_sorted_tuples(docs))
        }
        uses_python[name] = any(
            marker in plan for plan in written_plans for marker in ("Python", "Arrow")
        )

    assert affected_ids["toxicity"] == set(range(0, 240, 3))
    assert affected_ids["simhash_near_dedup"] == {300, 901, 902, None}
    assert affected_ids["benchmark_decontamination"] == {301}
    assert affected_ids["pii"] == {302}
    masked_text = f"{generate_text(302)} [EMAIL]"
    assert (
        collect_sorted_tuples(docs.filter("doc_id = 302"), "text", "n_chars")
        == [(masked_text, len(masked_text))] * 3
    )
    assert [name for name in uses_python if uses_python[name]] == [
        "toxicity",
        "simhash_near_dedup",
    ]


@pytest.mark.parametrize("name", ["simhash_near_dedup", "source_mixing"])
def test_texts_are_shuffled_by_key_only_once(spark, name, as_if_large):
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, make_corpus(spark, ROWS[:9]), ""
    )
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\((?:cast\()?key#",
                get_physical_plan(result_df),
            )
        )
        == 2
    )


def test_empty_corpus_yields_empty_mix_and_rerun_skips_completed_stages(
    spark, tmp_path, out
):
    data_dir = write_corpus(spark, tmp_path, [])
    for _ in range(2):
        mixed_df = corpus_pipeline.run_pipeline(spark, data_dir, out.path)
        assert mixed_df.isEmpty() and {"doc_id", "text", "shard"} <= set(
            mixed_df.columns
        )
    assert [len(out[name].versions()) for name, _ in corpus_pipeline.STAGES] == [1] * 5
