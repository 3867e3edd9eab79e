"""Tests for benchmark contamination detection on reworded text. All questions are synthetic."""

import re

import pytest

from riskloom.llm.corpus import read_corpus_table
from riskloom.llm.decontamination import (
    OverlapRule,
    contamination_report,
    drop_contaminated,
    find_overlaps,
)
from riskloom.llm.jobs import report_contamination
from riskloom.session import create_local_dataframe
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    make_corpus,
    sort_null_safe,
    collect_sorted_tuples,
    generate_text,
)

QUESTION_TEMPLATE = (
    "{0} walks {4} {6} to the große market, where {1} waits for {5} {7}. "
    "If {2} leaves before {3} arrives, how far apart are they at noon?"
)
QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "Bob", "Bob", "Alice", 3, 20, "miles", "minutes"
)
EQUATION = "12 + 30 + 7 + 9 + 41 + 5 + 16 + 2 = 122"
BENCHMARK_ITEMS = [(1, QUESTION), (1, QUESTION), (4, QUESTION), (2, EQUATION)]
BENCHMARK_ITEMS += [(None, "name the largest gas giant")]
BENCHMARK_ITEMS += [(5, "to the market"), (6, None), (7, "")]

CONTAMINATED = {
    1: QUESTION,
    2: f"{generate_text(1, 30_000)} {QUESTION.upper()}",
    3: QUESTION.lower().replace(" ", "\n | "),
    4: QUESTION_TEMPLATE.format(
        "Zoë", "Omar", "Omar", "Zoë", "1,200.5", "two", "km", "hours"
    ),
    5: QUESTION.replace("minutes.", "minutes, as usual and quite patiently."),
    6: f"{generate_text(2)} {QUESTION[35:]}",
    7: f"We know that {EQUATION}.",
    8: "Quiz: name the largest gas giant!",
    9: f"{QUESTION} " * 500,
}
CLEAN = {
    20: QUESTION_TEMPLATE.format("Ann", "Ben", "Cem", "Dan", 7, 7, "days", "days"),
    21: "She wondered how far apart are they at noon, and went to the market.",
    22: "1 + 2 + 3 + 4 + 5 + 6 + 7 + 8 = 36",
    23: " ".join(reversed(QUESTION.split())),
}


@pytest.fixture(scope="module")
def docs(spark):
    return make_corpus(
        spark,
        [*CONTAMINATED.items(), (906, QUESTION), *CLEAN.items(), *EDGE_CASE_DOCUMENTS],
    )


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return create_local_dataframe(spark, items, "item_id long, text string")


def test_report_includes_matched_item_and_changed_slots(spark, docs):
    report = contamination_report(docs, make_benchmark(spark)).collect()
    assert len(report) == docs.count()
    flagged = {row.doc_id: row for row in report if row.contaminated}
    assert set(flagged) == {*CONTAMINATED, 906}
    assert flagged[1][2:] == (2, 1, 1.0, 0, 0)
    assert (flagged[2].first_token, flagged[4].coverage, flagged[4].changed_slots) == (
        30_000,
        1.0,
        6,
    )
    assert 0.5 < flagged[6].coverage < 1


def test_preserves_clean_rows_when_benchmark_requires_multiple_scans(
    spark, docs, as_if_large
):
    clean_df = drop_contaminated(
        docs, make_benchmark(spark), OverlapRule(max_broadcast_windows=30)
    )
    assert clean_df.columns == docs.columns
    assert collect_sorted_tuples(clean_df) == sort_null_safe(
        [*CLEAN.items(), *EDGE_CASE_DOCUMENTS]
    )


def test_detects_copies_with_added_capitalization(spark):
    texts = [
        QUESTION.title(),
        QUESTION,
        QUESTION.replace("20", "45").title(),
        generate_text(3).title(),
    ]
    docs = make_corpus(spark, enumerate(texts))
    clean_df = drop_contaminated(docs, make_benchmark(spark, [(1, QUESTION.lower())]))
    assert collect_sorted_tuples(clean_df, "doc_id") == [(3,)]


def test_detects_items_in_cjk_text_without_spaces(spark):
    template = "一个水池有{}个进水管请问注满整个水池需要多少时间"
    texts = [
        f"今天的练习是{template.format(7)}请大家回答",
        "公园里有一个水池请问需要多少时间",
    ]
    docs = make_corpus(spark, enumerate(texts))
    report = contamination_report(
        docs, make_benchmark(spark, [(1, template.format(3))])
    )
    assert collect_sorted_tuples(report, "doc_id", "coverage", "changed_slots") == [
        (0, 1.0, 1),
        (1, 0.0, 0),
    ]


def test_detects_slot_heavy_templates_with_substituted_values(spark):
    purchase_template = "{} buys {} kg for {} dollars and {} buys {} kg for {} dollars."
    running_template = "{} runs {} km in {} minutes, {} {} km in {} minutes."
    sorting_template = "Put these numbers into ascending order: {}"
    digits = "3 1 4 1 5 9 2 6 5 3 5 8 9 7"
    items = [
        purchase_template.format("Tom", 3, 12, "Ann", 5, 20) + " Who pays more?",
        running_template.format("Tom", 3, 12, "Ann", 5, 20),
        sorting_template.format(list(range(40, 20, -1))),
        "Who Painted Blue Horses",
        f"{digits} 9 3 2 3 8 4 6 2",
    ]
    variant = purchase_template.format("Joe", 4, 16, "Sue", 7, 35)
    texts = [
        f"{variant} Who pays more?",
        variant,
        variant.replace("and", "and later") + " Who pays more?",
        running_template.format("Joe", 4, 16, "Sue", 7, 35),
        sorting_template.format(list(range(90, 70, -1))),
        digits + " 0" * 8,
        purchase_template.format("Joe", 4, 4, "Joe", 4, 4) + " Who pays more?",
        "Joe runs 4 km in 16 minutes, Sue does not.",
        "Nobody knew who Mara Lind Olsen was.",
    ]
    docs = make_corpus(spark, enumerate(texts))
    items = make_benchmark(spark, enumerate(items))
    flagged_df = contamination_report(docs, items).filter("contaminated")
    assert collect_sorted_tuples(
        flagged_df, "doc_id", "item_id", "coverage", "changed_slots"
    ) == [
        (0, 0, 1.0, 6),
        (1, 0, 15 / 18, 6),
        (2, 0, 1.0, 3),
        (3, 1, 1.0, 6),
        (4, 2, 1.0, 20),
        (5, 4, 14 / 22, 0),
    ]
    assert collect_sorted_tuples(drop_contaminated(docs, items), "doc_id") == [
        (6,),
        (7,),
        (8,),
    ]


def test_passage_shared_by_many_documents_is_aligned_once_per_item(spark):
    docs = make_corpus(
        spark, [(n, f"{generate_text(n, n)} {QUESTION}") for n in range(300)]
    )
    items = make_benchmark(spark, [(n, f"{QUESTION} (part {n})") for n in range(40)])
    occurrences, matches = find_overlaps(docs, items)
    assert collect_sorted_tuples(occurrences, "key.doc_id", "origin") == [
        (n, n) for n in range(300)
    ]
    assert collect_sorted_tuples(matches, "item_id") == [(n,) for n in range(40)]


def test_empty_tables(spark, docs):
    assert drop_contaminated(docs, make_benchmark(spark, [])).count() == docs.count()
    assert contamination_report(make_corpus(spark, []), make_benchmark(spark)).isEmpty()


def test_job_flags_only_documents_containing_benchmark_items(spark, medium_dir):
    def read_normalized_texts(table):
        rows = read_corpus_table(spark, medium_dir, table).collect()
        return {
            row[0]: " ".join(re.findall(r"\w+", row.text.casefold())) for row in rows
        }

    items = read_normalized_texts("benchmark").values()
    expected = {
        n
        for n, text in read_normalized_texts("documents").items()
        if any(item in text for item in items)
    }
    flagged = report_contamination(spark, medium_dir).filter("contaminated").collect()
    assert expected and {row.doc_id for row in flagged} == expected
