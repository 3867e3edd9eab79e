"""Tests for text statistics, monotone trees and shrinkage towards site priors."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm.corpus import in_fold, read_corpus_table
from riskloom.llm.jobs import apply_quality_rules, classify_document_quality
from riskloom.llm.monotone_trees import fit_monotone_trees
from riskloom.llm.quality_rules import score_quality
from riskloom.llm.site_quality import classify_quality, apply_site_priors
from riskloom.llm.urls import url_host, url_section
from riskloom.session import create_local_dataframe
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    make_corpus,
    make_label_table,
    sort_null_safe,
    collect_sorted_tuples,
    generate_text,
    split_words,
)
from tests.support import collect_by_key

# Every fourth text is deliberately corrupted with symbols.
MIXED_QUALITY_ROWS = [
    (n, generate_text(n).replace(" ", " $$ " if n % 4 == 0 else " "))
    for n in range(200)
]
QUALITY_LABEL_ROWS = [(n, int(n % 4 > 0)) for n in range(120)]
EDGE_CASES = [
    (300, "a b c a b c d"),
    (301, "b c a"),
    (302, "x x x x"),
    (303, "same\n \n \nsame\nsame \nsame\r\n\n#*$%&|<> é"),
    (304, generate_text(1, 49)),
    (305, " ".join([*map(str, range(50)), *["p q r s t"] * 10])),
    (306, " ".join([*map(str, range(49)), *["p q r s t"] * 10])),
]


def base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, t in enumerate(trigrams)
            if trigram_counts[t] > 1
            for k in range(3)
        }
    )
    n_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_text_statistics_and_filter_decisions(spark):
    rows = MIXED_QUALITY_ROWS + EDGE_CASES + EDGE_CASE_DOCUMENTS
    scored_df = score_quality(
        make_corpus(spark, rows), make_label_table(spark, "quality", QUALITY_LABEL_ROWS)
    )
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert collect_sorted_tuples(scored_df, "doc_id", *stat_columns) == sort_null_safe(
        (n, *base_counts(t)) for n, t in rows
    )
    assert scored_df.filter("base_failed AND kept").isEmpty()
    held_out_df = scored_df.filter(F.col("doc_id").between(120, 199))
    assert collect_sorted_tuples(held_out_df, "doc_id", "kept") == [
        (n, n % 4 > 0) for n in range(120, 200)
    ]


def test_monotonic_constraints_hold_globally_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.uniform(size=(3000, 3))
    signal = features[:, 0] - features[:, 1] + np.sin(12 * features).sum(axis=1) / 3
    labels = (signal + rng.normal(0, 0.1, 3000) > 0).astype(int)
    trees = fit_monotone_trees(features, labels, np.array([1, -1, 0]))
    assert ((trees.log_odds(features) > 0) == labels).mean() > 0.8

    test_points = rng.uniform(-0.5, 1.5, (5000, 3))
    increasing_deltas, decreasing_deltas, unconstrained_deltas = (
        trees.log_odds(test_points + 0.1 * step) - trees.log_odds(test_points)
        for step in np.eye(3)
    )
    assert increasing_deltas.min() > -1e-12 and decreasing_deltas.max() < 1e-12
    assert unconstrained_deltas.min() < -0.1 and unconstrained_deltas.max() > 0.1


def test_only_base_rules_apply_without_labels(spark):
    empty_labels = make_label_table(spark, "quality", [])
    scored_df = score_quality(
        make_corpus(spark, MIXED_QUALITY_ROWS + EDGE_CASE_DOCUMENTS), empty_labels
    )
    assert scored_df.filter("kept = base_failed").isEmpty()
    assert score_quality(make_corpus(spark, []), empty_labels).isEmpty()


def compute_shrunk_site_scores(spark, site_counts):
    """Score one zero-evidence document per site, given each site's (good, bad) document counts."""
    evidence = {
        site: [9] * n_good + [-9] * n_bad + [0]
        for site, (n_good, n_bad) in site_counts.items()
    }
    rows = [(*site, value) for site, values in evidence.items() for value in values]
    evidence_df = create_local_dataframe(
        spark, rows, "host string, path string, evidence double"
    )
    return collect_by_key(
        apply_site_priors(evidence_df, 0.0).filter("evidence = 0"), "host", "path"
    )


def test_ambiguous_documents_use_site_priors_with_shrinkage_for_sparse_sites(
    spark, as_if_large
):
    site_counts = {
        (f"host{n}", path): (10 + 4 * n, 90 - 4 * n)
        for n in range(21)
        for path in "abc"
    }
    site_counts |= {
        ("tiny", "a"): (0, 1),
        (None, None): (0, 0),
        ("host20", "new"): (0, 0),
    }
    site_counts |= {("host19", "forum"): (10, 190)}
    scores = {
        site: row.score
        for site, row in compute_shrunk_site_scores(spark, site_counts).items()
    }
    assert scores["host0", "a"] == pytest.approx(0.1, abs=0.03)
    assert scores["", ""] == pytest.approx(0.49, abs=0.02)
    assert 0.3 < scores["tiny", "a"] < scores["", ""]
    assert scores["host20", "new"] > 0.75
    assert scores["host19", "forum"] < 0.2 < 0.7 < scores["host19", "a"]


def test_site_priors_ignore_sampling_noise(spark):
    rows_by_site = compute_shrunk_site_scores(
        spark, {(f"host{n}", "a"): (7 + n % 2, 3 - n % 2) for n in range(20)}
    )
    assert np.ptp([row.score for row in rows_by_site.values()]) < 1e-6


def test_site_classifier_scores_every_row(spark):
    url = F.format_string(
        "https://h%s.example/p%s/1", F.col("doc_id") % 3, F.col("doc_id") % 5
    )
    site_columns = (url_host(url), url_section(url))
    labels = make_label_table(spark, "quality", QUALITY_LABEL_ROWS)
    classified_df = classify_quality(
        make_corpus(spark, MIXED_QUALITY_ROWS + EDGE_CASE_DOCUMENTS),
        labels,
        *site_columns,
    )
    assert collect_sorted_tuples(
        classified_df.filter("score BETWEEN 0 AND 1"), "doc_id"
    ) == sort_null_safe(row[:1] for row in MIXED_QUALITY_ROWS + EDGE_CASE_DOCUMENTS)
    kept_by_id = dict(collect_sorted_tuples(classified_df, "doc_id", "kept"))
    assert all(kept_by_id[n] == (n % 4 > 0) for n in range(120, 200))
    assert [kept_by_id[n] for n in (900, 901, 902, 906)] == [False, False, False, True]
    assert classify_quality(make_corpus(spark, []), labels, *site_columns).isEmpty()


@pytest.mark.parametrize(
    ("job", "score"),
    [(apply_quality_rules, "quality_score"), (classify_document_quality, "score")],
)
def test_jobs_are_accurate_on_held_out_labels(spark, medium_dir, job, score):
    labels = read_corpus_table(spark, medium_dir, "labels").filter(in_fold(1, 3))
    is_correct = (F.col(score) >= 0.5) == (F.col("quality") == 1)
    labeled_df = job(spark, medium_dir).join(labels, "doc_id")
    assert labeled_df.agg(F.avg(is_correct.cast("int"))).first()[0] > 0.97
