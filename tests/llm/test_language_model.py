"""Test the count filter against exact counts and the language model against its unigram baseline."""

from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.llm import count_filter
from riskloom.llm.count_filter import FilterSettings, load_filter, ngram_keys
from riskloom.llm.jobs import score_with_language_model
from riskloom.llm.language_model import LanguageModel
from riskloom.llm.words import mix64
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    make_corpus,
    sort_null_safe,
    collect_sorted_tuples,
    generate_text,
    split_words,
)

REPEATED_SENTENCE = "the quick brown fox jumps over the lazy dog"
TRAINING_ROWS = [
    (
        n,
        f"{generate_text(n, 30)} {REPEATED_SENTENCE.upper() if n % 2 else REPEATED_SENTENCE}",
    )
    for n in range(100)
]
TRAINING_ROWS += EDGE_CASE_DOCUMENTS
HELD_OUT_ROWS = [
    (200, REPEATED_SENTENCE),
    (201, " ".join(sorted(REPEATED_SENTENCE.split()))),
    (202, "never seen ÀB àb"),
]


def tokenize(text):
    return [*split_words(ascii_lower(text)), None]


@pytest.fixture(scope="module")
def model(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(count_filter, "_TEXT_BYTES_PER_SHARD", 400_000)
        return LanguageModel.fit(
            make_corpus(spark, TRAINING_ROWS), FilterSettings(order=3)
        )


@pytest.fixture(scope="module")
def scores(spark, model):
    return collect_sorted_tuples(
        model.score(make_corpus(spark, TRAINING_ROWS + HELD_OUT_ROWS)), "*"
    )


def test_baseline_uses_exact_counts(model, scores):
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text in TRAINING_ROWS + HELD_OUT_ROWS:
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), base_score)
        )
    assert model.train_tokens == counts.total()
    for row, expected_row in zip(scores, sort_null_safe(expected), strict=True):
        assert row[:4] == (*expected_row[:3], pytest.approx(expected_row[3], rel=1e-9))


def test_word_order_affects_model_score_but_not_baseline(scores):
    (natural_base, natural_score), (sorted_base, sorted_score) = (
        r[3:] for r in scores if r[0] in (200, 201)
    )
    assert natural_base == pytest.approx(sorted_base)
    assert sorted_score + 15 < natural_score < 0


def test_lookups_recover_counts_within_one_quantization_level(model):
    settings = model.scorer.settings
    texts = pa.array([text for _, text in TRAINING_ROWS])
    keys, counts = np.unique(ngram_keys(texts, settings.order)[0], return_counts=True)
    loaded_filter = load_filter(model.table, model.shards)
    ratios = loaded_filter.look_up(keys, settings)[:, 0] / counts
    assert model.shards > 1 and ratios.min() > 0.8 and (ratios > 1.25).mean() < 0.03
    assert (loaded_filter.look_up(mix64(keys), settings)[:, 0] > 0).mean() < 0.03


def test_scores_match_when_filter_exceeds_broadcast_limit(
    spark, model, scores, as_if_large
):
    scored_df = model.score(
        make_corpus(spark, TRAINING_ROWS + HELD_OUT_ROWS), max_broadcast_bytes=0
    )
    assert collect_sorted_tuples(scored_df, "*") == scores


@pytest.mark.parametrize("bound", [-1, 1024])
def test_empty_tables(spark, bound):
    empty_model = LanguageModel.fit(make_corpus(spark, []))
    assert collect_sorted_tuples(
        empty_model.score(make_corpus(spark, [(1, "a b")]), bound), "*"
    ) == [(1, 3, 0, 0.0, 0.0)]
    assert empty_model.score(make_corpus(spark, []), bound).isEmpty()


def test_job_outperforms_baseline_on_held_out_documents(spark, medium_dir):
    held_out_df = score_with_language_model(spark, medium_dir).filter("held_out")
    assert (
        held_out_df.agg(
            F.avg((F.col("score") > F.col("base_score")).cast("int"))
        ).first()[0]
        > 0.9
    )
