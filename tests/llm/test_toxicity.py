"""Tests for the toxicity network's gradients and its accuracy on held-out text."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.llm.corpus import read_corpus_table
from riskloom.llm.gru import BiGru
from riskloom.llm.jobs import score_toxicity
from riskloom.llm.sampling import binary_labels, sample_texts
from riskloom.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_network,
    train_toxicity_model,
)
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    make_corpus,
    generate_toxic_text,
    make_label_table,
    sort_null_safe,
    collect_sorted_tuples,
    generate_text,
)

SETTINGS = ToxicitySettings(window_words=24, stride_words=18)
TRAINING_ROWS = [
    (n, generate_toxic_text(n) if n % 3 == 0 else generate_text(n)) for n in range(240)
]


def train(spark, rows):
    labels = make_label_table(
        spark, "toxic", [(n, int(n % 3 == 0)) for n, _ in TRAINING_ROWS]
    )
    return train_toxicity_model(make_corpus(spark, rows), labels, settings=SETTINGS)


@pytest.fixture(scope="module")
def model(spark):
    return train(spark, TRAINING_ROWS + EDGE_CASE_DOCUMENTS)


def score_texts(model, texts):
    return model.score_batch(pa.array(texts, pa.string())).to_numpy()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiGru(
        *[rng.normal(0, 0.7, array.shape) for array in BiGru.random(3, 2, rng)]
    )
    inputs = rng.normal(size=(5, 3, 4))
    d_logits = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 1, 3, 4]
    d_network, d_inputs = network.backward(network.forward(inputs, mask), d_logits)
    for array, gradient in zip([*network, inputs], [*d_network, d_inputs], strict=True):
        for index in np.ndindex(array.shape):
            losses = []
            for step in (1e-6, -2e-6):
                array[index] += step
                losses.append(d_logits @ network.forward(inputs, mask).logits)
            array[index] += 1e-6
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_model_generalizes_to_unseen_texts_and_inflections(model):
    assert (
        score_texts(model, [generate_text(seed) for seed in range(1000, 1100)]).max()
        < 0.3
    )
    inflected_texts = [
        f"{generate_text(n)} Grumbixer, SNARLOPING! {generate_text(2 * n)}"
        for n in range(1000, 1100)
    ]
    assert score_texts(model, inflected_texts).min() > 0.7


def test_detects_toxic_phrase_at_any_position_in_long_text(model):
    words = generate_text("clean", 5003).split()
    positions = [*range(40), 2500, *range(4970, 5004)]
    texts = [" ".join([*words[:i], "grumbix vexmud", *words[i:]]) for i in positions]
    assert score_texts(model, texts).min() > 0.7


def test_scores_are_independent_of_batching(model):
    texts = [None, "", "?!", "vexmud", generate_text(1, 7), generate_toxic_text(2, 300)]
    individual_scores = [score_texts(model, [text])[0] for text in texts]
    np.testing.assert_allclose(score_texts(model, texts), individual_scores, atol=1e-6)
    assert individual_scores[:3] == [0, 0, 0]


def test_drops_only_toxic_rows(spark, model):
    docs = make_corpus(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            (1, generate_toxic_text("new")),
            (None, generate_toxic_text("newer")),
        ],
    )
    clean_df = drop_toxic(docs, model)
    assert clean_df.columns == docs.columns
    assert collect_sorted_tuples(clean_df) == sort_null_safe(EDGE_CASE_DOCUMENTS)


def test_model_is_independent_of_row_order_and_duplicates(spark, model):
    retrained_model = train(spark, TRAINING_ROWS[::-1] + TRAINING_ROWS[:30])
    np.testing.assert_array_equal(retrained_model.embeddings, model.embeddings)


def test_clean_words_from_heavily_duplicated_toxic_text_score_low():
    near_duplicates = [
        f"{generate_text('copied')} grumbix vexmud {n}" for n in range(300)
    ]
    texts = pa.array([text for _, text in TRAINING_ROWS] + near_duplicates)
    labels = np.array([n % 3 == 0 for n, _ in TRAINING_ROWS] + [True] * 300, int)
    assert (
        score_texts(fit_network(texts, labels, SETTINGS), [generate_text("copied")])[0]
        < 0.3
    )


def test_training_sample_respects_row_and_byte_limits(spark):
    labels = binary_labels(
        make_label_table(spark, "toxic", [(n, n % 2) for n in range(999)]), "toxic"
    )
    docs = make_corpus(spark, TRAINING_ROWS + EDGE_CASE_DOCUMENTS)
    _, classes = sample_texts(make_corpus(spark, TRAINING_ROWS), labels, 20, 10**6)
    assert np.bincount(classes).tolist() == [10, 10]
    texts, _ = sample_texts(docs, labels, 1000, 20_000)
    assert 17_000 < sum(len(text.encode()) for text in texts.tolist()) <= 20_000
    assert set(texts.tolist()) <= {
        text for _, text in TRAINING_ROWS + EDGE_CASE_DOCUMENTS
    }


@pytest.mark.parametrize("rows", [[], TRAINING_ROWS[1:3]], ids=["no rows", "one class"])
def test_drops_no_rows_when_training_data_lacks_a_class(spark, rows):
    assert drop_toxic(
        make_corpus(spark, TRAINING_ROWS), train(spark, rows)
    ).count() == len(TRAINING_ROWS)


def test_job_is_accurate_on_held_out_labels(spark, medium_dir):
    scored_df = score_toxicity(spark, medium_dir).filter("held_out")
    labeled_df = scored_df.join(
        read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        labeled_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[0] < 0.03 and positive_rate_by_label[1] > 0.7
