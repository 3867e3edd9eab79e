"""Toxicity scores from a bidirectional GRU with attention pooling over words and characters.

Each time step takes one word: its own embedding plus those of its character n-grams, which let the
model generalize to unseen inflections. A text is split into overlapping windows that cover all of
it and gets the maximum window score, so surrounding clean text does not dilute a toxic passage.

Labels are per document, so training is multiple-instance learning: it alternates between finding
each document's highest-scoring window and fitting the network to those windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.corpus import TEXT
from riskloom.llm.gru import Adam, BiGru, sigmoid
from riskloom.llm.sampling import binary_labels, sample_texts
from riskloom.llm.subwords import Spelling, tokenize, select_features
from riskloom.llm.words import (
    expand_ranges,
    hash_words,
    lengths_to_offsets,
    apply_text_kernel,
    run_starts,
    mix64,
    slice_by_bytes,
)
from riskloom.session import SEED

THRESHOLD = 0.7

_WINDOWS_PER_BATCH = 256
_SKETCH_SIZE = 16
_PADDING = -1


@dataclass(frozen=True)
class ToxicitySettings:
    """Network hyperparameters and size limits for the labelled training sample."""

    window_words: int = 96
    stride_words: int = 72
    embedding_size: int = 8
    hidden_size: int = 8
    max_features: int = 8_192
    max_training_documents: int = 4_000
    max_training_bytes: int = 12_000_000
    epochs: int = 3
    steps_per_epoch: int = 70
    windows_per_step: int = 48
    learning_rate: float = 0.02
    embedding_rate: float = 0.001
    input_noise: float = 0.1
    seed: int = SEED


class _Windows(NamedTuple):
    """Windows of word indices, padded for short texts, and the index of each window's text."""

    words: np.ndarray
    owners: np.ndarray
    spelling: Spelling

    @classmethod
    def concat(cls, parts: list["_Windows"], text_offsets: list[int]) -> "_Windows":
        sizes = [np.diff(part.spelling.offsets) for part in parts]
        word_offsets = lengths_to_offsets([len(size) for size in sizes]).tolist()
        words = [
            np.where(part.words == _PADDING, _PADDING, part.words + offset)
            for part, offset in zip(parts, word_offsets, strict=False)
        ]
        text_idx = [
            part.owners + offset
            for part, offset in zip(parts, text_offsets, strict=True)
        ]
        features = np.concatenate([part.spelling.features for part in parts])
        word_features = Spelling(features, lengths_to_offsets(np.concatenate(sizes)))
        return cls(np.concatenate(words), np.concatenate(text_idx), word_features)

    def inputs(self, embeddings: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of embedded windows and their non-padding masks as network inputs."""
        vectors = self.spelling.embed(
            np.arange(len(self.spelling.offsets) - 1), embeddings
        )
        for start in range(0, len(self.words), _WINDOWS_PER_BATCH):
            words = self.words[start : start + _WINDOWS_PER_BATCH].T
            yield np.ascontiguousarray(
                vectors.take(words, axis=0).mT
            ), words != _PADDING

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the highest-scoring window of each text that has words."""
        order = np.lexsort((-scores, self.owners))
        return order[run_starts(self.owners[order])]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. If the training data lacks a class, it has no network and always scores 0."""

    settings: ToxicitySettings
    vocabulary: np.ndarray | None = None
    embeddings: np.ndarray | None = None
    network: BiGru | None = None

    def score(self, text: Column) -> Column:
        """Return the toxicity probability, 0 to 1. A null text or one without words scores 0."""
        if self.network is None:
            return F.lit(0.0)
        return apply_text_kernel(self.score_batch, "double", F.make_valid_utf8(text))

    def score_batch(self, texts: pa.Array) -> pa.Array:
        """Return the maximum window score of each text."""
        windows = self.cut(texts)
        scores = np.zeros(len(texts))
        np.maximum.at(scores, windows.owners, sigmoid(self.logits(windows)))
        return pa.array(scores)

    def cut(self, texts: pa.Array) -> _Windows:
        """Split each text into overlapping windows, aligning the last to the end of the text."""
        width = self.settings.window_words
        stride = self.settings.stride_words
        words = tokenize(texts)
        codes, distinct = words.encode()
        last_start = np.maximum(words.counts - width, 0)
        counts = np.where(words.counts > 0, -(-last_start // stride) + 1, 0)
        text_idx, window_idx = expand_ranges(np.zeros_like(counts), counts)
        starts = words.offsets[text_idx] + np.minimum(
            window_idx * stride, last_start[text_idx]
        )
        positions = starts[:, None] + np.arange(width)
        in_bounds = positions < words.offsets[text_idx + 1, None]
        padded = np.where(in_bounds, codes.take(positions, mode="clip"), _PADDING)
        return _Windows(padded, text_idx, Spelling.look_up(distinct, self.vocabulary))

    def logits(self, windows: _Windows) -> np.ndarray:
        """Return the log-odds of toxicity for every window."""
        batches = windows.inputs(self.embeddings)
        return np.concatenate(
            [[], *(self.network.forward(*batch).logits for batch in batches)]
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit the network to a bounded sample of the documents that ``labels`` marks 0 or 1.

    Text is the only model input. Null and conflicting labels are ignored. Exact and near duplicates
    are used only once, since a heavily duplicated text would make all its words look
    discriminative. Training is deterministic.
    """
    texts, text_labels = sample_texts(
        docs,
        binary_labels(labels, label_column),
        settings.max_training_documents,
        settings.max_training_bytes,
    )
    return fit_network(texts, text_labels, settings)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, including null and empty texts."""
    return docs.filter(model.score(F.col(TEXT)) < threshold)


def fit_network(
    texts: pa.Array, labels: np.ndarray, settings: ToxicitySettings
) -> ToxicityModel:
    """Fit the embeddings and the network to in-memory labelled texts."""
    is_novel = _novel_text_mask(texts, labels)
    texts, labels = texts.filter(is_novel), labels[is_novel]
    if len(set(labels)) < 2:
        return ToxicityModel(settings)

    rng = np.random.default_rng(settings.seed)
    vocabulary, log_ratios = select_features(texts, labels, settings.max_features)
    embeddings = rng.normal(0, 0.02, (len(vocabulary), settings.embedding_size)).astype(
        np.float32
    )
    embeddings[:, 0] = 0.05 * log_ratios
    network = BiGru.random(settings.embedding_size, settings.hidden_size, rng)
    model = ToxicityModel(settings, vocabulary, embeddings, network)
    learning_rates = [settings.embedding_rate, *[settings.learning_rate] * len(network)]
    optimizer = Adam([embeddings, *network], learning_rates)

    chunks = list(slice_by_bytes(texts))
    windows = _Windows.concat(
        [model.cut(texts[c]) for c in chunks], [c.start for c in chunks]
    )
    targets = labels[windows.owners].astype(np.float32)
    # The untrained network cannot rank windows, so the first epoch ranks them by log ratios.
    initial_scores = np.concatenate(
        [
            (inputs[:, 0] * mask).sum(axis=0)
            for inputs, mask in windows.inputs(embeddings)
        ]
    )
    for epoch in range(settings.epochs):
        top_windows = windows.worst(model.logits(windows) if epoch else initial_scores)
        classes = [top_windows[targets[top_windows] == label] for label in (0, 1)]
        for _ in range(settings.steps_per_epoch):
            batch = np.concatenate(
                [rng.choice(c, settings.windows_per_step // 2) for c in classes]
            )
            words = windows.words[batch].T
            gradients = _gradients(model, words, windows.spelling, targets[batch], rng)
            optimizer.step(gradients, pace=1 - epoch / settings.epochs)
    return model


def _gradients(
    model: ToxicityModel,
    words: np.ndarray,
    word_features: Spelling,
    targets: np.ndarray,
    rng: np.random.Generator,
) -> list[np.ndarray]:
    """Return the gradients of the mean log loss, for the embeddings and then for the network.

    Gaussian input noise masks small differences that would let the model overfit a small sample.
    """
    mask = words != _PADDING
    noise = rng.standard_normal(
        (*words.shape, model.settings.embedding_size), np.float32
    )
    vectors = model.settings.input_noise * noise
    vectors[mask] += word_features.embed(words[mask], model.embeddings)
    trace = model.network.forward(np.ascontiguousarray(vectors.mT), mask)
    d_logits = (sigmoid(trace.logits) - targets) / len(targets)
    d_network, d_inputs = model.network.backward(trace, d_logits)
    token_idx, features = word_features.of(words[mask])
    d_embeddings = np.zeros_like(model.embeddings)
    np.add.at(d_embeddings, features, d_inputs.mT[mask][token_idx])
    return [d_embeddings, *d_network]


def _novel_text_mask(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Flag texts whose bottom-k sketch of word trigram hashes is mostly unseen in their class."""
    seen, is_novel = (set(), set()), []
    for chunk in slice_by_bytes(texts):
        words = tokenize(texts[chunk])
        codes, distinct = words.encode()
        hashes_by_text = np.split(hash_words(distinct)[codes], words.offsets[1:-1])
        for hashes, label in zip(hashes_by_text, labels[chunk], strict=False):
            for _ in range(min(2, len(hashes) - 1)):
                hashes = mix64(hashes[:-1]) + hashes[1:]
            sketch = set(np.unique(hashes)[:_SKETCH_SIZE].tolist())
            is_novel.append(2 * len(sketch - seen[label]) > len(sketch))
            seen[label].update(sketch)
    return np.array(is_novel, bool)
