"""Extract hashed word and character n-gram features, and select the discriminative ones."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.words import (
    ALPHANUMERIC,
    SLICE_BYTES,
    Words,
    expand_ranges,
    hash_words,
    lengths_to_offsets,
    run_starts,
    mix64,
    slice_by_bytes,
    sum_by_key,
)

NGRAM_LENGTHS = range(3, 6)

# Critical value of the likelihood-ratio test; about one feature in 1,000 exceeds it by chance.
_SIGNIFICANCE_THRESHOLD = 10.83
_CONTEXT_WORDS = 128


class Spelling(NamedTuple):
    """The ``features`` of distinct words; word ``w`` spans ``offsets[w]`` to ``offsets[w + 1]``."""

    features: np.ndarray
    offsets: np.ndarray

    @classmethod
    def look_up(cls, words: list[bytes], vocabulary: np.ndarray) -> "Spelling":
        """Map each word's features to ``vocabulary`` indices, dropping out-of-vocabulary ones."""
        word_idx, keys = hashed_features(words)
        vocab_idx = pc.index_in(keys, pa.array(vocabulary)).fill_null(-1).to_numpy()
        return cls.group(
            word_idx[vocab_idx >= 0], vocab_idx[vocab_idx >= 0], len(words)
        )

    @classmethod
    def group(
        cls, word_idx: np.ndarray, features: np.ndarray, num_words: int
    ) -> "Spelling":
        """Group features by word index."""
        sizes = np.bincount(word_idx, minlength=num_words)
        return cls(
            features[np.argsort(word_idx, kind="stable")], lengths_to_offsets(sizes)
        )

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of indices into ``words`` and the features of those words."""
        starts = self.offsets[words]
        word_idx, positions = expand_ranges(starts, self.offsets[words + 1] - starts)
        return word_idx, self.features[positions]

    def embed(self, words: np.ndarray, embeddings: np.ndarray) -> np.ndarray:
        """Return each word's vector, the sum of the embeddings of its features."""
        word_idx, features = self.of(words)
        starts = np.flatnonzero(run_starts(word_idx))
        vectors = np.zeros((len(words), embeddings.shape[1]), embeddings.dtype)
        vectors[word_idx[starts]] = np.add.reduceat(embeddings[features], starts)
        return vectors


def tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase words without ASCII punctuation."""
    return Words.split(pc.utf8_lower(texts), ALPHANUMERIC)


def hashed_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices and feature keys: an odd key for the word, even keys for its n-grams.

    Words are padded with a space at both ends, so that prefixes and suffixes are distinct features.
    """
    padded = b" " + b" ".join(words) + b" "
    characters = np.frombuffer(padded.decode().encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    char_to_word = np.cumsum(characters == ord(" ")) - 1
    word_idx = [np.arange(len(words))]
    keys = [hash_words(words) | 1]
    hashes = mix64(characters)
    for length in range(2, NGRAM_LENGTHS.stop):
        hashes = mix64(hashes[:-1] + characters[length - 1 :])
        if length in NGRAM_LENGTHS:
            starts = np.flatnonzero(
                char_to_word[: len(hashes)] == char_to_word[length - 2 : -1]
            )
            word_idx.append(char_to_word[starts])
            keys.append(hashes[starts] << 1)
    return np.concatenate(word_idx), np.concatenate(keys)


def select_features(
    texts: pa.Array, labels: np.ndarray, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature keys to embed, and the log ratio of their rates in classes 1 and 0.

    Selects features that occur significantly more often in class 1, plus the most frequent words
    for context. Embedding rare features would let the network memorize the training texts.
    """
    keys = np.empty(0, np.uint64)
    counts = np.empty((0, 2), np.int64)
    for chunk in slice_by_bytes(texts, SLICE_BYTES // 2):
        new_keys, new_counts = _document_frequencies(texts[chunk], labels[chunk])
        keys, counts = sum_by_key(
            np.concatenate([keys, new_keys]), np.concatenate([counts, new_counts])
        )

    sizes = np.bincount(labels, minlength=2)
    totals = counts.sum(axis=1)
    alt_log_likelihood = _log_likelihood(counts, sizes).sum(axis=1)
    statistic = 2 * (alt_log_likelihood - _log_likelihood(totals, sizes.sum()))
    log_ratio = np.diff(np.log((counts + sizes / sizes.sum()) / sizes), axis=1)[:, 0]
    significant = (statistic >= _SIGNIFICANCE_THRESHOLD) & (log_ratio > 0)

    def top_k(eligible: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        return np.flatnonzero(eligible)[
            np.argsort(-scores[eligible], kind="stable")[:k]
        ]

    selected = np.union1d(
        top_k(significant, statistic, max_features),
        top_k(keys & 1 == 1, totals, _CONTEXT_WORDS),
    )
    return keys[selected], (log_ratio * significant)[selected]


def _document_frequencies(
    texts: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every feature's key and its document frequency in each class."""
    words = tokenize(texts)
    codes, distinct = words.encode()
    word_idx, keys = hashed_features(distinct)
    keys, features = np.unique(keys, return_inverse=True)
    token_idx, features = Spelling.group(word_idx, features, len(distinct)).of(codes)
    pairs = np.sort(features * len(texts) + words.owners[token_idx])
    feature, text_idx = np.divmod(pairs[run_starts(pairs)], len(texts))
    return keys, np.bincount(
        2 * feature + labels[text_idx], minlength=2 * len(keys)
    ).reshape(-1, 2)


def _log_likelihood(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
    rate = np.clip(successes / trials, 1e-12, 1 - 1e-12)
    return successes * np.log(rate) + (trials - successes) * np.log1p(-rate)
