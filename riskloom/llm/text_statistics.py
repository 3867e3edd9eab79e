"""Per-document text quality counts, and the ratio features that classifiers use."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.corpus import DOC_ID, TEXT
from riskloom.llm.words import (
    NON_SPACE,
    Words,
    byte_class,
    apply_text_kernel,
    raw_bytes,
)

_NOT_NEWLINE = byte_class(rb"[^\n]")
_CHARACTER_COUNTS = {
    "word_chars": byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_marks": byte_class(rb"[!?.,;:]"),
    "n_capitals": byte_class(rb"[A-Z]"),
    "n_digits": byte_class(rb"[0-9]"),
}
_WORD_COUNTS = ("n_words", "n_distinct_words", "n_echo_words", "n_repeat_words")
_LINE_COUNTS = ("n_lines", "n_dup_lines")
COUNTS = (*_CHARACTER_COUNTS, *_WORD_COUNTS, *_LINE_COUNTS)

# Each feature is a ratio of two counts: (numerator, denominator).
FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "mark_share": ("n_marks", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "echo_share": ("n_echo_words", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def compute_text_statistics(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return one row per document with its id, ``extra_cols``, ``COUNTS`` and ``FEATURES``.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_echo_words`` counts words equal to the previous word, and ``n_repeat_words`` counts words in
    a trigram that occurs more than once in the text. Blank lines are ignored, and a line is a
    duplicate if it equals an earlier one. A null text gives all zeros.
    """
    schema = "struct<" + ", ".join(f"{name}: bigint" for name in COUNTS) + ">"
    counts = docs.select(
        DOC_ID,
        *extra_cols,
        apply_text_kernel(_compute_counts, schema, F.col(TEXT)).alias("counts"),
    )
    ratios = {
        name: F.col(num) / F.greatest(denom, F.lit(1))
        for name, (num, denom) in FEATURES.items()
    }
    return counts.select("*", "counts.*").drop("counts").withColumns(ratios)


def _compute_counts(texts: pa.Array) -> pa.Array:
    columns = [*_count_characters(texts), *_count_words(texts), *_count_lines(texts)]
    return pa.StructArray.from_arrays(
        [column.astype(np.int64) for column in columns], COUNTS
    )


def _count_characters(texts: pa.Array) -> np.ndarray:
    data, offsets = raw_bytes(texts)
    bins = np.repeat(np.arange(len(texts)) * 256, np.diff(offsets)) + data
    histograms = np.bincount(bins, minlength=256 * len(texts)).reshape(-1, 256)
    return np.array(list(_CHARACTER_COUNTS.values()), float) @ histograms.T


def _count_words(texts: pa.Array) -> list[np.ndarray]:
    words = Words.split(texts)
    text_idx = words.owners
    codes, is_first = _factorize_words_per_text(words)

    bigrams, _ = _factorize(codes[:-1] * len(codes) + codes[1:])
    trigrams, _ = _factorize(bigrams[:-1] * len(codes) + codes[2:])
    repeat_starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
    in_repeat = np.zeros(len(codes), bool)
    in_repeat[repeat_starts[:, None] + np.arange(3)] = True

    matches = (
        text_idx[is_first],
        text_idx[1:][codes[1:] == codes[:-1]],
        text_idx[in_repeat],
    )
    return [
        words.counts,
        *(np.bincount(indices, minlength=len(texts)) for indices in matches),
    ]


def _count_lines(texts: pa.Array) -> list[np.ndarray]:
    lines = Words.split(texts, _NOT_NEWLINE)
    data, offsets = raw_bytes(lines.spellings)
    has_word = np.logical_or.reduceat(NON_SPACE[data], offsets[:-1])
    _, is_first = _factorize_words_per_text(lines)
    matches = (lines.owners[has_word], lines.owners[has_word & ~is_first])
    return [np.bincount(indices, minlength=len(texts)) for indices in matches]


def _factorize_words_per_text(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return integer codes for the (text, word) pairs, and a mask of their first occurrences."""
    word_codes = words.spellings.dictionary_encode().indices.to_numpy()
    return _factorize(words.owners * len(word_codes) + word_codes)


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes = pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
    return codes, np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
