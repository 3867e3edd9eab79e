"""Tests for the array helpers against plain Python reference implementations."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.llm import bloom
from riskloom.llm.expressions import running_sums
from riskloom.llm.words import Words, mix64, slice_by_bytes
from riskloom.session import create_local_dataframe
from tests.llm.made_up import split_words

TEXTS = st.lists(st.none() | st.text("ab é\n\t\x0b\x1c 😀", max_size=12), max_size=8)


@given(TEXTS)
def test_word_splitting_respects_text_boundaries(texts):
    words = Words.split(pa.array(["cut off", *texts], pa.string())[1:])
    actual = [
        (text_index, word.decode())
        for text_index, word in zip(words.owners, words.spellings.tolist())
    ]
    assert actual == [
        (text_index, word)
        for text_index, text in enumerate(texts)
        for word in split_words(text)
    ]


@given(TEXTS, st.integers(1, 20))
def test_byte_slices_cover_each_text_exactly_once(texts, slice_bytes):
    slices = slice_by_bytes(pa.array(texts, pa.string()), slice_bytes)
    assert [text for batch_slice in slices for text in texts[batch_slice]] == texts


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    present, absent = np.split(mix64(np.arange(100_000, dtype=np.uint64)), 2)
    blocks = np.zeros(bloom.required_blocks(len(present), 12), np.uint64)
    bloom.insert(blocks, present)
    assert bloom.may_contain(blocks, present).all()
    assert bloom.may_contain(blocks, absent).mean() < 0.015


def test_running_sums_are_correct_across_chunk_boundaries(spark):
    sizes = (0, 1, 31, 32, 33, 127, 128, 129, 1000, 1023, 1024, 1025, 40_000)
    arrays = [list(range(1, size + 1)) for size in sizes]
    df = create_local_dataframe(
        spark, [(numbers,) for numbers in arrays], "numbers array<int>"
    )
    actual = df.select(running_sums(F.col("numbers"))).collect()
    assert [row[0] for row in actual] == [
        list(accumulate(numbers)) for numbers in arrays
    ]
