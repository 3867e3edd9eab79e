"""Vectorized tokenization and hashing for the Arrow batches of a Spark task."""

import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Kernels use tens of bytes of memory per byte of text, so batches are sliced to about this size.
SLICE_BYTES = 1 << 20


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a lookup table marking which of the 256 byte values match a regex character class."""
    return np.array(
        [re.fullmatch(pattern, bytes([value])) is not None for value in range(256)]
    )


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


class Words(NamedTuple):
    """Flattened tokens of a batch; text ``t`` spans ``offsets[t]`` to ``offsets[t + 1]``."""

    spellings: pa.Array
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, word_bytes: np.ndarray = NON_SPACE) -> "Words":
        """Tokenize each text into maximal runs of bytes matching ``word_bytes``."""
        data, text_offsets = raw_bytes(texts)
        is_word_byte = word_bytes[data]
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(ends - starts)),
            pa.py_buffer(data[is_word_byte]),
        ]
        tokens = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
        return cls(tokens, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the source text for each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def encode(self) -> tuple[np.ndarray, list[bytes]]:
        """Dictionary-encode the words and return the indices and the vocabulary."""
        encoded = self.spellings.dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        return encoded.indices.to_numpy(), vocabulary.tolist()


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and text offsets, treating nulls as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch at text boundaries into one or more slices of about ``size`` bytes."""
    split_points = np.flatnonzero(np.diff(raw_bytes(texts)[1][:-1] // size)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    )


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply a vectorized ``kernel`` to a text column in slices to limit memory use."""

    @F.arrow_udf(result_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[text_slice]) for text_slice in slice_by_bytes(texts)]
        )

    return apply_in_slices(text)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand index ranges into parallel arrays of range IDs and element indices."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their summed counts. Presorted runs merge quickly."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(run_starts(keys))
    return keys[group_starts], np.add.reduceat(counts[order], group_starts)


def hash_words(words: list[bytes]) -> np.ndarray:
    """Compute a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
