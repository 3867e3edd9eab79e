"""N-gram counts of a corpus in a log-frequency Bloom filter (Talbot and Osborne 2007).

Each count is quantized to a level on a logarithmic scale, and the n-gram is inserted once for every
level up to its own. A lookup probes successive levels until the first miss. It never underestimates
the level, and the probability of overestimating decays geometrically.

The filter is sharded by n-gram hash range. Each shard is sized for its number of entries, so the
error rate is independent of corpus size. Shards also store exact unigram counts. Words and n-grams
are identified by 63-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.bloom import required_blocks, insert, has_mask_bits, bucket_index
from riskloom.llm.corpus import TEXT
from riskloom.llm.words import (
    Words,
    hash_words,
    raw_bytes,
    run_starts,
    mix64,
    slice_by_bytes,
    sum_by_key,
)
from riskloom.session import session_settings, staged

# Unigram keys are odd; higher-order n-gram keys are even.
END, _START = 1, 3

_SHARD_SCHEMA = "shard long, blocks binary, words binary, counts binary, tokens long"
_TEXT_BYTES_PER_SHARD = 4 * 1024**2
_MAX_BUFFERED_KEYS = 3_000_000
_LOW_MEMORY_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@dataclass(frozen=True)
class FilterSettings:
    """Maximum n-gram order, ratio between adjacent quantization levels, and bits per entry."""

    order: int = 2
    level_ratio: float = 1.5
    bits_per_entry: float = 10.0

    def floors(self) -> np.ndarray:
        """Return the minimum count of each level, from 0 (absent) up to any realistic count."""
        powers = self.level_ratio ** np.arange(
            np.log(2.0**50) / np.log(self.level_ratio)
        )
        return np.unique(np.ceil([0, *powers]))


class CountFilter(NamedTuple):
    """Consecutive shards in memory; shard ``first + i`` is ``blocks[bounds[i]:bounds[i + 1]]``."""

    shards: int
    first: int
    bounds: np.ndarray
    blocks: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    def look_up(self, keys: np.ndarray, settings: FilterSettings) -> np.ndarray:
        """Return two columns per key: estimated count (level midpoint) and exact unigram count."""
        min_counts = settings.floors()
        shard = bucket_index(keys, self.shards) - self.first
        starts = self.bounds[shard]
        sizes = np.diff(self.bounds).astype(np.uint64)[shard]
        result = np.zeros((len(keys), 2))
        active_idx = np.arange(len(keys))
        for level in range(1, len(min_counts) - 1):
            hashes = _entry_hashes(keys[active_idx], level)
            blocks = self.blocks[
                starts[active_idx] + bucket_index(hashes, sizes[active_idx])
            ]
            active_idx = active_idx[has_mask_bits(blocks, hashes)]
            if not len(active_idx):
                break
            result[active_idx, 0] = (min_counts[level] + min_counts[level + 1] - 1) / 2

        if len(self.words):
            unigram_idx = np.flatnonzero(keys & 1)
            pos = np.searchsorted(self.words[:-1], keys[unigram_idx])
            result[unigram_idx, 1] = self.counts[pos] * (
                self.words[pos] == keys[unigram_idx]
            )
        return result


def ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of n-gram keys and the token offsets that delimit each text.

    Row ``n - 1`` holds the n-gram ending at each token. Tokens are the ASCII-lowercased words plus
    one end marker. N-grams that extend before the start of a text are padded with a start marker.
    """
    words = Words.split(pc.ascii_lower(texts))
    codes, vocabulary = words.encode()
    tokens = np.insert((hash_words(vocabulary) | 1)[codes], words.offsets[1:], END)
    offsets = words.offsets + np.arange(len(words.offsets))
    keys = [tokens]
    for _ in range(1, order):
        context = np.roll(keys[-1], 1)
        context[offsets[:-1]] = _START
        keys.append(mix64(mix64(context) + tokens) << 1)
    return np.stack(keys), offsets


def build_shards(
    docs: DataFrame, text_bytes: int, settings: FilterSettings
) -> tuple[DataFrame, int]:
    """Count all n-grams in about ``text_bytes`` of text; return the shard table and shard count.

    Tasks pre-aggregate counts map-side and emit one packed row per shard on each flush, so frequent
    n-grams do not skew the shuffle. Empty shards have no row.
    """
    shards = max(
        ceil(text_bytes * max(settings.order - 1, 1) / _TEXT_BYTES_PER_SHARD), 1
    )

    def build(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _build_shard(key[0].as_py(), batches, settings)

    count_fn = partial(_count_ngrams, order=settings.order, shards=shards)
    counts_df = docs.select(TEXT).mapInArrow(
        count_fn, "shard long, keys binary, counts binary"
    )
    return (
        stage_with_shuffle_cleanup(
            counts_df.groupBy("shard").applyInArrow(build, _SHARD_SCHEMA)
        ),
        shards,
    )


def stage_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Stage ``df`` in small batches to leave memory for the filter, and delete its shuffle files."""
    with session_settings(df.sparkSession, _LOW_MEMORY_SETTINGS):
        return staged(df)


def load_filter(shards_df: DataFrame, shards: int) -> CountFilter:
    """Load all shards onto the driver, one partition at a time. Callers should check they fit."""
    sizes = np.tile([1, 0], (shards, 1))
    for shard, *lengths in shards_df.select(
        "shard", F.length("blocks"), F.length("words")
    ).collect():
        sizes[shard] = np.array(lengths) // 8
    block_bounds, word_bounds = np.vstack([[0, 0], sizes.cumsum(axis=0)]).T
    blocks = np.zeros(block_bounds[-1], np.uint64)
    words, counts = (np.zeros(word_bounds[-1], kind) for kind in (np.uint64, np.int64))
    targets = ((blocks, block_bounds), (words, word_bounds), (counts, word_bounds))
    for shard, *packed in shards_df.select(
        "shard", "blocks", "words", "counts"
    ).toLocalIterator():
        for data, (target, bounds) in zip(packed, targets, strict=True):
            target[bounds[shard] : bounds[shard + 1]] = np.frombuffer(
                data, target.dtype
            )
    return CountFilter(shards, 0, block_bounds, blocks, words, counts)


def shard_offsets(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shard ids of sorted ``keys`` and the offsets that delimit each shard."""
    shard = bucket_index(keys, shards)
    starts = np.flatnonzero(run_starts(shard))
    return shard[starts], np.append(starts, len(keys))


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each slice of ``values`` delimited by ``offsets`` as one binary value."""
    buffers = [None, pa.py_buffer(offsets * values.strides[0]), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(packed: pa.Array, kind: type) -> np.ndarray:
    """Return all packed slices as one flat array of dtype ``kind``."""
    return raw_bytes(packed)[0].view(kind)


def _entry_hashes(keys: np.ndarray, level: int) -> np.ndarray:
    return mix64(keys + level)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    def flush() -> pa.RecordBatch:
        keys = np.concatenate(buffered_keys)
        buffered_keys.clear()
        keys.sort()
        starts = np.flatnonzero(run_starts(keys))
        keys, counts = keys[starts], np.diff(starts, append=len(keys)).astype(np.uint32)
        shard, offsets = shard_offsets(keys, shards)
        packed = {"keys": pack(keys, offsets), "counts": pack(counts, offsets)}
        return pa.record_batch({"shard": shard, **packed})

    buffered_keys = []
    for batch in batches:
        for row_slice in slice_by_bytes(batch[TEXT]):
            buffered_keys.append(ngram_keys(batch[TEXT][row_slice], order)[0].ravel())
            if sum(map(len, buffered_keys)) >= _MAX_BUFFERED_KEYS:
                yield flush()
    if buffered_keys:
        yield flush()


def _build_shard(
    shard: int, count_batches: Iterator[pa.RecordBatch], settings: FilterSettings
) -> pa.RecordBatch:
    keys = np.empty(0, np.uint64)
    counts = np.empty(0, np.int64)
    for batch in count_batches:
        keys, counts = sum_by_key(
            np.concatenate([keys, unpack(batch["keys"], np.uint64)]),
            np.concatenate([counts, unpack(batch["counts"], np.uint32)]),
        )
    levels = np.searchsorted(settings.floors(), counts, side="right") - 1
    blocks = np.zeros(required_blocks(levels.sum(), settings.bits_per_entry), np.uint64)
    active_idx = np.arange(len(keys))
    for level in range(1, int(levels.max()) + 1):
        active_idx = active_idx[levels[active_idx] >= level]
        insert(blocks, _entry_hashes(keys[active_idx], level))

    is_unigram = keys & 1 == 1
    arrays = {"blocks": blocks, "words": keys[is_unigram], "counts": counts[is_unigram]}
    packed = {name: [array.tobytes()] for name, array in arrays.items()}
    return pa.record_batch(
        {"shard": [shard], **packed, "tokens": [counts[is_unigram].sum()]}
    )
