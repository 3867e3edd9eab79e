"""Near-duplicate detection with SimHash (Charikar 2002) and a meet-in-the-middle Hamming search.

Two fingerprints within the maximum distance share a variant that is at most half that distance,
rounded up, from each. Every distinct fingerprint therefore emits its Hamming ball of that radius,
equal variants are grouped, and the colliding fingerprints are verified and linked.

A ball of radius 2 has 2,081 variants, too many to shuffle as one row each. Variants are instead
partitioned by *cell*, the XOR of their bit groups, and all variants of a fingerprint in the same
cell are packed into one row that is expanded after the shuffle. Flipping a bit flips one bit of the
cell, so a ball spans few cells, while similar fingerprints still spread across different ones.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from math import ceil, log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import EDGE_SCHEMA, connected_components, spanning_stars
from riskloom.llm.corpus import (
    DOC_ID,
    KEY,
    TEXT,
    document_key,
    key_documents,
    deduplicate_by_key,
)
from riskloom.llm.words import (
    Words,
    expand_ranges,
    apply_text_kernel,
    raw_bytes,
    run_starts,
)
from riskloom.session import staged

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
_MIN_CELL_BITS = 12
_VARIANTS_PER_CELL = 1 << 20
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of a text as a signed integer.

    ASCII letters are lowercased. Each shingle of ``shingle_words`` words, or the whole text if it
    is shorter, is joined with spaces and hashed with XXH64. A bit is set if more than half of the
    hashes have it set, so a tie gives 0. A text without words has fingerprint 0.
    """
    return apply_text_kernel(
        partial(_fingerprints, shingle_words=shingle_words), "long", text
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints that differ in at most ``max_distance`` bits are linked. ``component_id`` is the
    smallest id in the connected component, and is null only if all of its ids are null. Null and
    empty texts have fingerprint 0 and so form one group.
    """
    fingerprints, representatives = _group_by_fingerprint(
        docs, shingle_words, max_distance
    )
    return fingerprints.join(representatives, "fingerprint").select(
        F.col(KEY)[DOC_ID].alias(DOC_ID),
        "fingerprint",
        F.col("leader")[DOC_ID].alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, nulls last."""
    _, representatives = _group_by_fingerprint(docs, shingle_words, max_distance)
    retained_keys = representatives.filter("leads").select(F.col("leader").alias(KEY))
    return (
        deduplicate_by_key(key_documents(docs)).join(retained_keys, KEY).select("row.*")
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_bits: int | None = None,
) -> DataFrame:
    """Return verified edges between distinct ``fingerprint`` values, reduced to spanning stars.

    The edges give the same connected components as all pairs within ``max_distance``. ``cell_bits``
    only sets the partitioning granularity; by default a cell gets at most about a million variants.
    """
    masks = _hamming_ball(ceil(max_distance / 2))
    if cell_bits is None:
        num_cells = max(fingerprints.count() * len(masks) / _VARIANTS_PER_CELL, 1)
        cell_bits = max(_MIN_CELL_BITS, ceil(log2(num_cells)))
    ball = _PackedBall.pack(masks, cell_bits)
    bit_groups = [
        F.shiftrightunsigned("fingerprint", shift) for shift in range(0, 64, cell_bits)
    ]
    base_cell = reduce(Column.bitwiseXOR, bit_groups).bitwiseAND((1 << cell_bits) - 1)
    return (
        fingerprints.select(
            "fingerprint", F.explode(F.lit(ball.steps.tolist())).alias("step")
        )
        .select(base_cell.bitwiseXOR(F.col("step")).alias("cell"), "fingerprint")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(
            partial(_link_shared_variants, ball=ball, max_distance=max_distance),
            EDGE_SCHEMA,
        )
    )


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and each fingerprint's representative key (``leader``)."""
    fingerprints = staged(
        docs.select(
            document_key(), fingerprint(F.col(TEXT), shingle_words).alias("fingerprint")
        )
    )
    sort_key = F.struct(F.col(KEY)[DOC_ID].isNull().alias("nameless"), KEY)
    distinct = staged(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = connected_components(link_fingerprints(distinct, max_distance))
    members = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = staged(members.withColumn("root", F.coalesce("root", "fingerprint")))
    representatives = staged(members.groupBy("root").agg(F.min("first").alias("head")))
    return fingerprints, members.join(representatives, "root").select(
        "fingerprint",
        F.col("head")[KEY].alias("leader"),
        (F.col("first") == F.col("head")).alias("leads"),
    )


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.split(pc.ascii_lower(texts))
    word_bytes, offsets = raw_bytes(words.spellings)
    joined = np.insert(word_bytes, offsets[1:], ord(" ")).tobytes()
    starts = offsets + np.arange(len(offsets))

    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    rows, first = expand_ranges(words.offsets[:-1], shingle_counts)
    spans = zip(
        starts[first].tolist(), (starts[first + widths[rows]] - 1).tolist(), strict=True
    )
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], _HASH_SEED) for a, b in spans), "<u8", len(rows)
    )

    bit_counts = [
        np.bincount(rows * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def _hamming_ball(radius: int) -> np.ndarray:
    """Return every 64-bit mask with at most ``radius`` bits set."""
    bit_sets = (
        bits for size in range(radius + 1) for bits in combinations(range(64), size)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64)


def _cell_index(values: np.ndarray, cell_bits: int) -> np.ndarray:
    folded = reduce(
        np.bitwise_xor, (values >> shift for shift in range(0, 64, cell_bits))
    )
    return folded & ((1 << cell_bits) - 1)


class _PackedBall(NamedTuple):
    """Hamming ball masks grouped by ``steps``, the XOR of a fingerprint's and a variant's cell."""

    cell_bits: int
    masks: np.ndarray
    steps: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def pack(cls, masks: np.ndarray, cell_bits: int) -> "_PackedBall":
        masks = masks[np.argsort(_cell_index(masks, cell_bits))]
        groups = np.unique(
            _cell_index(masks, cell_bits), return_index=True, return_counts=True
        )
        return cls(cell_bits, masks, *groups)

    def unpack(
        self, cells: np.ndarray, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each fingerprint's variants in its given cell, and their source fingerprints."""
        step_idx = np.searchsorted(
            self.steps, cells ^ _cell_index(fingerprints, self.cell_bits)
        )
        row_idx, mask_idx = expand_ranges(self.firsts[step_idx], self.sizes[step_idx])
        sources = fingerprints[row_idx]
        return sources ^ self.masks[mask_idx], sources


def _link_shared_variants(
    batches: Iterator[pa.RecordBatch], ball: _PackedBall, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Link fingerprints that share a variant to the one nearest that variant, not pairwise.

    A matching pair shares a variant within half the distance, rounded down, of one of the two. The
    nearest fingerprint is no farther, so it is within ``max_distance`` of both and connects them.
    """
    for cells, fingerprints in _rebatch_by_cell(batches):
        variants, sources = ball.unpack(cells, fingerprints)
        order = np.argsort(variants)
        is_duplicate = ~run_starts(variants[order])
        shared_idx = order[is_duplicate | np.roll(is_duplicate, -1)]
        variants = variants[shared_idx]
        sources = sources[shared_idx]

        order = np.lexsort((sources, np.bitwise_count(variants ^ sources), variants))
        is_first = run_starts(variants[order])
        sources = sources[order]
        nearest = sources[is_first][np.cumsum(is_first) - 1]
        verified = ~is_first & (np.bitwise_count(sources ^ nearest) <= max_distance)
        yield spanning_stars(
            sources[verified].view(np.int64), nearest[verified].view(np.int64)
        )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by cell so that no cell is split across batches."""
    pending = np.empty((2, 0), np.uint64)
    for batch in batches:
        rows = np.hstack(
            [pending, np.stack([c.to_numpy() for c in batch.columns]).view(np.uint64)]
        )
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield complete
    yield pending
