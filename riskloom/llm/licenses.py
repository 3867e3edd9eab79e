"""Find license names and notices by an exact set-similarity join of text blocks with templates.

A block matches a template if it contains a given fraction of the template's distinct words, in any
order, which is robust to rewrapping, comment markers and small edits. A template's *stride* is its
length rounded up to a power of two. Blocks start at every multiple of the stride and are two
strides long, so any passage of the template's length is fully contained in one block.

The join uses lossless PPJoin-style pruning (Xiao et al. 2008). Words are ranked by ascending corpus
frequency. A match must contain a word from the template's short *prefix* in that order, so
candidate blocks are generated only around those words. Length and positional filters then prune
the candidates before their overlap is computed.
"""

from collections.abc import Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.corpus import DOC_ID, KEY, TEXT, document_key
from riskloom.llm.license_texts import PHRASES, TEMPLATES
from riskloom.llm.words import ALPHANUMERIC, Words, apply_text_kernel
from riskloom.session import create_local_dataframe, staged

LabelledTexts = Sequence[tuple[str, str]]

MIN_CONTAINMENT = 0.8

_MATCHES_TYPE = "array<struct<place: int, number: int>>"
_SCAN_TYPE = (
    f"struct<n_words: bigint, phrases: {_MATCHES_TYPE}, known: {_MATCHES_TYPE}>"
)
_INDEX_SCHEMA = (
    "stride int, rank int, remaining int, needed int, template array<int>, label string"
)


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words``, ``phrases`` and ``notices``.

    ``phrases`` and ``notices`` are sorted arrays of ``start`` (zero-based word offset) and
    ``label``. A notice is a block that matches a template, and also has a ``containment`` score.
    Tokenization lowercases ASCII letters and splits on non-alphanumeric ASCII characters. Null and
    empty texts yield zero words and empty arrays.
    """
    template_words = [(label, _tokenize(text)) for label, text in templates]
    phrase_words = [_tokenize(text) for _, text in phrases]
    if not all([*phrase_words, *(words for _, words in template_words)]):
        raise ValueError("Every template and phrase needs a word.")
    vocabulary = sorted(
        set().union(*phrase_words, *(words for _, words in template_words))
    )
    kernel = partial(_scan, vocabulary=vocabulary, phrases=phrase_words)
    scanned = docs.select(
        document_key(), apply_text_kernel(kernel, _SCAN_TYPE, F.col(TEXT)).alias("scan")
    )
    scanned = staged(scanned.select(KEY, "scan.*"))

    notices = (
        _matching_blocks(scanned, vocabulary, template_words, min_containment)
        .groupBy(KEY)
        .agg(F.collect_set(F.struct("start", "label", "containment")).alias("notices"))
    )
    labels = F.lit([label for label, _ in phrases]).cast("array<string>")

    def label_match(match: Column) -> Column:
        return F.struct(
            match["place"].alias("start"), labels[match["number"]].alias("label")
        )

    return scanned.join(notices, KEY, "left").select(
        F.col(KEY)[DOC_ID].alias(DOC_ID),
        "n_words",
        F.transform("phrases", label_match).alias("phrases"),
        F.coalesce(F.sort_array("notices"), F.array()).alias("notices"),
    )


def _matching_blocks(
    scanned: DataFrame,
    vocabulary: list[bytes],
    templates: list[tuple[str, list[bytes]]],
    min_containment: float,
) -> DataFrame:
    """Return the blocks that match a template, with one row per prefix word occurrence."""
    occurrences = scanned.select(F.explode("known.number").alias("number"))
    counts = dict(occurrences.groupBy("number").count().collect())
    ids_by_frequency = sorted(
        range(len(vocabulary)), key=lambda word_id: counts.get(word_id, 0)
    )
    rank_by_word = {
        vocabulary[word_id]: rank for rank, word_id in enumerate(ids_by_frequency)
    }

    prefix_index = []
    strides_by_rank = [set() for _ in vocabulary]
    for label, words in templates:
        stride = 1 << (len(words) - 1).bit_length()
        template = sorted({rank_by_word[word] for word in words})
        min_overlap = max(ceil(min_containment * len(template) - 1e-9), 1)
        for i, rank in enumerate(template[: len(template) - min_overlap + 1]):
            prefix_index.append(
                (stride, rank, len(template) - i, min_overlap, template, label)
            )
            strides_by_rank[rank].add(stride)

    ranks = [rank_by_word[word] for word in vocabulary]
    blocks = _candidate_blocks(ranks, [sorted(strides_by_rank[rank]) for rank in ranks])
    remaining_in_block = F.size("block") - F.array_position("block", F.col("rank")) + 1
    overlap = F.size(F.array_intersect("block", "template"))
    return (
        scanned.select(KEY, F.inline(blocks))
        .join(
            F.broadcast(
                create_local_dataframe(
                    scanned.sparkSession, prefix_index, _INDEX_SCHEMA
                )
            ),
            ["stride", "rank"],
        )
        .filter(F.size("block") >= F.col("needed"))
        .filter(F.least("remaining", remaining_in_block) >= F.col("needed"))
        .filter(overlap >= F.col("needed"))
        .select(
            KEY, "start", "label", (overlap / F.size("template")).alias("containment")
        )
    )


def _candidate_blocks(ranks: list[int], strides: list[list[int]]) -> Column:
    """Build the blocks containing each prefix word of a text, as sorted arrays of word ranks.

    Out-of-vocabulary words cannot add to an overlap, and omitting them makes the filters more
    selective.
    """
    known_words = F.col("known")
    rank_by_id = F.lit(ranks).cast("array<int>")
    strides_by_id = F.array(
        *[F.lit(values).cast("array<int>") for values in [*strides, []]]
    )

    def build_block(i: Column, stride: Column, start: Column) -> Column:
        nearby_words = F.slice(
            known_words, F.greatest(i - 2 * stride, F.lit(0)) + 1, 4 * stride
        )
        block_words = F.filter(
            nearby_words,
            lambda word: word["place"].between(start, start + 2 * stride - 1),
        )
        block_ranks = F.array_distinct(
            F.transform(block_words, lambda word: rank_by_id[word["number"]])
        )
        return F.struct(
            stride.alias("stride"),
            rank_by_id[known_words[i]["number"]].alias("rank"),
            start.alias("start"),
            F.sort_array(block_ranks).alias("block"),
        )

    def build_stride_blocks(i: Column, stride: Column) -> Column:
        last_start = known_words[i]["place"] - known_words[i]["place"] % stride
        starts = F.sequence(
            F.greatest(last_start - stride, F.lit(0)), last_start, stride
        )
        return F.transform(starts, lambda start: build_block(i, stride, start))

    def build_word_blocks(word: Column, i: Column) -> Column:
        return F.flatten(
            F.transform(
                strides_by_id[word["number"]],
                lambda stride: build_stride_blocks(i, stride),
            )
        )

    return F.flatten(F.transform(known_words, build_word_blocks))


def _tokenize(text: str) -> list[bytes]:
    return Words.split(
        pc.ascii_lower(pa.array([text])), ALPHANUMERIC
    ).spellings.to_pylist()


def _scan(
    texts: pa.Array, vocabulary: list[bytes], phrases: list[list[bytes]]
) -> pa.Array:
    """Return each text's word count and the positions of its phrases and vocabulary words."""
    words = Words.split(pc.ascii_lower(texts), ALPHANUMERIC)
    word_ids = pc.index_in(words.spellings, pa.array(vocabulary, pa.large_binary()))
    word_ids = word_ids.fill_null(-1).to_numpy()
    text_indices = words.owners

    def group_by_text(positions: np.ndarray, ids: np.ndarray) -> pa.Array:
        fields = [
            (positions - words.offsets[text_indices[positions]]).astype(np.int32),
            ids.astype(np.int32),
        ]
        matches = pa.StructArray.from_arrays(fields, ["place", "number"])
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, words.offsets), matches
        )

    is_phrase_start = np.zeros((len(word_ids), len(phrases)), bool)
    for phrase_id, phrase in enumerate(phrases):
        starts = np.flatnonzero(word_ids == vocabulary.index(phrase[0]))
        starts = starts[starts + len(phrase) <= words.offsets[text_indices[starts] + 1]]
        for offset, word in enumerate(phrase):
            starts = starts[word_ids[starts + offset] == vocabulary.index(word)]
        is_phrase_start[starts, phrase_id] = True

    known_positions = np.flatnonzero(word_ids >= 0)
    columns = [
        words.counts,
        group_by_text(*is_phrase_start.nonzero()),
        group_by_text(known_positions, word_ids[known_positions]),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "phrases", "known"])
