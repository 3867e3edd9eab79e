"""Score texts with an n-gram language model backed by a log-frequency Bloom filter.

All counts are estimated through repeated membership probes. Each n-gram's estimate is capped at
those of its prefix and suffix (n-1)-grams, which removes many false positives, and is then
smoothed towards the next lower order under a Dirichlet prior (MacKay and Peto 1995). A unigram
model with exact counts is scored alongside as a baseline.

The filter is broadcast to avoid a shuffle during scoring. If it exceeds the broadcast threshold, it
stays sharded and lookups are routed to the shards instead. Both strategies give the same scores.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.corpus import DOC_ID, TEXT
from riskloom.llm.count_filter import (
    CountFilter,
    FilterSettings,
    build_shards,
    load_filter,
    ngram_keys,
    pack,
    shard_offsets,
    stage_with_shuffle_cleanup,
    unpack,
)
from riskloom.llm.words import SLICE_BYTES, apply_text_kernel, raw_bytes, run_starts
from riskloom.session import staged

_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"
_WORD_PRIOR = 0.1

# Lookup requests and responses are several times larger than their texts, so score in passes.
_WAVES = 4

# A context seen c times gives the lower-order model a pseudocount of 8 c^0.75, because the number
# of distinct words that can follow it grows with its count, as in Heaps' law.
_PRIOR_FACTOR, _PRIOR_POWER = 8.0, 0.75


class _Scorer(NamedTuple):
    """The settings and corpus totals needed for scoring, in addition to the filter."""

    settings: FilterSettings
    texts: int
    tokens: int
    words: int

    def score(
        self, texts: pa.Array, lookup_fn: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Array:
        """Score a batch. ``lookup_fn`` returns the counts for the batch's sorted distinct keys."""
        keys, offsets = ngram_keys(texts, self.settings.order)
        unique_keys, inverse_indices = np.unique(keys, return_inverse=True)
        estimated_counts, exact_counts = lookup_fn(unique_keys).T
        counts = estimated_counts[inverse_indices]
        word_counts = exact_counts[inverse_indices[0]]

        normalizer = self.tokens + _WORD_PRIOR * (self.words + 1)
        probability = (np.minimum(counts[0], self.tokens) + _WORD_PRIOR) / normalizer
        for suffix_counts, ngram_counts in pairwise(counts):
            context_counts = np.roll(suffix_counts, 1)
            context_counts[offsets[:-1]] = self.texts
            np.minimum(
                ngram_counts,
                np.minimum(context_counts, suffix_counts),
                out=ngram_counts,
            )
            prior = _PRIOR_FACTOR * np.maximum(context_counts, 1) ** _PRIOR_POWER
            probability = (ngram_counts + prior * probability) / (
                context_counts + prior
            )

        per_token = {
            "n_known": (word_counts > 0).astype(np.int64),
            "base_score": np.log10((word_counts + _WORD_PRIOR) / normalizer),
            "score": np.log10(probability),
        }
        sums = [np.add.reduceat(values, offsets[:-1]) for values in per_token.values()]
        return pa.StructArray.from_arrays(
            [np.diff(offsets), *sums], ["n_tokens", *per_token]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: a ``table`` of filter shards in shared storage, plus corpus totals."""

    table: DataFrame
    shards: int
    size_bytes: int
    scorer: _Scorer

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: FilterSettings = FilterSettings()
    ) -> "LanguageModel":
        """Fit the model by counting the n-grams in every row. Rows are not deduplicated."""
        n_texts, text_bytes = _measure_corpus(docs)
        table, shards = build_shards(docs, text_bytes, settings)
        totals = table.agg(
            F.sum("tokens"), F.sum(F.length("words")), F.sum(F.length("blocks"))
        )
        n_tokens, word_bytes, block_bytes = (total or 0 for total in totals.first())
        scorer = _Scorer(settings, n_texts, n_tokens, word_bytes // 8)
        return cls(table, shards, block_bytes + 2 * word_bytes, scorer)

    @property
    def train_tokens(self) -> int:
        """The number of training tokens, including one end-of-text token per text."""
        return self.scorer.tokens

    def score(
        self, docs: DataFrame, max_broadcast_bytes: int = 256 * 1024**2
    ) -> DataFrame:
        """Return one row per document with the log10 probability of its full text as ``score``.

        ``base_score`` is the unigram model's log10 probability, and ``n_known`` of the ``n_tokens``
        were seen in training. A null or empty text consists of just the end-of-text token. A model
        fitted on an empty corpus assigns probability 1 to every text.
        """
        docs = docs.select(F.col(DOC_ID).cast("long"), TEXT)
        if self.size_bytes > max_broadcast_bytes:
            return self._score_at_shards(docs)
        scorer = self.scorer
        sc = docs.sparkSession.sparkContext
        broadcast_filter = sc.broadcast(tuple(load_filter(self.table, self.shards)))

        def score_batch(texts: pa.Array) -> pa.Array:
            count_filter = CountFilter(*broadcast_filter.value)
            return scorer.score(
                texts, partial(count_filter.look_up, settings=scorer.settings)
            )

        scores = apply_text_kernel(score_batch, f"struct<{_SCORE_SCHEMA}>", F.col(TEXT))
        scored = stage_with_shuffle_cleanup(docs.select(DOC_ID, scores.alias("scores")))
        broadcast_filter.destroy()
        return scored.select(DOC_ID, "scores.*")

    def _score_at_shards(self, docs: DataFrame) -> DataFrame:
        """Hash the documents into buckets and score the buckets in a few passes."""
        n_buckets = max(ceil(_measure_corpus(docs)[1] / SLICE_BYTES), 1)
        bucket_id = F.pmod(
            F.xxhash64(F.monotonically_increasing_id()), F.lit(n_buckets)
        )
        bucketed_docs = staged(docs.withColumn("bundle", bucket_id))
        passes = [
            bucketed_docs.filter(F.col("bundle") % _WAVES == i)
            for i in range(min(_WAVES, n_buckets))
        ]
        return reduce(
            DataFrame.union,
            [stage_with_shuffle_cleanup(self._ask_shards(df)) for df in passes],
        )

    def _ask_shards(self, bucketed_docs: DataFrame) -> DataFrame:
        """Look up each bucket's distinct keys in the shards and score it with the results."""
        scorer, shards = self.scorer, self.shards

        def build_requests(rows: pa.Table) -> pa.Table:
            keys = np.sort(
                ngram_keys(rows[TEXT].combine_chunks(), scorer.settings.order)[0], None
            )
            keys = keys[run_starts(keys)]
            shard_ids, offsets = shard_offsets(keys, shards)
            bucket_ids = pa.repeat(rows["bundle"][0], len(shard_ids))
            return pa.table(
                {"shard": shard_ids, "asker": bucket_ids, "keys": pack(keys, offsets)}
            )

        def score_bucket(rows: pa.Table, responses: pa.Table) -> pa.Table:
            counts = unpack(
                responses.sort_by("shard")["found"].combine_chunks(), np.float64
            )
            scores = scorer.score(
                rows[TEXT].combine_chunks(), lambda _: counts.reshape(-1, 2)
            )
            return pa.Table.from_struct_array(scores).add_column(
                0, DOC_ID, rows[DOC_ID]
            )

        lookup_fn = partial(_lookup_counts, shards=shards, settings=scorer.settings)
        responses = (
            bucketed_docs.groupBy("bundle")
            .applyInArrow(build_requests, "shard long, asker long, keys binary")
            .unionByName(self.table, allowMissingColumns=True)
            .repartition("shard")
            .sortWithinPartitions("shard", F.asc_nulls_first("asker"))
            .mapInArrow(lookup_fn, "shard long, asker long, found binary")
        )
        cogrouped = bucketed_docs.groupBy("bundle").cogroup(responses.groupBy("asker"))
        return cogrouped.applyInArrow(score_bucket, f"{DOC_ID} long, {_SCORE_SCHEMA}")


def _measure_corpus(docs: DataFrame) -> tuple[int, int]:
    """Return the text count and total bytes, with an allowance for each end-of-text token."""
    n_texts, text_bytes = docs.agg(F.count("*"), F.sum(F.octet_length(TEXT))).first()
    return n_texts, (text_bytes or 0) + 8 * n_texts


def _lookup_counts(
    batches: Iterator[pa.RecordBatch], shards: int, settings: FilterSettings
) -> Iterator[pa.RecordBatch]:
    """Yield counts for lookup requests. A shard's data row must directly precede its requests."""
    shard_filter = None
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(run_starts(shard_ids)), len(shard_ids)]
        ):
            rows, shard = batch[start:end], int(shard_ids[start])
            if not rows["asker"][0].is_valid:
                blocks, words = (
                    unpack(rows[name][:1], np.uint64) for name in ("blocks", "words")
                )
                counts = unpack(rows["counts"][:1], np.int64)
                bounds = np.array([0, len(blocks)])
                shard_filter, rows = (
                    CountFilter(shards, shard, bounds, blocks, words, counts),
                    rows[1:],
                )
            if not len(rows):
                continue
            data, offsets = raw_bytes(rows["keys"])
            keys = data.view(np.uint64)
            is_loaded = shard_filter is not None and shard_filter.first == shard
            results = (
                shard_filter.look_up(keys, settings)
                if is_loaded
                else np.zeros((len(keys), 2))
            )
            yield rows.select(["shard", "asker"]).append_column(
                "found", pack(results, offsets // 8)
            )
