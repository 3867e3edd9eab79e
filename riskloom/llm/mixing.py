"""Mix the sources of a corpus to target weights, producing shuffled shards of equal size.

Each source's documents are randomly ordered and repeated until its target is reached. That stream
is split into blocks of equal word count, a splitting tree distributes each source's exact block
quota across the shards, and each shard is shuffled independently. Documents are never split.

Only built-in Spark functions are used. Planning needs only ids and sizes, no task processes a whole
source, and all randomness is hash-based, so reruns and task retries are deterministic.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import sum_or_zero
from riskloom.functions.windows import preceding_rows_window
from riskloom.llm.corpus import (
    DOC_ID,
    KEY,
    TEXT,
    document_key,
    key_documents,
    deduplicate_by_key,
)
from riskloom.llm.expressions import integer_divide, word_count
from riskloom.llm.splitting_tree import assign_blocks_to_shards
from riskloom.operators.ranking import number_duplicates, with_row_numbers
from riskloom.session import SEED, staged

SOURCE = "source"

# Modular multiplication by a prime larger than any block count permutes the block indices.
_PRIME = 2**61 - 1


@dataclass(frozen=True)
class MixConfig:
    """Source weights, size limits and sharding settings for a mix.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence
    cycled over the sources in code point order, nulls last. The target word count is
    ``total_share`` times that of the corpus. Each source is capped at ``max_repeats`` times its
    size, and any shortfall is redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_repeats: int = 3
    block_words: int = 2_048
    blocks_per_shard: int = 128
    seed: int = SEED


class MixPlan(NamedTuple):
    """The sampling and sharding plan for a mix, without document text.

    ``sources`` holds each source's ``source_size`` and ``target`` in words, ``documents`` holds
    each row's ``size``, and ``placements`` assigns a ``shard`` to each sampled row and ``epoch``.
    """

    sources: DataFrame
    documents: DataFrame
    placements: DataFrame


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Compute how many times each row is sampled and assign each occurrence to a shard.

    Each source ends up within half a document of its target. Null is treated as a separate source,
    duplicate rows count individually, and rows without words are never sampled.
    """
    size = word_count(F.col(TEXT)).alias("size")
    documents = number_duplicates(docs.select(document_key(SOURCE), SOURCE, size))
    sources = _source_targets(documents, config)
    documents = staged(_with_stream_offsets(documents, sources, config.seed))

    num_blocks = sources.agg(F.sum("quota")).first()[0] or 0
    slots = assign_blocks_to_shards(
        sources, max(ceil(num_blocks / config.blocks_per_shard), 1), config.seed
    )
    permuted_slot = (F.col("slot") + 1).cast("decimal(38, 0)") * _PRIME % F.col("quota")
    block_assignments = slots.join(sources, "source_no").select(
        "source_no", permuted_slot.cast("long").alias("block"), "shard"
    )

    midpoint = (
        F.col("epoch") * F.col("source_size")
        + F.col("offset")
        + integer_divide(F.col("size"), 2)
    )
    placements = (
        documents.filter(F.col("size") > 0)
        .withColumn("epoch", F.explode(F.lit(list(range(config.max_repeats)))))
        .filter(midpoint < F.col("target"))
        .withColumn("block", integer_divide(midpoint, config.block_words))
        .join(staged(block_assignments), ["source_no", "block"])
        .select(KEY, "copy_no", "epoch", "shard")
    )
    return MixPlan(sources, documents, staged(placements))


def mix_report(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each document's ``size``, source size and target, and words sampled (``taken``)."""
    plan = plan_mix(docs, config)
    placement_stats = plan.placements.groupBy(KEY, "copy_no").agg(
        F.count("*").alias("times"), F.min("shard").alias("first_shard")
    )
    return (
        plan.documents.join(placement_stats, [KEY, "copy_no"], "left")
        .fillna(0, ["times"])
        .withColumns(
            {DOC_ID: F.col(KEY)[DOC_ID], "taken": F.col("times") * F.col("size")}
        )
        .select(
            DOC_ID, "size", "source_size", "target", "taken", "times", "first_shard"
        )
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus in training order, with one row per sampled document occurrence.

    Adds ``shard``, ``position`` (within the shard) and ``epoch``, replacing any existing columns
    with those names. Rows with the same id, text and source all take their other column values
    from a single one of those rows.
    """
    placements = plan_mix(docs, config).placements
    sort_key = F.xxhash64(F.lit(config.seed), KEY, "copy_no", "epoch")
    position = F.row_number().over(Window.partitionBy("shard").orderBy(sort_key)) - 1
    added_cols = ["shard", "position", "epoch"]
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    ]
    return (
        deduplicate_by_key(key_documents(docs, SOURCE))
        .join(placements, KEY)
        .withColumn("position", position)
        .select(*passthrough_cols, *added_cols)
    )


def _source_targets(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target word count by water-filling: ``min(level * weight, cap)``.

    The shared level is raised until the uncapped sources cover the shortfall of the capped ones.
    """
    totals = documents.groupBy(SOURCE).agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_rows")
    )
    numbered = with_row_numbers(totals, [], [F.asc_nulls_last(SOURCE)], "source_no")
    sources = staged(numbered.withColumn("weight", _source_weight(config.weights)))

    weight = F.col("weight")
    cap = F.col("source_size") * config.max_repeats
    level = 0.0
    while True:
        is_uncapped = weight * level < cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            sum_or_zero(F.when(~is_uncapped, cap)),
            F.sum(F.when(is_uncapped, weight.cast("decimal(38, 18)"))).cast("double"),
        ).first()
        next_level = (
            (config.total_share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            break
        level = next_level
    target = F.least(cap.cast("double"), weight * level)
    return sources.withColumns(
        {"target": target, "quota": F.ceil(target / config.block_words)}
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    values = weights.values() if isinstance(weights, Mapping) else weights
    if not weights or min(values) < 0:
        raise ValueError("A mix needs weights, and none may be negative.")
    if not isinstance(weights, Mapping):
        return F.get(
            F.lit([float(value) for value in weights]),
            F.col("source_no") % len(weights),
        )
    cases = [
        F.when(F.col(SOURCE).eqNullSafe(name), float(w)) for name, w in weights.items()
    ]
    return F.coalesce(*cases, F.lit(0.0))


def _with_stream_offsets(
    documents: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add ``offset``, the number of words before each row in a random ordering of its source.

    A source with n rows is hashed into about sqrt(n) buckets. Cumulative sums are computed within
    buckets and over bucket totals, so no window partition holds much more than sqrt(n) rows.
    """
    source_stats = sources.withColumnRenamed(SOURCE, "name")
    sort_key = F.xxhash64(F.lit(seed), KEY, "copy_no")
    bucket_keys = ["source_no", "bucket"]
    bucketed = (
        documents.join(source_stats, F.col(SOURCE).eqNullSafe(F.col("name")))
        .withColumn("bucket", F.pmod(sort_key, F.ceil(F.sqrt("source_rows"))))
        .select(KEY, "copy_no", "size", "source_size", "target", *bucket_keys)
    )
    bucket_offset = F.sum("size").over(preceding_rows_window(["source_no"], ["bucket"]))
    bucket_starts = (
        bucketed.groupBy(bucket_keys)
        .agg(F.sum("size").alias("size"))
        .select(*bucket_keys, F.coalesce(bucket_offset, F.lit(0)).alias("start"))
    )
    offset_in_bucket = F.sum("size").over(
        preceding_rows_window(bucket_keys, [sort_key, KEY, "copy_no"])
    )
    offset = F.col("start") + F.coalesce(offset_in_bucket, F.lit(0))
    return (
        bucketed.join(bucket_starts, bucket_keys)
        .withColumn("offset", offset)
        .drop("bucket", "start")
    )
