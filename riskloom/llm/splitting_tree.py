"""Distribute exact per-source block quotas across equally sized shards.

The shard range is bisected recursively. At each node, the left child's blocks are sampled without
replacement from the node's blocks, so their sources follow a multivariate hypergeometric
distribution, and the right child gets the rest. Each shard's mixture is distributed as after a
global shuffle, every quota is met exactly, and blocks are only enumerated at the leaves
(Sanders et al. 2018). Random numbers are hashes of the node, so task retries are deterministic.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.windows import preceding_rows_window
from riskloom.llm.expressions import let, integer_divide
from riskloom.session import SEED, staged

_QUOTAS_TYPE = "array<struct<source_no: bigint, first: bigint, count: bigint>>"
_LEVELS_PER_STAGE = 5

# Mass beyond this many standard deviations plus this many counts is below double precision.
_TAIL = 8


def assign_blocks_to_shards(
    quotas: DataFrame, shards: int, seed: int = SEED, sources_per_tree: int = 1_024
) -> DataFrame:
    """Return one row per block slot: ``source_no``, ``slot`` (below its ``quota``) and ``shard``.

    Shard sizes differ by at most one slot. A node is one row with an entry for each source that it
    has blocks from. To keep that row small, each group of ``sources_per_tree`` sources gets its
    own tree, and the trees fill the shards round-robin, each starting where the last one ended.
    """
    num_trees = max(ceil(quotas.count() / sources_per_tree), 1)
    entry = F.struct(
        "source_no", F.lit(0).alias("first"), F.col("quota").alias("count")
    )
    entries = F.sort_array(F.collect_list(entry)).cast(_QUOTAS_TYPE)
    tree_offset = F.coalesce(
        F.sum("blocks").over(preceding_rows_window([], ["tree"])), F.lit(0)
    )
    nodes = (
        quotas.filter(F.col("quota") > 0)
        .groupBy((F.col("source_no") % num_trees).alias("tree"))
        .agg(entries.alias("quotas"), F.sum("quota").alias("blocks"))
        .withColumns({"low": F.lit(0).cast("long"), "high": F.lit(shards).cast("long")})
        .withColumns({"turn": tree_offset, "next_turn": tree_offset + F.col("blocks")})
    )
    num_partitions = quotas.sparkSession.sparkContext.defaultParallelism
    nodes = nodes.repartition(num_partitions, "turn")
    children = F.inline(_split_node(shards, seed))
    for level in range(1, (shards - 1).bit_length() + 1):
        nodes = nodes.select("turn", "next_turn", children)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = staged(nodes).repartition(num_partitions, "turn", "low")
    return nodes.select(F.col("low").alias("shard"), F.inline("quotas")).select(
        "source_no",
        F.explode(F.sequence("first", F.col("first") + F.col("count") - 1)).alias(
            "slot"
        ),
        "shard",
    )


def hypergeometric(
    successes: Column, population: Column, draws: Column, salt: Column
) -> Column:
    """Sample how many of ``successes`` are in ``draws`` from ``population``, seeded by ``salt``.

    Uses weighted reservoir sampling: a single pass over the possible counts updates their relative
    probability and selects each count according to its share of the cumulative weight.
    """
    successes, population, draws = (
        c.cast("double") for c in (successes, population, draws)
    )
    mean = draws * successes / population
    margin = _TAIL * (
        1 + F.sqrt(mean * (1 - successes / population) * (1 - draws / population))
    )
    min_count = F.greatest(
        F.lit(0.0), draws + successes - population, mean - margin
    ).cast("long")
    max_count = F.least(successes, draws, mean + margin).cast("long")

    def make_state(weight: Column, total_weight: Column, chosen: Column) -> Column:
        return F.struct(
            weight.alias("weight"), total_weight.alias("seen"), chosen.alias("chosen")
        )

    def update_state(acc: Column, count: Column) -> Column:
        total_weight = acc["seen"] + acc["weight"]
        uniform = F.shiftrightunsigned(F.xxhash64(salt, count), 11) / float(2**53)
        ratio = (successes - count) * (draws - count) / (count + 1)
        return make_state(
            acc["weight"] * ratio / (population - successes - draws + count + 1),
            total_weight,
            F.when(uniform * total_weight < acc["weight"], count).otherwise(
                acc["chosen"]
            ),
        )

    init = make_state(F.lit(1.0), F.lit(0.0), min_count)
    return F.aggregate(
        F.sequence(min_count, max_count), init, update_state, lambda acc: acc["chosen"]
    )


def _split_node(shards: int, seed: int) -> Column:
    """Return a node's two children, or the node itself if it covers a single shard."""
    low = F.col("low")
    high = F.col("high")
    quotas = F.col("quotas")
    middle = integer_divide(low + high, 2)

    def count_slots(end: Column) -> Column:
        """Count the tree's slots in shards ``[low, end)``; position p maps to shard p % shards."""
        before_tree, through_tree = (
            integer_divide(pos, shards) * (end - low)
            + F.greatest(low, F.least(pos % shards, end))
            for pos in (F.col("turn"), F.col("next_turn"))
        )
        return through_tree - before_tree

    def make_state(population: Column, draws: Column, drawn: Column) -> Column:
        return F.struct(
            population.alias("pool"), draws.alias("draws"), drawn.alias("drawn")
        )

    def sample_source(acc: Column, quota: Column) -> Column:
        salt = F.xxhash64(F.lit(seed), low, high, quota["source_no"])
        return let(
            hypergeometric(quota["count"], acc["pool"], acc["draws"], salt),
            lambda n: make_state(
                acc["pool"] - quota["count"],
                acc["draws"] - n,
                F.concat(acc["drawn"], F.array(n)),
            ),
        )

    def make_node(start: Column, end: Column, entries: Column) -> Column:
        entries = F.filter(entries.cast(_QUOTAS_TYPE), lambda entry: entry["count"] > 0)
        return F.struct(start.alias("low"), end.alias("high"), entries.alias("quotas"))

    def make_children(left_counts: Column) -> Column:
        left = F.zip_with(
            quotas, left_counts, lambda q, n: F.struct(q["source_no"], q["first"], n)
        )
        right = F.zip_with(
            quotas,
            left_counts,
            lambda q, n: F.struct(q["source_no"], q["first"] + n, q["count"] - n),
        )
        return F.array(make_node(low, middle, left), make_node(middle, high, right))

    init = make_state(
        count_slots(high), count_slots(middle), F.array().cast("array<bigint>")
    )
    children = let(
        F.aggregate(quotas, init, sample_source, lambda acc: acc["drawn"]),
        make_children,
    )
    return F.when(high - low > 1, children).otherwise(
        F.array(make_node(low, high, quotas))
    )
