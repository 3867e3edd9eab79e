"""Test mix targets against iterative redistribution and splitting trees against their expected distribution."""

from collections import Counter, defaultdict
from dataclasses import replace
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm.mixing import MixConfig, mix_report, mix_sources
from riskloom.llm.splitting_tree import assign_blocks_to_shards, hypergeometric
from riskloom.session import create_local_dataframe
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    make_corpus,
    sort_null_safe,
    collect_sorted_tuples,
    generate_text,
    split_words,
)

RECIPE = MixConfig((5, 2, 1), block_words=64, blocks_per_shard=8)
SOURCES = ["big"] * 12 + ["Z", "a", "a", "é", "é", "é", "", None]
ROWS = [(n, generate_text(n, 5 + n % 37), SOURCES[n % 20]) for n in range(400)]
ROWS += [(400, generate_text(400, 20), "copies")] * 200 + [
    (401, None, "wordless"),
    (None, "one two", "a"),
]


def sizes_by_source(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    return sizes


def targets_by_source(rows):
    sizes, capped_targets = sizes_by_source(rows), {}
    weights = {
        name: (5, 2, 1)[n % 3] for n, (name,) in enumerate(sort_null_safe(zip(sizes)))
    }
    while True:
        words_per_weight = (sizes.total() - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            name
            for name, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[name]
        ]
        if not over_cap:
            return capped_targets | {
                name: weight * words_per_weight for name, weight in weights.items()
            }
        for name in over_cap:
            capped_targets[name] = 3 * sizes[name]
            del weights[name]


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(
        make_corpus(spark, ROWS).withColumn("shard", F.lit("old")), RECIPE
    ).collect()


def test_report_matches_redistributed_targets_and_mix_output(spark, mix):
    report = mix_report(make_corpus(spark, ROWS), RECIPE).collect()
    sizes = sizes_by_source(ROWS)
    targets = targets_by_source(ROWS)
    expected = [
        (n, len(split_words(t)), sizes[s], round(targets[s], 6)) for n, t, s in ROWS
    ]
    assert sort_null_safe(
        (*row[:3], round(row.target, 6)) for row in report
    ) == sort_null_safe(expected)
    assert all(
        row.taken in [repeats * row.size for repeats in range(4)] for row in report
    )
    reported_counts = Counter(row.doc_id for row in report for _ in range(row.times))
    assert reported_counts == Counter(row.doc_id for row in mix)


def test_each_source_is_within_half_a_document_of_target(mix):
    sampled_sizes = sizes_by_source((row.doc_id, row.text, row.source) for row in mix)
    assert all(
        abs(sampled_sizes[name] - target) <= 21
        for name, target in targets_by_source(ROWS).items()
    )
    assert {(row.doc_id, row.text, row.source) for row in mix} <= set(ROWS)
    assert {row.key for row in mix} == {"kept"}


def test_shards_are_balanced_and_shuffled(mix):
    shards = defaultdict(list)
    for row in mix:
        shards[row.shard].append(row)
    assert sorted(shards) == list(range(len(shards))) and len(shards) > 20
    for rows in shards.values():
        assert [row.position for row in rows] == list(range(len(rows)))
        assert 300 < sum(len(split_words(row.text)) for row in rows) < 650
    assert np.mean([a.source != b.source for a, b in zip(mix, mix[1:])]) > 0.55


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix, as_if_large):
    reordered_mix = mix_sources(
        make_corpus(spark, ROWS[::-1]).repartition(5), RECIPE
    ).collect()
    assert Counter(reordered_mix) == Counter(mix)


def test_report_handles_named_weights_edge_cases_and_empty_corpus(spark):
    rows = [*ROWS[:40], *[(*row, "odd") for row in EDGE_CASE_DOCUMENTS]]
    config = replace(
        RECIPE, weights={"odd": 1, "absent": 9}, total_share=5.0, block_words=4096
    )
    report = mix_report(make_corpus(spark, rows), config)
    expected = [
        (n, 3 * len(split_words(text)) * (source == "odd")) for n, text, source in rows
    ]
    assert collect_sorted_tuples(report, "doc_id", "taken") == sort_null_safe(expected)
    assert mix_report(make_corpus(spark, []), RECIPE).isEmpty()


def test_splitting_tree_meets_exact_quotas_with_hypergeometric_variance(spark):
    quotas = {0: 30_000, 1: 9_990, 2: 10, 3: 0}
    num_shards = 999
    quotas_df = create_local_dataframe(
        spark, quotas.items(), "source_no int, quota long"
    )
    slots = assign_blocks_to_shards(quotas_df, num_shards).toPandas()
    for source, quota in quotas.items():
        assert sorted(slots.slot[slots.source_no == source]) == list(range(quota))
    assert set(np.bincount(slots.shard)) == {40, 41}
    first_source_counts = np.bincount(slots.shard[slots.source_no == 0])
    assert first_source_counts.var() == pytest.approx(40 * 0.75 * 0.25, rel=0.15)


def test_multiple_trees_produce_balanced_shards(spark):
    quotas = {source: source % 7 for source in range(100)}
    quotas_df = create_local_dataframe(
        spark, quotas.items(), "source_no int, quota long"
    )
    slots = assign_blocks_to_shards(quotas_df, 37, sources_per_tree=8).toPandas()
    expected = [
        (source, slot) for source, quota in quotas.items() for slot in range(quota)
    ]
    assert sorted(zip(slots.source_no, slots.slot)) == expected
    assert set(np.bincount(slots.shard, minlength=37)) == {7, 8}


def test_samples_follow_hypergeometric_distribution(spark):
    def draw_samples(size, *params):
        samples_df = spark.range(size).select(
            hypergeometric(*map(F.lit, params), F.col("id"))
        )
        return samples_df.toPandas().to_numpy().ravel()

    expected_pmf = [comb(7, k) * comb(5, 8 - k) / comb(12, 8) for k in range(8)]
    np.testing.assert_allclose(
        np.bincount(draw_samples(20_000, 7, 12, 8)) / 20_000, expected_pmf, atol=0.01
    )
    large_population_samples = draw_samples(200, 4 * 10**6, 8 * 10**6, 4 * 10**6)
    assert large_population_samples.mean() == pytest.approx(2 * 10**6, abs=150)
    assert large_population_samples.std() == pytest.approx(707, rel=0.15)
