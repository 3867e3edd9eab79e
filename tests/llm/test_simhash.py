"""Test SimHash groups against reference fingerprints and a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from riskloom.llm.components import EDGE_SCHEMA, connected_components
from riskloom.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from riskloom.session import session_settings, create_local_dataframe
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    make_corpus,
    sort_null_safe,
    collect_sorted_tuples,
    generate_text,
    split_words,
)

ARTICLE = generate_text("article", 600)
ROWS = [
    *[(doc_id, f"{ARTICLE} edit{doc_id}") for doc_id in range(20, 0, -1)],
    *[
        (doc_id, generate_text("copied").replace("ba", "BA", doc_id % 3))
        for doc_id in range(30, 40)
    ],
    *[(doc_id, generate_text(doc_id)) for doc_id in range(40, 60)],
    (60, "two words"),
    (61, " TWO\twords\n"),
    *EDGE_CASE_DOCUMENTS,
]


def to_signed_int64(bits):
    return int.from_bytes(bits.to_bytes(8), signed=True)


def simhash(text):
    words = split_words(ascii_lower(text))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bits = "".join(f"{value:064b}" for value in hashes)
    return to_signed_int64(
        sum((2 * bits[b::64].count("1") > len(hashes)) << 63 - b for b in range(64))
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def cluster_by_hamming_distance(fingerprints, radius):
    return reference_connected_components(
        fingerprints,
        [p for p in combinations(fingerprints, 2) if hamming_distance(*p) <= radius],
    )


@pytest.fixture(scope="module")
def expected():
    fingerprints = [simhash(text) for _, text in ROWS]
    clusters = cluster_by_hamming_distance(set(fingerprints), 3)
    members = [
        [row for row, other_fp in zip(ROWS, fingerprints) if other_fp in clusters[fp]]
        for fp in fingerprints
    ]
    return fingerprints, [sort_null_safe(rows)[0] for rows in members]


def test_groups_match_brute_force_clustering(spark, expected):
    actual = collect_sorted_tuples(near_duplicate_groups(make_corpus(spark, ROWS)), "*")
    assert actual == sort_null_safe(
        (row[0], fp, representative[0])
        for row, fp, representative in zip(ROWS, *expected)
    )
    assert len({fp for _, fp, component in actual if component == 1}) > 1


def test_deduplication_keeps_one_unmodified_row_per_group(spark, expected, as_if_large):
    docs = make_corpus(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(
        deduplicated_df, "doc_id", "text", "key"
    ) == sort_null_safe({(*row, "kept") for row in expected[1]})


@pytest.mark.parametrize(
    ("radius", "cell_bits"), [(0, 12), (2, 5), (3, 12), (3, 31), (4, 12)]
)
def test_linked_fingerprints_match_hamming_radius_clusters(spark, radius, cell_bits):
    rng, fingerprints = random.Random(radius), set()
    for _ in range(150):
        centre = rng.getrandbits(64)
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints |= {to_signed_int64(centre), to_signed_int64(centre ^ flip_mask)}
    fingerprints |= {rng.getrandbits(14) for _ in range(100)}

    fingerprints_df = create_local_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "700"}
    ):
        edges = link_fingerprints(fingerprints_df, radius, cell_bits).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == cluster_by_hamming_distance(fingerprints, radius)


def test_connected_components_resolves_chain_and_star_graphs_across_tasks(
    spark, as_if_large
):
    chain = random.Random(1).sample(range(100, 200), 100)
    edges = [*zip(chain, chain[1:]), *[(999, leaf) for leaf in range(500, 560)]]
    edges_df = create_local_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        roots = dict(connected_components(edges_df).collect())
    chain_nodes = range(101, 200)
    star_nodes = [*range(501, 560), 999]
    assert roots == dict.fromkeys(chain_nodes, 100) | dict.fromkeys(star_nodes, 500)


def test_empty_corpus_has_no_groups(spark):
    assert near_duplicate_groups(make_corpus(spark, [])).isEmpty()
