"""Allow or block pages using site rules and a URL blocklist of any size.

Rules and canonical blocklist URLs are entries in one lookup table, and a size-bounded blocked Bloom
filter of that table is broadcast to the executors. Each page probes the filter with its canonical
URL and each host suffix and path prefix that a rule could match. Only the candidates are joined to
the table, which removes false positives, so a saturated filter affects speed but not correctness.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.bloom import (
    BLOCK_BYTES,
    required_blocks,
    bit_masks,
    may_contain,
    bucket_index,
)
from riskloom.llm.expressions import ascii_lower
from riskloom.llm.urls import canonical_url, url_host, url_path
from riskloom.session import staged

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "verdict string, host string, path string"

_BITS_PER_ENTRY = 16


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    id_column: str = "page_id",
    max_filter_bytes: int = 64 * 1024**2,
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, applied ``rule``, ``verdict`` and ``listed``.

    A rule matches its host and all subdomains if its path is a prefix of the page's. The longest
    matching rule applies, and block rules win ties. If no rule matches, a page is blocked when its
    canonical URL equals that of a ``url`` in ``blocklist``. A null URL or one without ``://`` has
    an empty host and path and is allowed. Incomplete rules and blocklist entries are ignored.
    """
    entries = staged(_entries(rules, blocklist))
    url = F.col("url")
    parsed = pages.select(
        F.col(id_column).alias("id"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        canonical_url(url).alias("canonical_url"),
    )
    with_lookup_keys = parsed.withColumn("entries", _lookup_entries(entries))
    bloom_hits = _passes_bloom_filter(entries, max_filter_bytes)
    candidates = F.array_compact(
        F.zip_with("entries", "passes", lambda e, hit: F.when(hit, e))
    )
    probed = staged(
        with_lookup_keys.withColumn("passes", bloom_hits).select(
            *parsed.columns,
            candidates.alias("possible"),
            F.monotonically_increasing_id().alias("row"),
        )
    )

    precedence = F.struct(
        F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict"
    )
    matches = (
        probed.select("row", F.explode("possible").alias("entry"))
        .join(entries, "entry")
        .groupBy("row")
        .agg(
            F.max(precedence).alias("winner"),
            F.bool_or(F.isnull("rule")).alias("listed"),
        )
    )
    return probed.join(matches, "row", "left").select(
        F.col("id").alias(id_column),
        "host",
        "path",
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(ALLOW)).alias("verdict"),
        F.coalesce("listed", F.lit(False)).alias("listed"),
        "canonical_url",
    )


def _rule_entry(host: Column, path: Column) -> Column:
    return F.concat(F.lit("rule "), host, path)


def _url_entry(canonical: Column) -> Column:
    return F.concat(F.lit("url "), canonical)


def _entries(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    """Build the ``entry`` to ``verdict`` lookup table; rules also have ``rule`` and ``shape``."""
    host = ascii_lower(F.col("host"))
    path = F.col("path")
    is_valid = (
        (host != "") & path.rlike(r"^(?:/|\z)") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    shape = F.struct(
        F.size(F.split(host, r"\.")).alias("labels"), F.length(path).alias("length")
    )
    entries = rules.filter(is_valid).select(
        _rule_entry(host, path).alias("entry"),
        "verdict",
        F.concat(host, path).alias("rule"),
        shape.alias("shape"),
    )
    if blocklist is not None:
        entry = _url_entry(canonical_url(F.col("url"))).alias("entry")
        blocklist_entries = blocklist.select(
            entry, F.lit(BLOCK).alias("verdict")
        ).dropna()
        entries = entries.unionByName(blocklist_entries, allowMissingColumns=True)
    return entries.distinct()


def _lookup_entries(entries: DataFrame) -> Column:
    """Return a page's lookup keys: its URL, plus one per rule host depth and path length."""
    shapes = entries.agg(F.collect_set("shape.labels"), F.collect_set("shape.length"))
    label_counts, lengths = shapes.first()
    hosts = F.array(*[F.substring_index("host", ".", -count) for count in label_counts])
    paths = F.transform(
        F.lit(lengths).cast("array<int>"), lambda length: F.left("path", length)
    )
    rule_keys = F.transform(
        F.array_distinct(hosts.cast("array<string>")),
        lambda host: F.transform(
            F.array_distinct(paths), lambda path: _rule_entry(host, path)
        ),
    )
    return F.array_append(F.flatten(rule_keys), _url_entry(F.col("canonical_url")))


def _passes_bloom_filter(entries: DataFrame, max_bytes: int) -> Column:
    """Build and broadcast the Bloom filter, and flag which of a row's ``entries`` may be in it."""
    size = min(
        required_blocks(entries.count(), _BITS_PER_ENTRY),
        max(max_bytes // BLOCK_BYTES, 1),
    )
    block_masks = (
        entries.select(F.xxhash64("entry"))
        .mapInArrow(partial(_compute_block_masks, size=size), "block long, mask long")
        .groupBy("block")
        .agg(F.bit_or("mask").alias("mask"))
        .toArrow()
    )
    blocks = np.zeros(size, np.uint64)
    blocks[block_masks["block"].to_numpy()] = (
        block_masks["mask"].to_numpy().view(np.uint64)
    )
    broadcast_filter = entries.sparkSession.sparkContext.broadcast(blocks)

    @F.arrow_udf("array<boolean>")
    def probe(hashes: pa.Array) -> pa.Array:
        hits = may_contain(
            broadcast_filter.value, hashes.values.to_numpy().view(np.uint64)
        )
        return pa.ListArray.from_arrays(hashes.offsets, hits)

    return probe(F.transform("entries", lambda entry: F.xxhash64(entry)))


def _compute_block_masks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = batch[0].to_numpy().view(np.uint64)
        columns = {
            "block": bucket_index(hashes, size),
            "mask": bit_masks(hashes).view(np.int64),
        }
        yield pa.record_batch(columns)
