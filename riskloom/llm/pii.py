"""Detect and mask PII by bootstrapping from instances that are easy to recognize.

The seeds are well-formed emails, IP addresses, card and phone numbers, and explicitly declared
secrets. Every identifier-like token in the corpus is an instance, and its patterns combine its
context words with its token shape. Confidence is propagated over the bipartite graph of patterns
and instances, as in Snowball (Agichtein and Gravano 2000): a pattern is accepted once most of its
instances are labelled as PII, and accepted patterns then label their other instances. For example,
this learns from the corpus that "call me on" precedes a phone number, even without a country code.

Only built-in Spark functions are used. Edges are deduplicated, so duplicate documents cause neither
biased scores nor task skew, and every pass is materialized to shared storage.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.corpus import DOC_ID, KEY, TEXT, document_key, key_documents
from riskloom.llm.pii_formats import (
    SPANS_TYPE,
    transform_matches,
    sort_spans,
    mask_spans,
    may_contain_identifier,
    span,
    well_formed_kind,
    well_formed_spans,
)
from riskloom.session import staged

# An instance is a run of digit groups, or a token of six or more characters with a digit or "@".
_GROUPED_DIGITS = r"[+(]{0,2}[0-9]++(?:[\x20().-]{1,2}[0-9]++(?![\p{L}@_]))++"
_MIXED_TOKEN = r"(?=[\p{L}._%+/-]*+[0-9@])[\p{L}0-9@._%+/-]{5,}[\p{L}0-9]"
_INSTANCE = rf"(?<![\p{{L}}0-9@._%+/-])(?:{_GROUPED_DIGITS}|{_MIXED_TOKEN})"
_MIN_INSTANCE_LENGTH = 6

# A value is a secret seed if it is assigned to a credential-like name or has a known key format.
_SECRET_ASSIGNMENT = (
    r"""(?i)(?:password|passwd|secret|token|api[_-]?key)["']?\s?[=:]\s?["']?\z"""
)
_SECRET_FORMAT = r"^(?:AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36})$"

_CONTEXT_CHARACTERS = 48


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings for confidence propagation.

    A pattern's confidence is the Wilson lower bound, with z-score ``caution``, on the
    belief-weighted fraction of its instances labelled as one kind. Patterns scoring at least
    ``min_confidence`` are accepted. Each iteration propagates one pattern farther from the seeds.
    """

    iterations: int = 3
    min_confidence: float = 0.7
    caution: float = 2.5


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Return one row per document with ``doc_id``, its ``well_formed`` spans and all ``spans``.

    A span has ``start``, ``end`` and ``kind``; null and empty texts have no spans. ``seeds`` can
    supply additional known instances as ``value`` and ``kind``, including custom kinds.
    """
    scanned = _scan(docs)
    return scanned.join(
        _bootstrapped_spans(scanned, seeds, bootstrap), KEY, "left"
    ).select(
        F.col(KEY)[DOC_ID].alias(DOC_ID),
        sort_spans(F.col("well_formed")).alias("well_formed"),
        _all_spans(F.col("well_formed")).alias("spans"),
    )


def mask_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Return all rows with each PII span in ``text`` replaced by a tag. Null texts stay null."""
    is_candidate = may_contain_identifier(F.col(TEXT))
    inferred_spans = _bootstrapped_spans(
        _scan(docs.filter(is_candidate)), seeds, bootstrap
    )
    text = F.col("row")[TEXT]
    masked = (
        key_documents(docs.filter(is_candidate))
        .join(inferred_spans, KEY, "left")
        .select("row", _all_spans(well_formed_spans(text)).alias("spans"))
        .select(
            F.inline(
                F.array(F.col("row").withField(TEXT, mask_spans(text, F.col("spans"))))
            )
        )
    )
    return docs.filter(~is_candidate).union(masked)


def bootstrap_instances(
    mentions: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Return each ``value`` labelled as PII, with its ``kind`` and ``belief`` score (1 for seeds).

    ``mentions`` has the columns ``value``, ``patterns`` and ``seed_kind`` (null for non-seeds).
    Each value is assigned its highest-scoring kind, with ties broken alphabetically.
    """
    seed_labels = mentions.select("value", F.col("seed_kind").alias("kind"))
    if seeds is not None:
        seed_labels = seed_labels.unionByName(seeds.select("value", "kind"))
    beliefs = seed_beliefs = staged(
        _best_kind_per_value(seed_labels.dropna().withColumn("belief", F.lit(1.0)))
    )
    edges = staged(
        mentions.select("value", F.explode("patterns").alias("pattern")).distinct()
    )

    labelled_count = beliefs.count()
    for _ in range(bootstrap.iterations):
        confident_patterns = staged(
            select_confident_patterns(edges, beliefs, bootstrap)
        )
        inferred_beliefs = (
            edges.join(confident_patterns, "pattern")
            .groupBy("value", "kind")
            .agg(F.max("confidence").alias("belief"))
        )
        beliefs = staged(
            _best_kind_per_value(seed_beliefs.unionByName(inferred_beliefs))
        )
        previous_count = labelled_count
        labelled_count = beliefs.count()
        if labelled_count == previous_count:
            break
    return beliefs


def select_confident_patterns(
    edges: DataFrame, beliefs: DataFrame, bootstrap: BootstrapSettings
) -> DataFrame:
    """Score patterns against the current beliefs and return those that meet ``min_confidence``."""
    decimal_belief = F.col("belief").cast("decimal(10, 9)")
    by_kind = (
        edges.join(beliefs, "value", "left")
        .groupBy("pattern", "kind")
        .agg(
            F.count("*").alias("size"),
            F.sum(decimal_belief).cast("double").alias("support"),
        )
    )
    by_pattern = by_kind.groupBy("pattern").agg(
        F.sum("size").cast("double").alias("size"),
        F.max(F.struct("support", "kind")).alias("top"),
    )
    size = F.col("size")
    support = F.col("top.support")
    z = bootstrap.caution
    margin = z * F.sqrt(support * (1 - support / size) + z * z / 4)
    confidence = (support + z * z / 2 - margin) / (size + z * z)
    return by_pattern.select(
        "pattern", "top.kind", confidence.alias("confidence")
    ).filter(F.col("confidence") >= bootstrap.min_confidence)


def _best_kind_per_value(beliefs: DataFrame) -> DataFrame:
    best = F.min(F.struct(-F.col("belief"), "kind", "belief")).alias("best")
    return (
        beliefs.groupBy("value").agg(best).select("value", "best.kind", "best.belief")
    )


def _scan(docs: DataFrame) -> DataFrame:
    """Extract ``well_formed`` spans and instance ``mentions`` in a single pass over the texts."""

    def build_mention(
        start: Column, value: Column, before: Column, after: Column
    ) -> Column:
        return F.struct(
            start.alias("start"),
            value.alias("value"),
            F.right(before, F.lit(_CONTEXT_CHARACTERS)).alias("before"),
            F.left(after, F.lit(_CONTEXT_CHARACTERS)).alias("after"),
        )

    text = F.col(TEXT)
    candidate_texts = F.array(F.when(may_contain_identifier(text), text).otherwise(""))
    return staged(
        docs.select(document_key(), F.explode(candidate_texts).alias(TEXT)).select(
            KEY,
            well_formed_spans(text).alias("well_formed"),
            transform_matches(text, _INSTANCE, build_mention).alias("mentions"),
        )
    )


def _bootstrapped_spans(
    scanned: DataFrame, seeds: DataFrame | None, bootstrap: BootstrapSettings
) -> DataFrame:
    """Collect, per document ``key``, the spans of labelled instances that match no PII format."""
    value = F.col("value")
    is_secret = F.col("before").rlike(_SECRET_ASSIGNMENT) | value.rlike(_SECRET_FORMAT)
    mentions = staged(
        scanned.select(KEY, F.inline("mentions"))
        .filter(F.length(value) >= _MIN_INSTANCE_LENGTH)
        .withColumn("format", well_formed_kind(value))
        .withColumn("seed_kind", F.coalesce("format", F.when(is_secret, "secret")))
        .select(
            KEY,
            "start",
            "value",
            "format",
            "seed_kind",
            _context_patterns().alias("patterns"),
        )
    )
    return staged(
        mentions.filter(F.isnull("format"))
        .join(bootstrap_instances(mentions, seeds, bootstrap), "value")
        .groupBy(KEY)
        .agg(F.collect_set(span(F.col("start"), value, F.col("kind"))).alias("further"))
    )


def _context_patterns() -> Column:
    """Build trigrams of a mention's shape with two tokens before, one on each side, or two after.

    The shape is ``<@>`` if the value has an at sign, else ``<a>`` if it has a letter, else ``<9>``.
    """
    value = F.col("value")
    shape = (
        F.when(value.contains("@"), "<@>")
        .when(value.rlike(r"\p{L}"), "<a>")
        .otherwise("<9>")
    )
    before, after = (
        F.regexp_extract_all(F.lower(side), F.lit(r"\p{L}+|[=:#]"), 0)
        for side in ("before", "after")
    )
    tokens = [F.try_element_at(before, F.lit(i)) for i in (-2, -1)]
    tokens += [shape, *[F.try_element_at(after, F.lit(i)) for i in (1, 2)]]
    trigrams = zip(tokens, tokens[1:], tokens[2:], strict=False)
    space = F.lit(" ")
    return F.array_compact(
        F.array(*[F.concat(a, space, b, space, c) for a, b, c in trigrams])
    )


def _all_spans(well_formed: Column) -> Column:
    inferred_spans = F.coalesce("further", F.array().cast(SPANS_TYPE))
    return sort_spans(F.concat(well_formed, inferred_spans))
