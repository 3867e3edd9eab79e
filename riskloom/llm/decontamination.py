"""Detect benchmark items in a corpus, including copies with different numbers, names or units.

Texts are normalized to templates: case and punctuation are removed, and numbers, names and units
become typed placeholders (slots). Template windows are joined on their hashes, and the matches are
aligned by their offset between item and document. An alignment counts only if its slots are
consistent: values that are equal in the item are equal in the document, and vice versa. This
distinguishes a re-parameterized question from a text that merely has the same wording.

Only built-in Spark functions are used. The corpus is filtered map-side, so only matching windows
are shuffled. Documents with identical matches are deduplicated before alignment, which avoids a
Cartesian product when many documents and many items share a passage.
"""

from dataclasses import dataclass
from functools import partial, reduce
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.corpus import DOC_ID, KEY, TEXT, document_key, key_documents
from riskloom.llm.expressions import let
from riskloom.session import staged

ITEM_ID = "item_id"

# Number words, unit words, and stop words that are never treated as names, even when capitalized.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion""".split()
)
UNIT_WORDS = """$ € £ ¥ % percent cent cents dollar dollars euro euros mm cm m km meter meters metre
    metres kilometer kilometers kilometre kilometres inch inches foot feet yard yards mile miles mg
    g kg gram grams kilogram kilograms ounce ounces lb lbs pound pounds ton tons ml l liter liters
    litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month
    months year years mph degree degrees""".split()
COMMON_WORDS = """an the this that these those he she it we you they his her its their there what
    which who when where why how if then and but or so in on at by for from to of with after before
    each every all some is are was were do does did find compute calculate suppose let""".split()

# Kana and Han are written without spaces, so each character is its own token.
_UNSPACED = r"\u3040-\u30FF\u3400-\u9FFF"
_TOKEN = (
    rf"[\p{{L}}\p{{M}}&&[^{_UNSPACED}]]++|[0-9]++(?:[.,][0-9]++)*+|[$€£¥%{_UNSPACED}]"
)
_NUMBER, _NAME, _UNIT = _PLACEHOLDERS = (1, 2, 3)


@dataclass(frozen=True)
class OverlapRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Consistent windows of ``window_tokens`` must cover ``min_covered_tokens`` of the item, or all of
    a shorter item. Items under ``min_item_tokens`` are treated as common phrases and never match.
    At most ``max_conflict_share`` of an alignment's slot value pairs may violate the one-to-one
    mapping, which tolerates numbers that are equal by chance. Slots alone are not evidence, so a
    copy with different values must also match literal tokens: half a window's worth at any
    position, or the full template if the item has fewer.
    ``max_broadcast_windows`` limits each broadcast; a larger benchmark requires more corpus scans.
    """

    window_tokens: int = 8
    min_covered_tokens: int = 13
    min_item_tokens: int = 4
    max_conflict_share: float = 0.2
    max_broadcast_windows: int = 4_000_000


class OverlapResult(NamedTuple):
    """Documents and their matched items. The join key ``evidence`` is a hash of matching windows.

    ``holders`` maps the ``key`` of each document with matching windows to its ``evidence`` and
    ``origin``, the token position of the first window. ``matches`` has one row per evidence and
    matched ``item_id``: ``coverage`` is the fraction of the item's tokens found, ``start`` is the
    match position relative to the origin, and ``changed_slots`` counts the substituted values.
    """

    holders: DataFrame
    matches: DataFrame


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> OverlapResult:
    """Find all benchmark items contained in each document.

    Null and empty texts never match on either side. Duplicate rows and items count once.
    """
    item_windows = staged(_item_windows(benchmark, rule))
    doc_windows = staged(_document_windows(docs, item_windows, rule))
    doc_evidence = staged(_digest_evidence(doc_windows))
    representatives = doc_evidence.groupBy("evidence").agg(
        F.min(F.struct(KEY, "origin")).alias("example")
    )
    windows = doc_windows.join(
        representatives.select("evidence", "example.*"), KEY
    ).select(
        "evidence",
        (F.col("start") - F.col("origin")).alias("start"),
        "words",
        "shape",
        "signature",
    )
    return OverlapResult(
        doc_evidence, _align_windows(windows.distinct(), item_windows, rule)
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per document with its ``contaminated`` flag, ``n_items`` and best match.

    The best match is the item with the highest ``coverage``, with ties broken by smallest id.
    ``first_token`` is its start position in the document.
    """
    doc_evidence, matches = find_overlaps(docs, benchmark, rule)
    sort_key = F.struct(
        -F.col("coverage"), ITEM_ID, "coverage", "start", "changed_slots"
    )
    summaries = matches.groupBy("evidence").agg(
        F.count("*").alias("n_items"), F.min(sort_key).alias("closest")
    )
    doc_matches = doc_evidence.join(staged(summaries), "evidence").select(
        KEY,
        "n_items",
        f"closest.{ITEM_ID}",
        "closest.coverage",
        (F.col("origin") + F.col("closest.start")).alias("first_token"),
        "closest.changed_slots",
    )
    return (
        docs.select(document_key())
        .join(doc_matches, KEY, "left")
        .select(
            F.col(KEY)[DOC_ID].alias(DOC_ID),
            F.isnotnull("n_items").alias("contaminated"),
            *doc_matches.drop(KEY).columns,
        )
        .fillna(0, ["n_items", "coverage", "changed_slots"])
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that contain a benchmark item."""
    doc_evidence, matches = find_overlaps(docs, benchmark, rule)
    matched_evidence = staged(matches.select("evidence").distinct())
    contaminated_keys = staged(
        doc_evidence.join(matched_evidence, "evidence").select(KEY)
    )
    return key_documents(docs).join(contaminated_keys, KEY, "left_anti").select("row.*")


def _digest_evidence(doc_windows: DataFrame) -> DataFrame:
    """Return each document's first match position and a hash of its windows relative to it."""
    window_hash = F.xxhash64(F.col("start") - F.col("origin"), "content")
    return (
        doc_windows.select(
            KEY, "start", F.xxhash64("words", "signature").alias("content")
        )
        .distinct()
        .withColumn("origin", F.min("start").over(Window.partitionBy(KEY)))
        .groupBy(KEY, "origin")
        .agg(F.bit_xor(window_hash).alias("evidence"))
    )


def _pair_windows(evidence_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join item windows to the matching ``words`` of each ``evidence``, with the token ``offset``.

    A slot-only window would match any table of numbers. If its values differ, it is therefore
    matched only at the candidate offsets produced by the signature join.
    """
    offset = (F.col("start") - F.col("item_start")).alias("offset")
    columns = [
        "evidence",
        "item",
        "item_tokens",
        offset,
        "item_start",
        "template",
        "item_words",
    ]
    signature_matches = evidence_windows.join(item_windows, "signature").select(
        *columns, "words"
    )
    slot_only_matches = (
        signature_matches.select("evidence", "item", "offset")
        .distinct()
        .join(item_windows.filter(_literal_count() == 0), "item")
        .withColumn("start", F.col("item_start") + F.col("offset"))
        .join(evidence_windows, ["evidence", "start", "shape"])
    )
    return signature_matches.unionByName(slot_only_matches.select(*columns, "words"))


def _align_windows(
    evidence_windows: DataFrame, item_windows: DataFrame, rule: OverlapRule
) -> DataFrame:
    """For each ``evidence``, return the items whose consistent alignments have enough coverage.

    A window is a strong match if it is verbatim or at least half literal. Strong matches still
    count when the other windows at their offset have conflicting slots or too few literal tokens.
    """

    def get_slot_pairs(tokens: Column) -> Column:
        return F.array_distinct(
            F.filter(tokens, lambda t: t["kind"].isin(*_PLACEHOLDERS))["pair"]
        )

    def null_if_inconsistent(tokens: Column) -> Column:
        def is_consistent(pairs: Column) -> Column:
            n_item_values, n_doc_values = (
                F.size(F.array_distinct(pairs[side])) for side in ("asked", "found")
            )
            return 2 * F.size(
                pairs
            ) - n_item_values - n_doc_values <= rule.max_conflict_share * F.size(pairs)

        return F.when(let(get_slot_pairs(tokens), is_consistent), tokens)

    def count_tokens_if(condition: Column) -> Column:
        return F.size(F.collect_set(F.when(condition, F.col("at"))))

    pairs = F.arrays_zip(
        F.col("item_words").alias("asked"), F.col("words").alias("found")
    )
    typed_pairs = F.arrays_zip(F.col("template").alias("kind"), pairs.alias("pair"))
    is_strong_match = (2 * _literal_count() >= F.size("template")) | (
        F.col("words") == F.col("item_words")
    )
    token = F.struct(
        (F.col("item_start") + F.col("pos")).alias("at"), "col.*", "is_telling"
    )
    group_keys = ["evidence", "item", "item_tokens"]
    alignments = (
        _pair_windows(evidence_windows, item_windows)
        .withColumn("is_telling", is_strong_match)
        .select(
            *group_keys, "offset", "item_start", "is_telling", F.posexplode(typed_pairs)
        )
        .groupBy(*group_keys, "offset")
        .agg(F.collect_set(token).alias("tokens"))
    )

    strong_tokens = F.filter("tokens", lambda t: t["is_telling"])
    valid_tokens = F.coalesce(
        null_if_inconsistent(F.col("tokens")), null_if_inconsistent(strong_tokens)
    )
    n_changed = F.size(
        F.filter(
            get_slot_pairs(F.col("tokens")), lambda pair: pair["asked"] != pair["found"]
        )
    )
    # Repeated text also aligns with itself at shifted offsets, so prefer a full alignment.
    is_full_alignment = F.size(F.array_distinct("tokens.at")) == F.col("item_tokens")
    # A template of only names and stop words would match any headline.
    is_specific = (F.col("kind") != _NAME) & ~F.col("pair.asked").isin(COMMON_WORDS)
    is_full_template = (F.col("covered") == F.col("item_tokens")) & F.col("is_specific")
    min_literals = F.when(is_full_template, 1).otherwise(ceil(rule.window_tokens / 2))
    n_matched = F.when(F.col("literals") >= min_literals, F.col("covered")).otherwise(
        F.col("told")
    )
    return (
        alignments.withColumn("tokens", valid_tokens)
        .withColumn("changes", F.struct(is_full_alignment, n_changed.alias("slots")))
        .select(*group_keys, "offset", "changes", F.inline("tokens"))
        .groupBy(group_keys)
        .agg(
            F.size(F.collect_set("at")).alias("covered"),
            count_tokens_if(F.col("is_telling")).alias("told"),
            count_tokens_if(~F.col("kind").isin(*_PLACEHOLDERS)).alias("literals"),
            F.bool_or(is_specific).alias("is_specific"),
            F.min(F.col("offset") + F.col("at")).alias("start"),
            F.max("changes")["slots"].alias("changed_slots"),
        )
        .filter(n_matched >= F.least("item_tokens", F.lit(rule.min_covered_tokens)))
        .select(
            "evidence",
            F.col("item")[ITEM_ID].alias(ITEM_ID),
            (n_matched / F.col("item_tokens")).alias("coverage"),
            "start",
            "changed_slots",
        )
    )


def _item_windows(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return the distinct item windows. An item shorter than a window forms a single window."""
    item = F.struct(ITEM_ID, F.xxhash64(TEXT).alias("digest")).alias("item")
    tokenized = (
        benchmark.select(item, F.inline(F.array(_read(F.col(TEXT)))))
        .withColumn("item_tokens", F.size("words"))
        .filter(F.col("item_tokens") >= rule.min_item_tokens)
        .withColumn("width", F.least("item_tokens", F.lit(rule.window_tokens)))
    )
    return (
        _sliding_windows(tokenized, "item", "item_tokens", "width")
        .withColumn("signature", _signature())
        .withColumnsRenamed({"start": "item_start", "words": "item_words"})
        .distinct()
    )


def _document_windows(
    docs: DataFrame, item_windows: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return the document windows whose template matches that of any item window."""
    n_windows, widths = item_windows.agg(F.count("*"), F.collect_set("width")).first()
    tokenized = docs.select(document_key(), _read(F.col(TEXT)).alias("read")).select(
        KEY, "read.*", F.explode(F.lit(widths).cast("array<int>")).alias("width")
    )
    n_scans = max(ceil(n_windows / rule.max_broadcast_windows), 1)
    buckets = [
        item_windows.filter(F.pmod("shape", F.lit(n_scans)) == i)
        for i in range(n_scans)
    ]
    matches = [
        _sliding_windows(tokenized, KEY).join(F.broadcast(b), "shape", "left_semi")
        for b in buckets
    ]
    return reduce(DataFrame.unionByName, matches).select(
        KEY, "start", "words", "shape", _signature().alias("signature")
    )


def _read(text: Column) -> Column:
    """Tokenize a text into lowercase ``words`` and two templates of hashes and placeholders.

    Names are slots in ``named``, and ordinary words in ``caseless``.
    """

    def encode_word(word: Column) -> Column:
        return (
            F.when(word.between("0", ":") | word.isin(NUMBER_WORDS), _NUMBER)
            .when(word.isin(UNIT_WORDS), _UNIT)
            .otherwise(F.xxhash64(word))
        )

    def build_templates(tokens: Column, words: Column, caseless: Column) -> Column:
        def mask_name(code: Column, i: Column) -> Column:
            is_capitalized = (tokens[i] != words[i]) & tokens[i].rlike(r"^\p{Lu}\p{Ll}")
            is_name = (
                is_capitalized
                & ~code.isin(_NUMBER, _UNIT)
                & ~words[i].isin(COMMON_WORDS)
            )
            return F.when(is_name, _NAME).otherwise(code)

        named = F.transform(caseless, mask_name)
        return F.struct(
            words.alias("words"), named.alias("named"), caseless.alias("caseless")
        )

    def normalize_tokens(tokens: Column) -> Column:
        return let(
            F.transform(tokens, lambda token: F.lower(token)),
            lambda words: let(
                F.transform(words, encode_word), partial(build_templates, tokens, words)
            ),
        )

    normalized_text = F.replace(F.coalesce(text, F.lit("")), F.lit("ß"), F.lit("ss"))
    return let(
        F.regexp_extract_all(normalized_text, F.lit(_TOKEN), 0), normalize_tokens
    )


def _sliding_windows(tokenized: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return all ``width``-token windows with their 0-based ``start`` and template hash ``shape``.

    A window containing names is emitted again with the names as ordinary words. Names are detected
    by capitalization alone, so only that template matches a copy in upper, lower or title case.
    """
    last_start = F.size("words") - F.col("width")
    start = F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    slices = [
        F.slice(c, F.col("start") + 1, "width").alias(c)
        for c in ("words", "named", "caseless")
    ]
    has_names = F.array_contains("named", _NAME)
    variants = F.explode(
        F.when(has_names, F.lit([True, False])).otherwise(F.lit([True]))
    )
    template = F.when(F.col("with_names"), F.col("named")).otherwise(F.col("caseless"))
    return (
        tokenized.withColumn("start", start)
        .select(*passthrough_cols, "start", *slices)
        .withColumn("with_names", variants)
        .select(*passthrough_cols, "start", "words", template.alias("template"))
        .withColumn("shape", F.xxhash64("template"))
    )


def _literal_count() -> Column:
    """Count the literal (non-slot) tokens in a window's template."""
    return F.size(reduce(F.array_remove, _PLACEHOLDERS, F.col("template")))


def _signature() -> Column:
    """Return a window's alignment join key: its template hash, or its word hash if slot-only."""
    return F.when(_literal_count() > 0, F.col("shape")).otherwise(F.xxhash64("words"))
