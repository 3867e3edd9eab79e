"""Locate and mask spans of well-formed PII and secrets in a text column.

Offsets are zero-based and measured in code points, and ends are exclusive. The patterns use
possessive quantifiers and start only where a match can begin, so they run in linear time and avoid
stack overflows on very long runs of digits or letters.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.llm.expressions import array_sum, let, running_sums

SPANS_TYPE = "array<struct<start: int, end: int, kind: string>>"


class PiiFormat(NamedTuple):
    """A regex pattern and the validation check that its matches must pass."""

    pattern: str
    check: Callable[[Column], Column]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(address: Column) -> Column:
    return F.forall(F.split(address, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_valid_card_number(number: Column) -> Column:
    def luhn_term(digit: Column, index_from_end: Column) -> Column:
        term = digit.cast("int") * (index_from_end % 2 + 1)
        return F.when(term > 9, term - 9).otherwise(term)

    checksum = array_sum(
        F.transform(F.split(F.reverse(_digits(number)), ""), luhn_term)
    )
    return F.length(_digits(number)).between(12, 19) & (checksum % 10 == 0)


FORMATS = {
    "email": PiiFormat(
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
    ),
    "ip": PiiFormat(
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _has_valid_octets
    ),
    "card": PiiFormat(r"[0-9](?:[\x20-]?[0-9])++", _is_valid_card_number),
    "phone": PiiFormat(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda number: F.length(_digits(number)).between(9, 15),
    ),
}


def may_contain_identifier(text: Column) -> Column:
    """Check for a digit or an at sign, which every identifier contains. Return false for null."""
    return F.coalesce(text.rlike("[0-9@]"), F.lit(False))


def transform_matches(
    text: Column, pattern: str, match_fn: Callable[..., Column]
) -> Column:
    """Return an array of ``match_fn(start, value, before, after)`` for each leftmost match.

    ``before`` and ``after`` hold the surrounding text, up to the adjacent matches.
    """

    def map_matches(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            running_sums(lengths),
            lambda end, i: match_fn(
                end - F.length(values[i]), values[i], gaps[i], gaps[i + 1]
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda values: let(
            F.when(F.size(values) > 0, F.split(text, pattern)),
            lambda gaps: map_matches(values, gaps),
        ),
    )


def span(start: Column, value: Column, kind: Column) -> Column:
    """Build the ``(start, end, kind)`` struct for a matched ``value``."""
    end = start + F.length(value)
    return F.struct(start.alias("start"), end.alias("end"), kind.alias("kind"))


def well_formed_spans(text: Column) -> Column:
    """Return the spans of each kind's leftmost non-overlapping matches that pass validation."""

    def find_spans(kind: str, pii_format: PiiFormat) -> Column:
        def build_valid_span(start: Column, value: Column, *_: Column) -> Column:
            return F.when(pii_format.check(value), span(start, value, F.lit(kind)))

        return F.array_compact(
            transform_matches(text, pii_format.pattern, build_valid_span)
        )

    return F.concat(
        *[find_spans(kind, pii_format) for kind, pii_format in FORMATS.items()]
    )


def well_formed_kind(value: Column) -> Column:
    """Return the first kind for which the entire ``value`` is a valid match, or null if none."""
    return F.coalesce(
        *[
            F.when(
                value.rlike(f"^(?:{pii_format.pattern})$"),
                F.when(pii_format.check(value), kind),
            )
            for kind, pii_format in FORMATS.items()
        ]
    )


def sort_spans(spans: Column) -> Column:
    """Sort spans by start, then by kind in ``FORMATS`` order, with unlisted kinds last."""

    def with_sort_key(pii_span: Column) -> Column:
        kind_rank = F.array_position(F.lit(list(FORMATS)), pii_span["kind"])
        return F.struct(
            pii_span["start"], kind_rank == 0, kind_rank, pii_span.alias("span")
        )

    return F.sort_array(F.transform(spans, with_sort_key))["span"]


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with tags like ``[EMAIL]``. Overlapping spans share a tag.

    ``spans`` must be sorted by start. Segments are sliced from the fixed-width UTF-32 encoding, so
    an offset can be located without scanning the text.
    """

    def apply_masks(utf32_text: Column, ends: Column) -> Column:
        def build_segment(pii_span: Column, i: Column) -> Column:
            overlaps_previous = pii_span["start"] < F.get(ends, i - 1)
            tag = F.when(overlaps_previous, "").otherwise(
                F.format_string("[%s]", F.upper(pii_span["kind"]))
            )
            gap_end = F.coalesce(4 * F.get(spans, i + 1)["start"], F.length(utf32_text))
            gap_bytes = F.substring(utf32_text, 4 * ends[i] + 1, gap_end - 4 * ends[i])
            return F.concat(
                tag, F.decode(F.concat(F.lit(BOM_UTF32_BE), gap_bytes), "UTF-32")
            )

        masked_suffix = F.array_join(F.transform(spans, build_segment), "")
        return F.concat(F.left(text, spans[0]["start"]), masked_suffix)

    masked_text = let(
        F.encode(text, "UTF-32"),
        lambda utf32_text: let(
            F.sort_array(spans["end"]), lambda ends: apply_masks(utf32_text, ends)
        ),
    )
    return F.when(F.size(spans) > 0, masked_text).otherwise(text)
