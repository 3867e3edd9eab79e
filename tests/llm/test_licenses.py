"""Test the license scan's filtered join against a brute-force comparison of blocks and templates."""

import random
import re

import pytest

from riskloom.llm.jobs import report_licenses
from riskloom.llm.license_texts import PHRASES, TEMPLATES
from riskloom.llm.licenses import scan_licenses
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    make_corpus,
    sort_null_safe,
    collect_sorted_tuples,
    generate_text,
)


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def make_corrupted_notice(seed):
    """Return synthetic text containing a license notice with words randomly dropped or replaced."""
    rng = random.Random(seed)
    corruption_rate = rng.choice([0, 0.1, 0.2, 0.3, 0.5])
    words = rng.choice(TEMPLATES)[1].split()
    notice = " ".join(
        rng.choice(["", "zz\n#"]) if rng.random() < corruption_rate else w
        for w in words
    )
    return f"{generate_text(seed, rng.randrange(90))} {notice} {generate_text(-seed, rng.randrange(90))}"


def reference_license_scan(text, threshold):
    words, notices = tokenize(text), set()
    for label, template in TEMPLATES:
        template_words = set(tokenize(template))
        stride = 1 << (len(tokenize(template)) - 1).bit_length()
        for start in range(0, len(words), stride):
            containment = len(
                template_words.intersection(words[start : start + 2 * stride])
            ) / len(template_words)
            if containment >= threshold:
                notices.add((start, label, containment))
    tokenized_phrases = [(label, phrase.split()) for label, phrase in PHRASES]
    starts = range(len(words))
    phrase_matches = [
        (i, name)
        for i in starts
        for name, p in tokenized_phrases
        if words[i : i + len(p)] == p
    ]
    return len(words), phrase_matches, sorted(notices)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_join_finds_all_matching_blocks(spark, threshold):
    rows = [(n, make_corrupted_notice(n)) for n in range(150)] + EDGE_CASE_DOCUMENTS
    rows += [(200, "ends in MIT"), (201, "License cc cc by CC-BY mit licenseé")]
    result_df = scan_licenses(make_corpus(spark, rows), min_containment=threshold)
    expected = [(n, *reference_license_scan(text, threshold)) for n, text in rows]
    assert collect_sorted_tuples(result_df, "*") == sort_null_safe(expected)
    assert 30 < sum(bool(notices) for *_, notices in expected) < 150


def test_report_combines_notice_and_phrase_matches(spark, tmp_path):
    bsd_notice = (
        dict(TEMPLATES)["bsd"].replace("binary", "object").replace(", ", ",\n * ")
    )
    rows = [
        (1, "See the MIT License, CC BY-NC 4.0 or mit_license."),
        (2, bsd_notice),
        (3, None),
    ]
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_tuples(report_licenses(spark, str(tmp_path)), "*") == [
        (1, 12, 3, 2, 10, "cc-by,mit", "cc-by,cc-by-nc,mit", 1.0),
        (2, 21, 0, None, None, "", "bsd", 18 / 19),
        (3, 0, 0, None, None, "", "", 0.0),
    ]


def test_empty_corpus_and_empty_lists(spark):
    assert scan_licenses(make_corpus(spark, [])).isEmpty()
    assert collect_sorted_tuples(
        scan_licenses(make_corpus(spark, [(1, "cc by")]), [], []), "*"
    ) == [(1, 2, [], [])]
