"""Test PII format detection against reference regexes, and additional detection by bootstrapping.

All addresses, numbers and secrets are synthetic.
"""

import random
import re
from hashlib import sha256

from riskloom.llm.jobs import report_personal_data
from riskloom.llm.pii import BootstrapSettings, find_personal_data, mask_personal_data
from riskloom.session import create_local_dataframe
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    make_corpus,
    sort_null_safe,
    collect_sorted_tuples,
)

PIECES = [
    *("a.b@c.example", "x+y@1.2.3.4", "10.0.0.255", "1.2.3.256", "007.0.0.0000255"),
    "4111111111111111",
    *(
        "4111 1111-1111 1111",
        "4111111111111112",
        "+1 (202) 555-0143",
        "+12",
        "😀",
        "é",
        "@",
        "_",
    ),
    *(".", "-", "9", " ", " ", " word ", "\n"),
]


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_valid_pii_spans(text):
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_PII_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def detect_pii_values(spark, texts, **options):
    detections = find_personal_data(
        make_corpus(spark, list(enumerate(texts))), **options
    ).collect()
    return {
        texts[r.doc_id][s.start : s.end]: s.kind for r in detections for s in r.spans
    }


def test_valid_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(PIECES, k=rng.choice([3, 12, 40])))) for n in range(300)
    ]
    rows += [(300, "".join(rng.choices(PIECES, k=5000))), *EDGE_CASE_DOCUMENTS]
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report = report_personal_data(spark, str(tmp_path)).collect()

    expected = []
    reported_spans = {row.doc_id: row.spans.split(",") for row in report}
    for doc_id, text in rows:
        spans = [
            f"{kind}:{start}:{end}" for start, end, kind in find_valid_pii_spans(text)
        ]
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in REFERENCE_PII_FORMATS
        ]
        expected.append((doc_id, *counts, sha256(",".join(spans).encode()).hexdigest()))
        assert [span for span in reported_spans[doc_id] if span in spans] == spans
    assert sort_null_safe(row[:-1] for row in report) == sort_null_safe(expected)


def test_bootstrapped_patterns_detect_unseen_identifiers(spark, as_if_large):
    texts = [f"Please call me on +1 202 555 {n:04} today" for n in range(900)]
    texts += [f"Call me on 555-{n:04}. Or send a fax to 555-{n:04}" for n in range(100)]
    texts += ["Kindly fax to 555-9999", "See page 555-8888", "call me on monday2pm"]
    # Only 10% of these pass the Luhn check, so their context is not predictive of card numbers.
    texts += [f"Your order number {4 * 10**15 + n} shipped" for n in range(300)]

    detected = detect_pii_values(spark, texts)
    assert [detected.get(value) for value in ("555-0001", "555-9999")] == [
        "phone",
        "phone",
    ]
    assert not {"555-8888", "monday2pm", "4000000000000001"} & set(detected)
    detected_in_one_iteration = detect_pii_values(
        spark, texts, bootstrap=BootstrapSettings(iterations=1)
    )
    assert set(detected) - set(detected_in_one_iteration) == {"555-9999"}


def test_bootstrapping_learns_new_kind_from_seeds_and_ignores_duplicates(spark):
    texts = [f"Staff badge EMP-{n:05} was scanned" for n in range(42)]
    texts += ["Write to a@b.example soon"] * 200 + ["Write to @everyone soon"]
    seed_rows = [(f"EMP-{n:05}", "badge") for n in range(40)] + [
        (None, "badge"),
        ("@everyone", None),
    ]
    detected = detect_pii_values(
        spark,
        texts,
        seeds=create_local_dataframe(spark, seed_rows, "value string, kind string"),
    )
    assert detected["EMP-00041"] == "badge" and "@everyone" not in detected


def test_masking_replaces_only_pii_spans(spark):
    long_runs = f"{'7' * 100_000} {'a' * 100_000} x@{'b.' * 50_000}"
    masked_by_text = {
        "\ufeff😀 a.b@c.example\ufeffé 10.0.0.1": "\ufeff😀 [EMAIL]\ufeffé [IP]",
        "x@1.2.3.4.example, 4111 1111 1111 1111.": "[EMAIL], [CARD].",
        'password=hunter22 and token = "0123abcd".': 'password=[SECRET] and token = "[SECRET]".',
        "Version 2.0 costs 4111111111111112": "Version 2.0 costs 4111111111111112",
        "+1 (202) 555-0143; " * 3000: "[PHONE]; " * 3000,
        "1) " * 50_000 + "1st": "1) " * 50_000 + "1st",
        long_runs: f"{long_runs[:200_002]}[EMAIL].",
    }
    docs = make_corpus(
        spark,
        [*enumerate(masked_by_text), *enumerate(masked_by_text), *EDGE_CASE_DOCUMENTS],
    )
    result_df = mask_personal_data(docs)
    assert result_df.columns == docs.columns
    assert collect_sorted_tuples(result_df) == sort_null_safe(
        [*enumerate(masked_by_text.values())] * 2 + EDGE_CASE_DOCUMENTS
    )


def test_empty_corpus_has_no_pii(spark):
    assert find_personal_data(make_corpus(spark, [])).isEmpty()
