"""Tests for strict CSV parsing and CSV round trips. The malformed lines are synthetic."""

from datetime import datetime
from pathlib import Path

import pytest

from riskloom.plans.chains import csv_files_to_labelled_table
from riskloom.plans.ingestion import ingest_transaction_csv
from riskloom.schemas import TRANSACTION_SCHEMA
from riskloom.sources.csv_exports import (
    get_accepted_records,
    parse_lines,
    get_quarantined_lines,
    read_csv_table,
    write_csv_table,
)
from riskloom.sources.csv_files import parse_files
from tests.made_up import (
    HEADER,
    CATEGORY_LEVELS,
    BOUNDARY_TIMESTAMPS,
    make_csv_line,
    make_csv_record,
    make_transaction,
)
from tests.support import make_dataframe, assert_same_rows, collect_by_key

TIMESTAMP_COL = "transaction_start_time"

ACCEPTED_CASES = [
    ("amount", "+1.5e2", 150.0),
    ("amount", '"-.5"', -0.5),
    ("amount", "7.", 7.0),
    *[("value", text, None) for text in ("", '""', "NaN", "inf", "-inf", "1e999")],
    ("country_code", "-2147483648", -(2**31)),
    ("fraud_result", "+0001", 1),
    ("product_id", '"a,""b"""', 'a,"b"'),
    ("product_id", " padded ", " padded "),
    ("product_id", '"' + 'long "" ' * 20_000 + '"', 'long " ' * 20_000),
    (TIMESTAMP_COL, "2024-02-29T23:59:59Z", datetime(2024, 2, 29, 23, 59, 59)),
    (TIMESTAMP_COL, "", None),
]

REJECTED_CASES = [
    *[
        ("product_id", text, "bad_record")
        for text in ("a,b", '"open', 'in"side', '"a"b', ' "a"')
    ],
    *[("transaction_id", text, "missing_id") for text in ("", '""')],
    *[
        ("amount", text, "bad_number")
        for text in (" 1", "1d", "0x10", "nan", "Infinity", ".", "١")
    ],
    *[
        ("country_code", text, "bad_number")
        for text in ("2147483648", "1.0", "NaN", "1e2")
    ],
    (TIMESTAMP_COL, "2025-02-29 00:00:00", "bad_time"),
    (TIMESTAMP_COL, "2025-01-17 24:00:00", "bad_time"),
    (TIMESTAMP_COL, "2025-01-17T10:05:00", "bad_time"),
    (TIMESTAMP_COL, "2025-01-17 10:05:00Z", "bad_time"),
    (TIMESTAMP_COL, "2025-01-17", "bad_time"),
]


def parse(spark, raw_lines):
    lines_df = make_dataframe(
        spark, "csv_lines", [make_csv_line(n, text) for n, text in enumerate(raw_lines)]
    )
    return collect_by_key(parse_lines(lines_df), "line_id")


def test_parses_valid_field_formats(spark):
    parsed = parse(
        spark,
        [make_csv_record(1, **{field: text}) for field, text, _ in ACCEPTED_CASES],
    )
    for line_id, (field, text, expected) in enumerate(ACCEPTED_CASES):
        assert (parsed[line_id].reject_reason, parsed[line_id][field]) == (
            None,
            expected,
        ), text


def test_rejected_records_have_reason_and_all_null_fields(spark):
    parsed = parse(
        spark,
        [make_csv_record(1, **{field: text}) for field, text, _ in REJECTED_CASES],
    )
    for line_id, (_, text, reason) in enumerate(REJECTED_CASES):
        assert parsed[line_id].reject_reason == reason, text
        assert {parsed[line_id][name] for name in TRANSACTION_SCHEMA.names} == {None}


def test_first_error_sets_reject_reason_and_headers_are_skipped(spark):
    invalid_fields = {TIMESTAMP_COL: "never", "amount": "much"}
    raw_lines = [
        HEADER,
        "",
        make_csv_record(1, **invalid_fields),
        make_csv_record(2, transaction_id="", **invalid_fields),
    ]
    parsed = parse(spark, raw_lines)
    assert {n: row.reject_reason for n, row in parsed.items()} == {
        2: "bad_number",
        3: "missing_id",
    }


def test_quarantine_preserves_file_name_raw_line_and_reason(spark, bare_dir, out):
    ingest_transaction_csv(spark, bare_dir, out.path)
    quarantined_df = get_quarantined_lines(out["records"].read()).select(
        "file_name", "raw_line", "reject_reason"
    )
    assert quarantined_df.collect() == [("day0.csv", "not a record", "bad_record")]


def test_csv_round_trip_preserves_rows(spark, tmp_path, as_if_large):
    texts = [
        *CATEGORY_LEVELS,
        None,
        'a,"b"',
        "two\nlines",
        "cr\r\nlf",
        "back\\slash",
        " #x",
    ]
    rows = [
        make_transaction(
            n,
            amount=n / 3,
            time=BOUNDARY_TIMESTAMPS[n % len(BOUNDARY_TIMESTAMPS)],
            product_id=text,
        )
        for n, text in enumerate(texts)
    ]
    df = make_dataframe(spark, "txns", rows)
    path = str(tmp_path / "csv")
    write_csv_table(df, path)
    assert_same_rows(read_csv_table(spark, path, TRANSACTION_SCHEMA), df)


def test_each_file_is_parsed_using_its_own_header(spark, tmp_path):
    texts = [*filter(None, CATEGORY_LEVELS), None, 'a,"b" ', '"', "back\\", " #x"]
    texts += ["two\nlines", "cr\r\nlf\r"]
    rows = [
        make_transaction(
            n,
            text,
            n * 1e20,
            BOUNDARY_TIMESTAMPS[n % len(BOUNDARY_TIMESTAMPS)],
            transaction_id=f"{text}",
        )
        for n, text in enumerate(texts)
    ]
    df = make_dataframe(spark, "txns", rows)
    path = str(tmp_path / "csv files")
    write_csv_table(df, path)
    write_csv_table(
        df.selectExpr("1 AS Extra", *reversed(df.columns)), path, append=True
    )
    accepted_df = get_accepted_records(parse_files(spark, path))
    assert_same_rows(accepted_df.select(*TRANSACTION_SCHEMA.names), df.union(df))


def test_invalid_records_in_file_are_quarantined(spark, tmp_path):
    lines = [
        make_csv_record(1, amount="-Infinity", product_id='""', fraud_result='"1"'),
        "",
        "cut,off",
    ]
    lines += [
        make_csv_record(2, transaction_id='""'),
        make_csv_record(3, value="much"),
        f"{make_csv_record(4)},more",
    ]
    (tmp_path / "day [1].csv").write_text(
        "\r\n".join([HEADER, *lines, ""]), "utf-8-sig"
    )
    parsed_df = parse_files(spark, str(tmp_path))
    accepted_df = get_accepted_records(parsed_df).select(
        "transaction_id", "amount", "product_id", "fraud_result"
    )
    assert accepted_df.collect() == [("t1", None, None, 1)]
    quarantined_rows = (
        get_quarantined_lines(parsed_df)
        .sort("line_id")
        .select("file_name", "reject_reason")
        .collect()
    )
    reasons = ("bad_record", "missing_id", "bad_number", "bad_record")
    assert quarantined_rows == [("day [1].csv", reason) for reason in reasons]


def test_missing_directory_or_column_fails_before_writing_output(spark, tmp_path, out):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        csv_files_to_labelled_table(spark, str(tmp_path / "absent"), out.path)
    (tmp_path / "good.csv").write_text(f"{HEADER}\n{make_csv_record(1)}")
    (tmp_path / "short.csv").write_text(HEADER.replace("Amount,", ""))
    with pytest.raises(ValueError, match="short.csv lacks the columns Amount"):
        csv_files_to_labelled_table(spark, str(tmp_path), out.path)
    assert not Path(out.path).exists()
