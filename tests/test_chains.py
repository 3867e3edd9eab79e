"""End-to-end pipeline tests on synthetic CSV data, including resuming after an interruption."""

import numpy as np
import pytest

from riskloom.plans import chains, splitting
from riskloom.plans.features_sql import PROCESS_TRANSACTIONS
from riskloom.plans.ingestion_sql import INGEST_TRANSACTION_CSV
from tests.made_up import HEADER, make_csv_record
from tests.support import assert_same_rows, run_sql, fetch_sql_rows, write_tables


def stop(*_, **__):
    raise InterruptedError


def count_versions(out, *names):
    return [len(out[name].versions()) for name in names]


def test_resumed_labelling_run_matches_uninterrupted_run(
    spark, awkward_dir, tmp_path, out, monkeypatch
):
    stages = ("records", "processed", "labelled")
    for failing_step, expected_counts in (
        ("enrich_transactions", [1, 0, 0]),
        ("label_customers", [1, 1, 0]),
    ):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(chains, failing_step, stop)
            chains.raw_csv_to_labelled_table(spark, awkward_dir, out.path)
        assert count_versions(out, *stages) == expected_counts

    resumed_df = chains.raw_csv_to_labelled_table(spark, awkward_dir, out.path)
    assert count_versions(out, *stages) == [1, 1, 1]
    assert_same_rows(resumed_df, chains.raw_csv_to_labelled_table(spark, awkward_dir))

    accepted_rows = fetch_sql_rows(
        awkward_dir, f"FROM ({INGEST_TRANSACTION_CSV}) WHERE reject_reason IS NULL"
    )
    expected = run_sql(
        write_tables(tmp_path / "accepted", txns=accepted_rows), PROCESS_TRANSACTIONS
    )
    assert resumed_df.columns == [
        "line_id",
        *expected.column_names,
        "cluster_id",
        "is_high_risk",
    ]
    assert_same_rows(resumed_df.select(*expected.column_names), expected)


def test_new_exports_are_labelled_and_available_downstream(spark, tmp_path, out):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    for day in (1, 2):
        records = [
            make_csv_record(f"{day}-{n}", customer_id=f"c{n}", amount=n)
            for n in range(5)
        ]
        (export_dir / f"day{day}.csv").write_text(
            "\r\n".join([HEADER, *records, "cut off"])
        )
        assert (
            chains.csv_files_to_labelled_table(spark, str(export_dir), out.path).count()
            == 5 * day
        )
        customers = splitting.customer_cv_folds(spark, out.path).collect()
        assert [row.row_count for row in customers] == [day] * 5
