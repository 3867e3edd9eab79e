"""Helpers to write small tables and to compare results."""

import inspect
import math
import uuid
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.schemas import TABLE_SCHEMAS
from riskloom.session import create_local_dataframe


def write_tables(data_dir, files=1, **tables):
    """Append rows, given as dicts, to the named Parquet tables in ``data_dir``."""
    for name, rows in tables.items():
        path = Path(data_dir) / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        for file_index in range(files):
            table = pa.Table.from_pylist(
                rows[file_index::files], to_arrow_schema(TABLE_SCHEMAS[name])
            )
            pq.write_table(table, path / f"part-{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def make_dataframe(spark, table_name, rows):
    """Create a DataFrame from dicts using the schema of the named table."""
    schema = TABLE_SCHEMAS[table_name]
    return create_local_dataframe(
        spark, [[row.get(c) for c in schema.names] for row in rows], schema
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def fetch_sql_rows(data_dir, sql):
    """Return the result of a DuckDB query as a list of dicts."""
    return run_sql(data_dir, sql).to_pylist()


def run_job(job, spark, data_dir, out):
    """Run a job, passing ``out.path`` if it accepts an output directory."""
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    return (
        job(spark, data_dir, out.path) if accepts_output_dir else job(spark, data_dir)
    )


def assert_same_rows(actual, expected):
    """Assert that column names, types and rows match, ignoring row order and float rounding error."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def collect_by_key(df, *key_cols):
    """Collect rows into a dict keyed by ``key_cols``, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        row[key_cols[0]] if len(key_cols) == 1 else tuple(row[k] for k in key_cols): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _get_column_types(table):
    def format_type(dtype):
        return (
            f"list<{format_type(dtype.value_type)}>"
            if pa.types.is_list(dtype)
            else str(dtype)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table):
    types = table.schema.types
    sort_indices = sorted(
        range(len(types)), key=lambda i: pa.types.is_floating(types[i])
    )
    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def _is_close(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return found == wanted
