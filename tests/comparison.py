"""Helpers for comparing query results with a DuckDB reference query over the same tables."""

import math

import duckdb
import pyarrow as pa

from carbonloom.sources.dataset import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect(config={"threads": 2})
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: (repr([v for v in row if type(v) is not float]), repr(row)),
    )


def _values_match(got: object, expected: object) -> bool:
    if isinstance(got, float) and isinstance(expected, float):
        return math.isclose(got, expected, rel_tol=1e-9, abs_tol=1e-30)
    return got == expected


def assert_same_rows(got: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables match on the columns of ``expected``, ignoring row order.

    Floating-point values are compared with a tolerance; all others must match exactly.
    """
    got = got.select(expected.column_names)
    assert (
        got.num_rows == expected.num_rows
    ), f"{got.num_rows} rows, not {expected.num_rows}"
    nullable_schema = pa.schema([field.with_nullable(True) for field in got.schema])
    for row, expected_row in zip(
        _sorted_rows(got), _sorted_rows(expected.cast(nullable_schema))
    ):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def assert_matches_sql(got: pa.Table, sql: str, data_dir: str) -> None:
    assert_same_rows(got, run_sql(sql, data_dir))
