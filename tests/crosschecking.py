"""Helpers for comparing Spark results with DuckDB results or with each other."""

from __future__ import annotations

import math
from functools import cache

import duckdb
import pyarrow as pa

from flagfall import crosscheck

TABLES = (
    "trips",
    "trip_resends",
    "trip_archive",
    "zone_lookup",
    "zone_csv_lines",
    "ingestion_log",
    "quality_log",
)
STATEMENTS = crosscheck.load_sql_statements()


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE TABLE {table} AS FROM read_parquet(?)",
            [f"{data_dir}/{table}.parquet"],
        )
    for view in (
        "delivered_rows",
        "valid_rows",
        "clean_trips",
        "quarantine_rows",
        "route_legs",
    ):
        connection.execute(f"CREATE VIEW {view} AS {STATEMENTS[view]}")
    return connection


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL against an in-process DuckDB database containing the extract's tables and helper views."""
    return _connect_duckdb(data_dir).sql(sql).to_arrow_table()


def fetch_duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    return _connect_duckdb(data_dir).sql(sql).fetchall()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    assert [(f.name, str(f.type)) for f in actual.schema] == [
        (f.name, str(f.type)) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} instead of {expected_row}"


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-10) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
