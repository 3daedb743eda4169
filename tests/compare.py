"""Helpers for comparing Spark results with DuckDB results or hand-written expected rows."""

import math
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shoplake.expected import load_expected_sql

TABLES = (
    "raw_ad_click",
    "raw_page_view",
    "raw_add_to_cart",
    "raw_purchase",
    "topic_messages",
    "quarantine_records",
    "product_catalog",
    "ad_spend",
    "raw_refund",
)


def run_sql(sql: str, data_dir: str, tables: Sequence[str] = TABLES) -> pa.Table:
    """Run SQL in DuckDB over the tables of a snapshot."""
    with duckdb.connect() as connection:
        for table in tables:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table | Sequence[tuple]) -> list[tuple]:
    """Collect a result as plain tuples, with timestamps converted to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if not isinstance(result, pa.Table):
        return list(result)
    columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in result.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.5f}" for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that the rows match, including duplicates; doubles use a tolerance because summation order varies."""
    actual = collect_rows(actual)
    expected = collect_rows(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, query_name: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that the result has the same columns and rows as the reference SQL for ``query_name``."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(load_expected_sql(query_name), data_dir)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected, ordered)
