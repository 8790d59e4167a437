"""Helpers for comparing a DataFrame with expected rows from DuckDB or plain Python."""

import math
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from linkmill.sources.tables import SCHEMAS


def duckdb_table(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, converting lists to tuples and timestamps to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return _sort_nulls_first(zip(*columns, strict=True))


def assert_same_rows(actual_df: DataFrame, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows = sorted_rows(actual_df)
    expected_rows = _sort_nulls_first(map(tuple, expected))
    assert len(actual_rows) == len(
        expected_rows
    ), f"differing rows: {list(set(actual_rows) ^ set(expected_rows))[:5]}"
    for left, right in zip(actual_rows, expected_rows, strict=True):
        assert all(
            _is_close(a, b) for a, b in zip(left, right, strict=True)
        ), f"{left} != {right}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    expected = duckdb_table(data_dir, sql)
    assert actual_df.dtypes == [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in expected.schema
    ]
    assert_same_rows(actual_df, sorted_rows(expected))


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return tuple(value) if isinstance(value, list) else value


def _sort_nulls_first(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _is_close(a, b) -> bool:
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-13)
    return a == b
