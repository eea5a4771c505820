"""Helpers for collecting Spark results and comparing them with DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow
from pyspark.sql import DataFrame


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first, optionally selecting only ``columns``."""
    selected = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each Parquet table in ``folder`` registered as a view."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def fetch_sql_rows(folder: str | Path, sql: str) -> list[dict]:
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_matches_sql(
    result: DataFrame | pyarrow.Table, folder: str | Path, sql: str
) -> None:
    """Assert that ``result`` has the same columns, types and rows as the SQL output, ignoring row order."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    with connect_duckdb(folder) as connection:
        assert_same_table(actual, connection.sql(sql).to_arrow_table())


def assert_same_table(actual: pyarrow.Table, expected: pyarrow.Table) -> None:
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pyarrow.types.is_floating(field.type)
    )
    order = [(field.name, "ascending") for field in fields_floats_last]
    for row, expected_row in zip(
        actual.sort_by(order).to_pylist(), expected.sort_by(order).to_pylist()
    ):
        assert row == expected_row or all(
            _is_close(row[name], expected_row[name]) for name in row
        ), f"{row} is not {expected_row}"


def _get_column_types(table: pyarrow.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pyarrow.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
