"""Helpers for comparing query results against reference SQL run in DuckDB."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow


def connect(data_dir: str | Path):
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def _to_utc(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sorted_rows(table: pyarrow.Table) -> list[tuple]:
    """Sort rows with floating-point columns last so rounding errors do not affect the order."""
    columns = sorted(
        table.columns, key=lambda column: pyarrow.types.is_floating(column.type)
    )
    rows = zip(
        *([_to_utc(value) for value in column.to_pylist()] for column in columns)
    )
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _describe_schema(table: pyarrow.Table) -> list[str]:
    return [f"{field.name} {field.type}".split("[")[0] for field in table.schema]


def assert_tables_equal(actual: pyarrow.Table, expected: pyarrow.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    assert _describe_schema(actual) == _describe_schema(expected), (
        _describe_schema(actual),
        _describe_schema(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert left == right or all(map(_values_match, left, right)), (left, right)


def run_sql(data_dir: str | Path, sql: str) -> pyarrow.Table:
    return connect(data_dir).sql(sql).to_arrow_table()
