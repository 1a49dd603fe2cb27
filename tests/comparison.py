"""Helpers for comparing Spark results against DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from guichet.statements import inline_shared_relations

TABLES = (
    "ticket_log",
    "ticket_archive",
    "ticket_outbox",
    "ticket_store",
    "text_log",
    "group_commits",
)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(table)
    return connection


def fetch_sql_rows(statement: str, data_dir: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(inline_shared_relations(statement)).fetchall()


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding error."""
    with connect(data_dir) as connection:
        expected = _normalize_timestamps(connection.sql(statement).to_arrow_table())
    actual = _normalize_timestamps(df.toArrow())
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == expected_row or all(map(_close, row, expected_row)), (
            row,
            expected_row,
        )


def _normalize_timestamps(table: pa.Table) -> pa.Table:
    """Cast timestamp columns to timezone-naive UTC with microsecond precision."""
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, types)))


def _sorted_rows(table: pa.Table):
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return zip(*(column.to_pylist() for column in sorted_table.columns))


def _close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
