"""Helpers for comparing Spark results with DuckDB results on the same export."""

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect(export_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with one view per Parquet dataset in the export."""
    connection = duckdb.connect()
    for path in Path(export_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset, formatting floats to nine decimal places for comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(f"{v:.9f}" if isinstance(v, float) else v for v in row) for row in rows
    )


def assert_matches_sql(actual: DataFrame, sql: str, export_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    with connect(export_dir) as connection:
        result = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        assert actual.dtypes == list(zip(result.columns, expected_types))
        expected_rows = to_multiset(result.fetchall())
    actual_rows = to_multiset(actual)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {unexpected[:3]}; "
        f"{len(missing)} absent rows, such as {missing[:3]}"
    )
