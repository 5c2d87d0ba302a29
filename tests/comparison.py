"""Helpers for comparing DataFrames with DuckDB results and plain Python rows."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lodgelens.plans.definitions import with_shared_views

TABLES = (
    "listings",
    "calendar_days",
    "reviews",
    "review_files",
    "neighbourhood_map",
    "boundary_files",
    "listing_updates",
    "alternative_requests",
)

SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def fetch_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the tables and shared views and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(with_shared_views(query)).fetchall()


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a small DataFrame that has size statistics, like a file-backed table."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def assert_matches_sql(
    result: DataFrame, data_dir: str, query: str, may_be_empty: bool = False
) -> None:
    """Assert that the column names, column types and rows match the DuckDB query result."""
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        expected_types = [
            _to_spark_type(str(duckdb_type)) for duckdb_type in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, expected_types))
        expected_rows = expected.fetchall()
    assert expected_rows or may_be_empty
    assert_same_rows(result, expected_rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    actual_rows = _sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _to_spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    return SPARK_TYPES[duckdb_type]


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def normalize(value: Any) -> Any:
        if isinstance(value, datetime):
            return int(value.timestamp() * 1e6)
        return tuple(value) if isinstance(value, tuple) else value

    def floats_last_key(row: tuple) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted((tuple(map(normalize, row)) for row in rows), key=floats_last_key)


def _values_equal(a: Any, b: Any) -> bool:
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_values_equal, a, b))
    if isinstance(a, float) and isinstance(b, int | float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
