"""Compare Spark results against DuckDB queries and plain Python rows."""

import math
from datetime import datetime
from pathlib import Path

import duckdb

_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
}


def open_tables(data_dir):
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        file_glob = f"{path}/*.parquet" if path.is_dir() else str(path)
        connection.read_parquet(file_glob).create_view(path.stem)
    return connection


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, with timestamps as naive UTC datetimes."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [tuple(map(_strip_timezone, row)) for row in zip(*columns, strict=True)]


def assert_rows(df, expected):
    """Assert that ``df`` has exactly the expected rows, in any order, with a float tolerance of 1e-9."""
    actual = sorted(collect_rows(df), key=_order)
    expected = sorted(map(tuple, expected), key=_order)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` has the same schema and rows as the result of a DuckDB query."""
    with open_tables(data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(duckdb_type), str(duckdb_type))
            for duckdb_type in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types, strict=True))
        assert df.dtypes == expected_dtypes, f"{df.dtypes} is not {expected_dtypes}"
        assert_rows(df, expected.fetchall())


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _order(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        (math.isnan(v), 0 if math.isnan(v) else v) for v in row if isinstance(v, float)
    ]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right
