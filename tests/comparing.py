"""Helpers for running DuckDB SQL over a data directory and comparing results regardless of row order."""

import datetime
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` with each ``<name>.parquet`` in ``data_dir`` registered as the view ``<name>``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value + 0.0
    return tuple(value) if isinstance(value, list) else value


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps normalized to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right and type(left) is type(right)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names and equal multisets of rows, with a relative tolerance of 1e-9 for doubles."""
    assert actual.schema.names == expected.schema.names
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, left, right)
        ), f"{left!r:.600} is not {right!r:.600}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
