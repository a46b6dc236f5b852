"""Helpers for comparing results as multisets of rows and running reference SQL queries."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "topic_messages",
    "stored_events",
    "exported_events",
    "window_history",
    "sink_batches",
)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, converting timestamps to naive UTC datetimes."""
    return [dict(zip(result.schema.names, row)) for row in collect_rows(result)]


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match, including duplicates, ignoring order and floating-point rounding."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_equal = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert is_equal, f"found {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str) -> int:
    """Assert that columns and rows match the SQL result, and return the row count."""
    expected = run_sql(statement, data_dir)
    assert actual.columns == expected.schema.names
    assert_rows_equal(actual, collect_rows(expected))
    return expected.num_rows


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return value


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float columns first so that rounding errors rarely affect row order."""
    non_floats = tuple("" if isinstance(value, float) else repr(value) for value in row)
    floats = (value for value in row if isinstance(value, float))
    return non_floats, tuple(
        (1, 0) if math.isnan(value) else (0, value) for value in floats
    )


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(found) is type(wanted) and found == wanted
