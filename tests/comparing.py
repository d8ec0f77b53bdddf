"""Helpers for comparing results as multisets of rows, ignoring order."""

import math
import re
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from blotter import plain_sql
from blotter.schema import SCHEMAS


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in order as tuples, converting timestamps to naive UTC datetimes."""
    return [tuple(map(_normalize_value, row)) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: list[tuple], tolerance=1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def query(source_dir: Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in `source_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = source_dir / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')"
            )
        relation = connection.sql(sql)
        return list(relation.columns), relation.fetchall()


def run_reference_sql(source_dir: Path, name: str) -> list[tuple]:
    """Run the named reference SQL statement and return its rows."""
    return query(source_dir, plain_sql.read_statement(name))[1]


def select(source_dir: Path, sql: str) -> list[tuple]:
    """Return a query's rows, expanding each `{name}` to that reference statement as a subquery."""
    return query(
        source_dir,
        re.sub(r"\{(\w+)\}", lambda m: f"({plain_sql.read_statement(m[1])})", sql),
    )[1]


def assert_matches_reference_sql(
    result: DataFrame, source_dir: Path, name: str
) -> None:
    """Assert that `result` has the same columns and rows as the named reference SQL statement."""
    columns, rows = query(source_dir, plain_sql.read_statement(name))
    assert result.columns == columns
    assert_same_rows(result, rows)


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _values_match(a, b, tolerance: float) -> bool:
    if (
        a is not None
        and b is not None
        and (isinstance(a, float) or isinstance(b, float))
    ):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12)
    return a == b


def _sort_key(row: tuple) -> tuple:
    numbers = [float(f"{v:.12g}") for v in row if isinstance(v, (int, float))]
    return [repr(v) for v in row if not isinstance(v, (int, float))], numbers, repr(row)
