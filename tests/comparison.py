"""Helpers for comparing Spark and DuckDB results by schema and rows, ignoring row order."""

import math

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.sources.tables import SCHEMAS


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> int:
    """Assert that a DataFrame matches the result of a DuckDB query, and return the row count."""
    expected = connection.sql(sql).to_arrow_table()
    assert df.dtypes == [
        (field.name, field.dataType.simpleString())
        for field in from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    ]
    assert_same_rows(df.toArrow().to_pylist(), expected.to_pylist())
    return expected.num_rows


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that two lists contain the same rows in any order, within floating-point tolerance."""
    actual, expected = (
        sorted(map(_split_exact_and_floats, rows)) for rows in (actual, expected)
    )
    for (exact, floats), (expected_exact, expected_floats) in zip(
        actual, expected, strict=False
    ):
        assert exact == expected_exact, f"{exact} instead of {expected_exact}"
        within_tolerance = (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            for a, b in zip(floats, expected_floats, strict=True)
        )
        assert all(within_tolerance), f"{exact}: {floats} instead of {expected_floats}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _split_exact_and_floats(row) -> tuple[list[str], list[float]]:
    values = list(_flatten(row))
    exact = ["float" if isinstance(value, float) else repr(value) for value in values]
    return exact, [value for value in values if isinstance(value, float)]


def _flatten(value):
    if isinstance(value, (dict, list, tuple)):
        for item in value.values() if isinstance(value, dict) else value:
            yield from _flatten(item)
    else:
        yield value
