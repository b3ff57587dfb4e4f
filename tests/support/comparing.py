"""Helpers for order-independent row comparison, with a tolerance for floating-point sums."""

import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from gridgauge.definitions import build_definition_sql
from gridgauge.sources.layout import SCHEMAS


def evaluate_definition(name: str, data_dir: str) -> pa.Table:
    """Evaluate a SQL definition against the landed tables in a data directory."""
    return evaluate_sql(build_definition_sql(name), data_dir)


def evaluate_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the landed tables in a data directory."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                path_glob = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM '{path_glob}'"
                )
        return connection.sql(sql).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_rows_equal(
    actual: DataFrame | pa.Table | list[tuple], expected: list[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicate counts."""
    rows = actual if isinstance(actual, list) else collect_rows(actual)
    for row, expected_row in zip(
        sorted(rows, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert row == expected_row or row == tuple(
            map(_approx_if_float, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(rows) == len(expected), f"{len(rows)} rows instead of {len(expected)}"


def assert_matches_definition(
    actual: DataFrame | pa.Table, name: str, data_dir: str
) -> None:
    """Assert that the columns and rows match a SQL definition's result, which must be non-empty."""
    expected = evaluate_definition(name, data_dir)
    assert expected.num_rows, f"{name} is empty, so the comparison would show nothing"
    assert actual.schema.names == expected.schema.names
    assert_rows_equal(actual, collect_rows(expected))


def read_skipped_files(
    spark: SparkSession, job_log: pytest.LogCaptureFixture
) -> DataFrame:
    """Read the table referenced by the most recent skipped-files warning."""
    return spark.read.parquet(re.findall(r"with reasons in (\S+)", job_log.text)[-1])


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 7) for value in row if isinstance(value, float)]
