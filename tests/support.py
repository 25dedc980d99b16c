"""Helpers for building inputs and comparing results."""

import csv
import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession


def utc(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted deterministically by value, with timestamps in UTC."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(
        zip(*[column.to_pylist() for column in arrow_table.columns], strict=True)
    )


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict mapping ``key`` to one column's value, or to a tuple for several columns. Keys must be unique."""
    rows = collect_sorted_rows(df, key, *columns)
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float values first, so that floating-point error rarely changes the order."""

    def sort_key(row: tuple) -> tuple:
        non_float_keys = [
            repr(value.timestamp() if isinstance(value, datetime) else value)
            for value in row
            if not isinstance(value, float)
        ]
        return non_float_keys, [
            math.inf if math.isnan(value) else round(value, 7)
            for value in row
            if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=1e-12
        )
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            is_close(*pair, tolerance) for pair in zip(actual, expected, strict=True)
        )
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else sort_rows(actual)
    ), sort_rows(expected)
    mismatches = [
        pair
        for pair in zip(actual, expected, strict=False)
        if not is_close(*pair, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; the first is {mismatches[0][0]} instead of {mismatches[0][1]}"
    assert len(actual) == len(expected)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def read_csv_rows(output_dir: Path) -> list[dict[str, str]]:
    """Read the CSV part files in ``output_dir`` without Spark, as an external consumer would."""
    records = []
    for part_path in sorted(output_dir.glob("part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def get_active_shuffle_ids(spark: SparkSession) -> set[str]:
    """Return the IDs of shuffles whose files Spark has not yet cleaned up."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    return set(tracker.shuffleStatuses().keySet().mkString(" ").split())
