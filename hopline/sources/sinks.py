"""Output writers. Each result is written in parallel as a directory of part files, overwriting previous output."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hopline.runtime import files
from hopline.runtime.parallel import run_concurrently
from hopline.runtime.storage import materialize

# Preserve microsecond precision, which Spark's text formats drop by default.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_csv(rows: DataFrame, path: str) -> None:
    """Write standard CSV with a header, preserving leading and trailing whitespace."""
    rows.write.csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat=_TIMESTAMP_FORMAT,
    )


def write_csv_tables(output_dir: str, **tables: DataFrame) -> None:
    """Write the tables as CSV concurrently, each to ``<output_dir>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark,
        *[
            partial(write_csv, rows, f"{output_dir}/{name}")
            for name, rows in tables.items()
        ],
    )


def write_json(rows: DataFrame, path: str) -> None:
    """Write JSON Lines, including null fields."""
    rows.write.json(
        path,
        mode="overwrite",
        ignoreNullFields=False,
        timestampFormat=_TIMESTAMP_FORMAT,
    )


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back so that downstream steps don't recompute them."""
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Like :func:`write_parquet`, but for user-supplied paths: refuse to overwrite anything except previous output."""
    if not files.exists(rows.sparkSession, path):
        return write_parquet(rows, path)
    if not files.contains_only_part_files(rows.sparkSession, path):
        raise FileExistsError(f"{path} holds something other than an earlier output")
    # The rows may be derived from the existing table, so materialize them before overwriting it.
    return write_parquet(materialize(rows), path)


@dataclass(frozen=True)
class ServingStore:
    """Named tables served to applications, stored as one directory each in any format that Spark can write."""

    spark: SparkSession
    location: str
    format: str = "parquet"

    def replace(self, name: str, rows: DataFrame) -> None:
        rows.write.save(self.path(name), self.format, mode="overwrite")

    def append(self, name: str, rows: DataFrame) -> None:
        rows.write.save(self.path(name), self.format, mode="append")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.load(self.path(name), self.format)

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"
