"""Idempotent micro-batch writes to plain Parquet tables, so replaying a batch after a crash is safe."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hopline.runtime import files
from hopline.runtime.storage import create_small_dataframe
from hopline.sources.sinks import write_parquet


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if no batch has been written yet."""
    schema = schema if isinstance(schema, str) else schema.toNullable().toDDL()
    return (
        spark.read.schema(schema).parquet(path)
        if files.exists(spark, path)
        else create_small_dataframe(spark, [], schema)
    )


def append_batch(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write the rows to the partition ``batch=<id>`` and return that partition. A replay overwrites it."""
    return write_parquet(rows, f"{path}/batch={batch_id}")


@dataclass(frozen=True)
class ChangeLog:
    """A log-structured table for micro-batch upserts. Reads return the row from the latest batch for each key.

    Each batch appends a run. Compaction is tiered: every ``fan_in``-th batch merges the runs written since the last
    compaction, every ``fan_in``-th compaction merges those results, and so on. Write amplification and the number of
    runs per read are therefore logarithmic. The active runs depend only on the batch count, and a batch never
    overwrites a run that it reads, so replays are idempotent. Runs are sorted by key, which enables data skipping
    for filters on the first key column.
    """

    path: str
    schema: str
    keys: Sequence[str]
    fan_in: int = 8

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch with at most one row per key. Must be called for every batch, in order from 0."""
        current_runs = self._runs(batch_id)
        next_runs = self._runs(batch_id + 1)
        rows = changes.select(
            *StructType.fromDDL(self.schema).names,
            F.lit(batch_id).cast("bigint").alias("batch"),
        )
        if runs_to_compact := [run for run in current_runs if run not in next_runs]:
            rows = self._latest(
                rows.union(self._load(changes.sparkSession, runs_to_compact))
            ).orderBy(*self.keys)
        else:
            rows = rows.sortWithinPartitions(*self.keys)
        write_parquet(rows, next_runs[0])
        files.write_text(
            changes.sparkSession, f"{self.path}/batches", str(batch_id + 1)
        )

    def versions(self, spark: SparkSession, before_batch: int) -> DataFrame:
        """Return the rows written before ``before_batch``, possibly including superseded versions."""
        return self._load(spark, self._runs(before_batch)).drop("batch")

    def read(self, spark: SparkSession) -> DataFrame:
        marker_path = f"{self.path}/batches"
        runs = self._runs(
            int(files.read_text(spark, marker_path))
            if files.exists(spark, marker_path)
            else 0
        )
        rows = self._load(spark, runs)
        return (self._latest(rows) if len(runs) > 1 else rows).drop("batch")

    def _runs(self, batch_count: int) -> list[str]:
        """Return the active run paths, newest first. Each base-``fan_in`` digit of the count is a level's run count."""
        runs, level = [], 0
        while batch_count:
            batch_count, digit = divmod(batch_count, self.fan_in)
            # Alternate between two sets of directories so just-compacted runs stay intact for in-flight readers.
            runs += [
                f"{self.path}/run-{level}-{batch_count % 2}-{slot}"
                for slot in reversed(range(digit))
            ]
            level += 1
        return runs

    def _load(self, spark: SparkSession, runs: list[str]) -> DataFrame:
        schema = f"{self.schema}, batch bigint"
        return (
            spark.read.schema(schema).parquet(*runs)
            if runs
            else create_small_dataframe(spark, [], schema)
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*self.keys)
            .agg(F.max_by(F.struct("*"), "batch").alias("row"))
            .select("row.*")
        )
