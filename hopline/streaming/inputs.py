"""Helpers for reading streaming sources and running streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hopline.runtime import files


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a Parquet directory or single file as a stream. The jobs also accept any other streaming source."""
    filesystem, hadoop_path = files.resolve_hadoop_path(spark, path)
    if filesystem.isFile(hadoop_path):
        # Spark streams only from directories and globs, so use a glob that matches just this file.
        path = f"{hadoop_path.getParent().toString()}/{{{hadoop_path.getName()}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def run(writer: DataStreamWriter, interval_seconds: float | None = None) -> None:
    """Process all available data and return or, if an interval is given, trigger micro-batches until stopped."""
    trigger = (
        {"availableNow": True}
        if interval_seconds is None
        else {"processingTime": f"{interval_seconds} seconds"}
    )
    writer.trigger(**trigger).start().awaitTermination()
