"""Read text files into a DataFrame of lines, the input to the edge list and CSV folder parsers."""

from collections.abc import Iterator
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopline.runtime import files
from hopline.runtime.loops import union_all
from hopline.runtime.raw_files import iter_text_lines
from hopline.runtime.storage import materialize, create_small_dataframe
from hopline.sources.tables import repartition_if_needed

_FILE_LIST_SCHEMA = "path string, length bigint"


def _scan_files(
    spark: SparkSession, file_format: str, path: str, glob: str
) -> tuple[list[DataFrame], list[tuple[str, int]]]:
    """Return a scan of the files visible to Spark, if any, and the hidden files that its reader skips by name."""
    if files.exists(spark, path):
        df = spark.read.load(
            path, file_format, recursiveFileLookup=True, pathGlobFilter=glob
        )
        # Count the files in the JVM: fetching each name into Python would take minutes for a large directory.
        scans = [df] if len(df._jdf.inputFiles()) else []
        hidden_files = files.list_hidden_files(spark, path, glob)
        if scans or hidden_files:
            return scans, hidden_files
    raise FileNotFoundError(f"No files named {glob} at {path}")


def list_matching_files(spark: SparkSession, path: str, glob: str) -> DataFrame:
    """Return ``(path, length)`` for the files at or below ``path`` that match ``glob``."""
    scans, hidden_files = _scan_files(spark, "binaryFile", path, glob)
    return union_all(
        [
            *[scan.select("path", "length") for scan in scans],
            create_small_dataframe(spark, hidden_files, _FILE_LIST_SCHEMA),
        ]
    )


def _text(spark: SparkSession, path: str, glob: str) -> DataFrame:
    """Read the matching files, including hidden ones, as one ``(url, split_start, value)`` row per line."""

    def read_hidden_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file_path in (
            file_path for batch in batches for file_path in batch["path"].to_pylist()
        ):
            for lines in batched(iter_text_lines(file_path), 10_000):
                yield pa.record_batch(
                    {"url": [quote(file_path, ":/")] * len(lines), "value": lines}
                )

    scans, hidden_files = _scan_files(spark, "text", path, glob)
    columns = (
        "_metadata.file_path AS url",
        "_metadata.file_block_start AS split_start",
        "value",
    )
    dfs = [scan.selectExpr(*columns) for scan in scans]
    if hidden_files:
        hidden_lines = create_small_dataframe(
            spark, hidden_files, _FILE_LIST_SCHEMA
        ).mapInArrow(read_hidden_files, "url string, value string")
        dfs.append(hidden_lines.withColumn("split_start", F.lit(0)))
    return union_all(dfs)


def read_lines(
    spark: SparkSession, path: str, glob: str, name_column: str, numbered: bool = True
) -> DataFrame:
    """Read plain or compressed files matching ``glob`` at or below ``path`` as ``(<name_column>, line_no, line)``.

    File names are relative to ``path``. Numbering materializes the lines, so disable it if ``line_no`` isn't needed.
    """
    raw_lines = _text(spark, path, glob)
    url_path = F.regexp_replace("url", r"\A[^:/]+:(?://[^/]*)?", "")
    full_path = F.url_decode(F.replace(url_path, F.lit("+"), F.lit("%2B")))
    relative_path = F.substr(
        full_path, F.lit(len(files.resolve_directory(spark, path)) + 2)
    ).alias(name_column)
    if not numbered:
        return repartition_if_needed(
            raw_lines.select(relative_path, F.col("value").alias("line"))
        )

    # A large file is read in several splits. The generated IDs are consecutive within each split.
    split_keys = [name_column, "split_start"]
    lines = materialize(
        raw_lines.select(
            relative_path,
            "split_start",
            F.monotonically_increasing_id().alias("serial"),
            "value",
        )
    )
    split_stats = lines.groupBy(*split_keys).agg(
        F.min("serial").alias("first_serial"), F.count("*").alias("lines")
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy(name_column).orderBy("split_start")
    ) - F.col("lines")
    offsets = split_stats.select(
        *split_keys, (lines_before - F.col("first_serial") + 1).alias("shift")
    )
    lines_with_offsets = repartition_if_needed(lines).join(
        materialize(offsets), split_keys
    )
    return lines_with_offsets.selectExpr(
        name_column, "serial + shift AS line_no", "value AS line"
    )
