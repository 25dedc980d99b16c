"""Deduplicate and audit the timetable by batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.functions.text import slugify
from hopline.operators.transit.timetable import batch_audit
from hopline.runtime.parallel import run_concurrently
from hopline.runtime.storage import materialize
from hopline.sources.sinks import write_csv


def audit_timetable(timetable: DataFrame, output: str) -> DataFrame:
    """Write deduplicated rows to ``cleaned/batch=<name>`` and audit metrics to ``audit``, and return the metrics."""
    deduplicated_df = materialize(
        timetable.groupBy(*timetable.columns).agg(F.count("*").alias("copies"))
    )
    # Batch ids may be null, long or unsafe in a path. The hash distinguishes ids that share a truncated slug.
    partition_value = F.concat_ws(
        "-", F.substring(slugify("batch_id", "-"), 1, 40), F.hex(F.xxhash64("batch_id"))
    )
    # Rebalance so that a small batch is written as one file and a large batch is split across tasks.
    cleaned_df = (
        deduplicated_df.drop("copies")
        .withColumn("batch", partition_value)
        .hint("rebalance", "batch")
    )

    def write_audit() -> DataFrame:
        audit_df = materialize(batch_audit(deduplicated_df))
        write_csv(audit_df, f"{output}/audit")
        return audit_df

    def write_cleaned_rows() -> None:
        cleaned_df.write.option("partitionOverwriteMode", "static").parquet(
            f"{output}/cleaned", "overwrite", partitionBy="batch"
        )

    return run_concurrently(timetable.sparkSession, write_audit, write_cleaned_rows)[0]
