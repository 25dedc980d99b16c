"""Queries over the engine comparison results saved in ``engine_runs``."""

from pyspark.sql import DataFrame, SparkSession

from hopline.operators.runs import comparison, logs
from hopline.runtime.storage import materialize, new_output_dir
from hopline.sources.sinks import write_json
from hopline.sources.tables import table


def log_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse graph metrics from each run's console log."""
    return logs.log_metrics(table(spark, data_dir, "engine_runs"))


def log_evidence_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract up to 12 lines from each log that support the run's results."""
    return logs.extract_evidence_lines(table(spark, data_dir, "engine_runs"))


def compare_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ten metrics between the two engines of each run and write one JSON record per run."""
    comparison_df = materialize(
        comparison.compare_metrics(table(spark, data_dir, "engine_runs"))
    )
    write_json(
        comparison.metric_records(comparison_df), new_output_dir(spark, "run_metrics")
    )
    return comparison_df


def compare_run_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's stage durations on both engines, with the speedup."""
    return comparison.compare_timings(table(spark, data_dir, "engine_runs"))


def compare_top_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overlap between the two engines' top ten nodes for each run."""
    return comparison.compare_top_nodes(table(spark, data_dir, "engine_runs"))
