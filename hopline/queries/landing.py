"""Queries on the landing folder's CSV files, read from ``csv_lines``."""

from pyspark.sql import DataFrame, SparkSession

from hopline.operators.fleet.live import highest_demand
from hopline.plans.gps_report import gps_report
from hopline.runtime.storage import new_output_dir
from hopline.sources import csv_folder, exports
from hopline.sources.sinks import write_csv
from hopline.sources.tables import repartition_if_needed, table


def demand_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all forecasts from the current files, falling back to the legacy files if no current file exists."""
    return exports.get_latest_forecasts(table(spark, data_dir, "csv_lines"))


def csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each well-formed record with its file's header and write rejected lines with the rejection reason."""
    lines = repartition_if_needed(table(spark, data_dir, "csv_lines"))
    write_csv(csv_folder.rejected_lines(lines), new_output_dir(spark, "rejected_lines"))
    return csv_folder.records(lines)


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all values, without sampling."""
    return csv_folder.infer_column_types(
        repartition_if_needed(table(spark, data_dir, "csv_lines"))
    )


def gps_exports_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the readings from all tracker exports into one typed table."""
    return exports.parse_tracker_readings(
        repartition_if_needed(table(spark, data_dir, "csv_lines"))
    )


def scan_route_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted, distinct route names from the departure board exports."""
    return exports.extract_route_names(table(spark, data_dir, "csv_lines"))


def top_demand_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stops with the 15 highest demand forecasts."""
    return highest_demand(demand_forecasts(spark, data_dir))


def gps_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tracker export report and return activity and speed statistics per bus."""
    return gps_report(
        repartition_if_needed(table(spark, data_dir, "csv_lines")),
        new_output_dir(spark, "gps_report"),
    )
