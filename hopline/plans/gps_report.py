"""Build a traffic report from a directory of GPS tracker exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.operators.fleet import traffic
from hopline.runtime.storage import materialize
from hopline.sources.exports import parse_tracker_readings
from hopline.sources.sinks import write_csv_tables


def gps_report(lines: DataFrame, output: str) -> DataFrame:
    """Parse the exports once, write the traffic chart tables and return the per-bus activity summary."""
    readings = materialize(parse_tracker_readings(lines).drop("file_path", "line_no"))
    bus_activity = traffic.bus_activity(readings)
    write_csv_tables(
        output,
        buses=bus_activity,
        speed_categories=traffic.category_shares(readings),
        speed_histogram=traffic.speed_histogram(readings).coalesce(1),
        timeline=readings.orderBy(
            F.asc_nulls_last("recorded_at"), "bus_id", "lat", "lon", "speed"
        ),
        map_cells=traffic.congestion_grid(readings).drop("heat"),
    )
    return bus_activity
