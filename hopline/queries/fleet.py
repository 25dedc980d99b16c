"""Speed, traffic and punctuality queries on ``gps_pings``."""

from pyspark.sql import DataFrame, SparkSession

from hopline.operators.fleet import live, punctuality, readings, traffic
from hopline.queries.landing import demand_forecasts
from hopline.runtime.storage import materialize, new_output_dir
from hopline.sources.sinks import write_json
from hopline.sources.tables import table


def gps_clean_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid GPS pings with a speed, deriving missing speeds from the bus's previous fix."""
    return readings.speed_readings(
        readings.clean_fixes(table(spark, data_dir, "gps_pings"))
    )


def fleet_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs: average speed, percentage of slow readings and peak forecast demand."""
    return traffic.fleet_kpis(
        gps_clean_speeds(spark, data_dir), demand_forecasts(spark, data_dir)
    )


def hourly_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average fleet speed by hour of day."""
    return traffic.hourly_speed(gps_clean_speeds(spark, data_dir))


def speed_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings in each of eight fixed speed bands."""
    return traffic.speed_bands(gps_clean_speeds(spark, data_dir))


def congestion_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate speed readings by grid cell for a congestion heat map."""
    return traffic.congestion_grid(gps_clean_speeds(spark, data_dir))


def speed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of the raw reported speeds with 20 equal-width bins."""
    return traffic.speed_histogram(table(spark, data_dir, "gps_pings"))


def speed_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw reported speeds, numbered in timestamp order."""
    return traffic.speed_timeline(table(spark, data_dir, "gps_pings"))


def route_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time, moderately delayed and delayed buses per route."""
    return punctuality.route_status_summary(
        punctuality.latest_bus_states(table(spark, data_dir, "gps_pings"))
    )


def most_delayed_buses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight most delayed buses per route."""
    return punctuality.most_delayed(
        punctuality.latest_bus_states(table(spark, data_dir, "gps_pings"))
    )


def newest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 latest GPS pings, unvalidated, for the live map and write them as JSON."""
    latest_pings = materialize(
        live.newest(table(spark, data_dir, "gps_pings").select(*live.POSITION_COLUMNS))
    )
    write_json(latest_pings, new_output_dir(spark, "newest_positions"))
    return latest_pings
