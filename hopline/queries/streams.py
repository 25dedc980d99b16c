"""Streaming queries over the live feed and GPS pings.

Each streaming query processes all available input into a new output directory and returns the stored result.
"""

from pyspark.sql import DataFrame, SparkSession

from hopline.operators.fleet import live
from hopline.runtime.storage import materialize, new_output_dir
from hopline.sources import feed
from hopline.sources.sinks import write_json
from hopline.sources.tables import SCHEMAS, table, table_path
from hopline.streaming import fleet
from hopline.streaming.ingest import ingest, read_stored_messages
from hopline.streaming.inputs import read_parquet_stream, run


def _stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, table_name), SCHEMAS[table_name]
    )


def _ingest_topic(spark: SparkSession, data_dir: str, topic: feed.Topic) -> DataFrame:
    output_dir = new_output_dir(spark, f"{topic.name}_store")
    run(ingest(_stream(spark, data_dir, "feed_messages"), topic, output_dir))
    return read_stored_messages(spark, topic, output_dir)


def stream_gps_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate valid GPS messages."""
    return _ingest_topic(spark, data_dir, feed.GPS)


def stream_weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate weather reports."""
    return _ingest_topic(spark, data_dir, feed.WEATHER)


def stream_schedule_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate schedule recommendations."""
    return _ingest_topic(spark, data_dir, feed.SCHEDULE)


def stream_latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest position of each bus."""
    output_dir = new_output_dir(spark, "positions")
    run(fleet.track_positions(_stream(spark, data_dir, "gps_pings"), output_dir))
    return fleet.stored_positions(spark, output_dir)


def stream_derived_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported or derived speed of each timestamped GPS fix."""
    output_dir = new_output_dir(spark, "speeds")
    run(fleet.track_speeds(_stream(spark, data_dir, "gps_pings"), output_dir))
    return fleet.stored_speeds(spark, output_dir)


def stream_hourly_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's mean reported speed in hourly tumbling windows."""
    output_dir = new_output_dir(spark, "hourly_speed")
    run(fleet.track_hourly_speed(_stream(spark, data_dir, "gps_pings"), output_dir))
    return fleet.stored_hourly_speed(spark, output_dir)


def latest_city_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-read the feed and return each city's latest weather report. Also write the latest 50 overall as JSON."""
    reports_df = materialize(
        feed.accepted(
            feed.decode(table(spark, data_dir, "feed_messages"), feed.WEATHER)
        )
    )
    write_json(
        live.newest(reports_df.dropna(subset=["city", "recorded_at"])),
        new_output_dir(spark, "newest_weather"),
    )
    return live.latest_weather(reports_df)
