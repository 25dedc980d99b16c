"""Operators for the stops table ``(stop_id, stop_name, latitude, longitude)`` and stop name lookups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline.functions.evaluation import evaluate_once
from hopline.functions.numbers import is_finite
from hopline.operators.ordering import with_row_number
from hopline.runtime.storage import create_small_dataframe
from hopline.sources.tables import find_column, find_numeric_column

STOP_SCHEMA = "stop_id bigint, stop_name string, latitude double, longitude double"


def default_stop_name(stop_number: Column) -> Column:
    return F.concat(F.lit("Stop-"), stop_number.cast("string"))


def normalize_stops(raw_df: DataFrame) -> DataFrame:
    """Cast stops to ``STOP_SCHEMA``, fill in missing names and drop rows with an invalid id or coordinates.

    Returns an empty DataFrame if the id column or a coordinate column is missing.
    """
    stop_id = find_column(raw_df, "stop_id")
    name = find_column(raw_df, "stop_name", "name")
    latitude = find_numeric_column(raw_df, "latitude", "lat")
    longitude = find_numeric_column(raw_df, "longitude", "lon")
    if stop_id is None or latitude is None or longitude is None:
        return create_small_dataframe(raw_df.sparkSession, [], STOP_SCHEMA)
    stop_id = stop_id.try_cast("bigint")
    name = (
        default_stop_name(stop_id)
        if name is None
        else F.coalesce(name.cast("string"), default_stop_name(stop_id))
    )
    typed_df = raw_df.select(
        evaluate_once(
            stop_id=stop_id, stop_name=name, latitude=latitude, longitude=longitude
        )
    )
    return typed_df.filter(
        F.col("stop_id").isNotNull() & is_finite("latitude") & is_finite("longitude")
    )


def deduplicate_stops(stops: DataFrame) -> DataFrame:
    """Keep the first row for each ``stop_id``, ordered by name, latitude and longitude."""
    return (
        stops.groupBy("stop_id")
        .agg(F.min(F.struct("stop_name", "latitude", "longitude")).alias("stop"))
        .select("stop_id", "stop.*")
    )


def with_stop_names(df: DataFrame, stops: DataFrame) -> DataFrame:
    """Add ``stop_name`` by looking up the minimum name for each ``stop_id``, falling back to a default name."""
    stop_names = stops.groupBy("stop_id").agg(F.min("stop_name").alias("stop_name"))
    return df.join(stop_names, "stop_id", "left").withColumn(
        "stop_name", F.coalesce("stop_name", default_stop_name(F.col("stop_id")))
    )


def stops_from_routes(points: DataFrame) -> DataFrame:
    """Derive one stop per distinct route point name and location, with ids from 1 in order of first appearance."""
    distinct_stops = points.groupBy("stop_name", "lat", "lon").agg(
        F.min(F.struct("route_id", "seq")).alias("first_visit")
    )
    stops = with_row_number(
        distinct_stops, ["first_visit", "stop_name", "lat", "lon"], "stop_id"
    )
    return stops.selectExpr(
        "stop_id", "stop_name", "lat AS latitude", "lon AS longitude"
    )
