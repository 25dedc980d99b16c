"""Parsers for the files in the CSV landing folder: tracker exports, departure boards and demand forecasts."""

import contextlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopline.functions.buses import nullify_missing_bus_id
from hopline.functions.evaluation import evaluate_once
from hopline.functions.numbers import parse_decimal
from hopline.functions.text import SPACE, route_name, strip
from hopline.functions.times import parse_timestamp
from hopline.operators.ordering import with_row_number
from hopline.sources.csv_folder import (
    filter_csv_lines,
    first_header_position,
    select_columns,
    read_csv_lines,
    last_header_position,
)

# Known header aliases for each tracker column, lowercased and without punctuation.
TRACKER_HEADER_ALIASES = {
    "bus_id": ["id", "busid", "vehicleid", "vehicleno", "vehicle", "busnumber"],
    "recorded_at": ["timestamp", "time", "datetime", "recordedat"],
    "lat": ["latitude", "lat"],
    "lon": ["longitude", "lon", "lng", "long"],
    "speed": ["speedkmh", "speed", "speedkmph", "speedkmhr"],
}
CURRENT_FORECASTS = "forecasts/current/"
LEGACY_FORECASTS = "forecasts/legacy/"


def parse_tracker_readings(lines: DataFrame) -> DataFrame:
    """Parse typed tracker readings, resolving header aliases and dropping rows without a bus ID or position."""

    def find_header_position(aliases: list[str]) -> Column:
        matches = F.transform(
            "headers",
            lambda header: F.regexp_replace(F.lower(header), "[^a-z0-9]", "").isin(
                aliases
            ),
        )
        return F.array_position(matches, True)

    positions = {
        name: find_header_position(aliases)
        for name, aliases in TRACKER_HEADER_ALIASES.items()
    }
    required = ["bus_id", "lat", "lon"]
    raw_readings = select_columns(lines, positions, required).withColumns(
        {name: strip(name) for name in positions}
    )
    typed_columns = evaluate_once(
        bus_id=nullify_missing_bus_id(F.col("bus_id")),
        recorded_at=parse_timestamp(F.col("recorded_at")),
        **{name: parse_decimal(F.col(name)) for name in ("lat", "lon", "speed")},
    )
    return raw_readings.select("file_path", "line_no", typed_columns).dropna(
        subset=required
    )


def extract_route_names(lines: DataFrame) -> DataFrame:
    """Return ``(route_name, sort_order)`` for the distinct routes in files with origin and destination columns."""
    endpoint_columns = ["origin", "destination"]
    raw_endpoints = select_columns(
        lines,
        {name: last_header_position(name) for name in endpoint_columns},
        endpoint_columns,
    )
    endpoints = raw_endpoints.select(
        evaluate_once(**{name: strip(name) for name in endpoint_columns})
    )
    route_names = endpoints.filter(
        "length(origin) >= 2 AND length(destination) >= 2"
    ).select(route_name(*endpoint_columns).alias("route_name"))
    is_truncated = F.col("route_name").rlike(rf"->{SPACE}*+[A-Za-z]\.?\z")
    return with_row_number(
        route_names.filter(~is_truncated).distinct(), ["route_name"], "sort_order"
    )


def forecasts(lines: DataFrame) -> DataFrame:
    """Parse forecast lines into ``(stop_label, prediction)``, dropping rows without a numeric prediction."""
    columns = ["stop", "prediction"]
    raw_forecasts = select_columns(
        lines, {name: first_header_position(name) for name in columns}, columns
    ).withColumn("text", strip("prediction"))
    parsed = raw_forecasts.select(
        evaluate_once(stop_label=F.col("stop"), prediction=parse_decimal(F.col("text")))
    )
    return parsed.dropna(subset="prediction")


def read_forecasts(spark: SparkSession, *paths: str | None) -> DataFrame | None:
    """Read forecasts from the first path that contains CSV files, or return None if none does."""
    for path in filter(None, paths):
        with contextlib.suppress(FileNotFoundError):
            return forecasts(read_csv_lines(spark, path))
    return None


def get_latest_forecasts(lines: DataFrame) -> DataFrame:
    """Parse the landing folder's current forecast files, falling back to the legacy files if there are none."""
    current = filter_csv_lines(lines).filter(
        F.col("file_path").startswith(CURRENT_FORECASTS)
    )
    return forecasts(
        lines.filter(F.col("file_path").startswith(LEGACY_FORECASTS))
        if current.isEmpty()
        else current
    )
