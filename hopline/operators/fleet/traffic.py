"""Traffic metrics computed from readings with a ``speed`` column in km/h."""

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopline.functions.buses import SPEED_CATEGORIES, UNCLASSIFIED, speed_category
from hopline.functions.geo import grid_cell
from hopline.functions.numbers import clamp, is_finite
from hopline.functions.times import utc_hour
from hopline.operators.ordering import with_row_number
from hopline.runtime.storage import create_small_dataframe

SLOW_KMH = 20
# Speed band boundaries in km/h.
BAND_LIMITS = [0, 10, 20, 30, 40, 50, 60, 80, 120]
# Readings at or above this speed get the minimum heatmap weight of 1.
FREE_FLOW_KMH = 65.0


def fleet_kpis(readings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return a single row with the reading count, mean speed, percentage of slow readings and peak forecast."""
    combined = readings.select("speed").unionByName(
        forecasts.select("prediction"), allowMissingColumns=True
    )
    return combined.agg(
        F.count("speed").alias("readings"),
        F.avg("speed").alias("avg_speed"),
        (100 * F.avg((F.col("speed") < SLOW_KMH).cast("int"))).alias("slow_share_pct"),
        F.max("prediction").alias("peak_demand"),
    ).fillna(0)


def hourly_speed(readings: DataFrame) -> DataFrame:
    """Compute the reading count and mean speed per UTC hour of day, across all days."""
    by_hour = readings.filter("recorded_at IS NOT NULL").groupBy(
        utc_hour("recorded_at").alias("hour_of_day")
    )
    return by_hour.agg(
        F.count("*").alias("readings"), F.avg("speed").alias("avg_speed")
    )


def speed_bands(readings: DataFrame) -> DataFrame:
    """Count readings per speed band, including empty bands. Bands are right-closed; the first also includes 0."""
    bands = [
        (band_no, *bounds)
        for band_no, bounds in enumerate(pairwise(BAND_LIMITS), start=1)
    ]
    band = F.coalesce(
        *[
            F.when(F.col("speed").between(low, high), band_no)
            for band_no, low, high in bands
        ]
    )
    counts = readings.groupBy(band.alias("band_no")).agg(F.count("*").alias("readings"))
    all_bands = create_small_dataframe(
        readings.sparkSession, bands, "band_no int, lower_kmh int, upper_kmh int"
    )
    return all_bands.join(F.broadcast(counts), "band_no", "left").fillna(0)


def speed_histogram(readings: DataFrame, bins: int = 20) -> DataFrame:
    """Count readings in equal-width bins between the minimum and maximum finite speed."""
    speeds = readings.filter(is_finite("speed"))
    low, high = speeds.agg(F.min("speed"), F.max("speed")).first()
    if low is None:
        low, high, bins = 0.0, 1.0, 0
    elif low == high:
        low, high = low - 0.5, high + 0.5
    bounds = [
        (n, low + (n - 1) * (high - low) / bins, low + n * (high - low) / bins)
        for n in range(1, bins + 1)
    ]
    bin_no = F.least(
        F.lit(bins), 1 + F.floor(bins * (F.col("speed") - low) / (high - low))
    ).cast("int")
    counts = speeds.groupBy(bin_no.alias("bin_no")).agg(F.count("*").alias("readings"))
    all_bins = create_small_dataframe(
        readings.sparkSession, bounds, "bin_no int, lower_kmh double, upper_kmh double"
    )
    return all_bins.join(F.broadcast(counts), "bin_no", "left").fillna(0, ["readings"])


def speed_timeline(readings: DataFrame) -> DataFrame:
    """Return all readings with a timestamp and a finite speed as one time series, numbered chronologically."""
    series = readings.filter(
        F.col("recorded_at").isNotNull() & is_finite("speed")
    ).select("recorded_at", "bus_id", "speed")
    return with_row_number(
        series, ["recorded_at", F.asc_nulls_last("bus_id"), "speed"], "reading_no"
    ).select("reading_no", *series.columns)


def congestion_grid(readings: DataFrame) -> DataFrame:
    """Compute the reading count and total ``heat`` per 0.01-degree grid cell. Slower readings are weighted higher."""
    by_cell = readings.groupBy(
        grid_cell(F.col("lat")).alias("lat_cell"),
        grid_cell(F.col("lon")).alias("lon_cell"),
    )
    heat = FREE_FLOW_KMH + 1 - clamp(F.col("speed"), 0.0, FREE_FLOW_KMH)
    return by_cell.agg(F.count("*").alias("readings"), F.sum(heat).alias("heat"))


def category_shares(readings: DataFrame) -> DataFrame:
    """Return ``(category, readings, share)`` for each speed category present in the data."""
    counts = readings.groupBy(speed_category(F.col("speed")).alias("category")).agg(
        F.count("*").alias("readings")
    )
    return counts.withColumn(
        "share", F.col("readings") / F.sum("readings").over(Window.partitionBy())
    )


def bus_activity(readings: DataFrame) -> DataFrame:
    """Summarise each bus: reading counts in total and by speed category, mean speed, and first and last seen times."""
    by_bus = readings.withColumn("category", speed_category(F.col("speed"))).groupBy(
        "bus_id"
    )
    return by_bus.agg(
        F.count("*").alias("readings"),
        F.avg("speed").alias("avg_speed"),
        *[
            F.count_if(F.col("category") == name).alias(f"{name}_count")
            for name in [*SPEED_CATEGORIES, UNCLASSIFIED]
        ],
        F.min("recorded_at").alias("first_seen"),
        F.max("recorded_at").alias("last_seen"),
    )
