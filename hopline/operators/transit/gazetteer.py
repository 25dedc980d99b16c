"""City geocoding from the coordinate cache, with estimated coordinates for cache misses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline.functions.numbers import parse_decimal
from hopline.functions.text import strip
from hopline.runtime.storage import materialize, materialize_with_count

PLACE_COLUMNS = ["city", "lat", "lon", "display_name", "lookup_text"]
# The lookup_text value that marks a place's coordinates as estimated.
ESTIMATE_MARKER = "synthetic-neighbor-fallback"


def known_places(cache: DataFrame) -> DataFrame:
    """Parse the cache's string coordinates and return the first valid entry per city, with its ``entry_no``."""
    city = strip("city")
    entries = cache.select(
        "entry_no",
        city.alias("city"),
        *[parse_decimal(strip(name)).alias(name) for name in ("lat", "lon")],
        *[
            F.coalesce(name, city).alias(name)
            for name in ("display_name", "lookup_text")
        ],
    )
    valid_entries = entries.filter("city <> '' AND lat IS NOT NULL AND lon IS NOT NULL")
    return (
        valid_entries.groupBy("city")
        .agg(F.min(F.struct(*entries.columns)).alias("first"))
        .select("first.*")
    )


def route_cities(routes: DataFrame) -> DataFrame:
    """Return the distinct origin and destination cities as ``city``."""
    return routes.select(
        F.explode(F.array("origin_city", "destination_city")).alias("city")
    ).distinct()


def estimate_places(
    routes: DataFrame, known: DataFrame, max_hops: int = 3
) -> DataFrame:
    """Estimate coordinates for cities missing from ``known`` using the geocoded cities they share a route with.

    Estimates propagate to further cities, up to ``max_hops`` routes away from a known place.
    """
    neighbours = routes.selectExpr(
        "stack(2, origin_city, destination_city, destination_city, origin_city) AS (city, partner)"
    )
    neighbours = materialize(neighbours.join(known, "city", "left_anti").distinct())
    frontier = known.select("city", "lat", "lon")
    estimated = frontier.limit(0)
    lat_offset, lon_offset = _coordinate_jitter(F.col("city"))
    for _ in range(max_hops):
        geocoded_neighbours = neighbours.join(estimated, "city", "left_anti").join(
            frontier.withColumnRenamed("city", "partner"), "partner"
        )
        new_estimates = geocoded_neighbours.groupBy("city").agg(
            F.round(F.avg("lat") + lat_offset, 6).alias("lat"),
            F.round(F.avg("lon") + lon_offset, 6).alias("lon"),
        )
        frontier, count = materialize_with_count(new_estimates)
        if not count:
            break
        estimated = estimated.union(frontier)
    return estimated.withColumns(
        {
            "display_name": F.concat("city", F.lit(" (approximate)")),
            "lookup_text": F.lit(ESTIMATE_MARKER),
        }
    )


def _coordinate_jitter(city: Column) -> tuple[Column, Column]:
    """Hash the name to a ``(lat, lon)`` offset in degrees, so that cities with the same neighbours don't overlap."""
    digest = F.conv(F.substring(F.sha1(city), 1, 8), 16, 10).cast("bigint")
    angle = F.radians(digest % 360)
    radius = 0.06 + 0.01 * (F.shiftright(digest, 8) % 8)
    return radius * F.sin(angle), radius * F.cos(angle)


def locate_cities(routes: DataFrame, known: DataFrame) -> DataFrame:
    """Return all ``known`` places and route cities, each marked 'known', 'estimated' or 'missing'.

    ``routes`` should be materialized.
    """
    known = materialize(known.select(*PLACE_COLUMNS))
    estimated = estimate_places(routes, known)
    geocoded = known.withColumn("place_state", F.lit("known")).union(
        estimated.withColumn("place_state", F.lit("estimated"))
    )
    return materialize(
        geocoded.join(route_cities(routes), "city", "full").fillna(
            "missing", ["place_state"]
        )
    )
