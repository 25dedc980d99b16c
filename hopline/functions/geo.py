"""Geospatial expressions on latitudes and longitudes in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hopline.functions.numbers import clamp

EARTH_RADIUS_KM = 6371.0
# Map zoom level by minimum span in degrees (exclusive). Smaller spans use MAX_ZOOM.
ZOOM_BY_SPAN = {6: 5.2, 4: 5.8, 2: 6.6, 1: 7.4, 0.5: 8.4, 0.2: 9.8, 0.1: 11.0}
MAX_ZOOM = 12.2
# Offset of a drawn route from the straight line: a fraction of its length, clamped to bounds in degrees.
BEND_SHARE, MIN_BEND, MAX_BEND = 0.12, 0.05, 0.35


def great_circle_km(
    from_lat: Column, from_lon: Column, to_lat: Column, to_lon: Column
) -> Column:
    """Return the haversine distance in km, or null if any coordinate is null."""
    dlat = F.radians(to_lat - from_lat)
    dlon = F.radians(to_lon - from_lon)
    haversine = (
        F.sin(dlat / 2) ** 2
        + F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat)) * F.sin(dlon / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamp(haversine, 0.0, 1.0)))


def offset_midpoint(
    from_lat: Column, from_lon: Column, to_lat: Column, to_lon: Column, side: Column
) -> tuple[Column, Column]:
    """Return a line's midpoint, offset perpendicular to it. ``side`` (1 or -1) keeps similar routes from overlapping."""
    dlat, dlon = to_lat - from_lat, to_lon - from_lon
    length = F.hypot(dlat, dlon)
    scale = F.coalesce(
        F.try_divide(side * clamp(BEND_SHARE * length, MIN_BEND, MAX_BEND), length),
        F.lit(0.0),
    )
    return (from_lat + to_lat) / 2 - scale * dlon, (
        from_lon + to_lon
    ) / 2 + scale * dlat


def map_zoom(span: Column) -> Column:
    """Return the map zoom level that fits an area ``span`` degrees wide."""
    return F.coalesce(
        *[F.when(span > min_span, zoom) for min_span, zoom in ZOOM_BY_SPAN.items()],
        F.lit(MAX_ZOOM)
    )


def grid_cell(degrees: Column, cells_per_degree: int = 100) -> Column:
    return F.floor(degrees * cells_per_degree)
