"""Operators that derive intercity routes and per-batch audit metrics from a timetable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.functions.geo import offset_midpoint
from hopline.functions.text import route_name
from hopline.operators.ordering import with_row_number
from hopline.operators.transit.places import with_canonical_city
from hopline.runtime.storage import materialize_with_metrics

CITY_COLUMNS = ["origin_city", "destination_city"]


def city_routes(timetable: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return one row per origin-destination city pair, with a stable ``route_id``, a name and a ``trip_count``.

    Trips are pre-aggregated by raw origin and destination, so names are normalised once per pair instead of per trip.
    """
    raw_pairs = timetable.groupBy("origin", "destination").count()
    city_pairs = with_canonical_city(
        with_canonical_city(raw_pairs, aliases, "origin", "origin_city"),
        aliases,
        "destination",
        "destination_city",
    )
    valid_pairs = city_pairs.filter(
        "length(origin_city) >= 2 AND length(destination_city) >= 2 AND origin_city <> destination_city"
    )
    route_id = F.concat(
        F.lit("OD-"), F.upper(F.substring(F.sha1(route_name(*CITY_COLUMNS)), 1, 8))
    )
    trip_counts = valid_pairs.groupBy(*CITY_COLUMNS).agg(
        F.sum("count").alias("trip_count")
    )
    return trip_counts.select(
        *CITY_COLUMNS,
        route_id.alias("route_id"),
        route_name(*CITY_COLUMNS).alias("route_name"),
        "trip_count",
    )


def assign_route_numbers(routes: DataFrame) -> DataFrame:
    """Materialize the routes with a 1-based ``route_no``, assigned by descending trip count."""
    return with_row_number(routes, [F.desc("trip_count"), *CITY_COLUMNS], "route_no")


def busiest_origin(routes: DataFrame) -> str | None:
    """Return the origin city with the most trips, or None if there are no routes."""
    top_origin = (
        routes.groupBy("origin_city")
        .agg(F.sum("trip_count").alias("trips"))
        .orderBy(F.desc("trips"), "origin_city")
        .first()
    )
    return top_origin and top_origin.origin_city


def search_routes(
    routes: DataFrame, origin: str | None = None, pattern: str | None = None
) -> DataFrame:
    """Filter routes by ``origin`` and a case-insensitive regex search on route name, id or destination.

    If nothing matches, all routes are returned with ``matched`` set to false, so a route picker is never empty.
    """
    is_match = F.lit(True) if origin is None else F.col("origin_city") == origin
    if pattern:
        is_match &= F.exists(
            F.array("route_name", "route_id", "destination_city"),
            lambda text: text.rlike(f"(?iu){pattern}"),
        )
    flagged_routes, metrics = materialize_with_metrics(
        routes.withColumn("matched", is_match.eqNullSafe(True)),
        hits=F.count_if("matched"),
    )
    return flagged_routes.filter("matched") if metrics["hits"] else flagged_routes


def _with_endpoint_locations(routes: DataFrame, places: DataFrame) -> DataFrame:
    for city_col, prefix in zip(CITY_COLUMNS, ("from", "to"), strict=True):
        routes = routes.join(
            places.selectExpr(
                f"city AS {city_col}", f"lat AS {prefix}_lat", f"lon AS {prefix}_lon"
            ),
            city_col,
            "left",
        )
    return routes


def route_points(routes: DataFrame, places: DataFrame) -> DataFrame:
    """Return origin, offset midpoint and destination points for each numbered route with both cities in ``places``."""
    start = (F.col("from_lat"), F.col("from_lon"))
    end = (F.col("to_lat"), F.col("to_lon"))
    stops = [
        (F.col("origin_city"), start),
        (
            F.concat("origin_city", F.lit(" Corridor")),
            offset_midpoint(*start, *end, side=1 - 2 * (F.col("route_no") % 2)),
        ),
        (F.col("destination_city"), end),
    ]
    point_structs = [
        F.struct(
            F.lit(seq).alias("seq"),
            name.alias("stop_name"),
            lat.alias("lat"),
            lon.alias("lon"),
        )
        for seq, (name, (lat, lon)) in enumerate(stops, start=1)
    ]
    points = (
        _with_endpoint_locations(routes, places)
        .dropna(subset=["from_lat", "to_lat"])
        .select("*", F.inline(F.array(*point_structs)))
    )
    return points.selectExpr(
        "route_no",
        "seq",
        "route_id",
        "route_name",
        "10 * route_no + seq AS stop_id",
        "stop_name",
        "lat",
        "lon",
        *CITY_COLUMNS,
        "trip_count",
    )


def skipped_routes(routes: DataFrame, places: DataFrame) -> DataFrame:
    """Return the routes with missing endpoint coordinates, flagging which endpoints were located."""
    unmatched_routes = _with_endpoint_locations(routes, places).filter(
        "from_lat IS NULL OR to_lat IS NULL"
    )
    return unmatched_routes.selectExpr(
        "route_name",
        *CITY_COLUMNS,
        "trip_count",
        "from_lat IS NOT NULL AS origin_located",
        "to_lat IS NOT NULL AS destination_located",
    )


def batch_audit(deduplicated_df: DataFrame) -> DataFrame:
    """Count rows before and after deduplication, distinct origin-destination pairs and distinct services per batch.

    Expects distinct timetable rows with their occurrence counts in ``copies``.
    """
    return deduplicated_df.groupBy("batch_id").agg(
        F.sum("copies").alias("rows_in"),
        F.count("*").alias("rows_out"),
        F.count_distinct("origin", "destination").alias("unique_od_pairs"),
        F.count_distinct(F.nullif("service_type", F.lit(""))).alias("unique_services"),
    )
