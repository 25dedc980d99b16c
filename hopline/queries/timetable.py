"""Queries over the trips in ``timetable`` and the cities and routes derived from them."""

from pyspark.sql import DataFrame, SparkSession

from hopline.operators.transit import gazetteer, places, timetable
from hopline.plans.gazetteer import update_gazetteer
from hopline.plans.timetable_audit import audit_timetable
from hopline.plans.transit_refresh import deduplicate
from hopline.runtime.storage import materialize, new_output_dir
from hopline.sources.sinks import write_csv
from hopline.sources.tables import table


def _load_city_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return timetable.city_routes(
        table(spark, data_dir, "timetable"), table(spark, data_dir, "place_aliases")
    )


def place_names_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw place name in the timetable to its canonical city and count its occurrences."""
    return places.place_names(
        table(spark, data_dir, "timetable"), table(spark, data_dir, "place_aliases")
    )


def od_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return origin-destination routes, numbered by descending trip count."""
    return timetable.assign_route_numbers(_load_city_routes(spark, data_dir))


def od_route_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a three-point polyline for each route. Also write routes that cannot be plotted to CSV."""
    routes_df = od_trip_counts(spark, data_dir)
    cities_df = gazetteer.locate_cities(
        routes_df, gazetteer.known_places(table(spark, data_dir, "city_coordinates"))
    )
    write_csv(
        timetable.skipped_routes(routes_df, cities_df),
        new_output_dir(spark, "skipped_routes"),
    )
    return timetable.route_points(routes_df, cities_df)


def route_search(
    spark: SparkSession,
    data_dir: str,
    origin: str | None = None,
    pattern: str = "vorn|mesk",
) -> DataFrame:
    """Return routes from ``origin`` (default: the busiest) that match ``pattern``, or all routes if none match."""
    routes_df = materialize(_load_city_routes(spark, data_dir))
    return timetable.search_routes(
        routes_df, origin or timetable.busiest_origin(routes_df), pattern
    )


def gazetteer_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into the gazetteer cache and return every city with its status: known, estimated or missing."""
    routes_df = materialize(_load_city_routes(spark, data_dir))
    return update_gazetteer(
        routes_df,
        new_output_dir(spark, "places"),
        table(spark, data_dir, "city_coordinates"),
    )


def timetable_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the deduplicated timetable."""
    return deduplicate(
        table(spark, data_dir, "timetable"), new_output_dir(spark, "cleaned_timetable")
    )


def timetable_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each cleaned batch and return its row, origin-destination pair and service counts."""
    return audit_timetable(
        table(spark, data_dir, "timetable"), new_output_dir(spark, "timetable_audit")
    )
