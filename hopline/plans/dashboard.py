"""Build the transit dashboard tables from the available inputs."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopline.operators.fleet.readings import clean_fixes, speed_readings
from hopline.operators.ordering import top_ranked
from hopline.operators.transit import routes, stops, timetable
from hopline.plans.gazetteer import update_gazetteer
from hopline.plans.route_results import PREVIEWED_LINKS
from hopline.runtime.parallel import run_concurrently
from hopline.runtime.storage import materialize, create_small_dataframe
from hopline.sources.results import (
    read_path_steps,
    read_stop_links,
    read_stop_ranks,
    write_figures,
)
from hopline.sources.sinks import write_parquet
from hopline.sources.tables import SCHEMAS, conform_to_schema

log = logging.getLogger(__name__)

CATALOG_COLUMNS = [
    "route_id",
    "route_name",
    "route_source",
    "first_stop",
    "last_stop",
    "stop_count",
    "origin_city",
    "destination_city",
    "trip_count",
    "route_label",
    "sort_order",
]


@dataclass(frozen=True)
class DashboardInputs:
    """Optional dashboard inputs. An input that is missing or lacks required columns is treated as empty."""

    timetable: DataFrame | None = None
    place_aliases: DataFrame | None = None
    city_coordinates: DataFrame | None = None
    route_stops: DataFrame | None = None
    bus_stops: DataFrame | None = None
    gps_pings: DataFrame | None = None
    forecasts: DataFrame | None = None
    ranks_path: str | None = None
    links_path: str | None = None
    journey_path: str | None = None


def prepare_dashboard(
    spark: SparkSession, inputs: DashboardInputs, output: str
) -> DataFrame:
    """Write normalised routes, stops, readings, forecasts, ranks and links as Parquet and return the route catalog."""

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return write_parquet(df, f"{output}/{name}")

    def write_links() -> None:
        links = write_table("links", read_stop_links(spark, inputs.links_path))
        write_table(
            "link_preview", top_ranked(links, links.columns, PREVIEWED_LINKS, "step")
        )

    pings = conform_to_schema(
        spark, inputs.gps_pings, SCHEMAS["gps_pings"], ["bus_id", "lat", "lon"]
    )
    forecasts = conform_to_schema(
        spark,
        inputs.forecasts,
        "stop_label string, prediction double",
        ["stop_label", "prediction"],
    )
    catalog, *_ = run_concurrently(
        spark,
        lambda: _prepare_routes(spark, inputs, output),
        lambda: write_table("readings", speed_readings(clean_fixes(pings))),
        lambda: write_table("forecasts", forecasts),
        lambda: write_table("ranks", read_stop_ranks(spark, inputs.ranks_path)),
        write_links,
    )
    return catalog


def _prepare_routes(
    spark: SparkSession, inputs: DashboardInputs, output: str
) -> DataFrame:
    trips = conform_to_schema(
        spark, inputs.timetable, SCHEMAS["timetable"], ["origin", "destination"]
    )
    aliases = conform_to_schema(
        spark, inputs.place_aliases, SCHEMAS["place_aliases"], ["spelling", "city"]
    )
    timetable_routes = timetable.assign_route_numbers(
        timetable.city_routes(trips, aliases)
    )
    located_places = update_gazetteer(
        timetable_routes, f"{output}/places", inputs.city_coordinates
    ).filter("place_state <> 'missing'")
    raw_stops = (
        create_small_dataframe(spark, [], stops.STOP_SCHEMA)
        if inputs.bus_stops is None
        else inputs.bus_stops
    )
    valid_stops = stops.normalize_stops(raw_stops)

    source, points = _select_route_source(
        timetable.route_points(timetable_routes, located_places),
        inputs.route_stops,
        valid_stops,
    )
    points = write_parquet(points, f"{output}/route_points")

    def write_catalog() -> DataFrame:
        entries = routes.route_catalog(points, position="seq").withColumn(
            "route_source", F.lit(source)
        )
        return write_parquet(
            entries.select(*CATALOG_COLUMNS), f"{output}/route_catalog"
        )

    def write_stops() -> None:
        saved_stops = write_parquet(
            stops.stops_from_routes(points) if valid_stops.isEmpty() else valid_stops,
            f"{output}/stops",
        )
        stop_names = write_parquet(
            stops.deduplicate_stops(saved_stops).select("stop_id", "stop_name"),
            f"{output}/stop_names",
        )
        write_parquet(
            stops.with_stop_names(
                read_path_steps(spark, inputs.journey_path), stop_names
            ),
            f"{output}/journey",
        )

    catalog, _, skipped_count, located_count = run_concurrently(
        spark,
        write_catalog,
        write_stops,
        lambda: write_parquet(
            timetable.skipped_routes(timetable_routes, located_places),
            f"{output}/skipped_routes",
        ).count(),
        located_places.count,
    )
    summary = {
        "route_source": source,
        "routes": catalog.count(),
        "located_cities": located_count,
        "skipped_routes": skipped_count,
    }
    log.info("Dashboard tables: %s", summary)
    write_figures(spark, summary, f"{output}/summary")
    return catalog


def _select_route_source(
    timetable_points: DataFrame,
    provided_routes: DataFrame | None,
    valid_stops: DataFrame,
) -> tuple[str, DataFrame]:
    """Return the name and points of the first non-empty source: timetable, provided routes, then stop-based fallback."""
    if not timetable_points.isEmpty():
        return "timetable", timetable_points
    if (
        provided_routes is not None
        and not routes.usable_points(provided_routes).isEmpty()
    ):
        return "provided", routes.rename_sole_placeholder(
            materialize(routes.normalize_routes(provided_routes))
        )
    route_stops = conform_to_schema(
        valid_stops.sparkSession,
        provided_routes,
        SCHEMAS["route_stops"],
        ["route_id", "seq", "stop_id"],
    )
    return "fallback", routes.fallback_route(valid_stops, route_stops)
