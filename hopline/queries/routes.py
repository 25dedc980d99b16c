"""Stop, route and transit network queries on ``bus_stops`` and ``route_stops``."""

from pyspark.sql import DataFrame, SparkSession

from hopline.operators.fleet.readings import clean_fixes
from hopline.operators.transit import congestion, geometry, network, routes, stops
from hopline.sources.tables import table


def _load_route_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.usable_points(table(spark, data_dir, "route_stops"))


def stops_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the stops, keeping those with an id and parseable coordinates."""
    return stops.normalize_stops(table(spark, data_dir, "bus_stops"))


def routes_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's ordered points with normalized route names and stop ids."""
    return routes.normalize_routes(table(spark, data_dir, "route_stops"))


def route_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sorted catalog for a route picker, with each route's terminal stops and stop count."""
    endpoint_columns = ["origin_city", "destination_city", "first_stop", "last_stop"]
    catalog = routes.route_catalog(routes_normalize(spark, data_dir))
    return catalog.select(
        "route_id",
        "route_name",
        *endpoint_columns,
        "stop_count",
        "route_label",
        "sort_order"
    )


def stop_catalog_from_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a stop catalog from the route points alone."""
    return stops.stops_from_routes(_load_route_points(spark, data_dir))


def fallback_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single route through all stops as a fallback when no route can be rendered."""
    return routes.fallback_route(
        stops_normalize(spark, data_dir), table(spark, data_dir, "route_stops")
    )


def circular_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate short feeder routes from slices of the stop catalog."""
    return routes.feeder_routes(stops_normalize(spark, data_dir))


def route_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's segments and their lengths, including the closing segment back to the start."""
    return geometry.route_segments(_load_route_points(spark, data_dir))


def route_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's path, length and zoom level for map rendering."""
    return geometry.route_geometry(_load_route_points(spark, data_dir))


def route_densify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate 24 evenly spaced points per route segment for smooth marker animation."""
    return geometry.densify(_load_route_points(spark, data_dir))


def fleet_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the buses in ``bus_capacity`` evenly across the routes."""
    bus_count = (
        table(spark, data_dir, "bus_capacity")
        .select("bus_id")
        .dropna()
        .distinct()
        .count()
    )
    return routes.allocate_fleet(_load_route_points(spark, data_dir), bus_count)


def route_excerpts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every 12-stop route window the live map can display, with its closed-loop length."""
    return geometry.route_excerpts(_load_route_points(spark, data_dir))


def segment_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify congestion as low, medium or high from speed readings matched to their route's nearest segment."""
    return congestion.leg_congestion(
        route_segments(spark, data_dir),
        clean_fixes(table(spark, data_dir, "gps_pings")),
    )


def route_traffic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the segments with low, medium and high congestion per route."""
    return congestion.traffic_mix(segment_congestion(spark, data_dir))


def route_network_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stop's centrality, connected component and distance from the first stop."""
    route_network = network.route_network(table(spark, data_dir, "route_stops"))
    return network.analyse_network(route_network, table(spark, data_dir, "bus_stops"))


def route_shortest_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest path from the first stop to the stop farthest from it."""
    route_network = network.route_network(table(spark, data_dir, "route_stops"))
    return network.find_shortest_journey(
        route_network, table(spark, data_dir, "bus_stops")
    )
