"""The route network: a graph with an edge between consecutive stops on each bus route."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.operators.graph.components import connected_components
from hopline.operators.graph.model import Graph
from hopline.operators.graph.pagerank import converged_pagerank
from hopline.operators.graph.paths import search_tree, shortest_path
from hopline.operators.ordering import with_sequence_context
from hopline.operators.transit.stops import with_stop_names
from hopline.runtime.parallel import run_concurrently


def route_network(route_stops: DataFrame) -> Graph:
    valid_stops = route_stops.select("route_id", "seq", "stop_id").dropna()
    sequenced_stops = with_sequence_context(
        valid_stops, "route_id", ["seq", "stop_id"], carry=["stop_id"]
    )
    return Graph.from_pairs(
        sequenced_stops.selectExpr("stop_id AS src", "after.stop_id AS dst")
    )


def _resolve_source_stop(network: Graph, stop_id: int | None) -> int:
    return (
        network.edges.agg(F.coalesce(F.min("src"), F.lit(0))).first()[0]
        if stop_id is None
        else stop_id
    )


def analyse_network(
    network: Graph, stop_lookup: DataFrame, source: int | None = None
) -> DataFrame:
    """Return each stop's name, degree, PageRank, component and hops from ``source`` (default: the smallest id)."""
    ranks, components, tree = run_concurrently(
        network.spark,
        lambda: converged_pagerank(network),
        lambda: connected_components(network),
        lambda: search_tree(network, _resolve_source_stop(network, source)),
    )
    stops = (
        network.nodes.join(ranks, "id")
        .join(components, "id")
        .join(tree, "id", "left")
        .withColumnRenamed("id", "stop_id")
    )
    return with_stop_names(stops, stop_lookup).selectExpr(
        "stop_id",
        "stop_name",
        "degree",
        "pagerank",
        "component AS component_id",
        "bigint(hops) AS distance_from_source",
    )


def find_shortest_journey(
    network: Graph,
    stop_lookup: DataFrame,
    source: int | None = None,
    target: int | None = None,
) -> DataFrame:
    """Return a shortest path, one row per stop. By default it runs from the smallest id to the farthest stop."""
    path = shortest_path(
        network, _resolve_source_stop(network, source), target
    ).withColumnRenamed("id", "stop_id")
    return with_stop_names(path, stop_lookup).select("step_no", "stop_id", "stop_name")
