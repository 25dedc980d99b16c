"""Command-line interface: ``python -m hopline <job> ...``. Input tables may be Parquet or CSV with a header."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from hopline.operators.graph.model import Graph
from hopline.operators.links.models import TooFewPairsError
from hopline.operators.links.suggestions import link_suggestions
from hopline.operators.transit import network
from hopline.operators.transit.timetable import city_routes
from hopline.plans import graph_studies, transit_master, transit_refresh
from hopline.plans.dashboard import DashboardInputs, prepare_dashboard
from hopline.plans.gazetteer import update_gazetteer
from hopline.plans.gps_report import gps_report
from hopline.plans.graph_analytics import deep_analysis, quick_analysis
from hopline.plans.graph_comparison import compare_analyses
from hopline.plans.graph_suite import run_suite
from hopline.plans.live_fleet import publish_live_fleet
from hopline.plans.route_results import route_results
from hopline.plans.timetable_audit import audit_timetable
from hopline.queries import discover_queries
from hopline.runtime.storage import materialize
from hopline.session import build_session
from hopline.sources import edge_lists, exports, feed
from hopline.sources.csv_folder import read_csv_lines
from hopline.sources.sinks import ServingStore, replace_table, write_csv, write_parquet
from hopline.sources.tables import (
    SCHEMAS,
    conform_to_schema,
    read_optional_table,
    read_table,
)
from hopline.streaming import fleet, inputs
from hopline.streaming.ingest import ingest

log = logging.getLogger(__name__)

parser = argparse.ArgumentParser(
    prog="hopline",
    description="Graph and mobility analytics on Spark.",
    allow_abbrev=False,
)
_jobs = parser.add_subparsers(title="jobs", metavar="JOB", required=True)

_STREAM_TRACKERS = {
    "positions": fleet.track_positions,
    "speeds": fleet.track_speeds,
    "hourly-speed": fleet.track_hourly_speed,
}
# argparse options for arguments that are not plain paths or strings.
_ARGUMENT_OPTIONS = {
    "topic": {"choices": list(feed.TOPICS)},
    "table": {"choices": list(_STREAM_TRACKERS)},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "--source-stop": {"type": int, "help": "default: the smallest id"},
    "--target-stop": {"type": int, "help": "default: the farthest stop"},
    "--skip-serving": {
        "action": "store_true",
        "help": "don't publish the serving tables",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail at a malformed line instead of skipping it",
    },
    "--betweenness-share": {"type": float, "default": 0.05},
    "--closeness-share": {"type": float, "default": 0.10},
    "--datasets": {
        "default": "datasets",
        "help": "without --dataset, take the smallest in this folder",
    },
    "--interval": {
        "type": float,
        "help": "keep running and look for new files every so many seconds",
    },
}


def job(name: str, *arg_names: str) -> Callable:
    """Register a function as a subcommand. It takes the session and listed arguments; its docstring is the help text."""

    def register(func: Callable) -> Callable:
        subparser = _jobs.add_parser(
            name, help=func.__doc__, description=func.__doc__, allow_abbrev=False
        )
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENT_OPTIONS.get(arg_name, {}))
        subparser.set_defaults(function=func)
        return func

    return register


def _read_input_table(spark: SparkSession, path: str, schema_name: str) -> DataFrame:
    return read_table(spark, path, schema=SCHEMAS[schema_name])


def _graph(spark: SparkSession, path: str) -> Graph:
    return Graph.from_pairs(_read_input_table(spark, path, "social_edges"))


@job("graph-analytics", "dataset", "output")
def _graph_analytics(spark, dataset, output):
    """Compute node ranks, groups and graph metrics for an edge-list file or directory."""
    return quick_analysis(
        edge_lists.parse_pairs(
            edge_lists.read_edge_lines(spark, dataset, numbered=False)
        ),
        output,
    )


@job("graph-deep-analytics", "dataset", "output")
def _graph_deep_analytics(spark, dataset, output):
    """Strictly validate edge lists, then compute converged ranks, clustering and a diameter estimate."""
    return deep_analysis(edge_lists.read_edge_lines(spark, dataset), output)


@job("graph-comparison", "dataset", "reports")
def _graph_comparison(spark, dataset, reports):
    """Run the quick and deep analyses on one dataset and report whether they agree."""
    return compare_analyses(
        edge_lists.read_edge_lines(spark, dataset), PurePosixPath(dataset).name, reports
    )


@job("graph-suite", "output", "--dataset", "--datasets")
def _graph_suite(spark, output, dataset, datasets):
    """Run all seven graph jobs on one edge-list dataset."""
    lines = edge_lists.read_edge_lines(
        spark, dataset or edge_lists.smallest_dataset(spark, datasets), numbered=False
    )
    return run_suite(edge_lists.load_graph(lines), output)


@job("load-edges", "dataset", "output", "--strict")
def _load_edges(spark, dataset, output, strict):
    """Convert edge-list files to the Parquet tables 'edges' and 'nodes'; the jobs below take 'edges' as input."""
    loader = edge_lists.load_graph_strictly if strict else edge_lists.load_graph
    graph = loader(edge_lists.read_edge_lines(spark, dataset, numbered=strict))
    write_parquet(graph.nodes, f"{output}/nodes")
    return write_parquet(graph.edges.select("src", "dst"), f"{output}/edges")


@job("centrality", "edges", "output", "--betweenness-share", "--closeness-share")
def _centrality(spark, edges, output, **shares):
    """Score every node's influence from five centrality measures."""
    return graph_studies.run_centrality_study(_graph(spark, edges), output, **shares)


@job("communities", "edges", "output")
def _communities(spark, edges, output):
    """Detect and summarise high-modularity communities."""
    return graph_studies.run_community_study(_graph(spark, edges), output)


@job("link-prediction", "edges", "output", "--communities")
def _link_prediction(spark, edges, output, communities):
    """Train link classifiers, save the best model and list the most likely new links."""
    saved_communities = graph_studies.load_communities(spark, communities)
    return graph_studies.run_link_prediction_study(
        _graph(spark, edges), output, saved_communities
    )


@job("link-suggestions", "edges", "output")
def _link_suggestions(spark, edges, output):
    """Write the top ten suggested links for each node."""
    return replace_table(link_suggestions(_graph(spark, edges)), output)


@job("resilience", "edges", "output")
def _resilience(spark, edges, output):
    """Measure how the network degrades as nodes are removed or fail."""
    return graph_studies.run_resilience_study(_graph(spark, edges), output)


@job("node-embeddings", "edges", "output")
def _node_embeddings(spark, edges, output):
    """Train node embeddings, cluster them and compute a layout."""
    return graph_studies.run_embedding_study(_graph(spark, edges), output)


@job("graph-export", "edges", "output", "--communities", "--influence")
def _graph_export(spark, edges, output, communities, influence):
    """Export node and edge tables for graph visualisation tools."""
    node_attrs = graph_studies.load_communities(
        spark, communities
    ), graph_studies.load_influence(spark, influence)
    return graph_studies.export_for_viewers(_graph(spark, edges), output, *node_attrs)


@job("transit-master", "root", "--source-stop", "--skip-serving")
def _transit_master(spark, root, source_stop, skip_serving):
    """Clean and load the six inputs in ROOT/raw, and analyse the stop chain."""
    return transit_master.load_transit(
        transit_master.read_raw_inputs(spark, root), root, source_stop, not skip_serving
    )


@job("transit-report", "root")
def _transit_report(spark, root):
    """Report on what transit-master stored."""
    return transit_master.transit_report(spark, root)


@job("timetable-dedup", "timetable", "output")
def _timetable_dedup(spark, timetable, output):
    """Deduplicate a timetable and write the result."""
    return transit_refresh.deduplicate(
        _read_input_table(spark, timetable, "timetable"), output
    )


@job("timetable-audit", "timetable", "output")
def _timetable_audit(spark, timetable, output):
    """Clean each batch of a timetable and count its rows, city pairs and services."""
    return audit_timetable(_read_input_table(spark, timetable, "timetable"), output)


@job("stop-chain", "stops", "output")
def _stop_chain(spark, stops, output):
    """Link consecutive stops in id order and rank them."""
    return transit_refresh.rank_stop_chain(
        _read_input_table(spark, stops, "bus_stops"), output
    )


@job("results-store", "store", "forecasts", "ranks")
def _results_store(spark, store, forecasts, ranks):
    """Append forecast files and a rank file to the serving tables."""
    transit_refresh.store_results(
        ServingStore(spark, store), exports.read_forecasts(spark, forecasts), ranks
    )


@job("transit-refresh", "timetable", "stops", "forecasts", "output")
def _transit_refresh(spark, timetable, stops, forecasts, output):
    """Run timetable-dedup, stop-chain and results-store in order."""
    return transit_refresh.refresh(
        spark,
        lambda: _read_input_table(spark, timetable, "timetable"),
        lambda: _read_input_table(spark, stops, "bus_stops"),
        lambda: exports.read_forecasts(spark, forecasts),
        output,
    )


@job(
    "route-network", "route_stops", "stops", "output", "--source-stop", "--target-stop"
)
def _route_network(spark, route_stops, stops, output, source_stop, target_stop):
    """Analyse the route network and find a shortest path between two stops."""
    route_graph = network.route_network(
        _read_input_table(spark, route_stops, "route_stops")
    )
    stops_df = _read_input_table(spark, stops, "bus_stops")
    write_csv(
        network.analyse_network(route_graph, stops_df, source_stop), f"{output}/stops"
    )
    journey = network.find_shortest_journey(
        route_graph, stops_df, source_stop, target_stop
    ).orderBy("step_no")
    write_csv(journey, f"{output}/journey")
    return journey


@job("route-results", "stops", "results", "--legacy-results")
def _route_results(spark, stops, results, legacy_results):
    """Show the top stops, a path preview and the connected components from saved results."""
    return route_results(
        _read_input_table(spark, stops, "bus_stops"), results, legacy_results
    ).orderBy("section_name", "item_no")


@job("live-fleet", "pings", "route_stops", "output")
def _live_fleet(spark, pings, route_stops, output):
    """Publish each bus's latest position, delay status, next stop and GPS trail."""
    return publish_live_fleet(
        _read_input_table(spark, pings, "gps_pings"),
        _read_input_table(spark, route_stops, "route_stops"),
        output,
    )


@job("gazetteer", "timetable", "folder", "--aliases", "--coordinates")
def _gazetteer(spark, timetable, folder, aliases, coordinates):
    """Add the timetable's cities to the place cache in FOLDER, estimating missing coordinates."""
    alias_schema = SCHEMAS["place_aliases"]
    aliases_df = conform_to_schema(
        spark,
        read_optional_table(spark, aliases, schema=alias_schema),
        alias_schema,
        ["spelling", "city"],
    )
    routes = materialize(
        city_routes(_read_input_table(spark, timetable, "timetable"), aliases_df)
    )
    return update_gazetteer(
        routes,
        folder,
        read_optional_table(spark, coordinates, schema=SCHEMAS["city_coordinates"]),
    )


@job(
    "dashboard",
    "output",
    *(
        "--timetable",
        "--place-aliases",
        "--city-coordinates",
        "--route-stops",
        "--bus-stops",
        "--gps-pings",
    ),
    *("--forecasts", "--legacy-forecasts", "--ranks", "--links", "--journey"),
)
def _dashboard(
    spark, output, forecasts, legacy_forecasts, ranks, links, journey, **paths
):
    """Build the dashboard tables from whichever inputs are provided."""
    tables = {
        name: read_optional_table(spark, path, schema=SCHEMAS[name])
        for name, path in paths.items()
    }
    forecast_data = exports.read_forecasts(spark, forecasts, legacy_forecasts)
    dashboard_inputs = DashboardInputs(
        **tables,
        forecasts=forecast_data,
        ranks_path=ranks,
        links_path=links,
        journey_path=journey,
    )
    return prepare_dashboard(spark, dashboard_inputs, output)


@job("gps-report", "folder", "output")
def _gps_report(spark, folder, output):
    """Generate a report from a directory of GPS tracker exports."""
    return gps_report(read_csv_lines(spark, folder), output)


@job("stream-ingest", "topic", "messages", "store", "--interval")
def _stream_ingest(spark, topic, messages, store, interval):
    """Append one feed topic to its store with exactly-once semantics."""
    stream = inputs.read_parquet_stream(spark, messages, SCHEMAS["feed_messages"])
    inputs.run(ingest(stream, feed.TOPICS[topic], store), interval)


@job("stream-track", "table", "pings", "store", "--interval")
def _stream_track(spark, table, pings, store, interval):
    """Incrementally update a table of positions, speeds or hourly average speeds from a stream of GPS pings."""
    inputs.run(
        _STREAM_TRACKERS[table](
            inputs.read_parquet_stream(spark, pings, SCHEMAS["gps_pings"]), store
        ),
        interval,
    )


@job("query", "name", "data_dir", "--output")
def _query(spark, name, data_dir, output):
    """Run a predefined query on a directory of Parquet tables, writing the result if --output is given."""
    result = discover_queries()[name](spark, data_dir)
    return replace_table(result, output) if output else result


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and show the first rows of its result."""
    args = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hopline").setLevel(logging.INFO)
    try:
        result = args.pop("function")(
            SparkSession.getActiveSession() or build_session(), **args
        )
    except (
        FileNotFoundError,
        FileExistsError,
        TooFewPairsError,
        edge_lists.MalformedEdgeListError,
    ) as error:
        print(f"hopline: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(truncate=40)
    return 0
