"""Build a route planning report from saved network results: hub stops, a path preview and connected components."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.operators.ordering import with_row_number, top_ranked
from hopline.operators.transit.stops import normalize_stops, with_stop_names
from hopline.runtime.storage import materialize_with_metrics, create_small_dataframe
from hopline.sources.results import (
    read_component_sizes,
    read_path_steps,
    read_stop_links,
    read_stop_ranks,
)

log = logging.getLogger(__name__)

HUBS, PREVIEWED_LINKS = 15, 12
_SCHEMA = (
    "section_name string, item_no bigint, stop_id bigint, stop_name string, importance_score double, "
    "next_stop_id bigint, estimated_cost double, component_id bigint, stop_count bigint"
)


def path_preview(steps: DataFrame, links: DataFrame) -> DataFrame:
    """Return the path's stops numbered by ``item_no``, or the first few links with ``next_stop_id`` if it is empty."""
    if not steps.isEmpty():
        return with_row_number(steps, ["step", "stop_id"], "item_no").drop("step")
    preview_links = top_ranked(links, links.columns, PREVIEWED_LINKS, "item_no")
    return preview_links.withColumnsRenamed(
        {"source_stop": "stop_id", "destination_stop": "next_stop_id"}
    )


def route_results(
    stops: DataFrame, results_dir: str, legacy_results_dir: str | None = None
) -> DataFrame:
    """Return one report table with the sections ``hub``, ``preview``, ``preview_without_path`` and ``area``.

    The ``pagerank``, ``shortest_paths`` and ``example_path`` CSVs fall back to ``legacy_results_dir`` when absent from
    ``results_dir``; ``component_sizes`` does not. A result that is missing or lacks its columns is treated as empty.
    """
    spark = stops.sparkSession

    def get_candidate_paths(name: str) -> list[str]:
        return [
            f"{folder}/{name}{suffix}"
            for folder in (results_dir, legacy_results_dir)
            if folder
            for suffix in ("", ".csv")
        ]

    scores = read_stop_ranks(spark, *get_candidate_paths("pagerank")).selectExpr(
        "stop_id", "round(pagerank, 4) AS importance_score"
    )
    steps = read_path_steps(spark, *get_candidate_paths("example_path"))
    links = read_stop_links(spark, *get_candidate_paths("shortest_paths"))
    component_sizes = read_component_sizes(
        spark, *get_candidate_paths("component_sizes")[:2]
    )
    sections = {
        "hub": top_ranked(
            scores, [F.desc("importance_score"), "stop_id"], HUBS, "item_no"
        ),
        "preview": path_preview(steps, links),
        "preview_without_path": path_preview(steps.limit(0), links),
        "area": with_row_number(
            component_sizes, [F.desc("stop_count"), "component_id"], "item_no"
        ),
    }
    empty_report = create_small_dataframe(spark, [], _SCHEMA)
    section_dfs = [
        df.withColumn("section_name", F.lit(name)) for name, df in sections.items()
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        section_dfs,
        empty_report.drop("stop_name"),
    )
    report, counts = materialize_with_metrics(
        with_stop_names(combined_df, normalize_stops(stops)).select(
            *empty_report.columns
        ),
        **{
            name: F.count_if(F.col("section_name") == name)
            for name in ("hub", "preview", "area")
        },
    )
    log.info(
        "%(hub)d important stops, %(preview)d preview steps and %(area)d connected areas",
        counts,
    )
    return report
