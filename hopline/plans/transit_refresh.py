"""Lightweight transit refresh: deduplicate the timetable, rank the stops and append results to the serving tables."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopline.operators.transit.chain import chain_links, stop_chain
from hopline.plans.steps import attempt, write_status
from hopline.runtime import files
from hopline.runtime.storage import create_small_dataframe
from hopline.sources.results import RANKS_SCHEMA
from hopline.sources.sinks import ServingStore, replace_table, write_csv_tables
from hopline.sources.tables import read_optional_table

log = logging.getLogger(__name__)
InputReader = Callable[[], DataFrame | None]

PREDICTIONS_TABLE = "route_predictions"
RANKS_TABLE = "route_analysis"


def deduplicate(df: DataFrame, output: str) -> DataFrame:
    """Drop duplicate rows, write the result as Parquet and return the saved table."""
    input_count = df.count()
    saved_df = replace_table(df.distinct(), output)
    log.info("Read %d rows and kept %d", input_count, saved_df.count())
    return saved_df


def rank_stop_chain(stops: DataFrame, output: str) -> DataFrame:
    """Link consecutive stops by id, then write ``pagerank`` sorted by id and the links as ``shortest_paths``."""
    chain = stop_chain(stops)
    links = chain_links(chain)
    write_csv_tables(
        output,
        pagerank=chain.select("stop_id", "pagerank").orderBy("stop_id"),
        shortest_paths=links.select(
            "source_stop", "destination_stop", "estimated_cost"
        ),
    )
    return links


def store_results(
    store: ServingStore, forecasts: DataFrame | None, ranks_path: str | None
) -> None:
    """Append the forecasts and saved stop ranks to their serving tables, skipping any missing input."""
    ranks = read_optional_table(store.spark, ranks_path, schema=RANKS_SCHEMA)
    scores = (
        None
        if ranks is None
        else ranks.selectExpr("stop_id", "pagerank AS importance_score")
    )
    for name, df in {PREDICTIONS_TABLE: forecasts, RANKS_TABLE: scores}.items():
        if df is None:
            log.warning("No results for %s; skipping it", name)
        else:
            store.append(name, df)


def read_stored_results(store: ServingStore) -> DataFrame:
    """Union the two serving tables, with ``collection_name`` identifying each row's source table."""
    schema = "collection_name string, stop_label string, prediction double, stop_id bigint, importance_score double"
    combined_df = create_small_dataframe(store.spark, [], schema)
    for name in (PREDICTIONS_TABLE, RANKS_TABLE):
        if files.exists(store.spark, store.path(name)):
            combined_df = combined_df.unionByName(
                store.read(name).withColumn("collection_name", F.lit(name)),
                allowMissingColumns=True,
            )
    return combined_df


def refresh(
    spark: SparkSession,
    read_timetable: InputReader,
    read_stops: InputReader,
    read_forecasts: InputReader,
    output: str,
) -> DataFrame:
    """Run the three jobs sequentially, continuing on failure, and return the row count of each output.

    Each job reads its own input, so an unreadable input fails only that job. For a failed job, only outputs
    completed during this run are counted; the rest report zero rows.
    """
    log_dir = f"{output}/logs"
    store = ServingStore(spark, f"{output}/serving")
    job_outputs = [
        (1, f"{output}/cleaned_data"),
        *[(2, f"{output}/{name}") for name in ("pagerank", "shortest_paths")],
        *[(3, store.path(name)) for name in (PREDICTIONS_TABLE, RANKS_TABLE)],
    ]
    previous_completion_ms = {
        path: files.get_completion_time_ms(spark, path) for _, path in job_outputs
    }
    dedup_outcome = attempt(
        spark,
        "timetable_dedup_job",
        lambda: deduplicate(read_timetable(), f"{output}/cleaned_data"),
        log_dir,
    )
    rank_outcome = attempt(
        spark, "stop_chain_job", lambda: rank_stop_chain(read_stops(), output), log_dir
    )
    ranks_path = f"{output}/pagerank" if rank_outcome.succeeded else None
    store_outcome = attempt(
        spark,
        "results_store_job",
        lambda: store_results(store, read_forecasts(), ranks_path),
        log_dir,
    )
    outcomes = [dedup_outcome, rank_outcome, store_outcome]
    write_status(spark, outcomes, f"{output}/status")

    counts = []
    for run_order, path in job_outputs:
        is_current = (
            outcomes[run_order - 1].succeeded
            or files.get_completion_time_ms(spark, path) != previous_completion_ms[path]
        )
        output_df = (
            read_optional_table(spark, path, schema=RANKS_SCHEMA)
            if is_current
            else None
        )
        counts.append(
            (
                path.rpartition("/")[2],
                run_order,
                0 if output_df is None else output_df.count(),
            )
        )
    return create_small_dataframe(
        spark, counts, "output_name string, run_order int, row_count bigint"
    )
