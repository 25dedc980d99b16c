"""Comparison of the outputs that the ``relational`` and ``native`` engines saved for the same run.

``runs`` has one row per ``run_id`` and ``engine_name``, with the arrays ``summary``, ``timings`` and
``top_nodes``, plus ``log_text``. Each comparison does a single shuffle of only the cleaned array it needs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopline.functions.evaluation import let
from hopline.functions.numbers import (
    display_number,
    parse_decimal,
    parse_grouped_decimal,
)
from hopline.functions.text import strip
from hopline.operators.runs.logs import parse_log_metrics

ENGINES = ["relational", "native"]
# The metrics to compare, in output order, with the absolute tolerance for each.
TOLERANCES = {
    "nodes": 1e-6,
    "edges": 1e-6,
    "triangles": 1e-6,
    "communities_lpa": 1e-6,
    "connected_components": 1e-6,
    "max_degree": 1e-6,
    "avg_degree": 0.02,
    "density": 0.02,
    "global_clustering_coeff": 0.02,
    "avg_local_clustering_coeff": 0.02,
}
# The stages that every timing comparison lists first, in order.
STAGES = [
    "Graph Loading",
    "PageRank",
    "Label Propagation",
    "Triangle Count",
    "Connected Components",
    "Degree Analysis",
    "Shortest Paths",
    "TOTAL",
]


def _pivot_by_engine(runs: DataFrame, entries: Column) -> DataFrame:
    """Pivot to one row per run with an array column per engine, empty if the engine saved no entries."""
    engine_arrays = [
        F.flatten(
            F.collect_list(F.when(F.col("engine_name") == engine, F.col("entries")))
        ).alias(engine)
        for engine in ENGINES
    ]
    return runs.withColumn("entries", entries).groupBy("run_id").agg(*engine_arrays)


def _last_entry(array_col: str, field: str) -> Column:
    """Return the last array entry whose ``field`` equals the row's column of the same name."""
    return F.try_element_at(
        F.filter(array_col, lambda entry: entry[field] == F.col(field)), F.lit(-1)
    )


def compare_metrics(
    runs: DataFrame, tolerances: dict[str, float] = TOLERANCES
) -> DataFrame:
    """Return both values and their match status per run and metric, falling back to the log if a summary is empty."""

    def trim_entry(entry: Column) -> Column:
        return F.struct(
            strip(entry.metric).alias("metric"),
            strip(entry.metric_value).alias("metric_value"),
        )

    summary_entries = F.filter(
        F.transform("summary", trim_entry), lambda entry: entry.metric != ""
    )
    log_entries = parse_log_metrics(F.col("log_text"))
    pivoted = _pivot_by_engine(
        runs,
        let(
            summary_entries,
            lambda entries: F.when(F.size(entries) > 0, entries).otherwise(log_entries),
        ),
    )

    metric_specs = F.arrays_zip(
        F.lit(list(tolerances)),
        F.lit(list(tolerances.values())),
        F.sequence(F.lit(1), F.lit(len(tolerances))),
    )
    metric_rows = pivoted.select(
        "*", F.inline(metric_specs).alias("metric", "tolerance", "sort_order")
    ).withColumns(
        {
            f"{engine}_value": _last_entry(engine, "metric").metric_value
            for engine in ENGINES
        }
    )
    value_cols = [f"{engine}_value" for engine in ENGINES]
    is_match = F.abs(F.col("relational_value") - F.col("native_value")) <= F.col(
        "tolerance"
    )
    run_window = Window.partitionBy("run_id")
    return metric_rows.withColumns(
        {name: parse_grouped_decimal(F.col(name)) for name in value_cols}
    ).select(
        "run_id",
        "metric",
        "sort_order",
        *value_cols,
        F.when(is_match, "matched")
        .when(~is_match, "different")
        .otherwise("framework-specific")
        .alias("status"),
        F.count_if(is_match).over(run_window).cast("int").alias("matched_metrics"),
        F.count(is_match).over(run_window).cast("int").alias("comparable_metrics"),
    )


def metric_records(comparison: DataFrame) -> DataFrame:
    """Nest the output of :func:`compare_metrics` into one record per run, with numbers formatted for display."""
    formatted_values = [
        display_number(F.col(f"{engine}_value")).alias(engine) for engine in ENGINES
    ]
    metrics = F.sort_array(
        F.collect_list(F.struct("sort_order", "metric", *formatted_values, "status"))
    )
    return comparison.groupBy("run_id", "matched_metrics", "comparable_metrics").agg(
        metrics.alias("metrics")
    )


def compare_timings(runs: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """Return both durations and the native engine's speedup per run and stage."""

    def parse_timing(entry: Column) -> Column:
        stage = strip(F.coalesce(entry.stage, F.lit("")))
        return F.struct(
            stage.alias("stage"),
            parse_decimal(strip(entry.time_seconds)).alias("seconds"),
        )

    pivoted = _pivot_by_engine(
        runs,
        F.filter(
            F.transform("timings", parse_timing),
            lambda entry: entry.seconds.isNotNull(),
        ),
    )
    ordered_stages = F.array_distinct(
        F.concat(F.lit(list(stages)), *[f"{engine}.stage" for engine in ENGINES])
    )
    stage_rows = pivoted.select(
        "*", F.posexplode(ordered_stages).alias("index", "stage")
    ).select(
        "run_id",
        "stage",
        (F.col("index") + 1).alias("sort_order"),
        *[
            _last_entry(engine, "stage").seconds.alias(f"{engine}_seconds")
            for engine in ENGINES
        ],
    )
    relational = F.col("relational_seconds")
    native = F.col("native_seconds")
    return stage_rows.withColumn(
        "speedup", F.when((relational > 0) & (native > 0), relational / native)
    )


def compare_top_nodes(runs: DataFrame, count: int = 10) -> DataFrame:
    """Return the intersection of both engines' top ``count`` nodes per run, in the relational engine's order."""
    pivoted = _pivot_by_engine(
        runs, F.filter(F.slice("top_nodes", 1, count), lambda node: node != "")
    )
    shared_nodes = F.filter("relational", lambda node: F.array_contains("native", node))
    return pivoted.withColumn("shared_nodes", shared_nodes).select(
        "run_id",
        "shared_nodes",
        F.size("shared_nodes").alias("overlap_count"),
        F.least(*map(F.size, ENGINES)).alias("compared_count"),
    )
