"""Compare the results of the two graph analysis engines on the same dataset."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopline.functions.numbers import display_number
from hopline.operators.graph.pagerank import highest_ranked
from hopline.operators.runs import comparison
from hopline.plans.graph_analytics import deep_analysis, quick_analysis, screen_files
from hopline.plans.steps import Outcome, attempt
from hopline.runtime import files
from hopline.runtime.parallel import run_concurrently
from hopline.runtime.storage import create_small_dataframe
from hopline.sources.edge_lists import dataset_slug, parse_pairs
from hopline.sources.results import TIMINGS_SCHEMA, read_figures
from hopline.sources.sinks import write_parquet
from hopline.sources.tables import SCHEMAS

# Unlike older saved runs, these analyses write the clustering coefficients without the "_coeff" suffix.
_TOLERANCES = {
    metric.removesuffix("_coeff"): tolerance
    for metric, tolerance in comparison.TOLERANCES.items()
}


def compare_analyses(
    lines: DataFrame, dataset_name: str, reports_dir: str
) -> DataFrame:
    """Run the quick ('relational') and deep ('native') analyses on the same files and compare their outputs.

    All output is written to a per-dataset subdirectory of ``reports_dir``. Returns one row per compared metric.
    """
    spark = lines.sparkSession
    folder = f"{reports_dir}/{spark.range(1).select(dataset_slug(F.lit(dataset_name))).first()[0]}"
    lines = screen_files(lines, folder)
    # Run sequentially so that resource contention does not distort the timings.
    outcomes = [
        attempt(
            spark,
            "relational",
            lambda: quick_analysis(parse_pairs(lines), f"{folder}/relational"),
            folder,
        ),
        attempt(
            spark, "native", lambda: deep_analysis(lines, f"{folder}/native"), folder
        ),
    ]
    run_rows = [
        (
            1,
            outcome.name,
            dataset_name,
            *_read_engine_outputs(spark, outcome, folder),
            outcome.log_text,
        )
        for outcome in outcomes
    ]
    runs = write_parquet(
        create_small_dataframe(spark, run_rows, SCHEMAS["engine_runs"]).coalesce(1),
        f"{folder}/engine_runs",
    )

    metrics = comparison.compare_metrics(runs, _TOLERANCES)
    report = _build_report(dataset_name, outcomes, metrics, runs)
    files.write_text(spark, f"{folder}/comparison.json", json.dumps(report, indent=2))
    files.write_text(spark, f"{folder}/comparison.txt", _format_report(report))
    return metrics.select(
        "metric", "sort_order", "relational_value", "native_value", "status"
    )


def _read_engine_outputs(spark: SparkSession, side: Outcome, folder: str) -> list[list]:
    """Read one engine's summary, timings and top ten nodes by PageRank.

    Returns empty lists for a failed run, because its files may be stale output from an earlier run.
    """
    if not side.succeeded:
        return [[], [], []]
    output = f"{folder}/{side.name}"
    ranks = spark.read.csv(
        f"{output}/top_ranks", "id bigint, pagerank double", header=True
    )
    return run_concurrently(
        spark,
        lambda: [
            tuple(row) for row in read_figures(spark, f"{output}/summary").collect()
        ],
        lambda: [
            tuple(row)
            for row in read_figures(
                spark, f"{output}/timings", TIMINGS_SCHEMA
            ).collect()
        ],
        lambda: [str(node.id) for node in highest_ranked(ranks, 10).collect()],
    )


def _build_report(
    dataset_name: str, outcomes: list[Outcome], metrics: DataFrame, runs: DataFrame
) -> dict:
    def collect_records(df: DataFrame) -> list[dict]:
        return sorted(
            (row.asDict() for row in df.drop("run_id").collect()),
            key=lambda row: row.get("sort_order"),
        )

    formatted_metrics = metrics.withColumns(
        {
            f"{engine}_text": display_number(F.col(f"{engine}_value"))
            for engine in comparison.ENGINES
        }
    )
    metric_rows, timing_rows, (overlap,) = run_concurrently(
        runs.sparkSession,
        lambda: collect_records(formatted_metrics),
        lambda: collect_records(comparison.compare_timings(runs)),
        lambda: collect_records(comparison.compare_top_nodes(runs)),
    )
    return {
        "dataset": dataset_name,
        "runs": [
            {
                "engine": outcome.name,
                "succeeded": outcome.succeeded,
                "seconds": outcome.seconds,
            }
            for outcome in outcomes
        ],
        "metrics": metric_rows,
        "timings": timing_rows,
        "top_nodes": overlap,
    }


def _format_report(report: dict) -> str:
    def format_row(*cells) -> str:
        formatted_cells = [
            (
                "N/A"
                if cell is None
                else f"{cell:.2f}" if isinstance(cell, float) else str(cell)
            )
            for cell in cells
        ]
        return "".join(cell.ljust(24) for cell in formatted_cells).rstrip()

    totals = report["metrics"][0]
    overlap = report["top_nodes"]
    lines = [
        f"Dataset: {report['dataset']}",
        f"{totals['matched_metrics']} of {totals['comparable_metrics']} comparable metrics match.",
        f"{overlap['overlap_count']} of the {overlap['compared_count']} best-ranked nodes are the same.",
        "",
        format_row("Metric", "Relational", "Native", "Status"),
        *[
            format_row(m["metric"], m["relational_text"], m["native_text"], m["status"])
            for m in report["metrics"]
        ],
        "",
        format_row("Stage", "Relational (s)", "Native (s)", "Speed-up"),
        *[
            format_row(
                t["stage"], t["relational_seconds"], t["native_seconds"], t["speedup"]
            )
            for t in report["timings"]
        ],
        "",
        format_row("Analysis", "Succeeded", "Seconds"),
        *[
            format_row(run["engine"], run["succeeded"], run["seconds"])
            for run in report["runs"]
        ],
    ]
    return "\n".join(lines) + "\n"
