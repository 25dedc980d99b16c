"""Parsing results from the console logs of saved runs ``(run_id, engine_name, log_text)``."""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline.functions.evaluation import let
from hopline.functions.numbers import parse_grouped_decimal
from hopline.functions.text import SPACE, strip

# For each metric, its labels in the logs and the non-digit characters allowed in its value.
METRIC_LABELS = {
    "nodes": (["Nodes"], ","),
    "edges": (["Edges"], ","),
    "triangles": (["Triangles"], ","),
    "communities_lpa": (
        ["Communities (LPA)", "Total Communities", "Total Communities Detected"],
        "",
    ),
    "connected_components": (["Connected Components", "Total Components"], ""),
    "max_degree": (["Max Degree"], ""),
    "avg_degree": (["Average Degree", "Avg Degree"], "."),
    "density": (["Density"], "."),
    "global_clustering_coeff": (
        ["Global Clustering Coeff", "Global Clustering Coefficient"],
        ".",
    ),
    "avg_local_clustering_coeff": (
        ["Avg Local Clustering", "Average Local Clustering Coefficient"],
        ".",
    ),
}
# For each engine, the keywords that mark a log line as evidence of a result.
EVIDENCE_KEYWORDS = {
    "relational": [
        "Nodes:",
        "Edges:",
        "Triangles",
        "Connected Components",
        "Average Degree",
        "ANALYSIS COMPLETE",
    ],
    "native": [
        "Nodes:",
        "Edges:",
        "Triangles",
        "Connected Components",
        "Avg Degree",
        "SUMMARY",
        "Complete",
    ],
}


def _labelled_number_pattern(labels: list[str], separators: str) -> str:
    """Build a regex for ``label: number``. The lookahead rejects most positions without testing every label."""
    initials = "".join(sorted({label[0] for label in labels}))
    return f"(?=[{initials}])(?:{'|'.join(map(re.escape, labels))}):{SPACE}++([0-9{separators}]++)"


def parse_log_metrics(log_text: Column) -> Column:
    """Return an array of ``(metric, metric_value)`` with the first raw value of each metric in a log."""
    # Extract all labelled numbers in one pass, so the per-metric regexes don't rescan the whole log.
    all_labels = [label for labels, _ in METRIC_LABELS.values() for label in labels]
    matches = F.array_join(
        F.regexp_extract_all(
            log_text, F.lit(_labelled_number_pattern(all_labels, ",.")), 0
        ),
        "\n",
    )

    def extract_metrics(text: Column) -> Column:
        values = {
            metric: F.regexp_extract(text, _labelled_number_pattern(*spec), 1)
            for metric, spec in METRIC_LABELS.items()
        }
        return F.array(
            *[
                F.struct(
                    F.lit(name).alias("metric"), values[name].alias("metric_value")
                )
                for name in values
            ]
        )

    return F.filter(
        let(matches, extract_metrics), lambda entry: entry.metric_value != ""
    )


def log_metrics(runs: DataFrame) -> DataFrame:
    """Return one row per metric found in each log, with its ``raw_value`` and parsed ``metric_value``."""
    raw_metrics = runs.select(
        "run_id",
        "engine_name",
        F.inline(parse_log_metrics(F.col("log_text"))).alias("metric", "raw_value"),
    )
    return raw_metrics.withColumn(
        "metric_value", parse_grouped_decimal(F.col("raw_value"))
    )


def extract_evidence_lines(runs: DataFrame, count: int = 12) -> DataFrame:
    """Return each log's first ``count`` distinct lines that contain one of its engine's keywords, ignoring case."""

    def has_keyword(lowercase_line: Column) -> Column:
        engine_conditions = [
            (F.col("engine_name") == engine)
            & reduce(
                or_, [lowercase_line.contains(keyword.lower()) for keyword in keywords]
            )
            for engine, keywords in EVIDENCE_KEYWORDS.items()
        ]
        return reduce(or_, engine_conditions)

    all_lines = F.split(F.replace("log_text", F.lit("\r"), F.lit("\n")), "\n")
    matching_lines = F.filter(all_lines, lambda line: let(F.lower(line), has_keyword))
    snippets = F.slice(F.array_distinct(F.transform(matching_lines, strip)), 1, count)
    return runs.select("run_id", "engine_name", F.posexplode(snippets)).selectExpr(
        "run_id", "engine_name", "pos + 1 AS snippet_no", "col AS snippet"
    )
