"""DuckDB SQL equivalents of the queries over saved engine runs."""

from hopline.operators.runs.comparison import STAGES, TOLERANCES
from hopline.operators.runs.logs import EVIDENCE_KEYWORDS, METRIC_LABELS
from hopline.queries.expressions_sql import SPACE, parse_decimal_sql, strip

_METRIC_PATTERN_VALUES = ", ".join(
    rf"""('{metric}', '(?:\Q{r"\E|\Q".join(labels)}\E):[{SPACE}]+([0-9{extra_chars}]+)')"""
    for metric, (labels, extra_chars) in METRIC_LABELS.items()
)

LOG_METRICS = f"""
SELECT run_id, engine_name, metric, regexp_extract(log_text, pattern, 1) AS raw_value,
       {parse_decimal_sql("replace(raw_value, ',', '')")} AS metric_value
FROM engine_runs, (VALUES {_METRIC_PATTERN_VALUES}) patterns(metric, pattern) WHERE raw_value <> ''"""

LOG_EVIDENCE_LINES = rf"""
WITH lines AS (
        SELECT run_id, engine_name, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT *, regexp_split_to_array(log_text, '[\r\n]') AS parts FROM engine_runs)),
    keywords AS (
        SELECT 'relational' AS engine_name, unnest({EVIDENCE_KEYWORDS["relational"]}) AS keyword
        UNION ALL SELECT 'native', unnest({EVIDENCE_KEYWORDS["native"]})),
    snippets AS (
        SELECT run_id, engine_name, {strip("line")} AS snippet, min(place) AS place
        FROM lines JOIN keywords USING (engine_name) WHERE contains(lower(line), lower(keyword)) GROUP BY ALL)
SELECT run_id, engine_name, row_number() OVER (PARTITION BY run_id, engine_name ORDER BY place)::INT AS snippet_no,
       snippet
FROM snippets QUALIFY snippet_no <= 12"""

COMPARE_RUN_METRICS = f"""
WITH entries AS (
        SELECT run_id, engine_name, {strip("entry.metric")} AS metric,
               last(replace({strip("entry.metric_value")}, ',', '') ORDER BY place) AS digits
        FROM (SELECT *, unnest(summary) AS entry, generate_subscripts(summary, 1) AS place FROM engine_runs)
        WHERE metric <> '' GROUP BY ALL),
    figures AS (
        SELECT run_id, engine_name, metric, {parse_decimal_sql("digits")} AS figure FROM entries
        UNION ALL
        SELECT run_id, engine_name, metric, metric_value FROM ({LOG_METRICS})
        ANTI JOIN entries USING (run_id, engine_name)),
    wanted AS (
        SELECT run_id, unnest({list(TOLERANCES)}) AS metric, unnest(range(1, 11))::INT AS sort_order
        FROM (SELECT DISTINCT run_id FROM engine_runs)),
    compared AS (
        SELECT run_id, metric, sort_order, r.figure AS relational_value, n.figure AS native_value,
               CASE WHEN r.figure IS NULL OR n.figure IS NULL THEN 'framework-specific'
                    WHEN abs(r.figure - n.figure) <= if(sort_order > 6, 0.02, 0.000001)::DOUBLE THEN 'matched'
                    ELSE 'different' END AS status
        FROM wanted
        LEFT JOIN (FROM figures WHERE engine_name = 'relational') r USING (run_id, metric)
        LEFT JOIN (FROM figures WHERE engine_name = 'native') n USING (run_id, metric))
SELECT *, count(*) FILTER (status = 'matched') OVER (PARTITION BY run_id)::INT AS matched_metrics,
       count(*) FILTER (status <> 'framework-specific') OVER (PARTITION BY run_id)::INT AS comparable_metrics
FROM compared"""

COMPARE_RUN_TIMINGS = f"""
WITH entries AS (
        SELECT run_id, engine_name, place, coalesce({strip("entry.stage")}, '') AS stage,
               {parse_decimal_sql(strip("entry.time_seconds"))} AS seconds, if(engine_name = 'relational', 1, 2) AS list_no
        FROM (SELECT *, unnest(timings) AS entry, generate_subscripts(timings, 1) AS place FROM engine_runs)
        WHERE engine_name IN ('relational', 'native') AND seconds IS NOT NULL
        UNION ALL BY NAME
        SELECT run_id, unnest({STAGES}) AS stage, unnest(range(8)) AS place, 0 AS list_no FROM engine_runs)
SELECT run_id, stage, row_number() OVER (PARTITION BY run_id ORDER BY min([list_no, place]))::INT AS sort_order,
       arg_max(seconds, place) FILTER (list_no = 1) AS relational_seconds,
       arg_max(seconds, place) FILTER (list_no = 2) AS native_seconds,
       if(relational_seconds > 0 AND native_seconds > 0, relational_seconds / native_seconds, NULL) AS speedup
FROM entries GROUP BY run_id, stage"""

COMPARE_TOP_NODES = """
WITH lists AS (SELECT run_id, engine_name, [x FOR x IN top_nodes[1:10] IF x <> ''] AS best FROM engine_runs),
    sides AS (
        SELECT run_id, coalesce(max(best) FILTER (engine_name = 'relational'), []) AS relational,
               coalesce(max(best) FILTER (engine_name = 'native'), []) AS native
        FROM lists GROUP BY run_id)
SELECT run_id, [x FOR x IN relational IF list_contains(native, x)] AS shared_nodes,
       len(shared_nodes)::INT AS overlap_count, least(len(relational), len(native))::INT AS compared_count
FROM sides"""
