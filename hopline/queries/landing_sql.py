"""DuckDB SQL for the CSV landing folder queries."""

from hopline.queries.expressions_sql import (
    SPACE,
    parse_decimal_sql,
    integer,
    strip,
    timestamp,
)
from hopline.sources.exports import TRACKER_HEADER_ALIASES

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

CSV_RECORDS = f"""
WITH split AS (
        SELECT file_path, line_no,
               [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
                FOR f IN regexp_extract_all(line || ',', '{_FIELD_PATTERN},', 1)] AS fields
        FROM csv_lines WHERE file_path LIKE '%.csv' AND line <> '' AND regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*')),
    repaired AS (
        SELECT file_path, s.line_no,
               if(len(h.fields) = 1 AND h.fields[1] LIKE '%,%' AND len(s.fields) = 1,
                  string_split(s.fields[1], ','), s.fields) AS fields
        FROM split s JOIN split h USING (file_path) WHERE h.line_no = 1)
SELECT file_path, r.line_no, [{strip("f")} FOR f IN h.fields] AS headers,
       list_resize([nullif(f, '') FOR f IN r.fields], len(h.fields)) AS cells
FROM repaired r JOIN repaired h USING (file_path)
WHERE h.line_no = 1 AND r.line_no <> 1 AND len(r.fields) <= len(h.fields)"""

CSV_COLUMN_TYPES = f"""
WITH cells AS (
        SELECT file_path, generate_subscripts(headers, 1)::INT AS column_no, unnest(headers) AS column_name,
               unnest([nullif({strip("c")}, '') FOR c IN cells]) AS cell
        FROM ({CSV_RECORDS}))
SELECT file_path, column_no, column_name, count(cell) AS filled_cells,
       CASE count(cell) WHEN 0 THEN 'string' WHEN count({integer("cell")}) THEN 'bigint'
            WHEN count({parse_decimal_sql("cell")}) THEN 'double' WHEN count({timestamp("cell")}) THEN 'timestamp'
            ELSE 'string' END AS inferred_type
FROM cells GROUP BY file_path, column_no, column_name"""

_TRACKER_COLUMN_EXPRS = ", ".join(
    strip(
        f"cells[list_position([regexp_replace(lower(h), '[^a-z0-9]', '', 'g') IN {aliases} FOR h IN headers], true)]"
    )
    + f" AS {column_name}_text"
    for column_name, aliases in TRACKER_HEADER_ALIASES.items()
)

GPS_EXPORTS_NORMALIZE = f"""
SELECT file_path, line_no, bus_id_text AS bus_id, {timestamp("recorded_at_text")} AS recorded_at,
       {parse_decimal_sql("lat_text")} AS lat, {parse_decimal_sql("lon_text")} AS lon, {parse_decimal_sql("speed_text")} AS speed
FROM (SELECT file_path, line_no, {_TRACKER_COLUMN_EXPRS} FROM ({CSV_RECORDS}))
WHERE bus_id NOT IN ('', 'nan', 'None') AND lat IS NOT NULL AND lon IS NOT NULL"""

SCAN_ROUTE_NAMES = rf"""
WITH reversed AS (SELECT list_reverse([lower(h) FOR h IN headers]) AS names, cells FROM ({CSV_RECORDS})),
    ends AS (
        SELECT {strip("cells[-list_position(names, 'origin')]")} AS origin,
               {strip("cells[-list_position(names, 'destination')]")} AS destination
        FROM reversed),
    named AS (
        SELECT DISTINCT origin || ' -> ' || destination AS route_name FROM ends
        WHERE length(origin) >= 2 AND length(destination) >= 2)
SELECT route_name, row_number() OVER (ORDER BY route_name) AS sort_order
FROM named WHERE NOT regexp_matches(route_name, '->[{SPACE}]*[A-Za-z]\.?$')"""

DEMAND_FORECASTS = f"""
SELECT cells[list_position(names, 'stop')] AS stop_label,
       {parse_decimal_sql(strip("cells[list_position(names, 'prediction')]"))} AS prediction
FROM (SELECT *, [lower(h) FOR h IN headers] AS names FROM ({CSV_RECORDS}))
WHERE prediction IS NOT NULL AND starts_with(file_path, if(
    EXISTS (FROM csv_lines WHERE file_path LIKE 'forecasts/current/%.csv'), 'forecasts/current/',
    'forecasts/legacy/'))"""

TOP_DEMAND_STOPS = f"""
SELECT row_number() OVER (ORDER BY prediction DESC, stop_label NULLS LAST)::INT AS rank_no, *
FROM ({DEMAND_FORECASTS}) QUALIFY rank_no <= 15"""

GPS_REPORT_JOB = f"""
SELECT bus_id, count(*) AS readings, avg(speed) AS avg_speed,
       count(*) FILTER (speed > 0 AND speed <= 20) AS low_count,
       count(*) FILTER (speed > 20 AND speed <= 40) AS medium_count,
       count(*) FILTER (speed > 40 AND speed <= 60) AS high_count,
       readings - low_count - medium_count - high_count AS unclassified_count,
       min(recorded_at) AS first_seen, max(recorded_at) AS last_seen
FROM ({GPS_EXPORTS_NORMALIZE}) GROUP BY bus_id"""
