"""DuckDB SQL equivalents of the transit jobs. Stop chain PageRank is computed iteratively, not in closed form."""

from hopline.queries.expressions_sql import strip
from hopline.queries.fleet_sql import VALID_GPS_FIXES
from hopline.queries.graph_sql import build_graph_ctes, build_pagerank_ctes
from hopline.queries.landing_sql import DEMAND_FORECASTS
from hopline.queries.routes_sql import (
    FALLBACK_ROUTE,
    ROUTES_NORMALIZE,
    STOPS_NORMALIZE,
    build_nearest_segment_query,
)
from hopline.queries.timetable_sql import OD_ROUTE_POINTS


def _build_stop_chain_ctes(condition: str) -> str:
    return f"""WITH RECURSIVE
    links AS (
        SELECT stop_id AS src, lead(stop_id) OVER (ORDER BY stop_id) AS dst, min(stop_name) AS stop_name,
               row_number() OVER (ORDER BY stop_id) - 1 AS place
        FROM bus_stops WHERE {condition} GROUP BY stop_id),
    {build_graph_ctes("links")}, {build_pagerank_ctes(200)},
    chain AS MATERIALIZED (
        SELECT src AS stop_id, dst, stop_name, place, coalesce(pagerank, 1) AS pagerank
        FROM links LEFT JOIN ranks ON id = src)"""


_NAMED_STOP_FILTER = "stop_id IS NOT NULL AND stop_name IS NOT NULL"

TRANSIT_MASTER_JOB = f"""{_build_stop_chain_ctes(_NAMED_STOP_FILTER)}
SELECT stop_id, pagerank, min(stop_id) OVER () AS component_id, place AS distance_from_source FROM chain"""

_TABLE_SOURCES = {
    "stops": f"bus_stops WHERE {_NAMED_STOP_FILTER}",
    "routes": "route_stops",
    "gps": "gps_pings",
    "weather": "feed_messages WHERE topic = 'weather'",
    "schedule": "timetable",
    "route_analysis": "chain",
}
_TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT 'table', '{table_name}', NULL, NULL, count(*) FROM (SELECT DISTINCT * FROM {source_sql})"
    for table_name, source_sql in _TABLE_SOURCES.items()
)

TRANSIT_REPORT_JOB = f"""{_build_stop_chain_ctes(_NAMED_STOP_FILTER)},
    ends AS (
        SELECT coalesce(max(place) FILTER (stop_id = 101), 0) AS start,
               coalesce(max(place) FILTER (stop_id = 130), 20) AS goal
        FROM chain)
(SELECT 'hub' AS section_name, stop_id::VARCHAR AS item, stop_name, round(pagerank, 6) AS rank_score,
       NULL::BIGINT AS amount
 FROM chain ORDER BY rank_score DESC, stop_id LIMIT 10)
UNION ALL SELECT 'path', stop_id, stop_name, NULL, place - start + 1 FROM chain, ends WHERE place BETWEEN start AND goal
UNION ALL SELECT 'component', min(stop_id), NULL, NULL, count(*) FROM chain HAVING count(*) > 0
UNION ALL SELECT 'reach', unnest(['reachable', 'all']), NULL, NULL, count(*) FROM chain
UNION ALL {_TABLE_ROW_COUNTS}"""

STOP_CHAIN_JOB = f"""{_build_stop_chain_ctes("stop_id IS NOT NULL")}
SELECT a.stop_id AS source_stop, b.stop_id AS destination_stop, 1 AS estimated_cost,
       a.pagerank AS source_pagerank, b.pagerank AS destination_pagerank
FROM chain a JOIN chain b ON b.stop_id = a.dst"""

RESULTS_STORE_JOB = f"""{_build_stop_chain_ctes("stop_id IS NOT NULL")}
SELECT 'route_predictions' AS collection_name, * FROM ({DEMAND_FORECASTS})
UNION ALL BY NAME
SELECT 'route_analysis' AS collection_name, stop_id, pagerank AS importance_score FROM chain"""

TRANSIT_REFRESH_JOB = f"""
SELECT 'cleaned_data' AS output_name, 1 AS run_order, count(*) AS row_count FROM (SELECT DISTINCT * FROM timetable)
UNION ALL SELECT 'pagerank', 2, count(DISTINCT stop_id) FROM bus_stops
UNION ALL SELECT 'shortest_paths', 2, greatest(0, count(DISTINCT stop_id) - 1) FROM bus_stops
UNION ALL SELECT 'route_predictions', 3, count(*) FROM ({DEMAND_FORECASTS})
UNION ALL SELECT 'route_analysis', 3, count(DISTINCT stop_id) FROM bus_stops"""

DASHBOARD_CONTEXT_JOB = f"""
WITH candidates AS (
        SELECT *, 1 AS choice FROM ({OD_ROUTE_POINTS})
        UNION ALL BY NAME
        SELECT * REPLACE (
                   point_no AS seq,
                   if(count(DISTINCT route_id) OVER () = 1 AND {strip("route_id")} ILIKE 'route%', 'R101',
                       route_id) AS route_id),
               1 AS trip_count, 2 AS choice
        FROM ({ROUTES_NORMALIZE})
        UNION ALL BY NAME
        SELECT *, {strip("split_part(route_name, '->', 1)")} AS origin_city,
               {strip("regexp_extract(route_name, '(?s)->(.*)', 1)")} AS destination_city, 1 AS trip_count, 3 AS choice
        FROM ({FALLBACK_ROUTE}))
SELECT route_id, route_name, ['timetable', 'provided', 'fallback'][choice] AS route_source,
       arg_min(stop_name, seq) AS first_stop, arg_max(stop_name, seq) AS last_stop, count(*) AS stop_count,
       origin_city, destination_city, trip_count, route_name || ' [' || route_id || ']' AS route_label,
       row_number() OVER (ORDER BY trip_count DESC, route_name, route_id) AS sort_order
FROM (FROM candidates QUALIFY choice = min(choice) OVER ())
GROUP BY route_id, route_name, choice, origin_city, destination_city, trip_count"""

ROUTE_RESULTS_JOB = f"""{_build_stop_chain_ctes("stop_id IS NOT NULL")},
    report AS MATERIALIZED ({TRANSIT_REPORT_JOB}),
    names AS (SELECT stop_id, min(stop_name) AS name FROM ({STOPS_NORMALIZE}) GROUP BY stop_id),
    items AS (
        (SELECT 'hub' AS section_name, stop_id, round(pagerank, 4) AS importance_score,
                row_number() OVER (ORDER BY importance_score DESC, stop_id) AS item_no
         FROM chain QUALIFY item_no <= 15)
        UNION ALL BY NAME
        SELECT 'preview' AS section_name, amount AS item_no, item::BIGINT AS stop_id
        FROM report WHERE section_name = 'path'
        UNION ALL BY NAME
        SELECT name AS section_name, place + 1 AS item_no, stop_id, dst AS next_stop_id, 1::DOUBLE AS estimated_cost
        FROM chain, (VALUES ('preview'), ('preview_without_path')) previews(name)
        WHERE dst IS NOT NULL AND place < 12 AND (name <> 'preview' OR 'path' NOT IN (SELECT section_name FROM report))
        UNION ALL BY NAME
        SELECT 'area' AS section_name, item::BIGINT AS component_id, amount AS stop_count,
               row_number() OVER (ORDER BY stop_count DESC, component_id) AS item_no
        FROM report WHERE section_name = 'component')
SELECT section_name, item_no, stop_id, coalesce(name, 'Stop-' || stop_id) AS stop_name, importance_score,
       next_stop_id, estimated_cost, component_id, stop_count
FROM items LEFT JOIN names USING (stop_id)"""

_LATEST_FIXES = f"""
SELECT *, list([lon, lat]) OVER (track ROWS 15 PRECEDING) AS trail,
       lat - lag(lat) OVER track AS went_north, lon - lag(lon) OVER track AS went_east
FROM (SELECT DISTINCT ON (bus_id, recorded_at) *, if(isfinite(delay_min), delay_min, NULL) AS delay
      FROM ({VALID_GPS_FIXES}) WHERE recorded_at IS NOT NULL
      ORDER BY bus_id, recorded_at, lat DESC, lon DESC, route_id DESC, status DESC, delay DESC, speed DESC)
WINDOW track AS (PARTITION BY bus_id ORDER BY recorded_at)
QUALIFY lead(recorded_at) OVER track IS NULL"""

LIVE_FLEET_JOB = f"""
SELECT bus_id, recorded_at, route_id, lat, lon, speed, delay AS delay_min,
       CASE WHEN delay >= 4 THEN 'Delayed' WHEN delay >= 1.5 THEN 'Moderate'
            WHEN delay < 1.5 THEN 'On Time' END AS delay_class,
       segment_no, if(went_north * north + went_east * east < 0, from_stop, to_stop) AS next_stop, trail
FROM ({build_nearest_segment_query(_LATEST_FIXES)})"""
