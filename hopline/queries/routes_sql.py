"""DuckDB SQL equivalents of the stop and route queries."""

from hopline.queries.expressions_sql import parse_decimal_sql, haversine_km_sql, strip
from hopline.queries.fleet_sql import VALID_GPS_FIXES
from hopline.queries.graph_sql import (
    COMPONENTS_CTE,
    build_distances_cte,
    build_graph_ctes,
    build_pagerank_ctes,
)

STOPS_NORMALIZE = f"""
FROM (SELECT stop_id, coalesce(stop_name, 'Stop-' || stop_id) AS stop_name,
             {parse_decimal_sql(strip("latitude"))} AS latitude, {parse_decimal_sql(strip("longitude"))} AS longitude
      FROM bus_stops)
WHERE stop_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL"""

_ROUTE_POINTS_CTES = f"""
WITH points AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY route_id) AS n,
               row_number() OVER (PARTITION BY route_id
                   ORDER BY seq, stop_name, lat, lon, stop_id, route_name)::INT AS point_no
        FROM route_stops
        WHERE route_id IS NOT NULL AND seq IS NOT NULL AND stop_name IS NOT NULL AND isfinite(lat) AND isfinite(lon)),
    legs AS (
        SELECT a.route_id, a.point_no AS segment_no, a.stop_name AS from_stop, b.stop_name AS to_stop,
               a.lat AS from_lat, a.lon AS from_lon, b.lat AS to_lat, b.lon AS to_lon,
               {haversine_km_sql("a.lat", "a.lon", "b.lat", "b.lon")} AS length_km, a.point_no = a.n AS closing, a.n
        FROM points a JOIN points b ON a.route_id = b.route_id AND b.point_no = a.point_no % a.n + 1)"""

ROUTES_NORMALIZE = f"""{_ROUTE_POINTS_CTES},
    names AS (
        SELECT route_id, coalesce(first(route_name ORDER BY point_no), route_id) AS given,
               arg_min(stop_name, point_no) || ' -> ' || arg_max(stop_name, point_no) AS by_ends
        FROM points GROUP BY route_id)
SELECT route_id, point_no, if({strip("given")} = '' OR given = route_id, by_ends, given) AS route_name,
       seq, stop_name, lat, lon, coalesce(stop_id, try_cast(regexp_extract(stop_name, '[0-9]+') AS BIGINT)) AS stop_id,
       {strip("split_part(given, '->', 1)")} AS origin_city,
       {strip("regexp_extract(given, '(?s)->(.*)', 1)")} AS destination_city
FROM points JOIN names USING (route_id)"""

ROUTE_CATALOG = f"""
SELECT route_id, route_name, origin_city, destination_city, arg_min(stop_name, point_no) AS first_stop,
       arg_max(stop_name, point_no) AS last_stop, count(*) AS stop_count,
       route_name || ' [' || route_id || ']' AS route_label,
       row_number() OVER (ORDER BY route_name, route_id) AS sort_order
FROM ({ROUTES_NORMALIZE}) GROUP BY route_id, route_name, origin_city, destination_city"""

STOP_CATALOG_FROM_ROUTES = f"""{_ROUTE_POINTS_CTES}
SELECT row_number() OVER (ORDER BY min(place)) AS stop_id, stop_name, lat AS latitude, lon AS longitude
FROM (SELECT *, row_number() OVER (ORDER BY route_id, point_no) AS place FROM points) GROUP BY stop_name, lat, lon"""

FALLBACK_ROUTE = f"""
WITH stops AS (SELECT DISTINCT ON (stop_id) * FROM ({STOPS_NORMALIZE})
    ORDER BY stop_id, stop_name, latitude, longitude),
    visits AS (
        SELECT stop_id, min(place) AS place
        FROM (SELECT stop_id, row_number() OVER (ORDER BY route_id, seq, stop_id) AS place
              FROM route_stops SEMI JOIN stops USING (stop_id) WHERE route_id IS NOT NULL AND seq IS NOT NULL)
        GROUP BY stop_id QUALIFY count(*) OVER () >= 2),
    route AS (
        SELECT stop_id, row_number() OVER (ORDER BY place NULLS LAST, stop_id) AS seq, stop_name,
               latitude AS lat, longitude AS lon
        FROM stops LEFT JOIN visits USING (stop_id))
SELECT *, 'R101' AS route_id, arg_min(stop_name, seq) OVER () || ' -> ' || arg_max(stop_name, seq) OVER () AS route_name
FROM route"""

CIRCULAR_ROUTES = f"""
WITH ring AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY stop_id, stop_name, latitude, longitude) - 1 AS place
        FROM ({STOPS_NORMALIZE})),
    routes AS (
        SELECT n, least(10, n) AS w, greatest(4, w - 3) AS v, unnest(range(greatest(8, ceil(n / 9)::BIGINT))) AS r
        FROM (SELECT count(*) AS n FROM ring) WHERE n >= 4),
    runs AS (
        SELECT r, if(r % 2 = 1, list_reverse(places), places) AS run
        FROM (SELECT r, [(9 * r + i) % n FOR i IN range(w - r % (w - v + 1))] AS places FROM routes))
SELECT 'R' || (201 + r) AS route_id, seq,
       arg_min(stop_name, seq) OVER route || ' -> ' || arg_max(stop_name, seq) OVER route AS route_name,
       stop_id, stop_name, latitude AS lat, longitude AS lon
FROM (SELECT r, unnest(run) AS place, generate_subscripts(run, 1)::INT AS seq FROM runs) JOIN ring USING (place)
WINDOW route AS (PARTITION BY r)"""

ROUTE_SEGMENTS = f"{_ROUTE_POINTS_CTES} SELECT * EXCLUDE (n) FROM legs WHERE n >= 2"

ROUTE_GEOMETRY = f"""{_ROUTE_POINTS_CTES},
    shapes AS (
        SELECT route_id, list([lon, lat] ORDER BY point_no) AS path,
               greatest(max(lat) - min(lat), max(lon) - min(lon)) AS span
        FROM points GROUP BY route_id)
SELECT route_id, coalesce(sum(length_km) FILTER (NOT closing), 0) AS length_km, sum(length_km) AS loop_km,
       CASE WHEN span > 6 THEN 5.2 WHEN span > 4 THEN 5.8 WHEN span > 2 THEN 6.6 WHEN span > 1 THEN 7.4
            WHEN span > 0.5 THEN 8.4 WHEN span > 0.2 THEN 9.8 WHEN span > 0.1 THEN 11
            ELSE 12.2 END::DOUBLE AS zoom, path
FROM legs JOIN shapes USING (route_id) GROUP BY route_id, span, path"""

ROUTE_DENSIFY = f"""{_ROUTE_POINTS_CTES}
SELECT route_id, 24 * (segment_no - 1) + step AS point_no, from_lat + (to_lat - from_lat) * (step / 24) AS lat,
       from_lon + (to_lon - from_lon) * (step / 24) AS lon, least(segment_no, n - 1)::INT AS next_stop_idx
FROM legs, range(24) steps(step) WHERE n >= 2 AND (NOT closing OR step = 0)"""

FLEET_ALLOCATION = f"""{_ROUTE_POINTS_CTES},
    shares AS (
        SELECT route_id, row_number() OVER (ORDER BY route_id) AS route_no, count(*) OVER () AS r,
               b // r + (route_no <= b % r)::INT AS buses
        FROM points, (SELECT count(DISTINCT bus_id) AS b FROM bus_capacity) WHERE point_no = 2)
SELECT route_id, route_no, buses,
       if(buses > 0, 101 + sum(buses) OVER (ORDER BY route_no) - buses, NULL)::BIGINT AS first_bus_number
FROM shares"""

ROUTE_EXCERPTS = f"""{_ROUTE_POINTS_CTES},
    steps AS MATERIALIZED (
        SELECT p.*, s.point_no - 1 AS start_index, step::INT AS step_no
        FROM points s JOIN range(1, 13) r(step) ON step <= s.n AND (s.n > 12 OR s.point_no = 1)
        JOIN points p ON p.route_id = s.route_id AND p.point_no = (s.point_no + step - 2) % s.n + 1)
SELECT route_id, start_index, a.step_no, a.point_no, a.stop_name, a.lat, a.lon,
       sum({haversine_km_sql("a.lat", "a.lon", "b.lat", "b.lon")}) OVER (PARTITION BY route_id, start_index) AS loop_km
FROM steps a JOIN steps b USING (route_id, start_index) WHERE b.step_no = a.step_no % least(a.n, 12) + 1"""


def build_nearest_segment_query(fixes_query: str) -> str:
    """Build SQL that joins each GPS fix to the nearest segment of its route, with nulls if there is none."""
    return f"""
    SELECT *, to_lat - from_lat AS north, to_lon - from_lon AS east,
           ((lat - from_lat) * north + (lon - from_lon) * east) / nullif(north * north + east * east, 0) AS ahead,
           least(1, greatest(0, ahead)) AS along,
           round(sqrt((from_lat + along * north - lat) ** 2 + (from_lon + along * east - lon) ** 2), 9) AS gap
    FROM (SELECT *, row_number() OVER () AS fix FROM ({fixes_query}))
    LEFT JOIN (FROM ({ROUTE_SEGMENTS}) WHERE NOT closing) USING (route_id)
    QUALIFY row_number() OVER (PARTITION BY fix ORDER BY gap, segment_no) = 1"""


SEGMENT_CONGESTION = f"""
SELECT route_id, segment_no, from_stop, to_stop, count(speed) AS readings,
       round(1 - avg(least(65, greatest(0, speed))) FILTER (speed IS NOT NULL) / 65, 12) AS congestion,
       CASE WHEN congestion < 0.35 THEN 'Low' WHEN congestion < 0.7 THEN 'Medium'
            WHEN congestion >= 0.7 THEN 'High' END AS traffic
FROM ({ROUTE_SEGMENTS}) legs LEFT JOIN ({build_nearest_segment_query(VALID_GPS_FIXES)}) USING (route_id, segment_no, from_stop, to_stop)
WHERE NOT legs.closing GROUP BY route_id, segment_no, from_stop, to_stop"""

ROUTE_TRAFFIC_MIX = f"""
SELECT route_id, count(*) FILTER (traffic = 'Low') AS low_legs, count(*) FILTER (traffic = 'Medium') AS medium_legs,
       count(*) FILTER (traffic = 'High') AS high_legs, count(*) - count(traffic) AS unmeasured_legs
FROM ({SEGMENT_CONGESTION}) GROUP BY route_id"""

_ROUTE_NETWORK_CTES = f"""WITH RECURSIVE
    rides AS (
        SELECT stop_id AS src, lead(stop_id) OVER (PARTITION BY route_id ORDER BY seq, stop_id) AS dst
        FROM route_stops WHERE route_id IS NOT NULL AND seq IS NOT NULL AND stop_id IS NOT NULL),
    {build_graph_ctes("rides")}, {build_distances_cte("FROM nodes ORDER BY id LIMIT 1")},
    names AS (
        SELECT id, coalesce(min(stop_name), 'Stop-' || id) AS stop_name
        FROM nodes LEFT JOIN bus_stops ON stop_id = id GROUP BY id)"""

ROUTE_NETWORK_ANALYSIS = f"""{_ROUTE_NETWORK_CTES}, {build_pagerank_ctes(200)}, {COMPONENTS_CTE}
SELECT id AS stop_id, stop_name, degree, pagerank, component AS component_id, hops::BIGINT AS distance_from_source
FROM nodes JOIN names USING (id) JOIN ranks USING (id) JOIN components USING (id) LEFT JOIN distances USING (id)"""

ROUTE_SHORTEST_PATH = f"""{_ROUTE_NETWORK_CTES},
    way_back(id, hops) AS (
        (SELECT id, hops FROM distances ORDER BY hops DESC, id LIMIT 1)
        UNION ALL
        SELECT min(d.id), d.hops FROM way_back w JOIN arcs ON src = w.id
        JOIN distances d ON d.id = dst AND d.hops = w.hops - 1 GROUP BY d.hops)
SELECT hops + 1 AS step_no, id AS stop_id, stop_name FROM way_back JOIN names USING (id)"""
