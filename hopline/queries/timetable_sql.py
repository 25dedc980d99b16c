"""DuckDB SQL equivalents of the timetable queries."""

from hopline.operators.transit.places import SERVICE_LABELS
from hopline.queries.expressions_sql import (
    SPACE,
    parse_decimal_sql,
    strip,
    title_case_sql,
)

PLACE_NAMES_NORMALIZE = f"""
WITH spaced AS (
        SELECT raw_name, {strip("translate(raw_name, '[]()_./', '       ')")} AS bare, count(*) AS mentions
        FROM (SELECT unnest([origin, destination]) AS raw_name FROM timetable) WHERE raw_name IS NOT NULL
        GROUP BY raw_name),
    cleaned AS (
        SELECT *, trim(regexp_replace(regexp_replace(bare, '-[0-9]+$', ''), '[{SPACE}]+', ' ', 'g'), ' ') AS name,
               trim(regexp_replace(lower(name), '[^a-z0-9]+', ' ', 'g')) AS slug
        FROM spaced)
SELECT raw_name, slug, if(slug = '' OR slug IN {SERVICE_LABELS}, '', coalesce(a.city, {title_case_sql("name")})) AS city,
       mentions
FROM cleaned LEFT JOIN place_aliases a ON spelling = slug"""

OD_TRIP_COUNTS = f"""
WITH names AS MATERIALIZED ({PLACE_NAMES_NORMALIZE}),
    counted AS (
        SELECT o.city AS origin_city, d.city AS destination_city, o.city || ' -> ' || d.city AS route_name,
               count(*) AS trip_count
        FROM timetable JOIN names o ON o.raw_name = origin JOIN names d ON d.raw_name = destination
        WHERE length(o.city) >= 2 AND length(d.city) >= 2 AND o.city <> d.city GROUP BY ALL)
SELECT origin_city, destination_city, 'OD-' || upper(sha1(route_name)[1:8]) AS route_id, route_name, trip_count,
       row_number() OVER (ORDER BY trip_count DESC, origin_city, destination_city) AS route_no
FROM counted"""

_LOCATION_ESTIMATE_CTES = "".join(
    f"""
    located_{hop} AS MATERIALIZED (
        FROM located_{hop - 1}
        UNION ALL
        SELECT p.city, round(avg(lat) + radius * sin(angle), 6), round(avg(lon) + radius * cos(angle), 6),
               p.city || ' (approximate)', 'synthetic-neighbor-fallback', 'estimated'
        FROM partners p JOIN located_{hop - 1} l ON l.city = partner
        WHERE p.city NOT IN (SELECT city FROM located_{hop - 1}) GROUP BY p.city, radius, angle),"""
    for hop in (1, 2, 3)
)

_PLACES_CTES = f"""
WITH routes AS MATERIALIZED ({OD_TRIP_COUNTS}),
    partners AS (
        SELECT *, ('0x' || sha1(city)[1:8])::BIGINT AS h, radians(h % 360) AS angle,
               0.06 + 0.01 * (h // 256 % 8) AS radius
        FROM (SELECT origin_city AS city, destination_city AS partner FROM routes
              UNION SELECT destination_city, origin_city FROM routes)),
    entries AS (
        SELECT * REPLACE ({strip("city")} AS city, {parse_decimal_sql(strip("lat"))} AS lat, {parse_decimal_sql(strip("lon"))} AS lon)
        FROM city_coordinates),
    located_0 AS MATERIALIZED (
        SELECT city, lat, lon, coalesce(display_name, city) AS display_name, coalesce(lookup_text, city) AS lookup_text,
               'known' AS place_state
        FROM entries WHERE city <> '' AND lat IS NOT NULL AND lon IS NOT NULL
        QUALIFY entry_no = min(entry_no) OVER (PARTITION BY city)),
    {_LOCATION_ESTIMATE_CTES}
    places AS (
        FROM located_3 UNION ALL BY NAME
        SELECT DISTINCT city, 'missing' AS place_state FROM partners ANTI JOIN located_3 USING (city))"""

GAZETTEER_UPSERT_JOB = f"{_PLACES_CTES} FROM places"

OD_ROUTE_POINTS = f"""{_PLACES_CTES},
    lines AS (
        SELECT r.*, o.lat AS lat_1, o.lon AS lon_1, d.lat AS lat_3, d.lon AS lon_3, lat_3 - lat_1 AS a,
               lon_3 - lon_1 AS b,
               sqrt(a * a + b * b) AS span, least(0.35, greatest(0.05, 0.12 * span)) * if(route_no % 2 = 1, -1, 1) AS s
        FROM routes r JOIN located_3 o ON o.city = origin_city JOIN located_3 d ON d.city = destination_city)
SELECT route_no, seq, route_id, route_name, 10 * route_no + seq AS stop_id,
       [origin_city, origin_city || ' Corridor', destination_city][seq] AS stop_name,
       [lat_1, (lat_1 + lat_3) / 2 - if(span = 0, 0, s * b / span), lat_3][seq] AS lat,
       [lon_1, (lon_1 + lon_3) / 2 + if(span = 0, 0, s * a / span), lon_3][seq] AS lon,
       origin_city, destination_city, trip_count
FROM lines, (VALUES (1), (2), (3)) points(seq)"""

ROUTE_SEARCH = f"""
WITH routes AS MATERIALIZED ({OD_TRIP_COUNTS}),
    flagged AS (
        SELECT * EXCLUDE (route_no),
               origin_city = (SELECT origin_city FROM routes GROUP BY 1 ORDER BY sum(trip_count) DESC, 1 LIMIT 1)
               AND regexp_matches(concat_ws(' ', route_name, route_id, destination_city), 'vorn|mesk', 'i') AS matched
        FROM routes)
FROM flagged WHERE matched OR NOT EXISTS (FROM flagged WHERE matched)"""

TIMETABLE_DEDUP_JOB = "SELECT DISTINCT * FROM timetable"

TIMETABLE_AUDIT_JOB = """
SELECT batch_id, count(*) AS rows_in, count(DISTINCT trip) AS rows_out,
       count(DISTINCT (origin, destination)) FILTER (origin IS NOT NULL AND destination IS NOT NULL) AS unique_od_pairs,
       count(DISTINCT service_type) FILTER (service_type <> '') AS unique_services
FROM timetable trip GROUP BY batch_id"""
