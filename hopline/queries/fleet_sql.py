"""DuckDB SQL for the GPS ping queries."""

from hopline.queries.expressions_sql import haversine_km_sql, strip
from hopline.queries.landing_sql import DEMAND_FORECASTS

_PINGS_WITH_BUS_ID = f"""
FROM (SELECT * REPLACE ({strip("bus_id")} AS bus_id) FROM gps_pings) WHERE bus_id NOT IN ('', 'nan', 'None')"""

VALID_GPS_FIXES = f"""
SELECT * REPLACE (if(isfinite(speed), speed, NULL) AS speed) {_PINGS_WITH_BUS_ID} AND isfinite(lat) AND isfinite(lon)"""

GPS_CLEAN_SPEEDS = f"""
WITH tracks AS (
        SELECT *, {haversine_km_sql("lag(lat) OVER track", "lag(lon) OVER track", "lat", "lon")}
                  / nullif((epoch_us(recorded_at) - epoch_us(lag(recorded_at) OVER track)) / 3.6e9, 0) AS estimate
        FROM ({VALID_GPS_FIXES})
        WINDOW track AS (PARTITION BY bus_id, recorded_at IS NULL ORDER BY recorded_at, lat, lon, speed NULLS LAST))
SELECT bus_id, recorded_at, lat, lon, coalesce(speed, least(estimate, 110)) AS speed, speed IS NULL AS derived
FROM tracks WHERE tracks.speed IS NOT NULL OR estimate IS NOT NULL"""

FLEET_KPIS = f"""
SELECT count(*) AS readings, coalesce(avg(speed), 0) AS avg_speed,
       coalesce(avg(if(speed < 20, 100, 0)), 0) AS slow_share_pct,
       (SELECT coalesce(max(prediction), 0) FROM ({DEMAND_FORECASTS})) AS peak_demand
FROM ({GPS_CLEAN_SPEEDS})"""

HOURLY_SPEED = f"""
SELECT hour(make_timestamp(epoch_us(recorded_at)))::INT AS hour_of_day, count(*) AS readings, avg(speed) AS avg_speed
FROM ({GPS_CLEAN_SPEEDS}) WHERE recorded_at IS NOT NULL GROUP BY hour_of_day"""

SPEED_BANDS = f"""
SELECT band_no, lower_kmh, upper_kmh, count(speed) AS readings
FROM (VALUES (1, 0, 10), (2, 10, 20), (3, 20, 30), (4, 30, 40), (5, 40, 50), (6, 50, 60), (7, 60, 80), (8, 80, 120))
     bands(band_no, lower_kmh, upper_kmh)
LEFT JOIN ({GPS_CLEAN_SPEEDS}) ON speed > lower_kmh AND speed <= upper_kmh OR speed = 0 AND band_no = 1
GROUP BY ALL"""

CONGESTION_GRID = f"""
SELECT floor(100 * lat)::BIGINT AS lat_cell, floor(100 * lon)::BIGINT AS lon_cell, count(*) AS readings,
       sum(66 - least(65, greatest(0, speed))) AS heat
FROM ({GPS_CLEAN_SPEEDS}) GROUP BY ALL"""

SPEED_HISTOGRAM = """
WITH speeds AS (SELECT speed FROM gps_pings WHERE isfinite(speed)),
    bins AS (
        SELECT unnest(range(1, 21))::INT AS bin_no, a - if(a = b, 0.5, 0) AS low, b + if(a = b, 0.5, 0) AS high
        FROM (SELECT min(speed) AS a, max(speed) AS b FROM speeds) WHERE a IS NOT NULL)
SELECT bin_no, low + (bin_no - 1) * (high - low) / 20 AS lower_kmh, low + bin_no * (high - low) / 20 AS upper_kmh,
       count(speed) AS readings
FROM bins LEFT JOIN speeds ON bin_no = least(20, 1 + floor((20 * (speed - low)) / (high - low))) GROUP BY ALL"""

SPEED_TIMELINE = """
SELECT row_number() OVER (ORDER BY recorded_at, bus_id NULLS LAST, speed) AS reading_no, recorded_at, bus_id, speed
FROM gps_pings WHERE recorded_at IS NOT NULL AND isfinite(speed)"""

_BUS_STATUSES = f"""
    SELECT *, CASE WHEN delay_min >= 4 THEN 'Delayed' WHEN delay_min >= 1.5 THEN 'Moderate'
    ELSE 'On Time' END AS delay_class
    {_PINGS_WITH_BUS_ID} AND recorded_at IS NOT NULL AND route_id IS NOT NULL AND isfinite(speed) AND isfinite(delay_min)
    QUALIFY row_number() OVER (PARTITION BY bus_id
        ORDER BY recorded_at DESC, delay_min DESC, speed DESC, route_id DESC) = 1"""

ROUTE_STATUS_MIX = f"""
SELECT route_id, count(*) AS buses, count(*) FILTER (delay_class = 'On Time') AS on_time_buses,
       count(*) FILTER (delay_class = 'Moderate') AS moderate_buses,
       count(*) FILTER (delay_class = 'Delayed') AS delayed_buses,
       100 * (buses - on_time_buses) / buses AS not_on_time_pct, avg(delay_min) AS avg_delay_min,
       avg(speed) AS avg_speed
FROM ({_BUS_STATUSES}) GROUP BY route_id"""

MOST_DELAYED_BUSES = f"""
SELECT route_id, row_number() OVER (PARTITION BY route_id ORDER BY delay_min DESC, speed DESC, bus_id)::INT AS rank_no,
       bus_id, recorded_at, delay_min, speed, delay_class
FROM ({_BUS_STATUSES}) QUALIFY rank_no <= 8"""

NEWEST_POSITIONS = """
SELECT row_number() OVER (ORDER BY recorded_at DESC, bus_id, lat, lon, route_id, status)::INT AS rank_no,
       bus_id, recorded_at, lat, lon, route_id, status
FROM gps_pings QUALIFY rank_no <= 50"""
