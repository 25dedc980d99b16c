"""DuckDB SQL batch queries that reproduce the output of the streaming jobs."""

from hopline.queries.expressions_sql import strip, timestamp
from hopline.queries.fleet_sql import VALID_GPS_FIXES, GPS_CLEAN_SPEEDS


def _build_json_messages_query(topic: str) -> str:
    return f"""(SELECT DISTINCT message_id, try_cast(payload AS JSON) AS body FROM feed_messages
        WHERE topic = '{topic}' AND json_type(body) = 'OBJECT')"""


def _value(key: str, sql_type: str) -> str:
    json_types = {
        "VARCHAR": ["VARCHAR"],
        "BIGINT": ["BIGINT", "UBIGINT"],
        "DOUBLE": ["BIGINT", "UBIGINT", "DOUBLE"],
    }
    return f"if(json_type(body, '{key}') IN {json_types[sql_type]}, try_cast(body ->> '{key}' AS {sql_type}), NULL)"


_RECORDED_AT_EXPR = f"{timestamp(_value('timestamp', 'VARCHAR'))} AS recorded_at"

STREAM_GPS_INGEST = f"""
SELECT message_id, {strip(_value("bus_id", "VARCHAR"))} AS bus_id, {_value("route", "VARCHAR")} AS route,
       {_value("lat", "DOUBLE")} AS lat, {_value("lon", "DOUBLE")} AS lon, {_value("status", "VARCHAR")} AS status,
       {_RECORDED_AT_EXPR}
FROM {_build_json_messages_query("gps")} WHERE lat IS NOT NULL AND lon IS NOT NULL AND bus_id NOT IN ('', 'nan', 'None')"""

STREAM_WEATHER_INGEST = f"""
SELECT message_id, {_value("city", "VARCHAR")} AS city, {_value("temperature", "DOUBLE")} AS temperature,
       {_value("humidity", "DOUBLE")} AS humidity, {_value("condition", "VARCHAR")} AS weather_condition, {_RECORDED_AT_EXPR}
FROM {_build_json_messages_query("weather")}"""

STREAM_SCHEDULE_INGEST = f"""
SELECT message_id, {_value("route", "VARCHAR")} AS route, {_value("recommended_buses", "BIGINT")} AS recommended_buses,
       {_value("predicted_demand", "BIGINT")} AS predicted_demand, {_value("decision", "VARCHAR")} AS decision,
       {_RECORDED_AT_EXPR}
FROM {_build_json_messages_query("schedule")}"""

STREAM_LATEST_POSITION = f"""
SELECT bus_id, recorded_at, lat, lon, route_id, status FROM ({VALID_GPS_FIXES}) WHERE recorded_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY bus_id ORDER BY recorded_at DESC, lat DESC, lon DESC, route_id DESC, status DESC) = 1"""

STREAM_DERIVED_SPEED = f"FROM ({GPS_CLEAN_SPEEDS}) WHERE recorded_at IS NOT NULL"

STREAM_HOURLY_SPEED = f"""
SELECT to_timestamp(3600 * hour_no) AS window_start, to_timestamp(3600 * (hour_no + 1)) AS window_end,
       count(*) AS readings, avg(speed) AS avg_speed
FROM (SELECT speed, floor(epoch(recorded_at) / 3600) AS hour_no FROM ({VALID_GPS_FIXES}))
WHERE hour_no IS NOT NULL AND speed IS NOT NULL GROUP BY hour_no"""

LATEST_CITY_WEATHER = f"""
SELECT lower(city) AS city_key, * FROM ({STREAM_WEATHER_INGEST}) WHERE city IS NOT NULL AND recorded_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city_key ORDER BY recorded_at DESC, message_id DESC) = 1"""
