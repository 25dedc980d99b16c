"""Shared DuckDB SQL expression builders."""

SPACE = r"\t-\r \x{85}\p{Z}"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{SPACE}]+|[{SPACE}]+$', '', 'g')"


def integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def parse_decimal_sql(expr: str) -> str:
    decimal_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    cast_expr = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{decimal_pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def timestamp(expr: str) -> str:
    datetime_pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    return rf"""try_cast(CASE WHEN regexp_full_match({expr}, '{datetime_pattern}') THEN {expr} || 'Z'
        WHEN regexp_full_match({expr}, '{datetime_pattern}(Z|[+-]\d\d:\d\d)') THEN {expr} END AS TIMESTAMPTZ)"""


def title_case_sql(expr: str) -> str:
    return rf"""coalesce(array_to_string([
        if(regexp_matches({expr}[i - 1], '\pL'), lower({expr}[i]), upper({expr}[i]))
        FOR i IN range(1, length({expr}) + 1)], ''), '')"""


def haversine_km_sql(lat: str, lon: str, to_lat: str, to_lon: str) -> str:
    return f"""2 * 6371 * asin(sqrt(pow(sin(radians({to_lat} - {lat}) / 2), 2)
        + cos(radians({lat})) * cos(radians({to_lat})) * pow(sin(radians({to_lon} - {lon}) / 2), 2)))"""
