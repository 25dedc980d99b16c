"""Timestamp parsing and field extraction in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOCAL_TIME = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?"
)
_OFFSET = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"
# Calendar date and time with optional separators, at hour, minute, second or fractional-second precision.
_ISO_8601 = (
    r"\A([0-9]{4})-?([0-9]{2})-?([0-9]{2})[ T]([0-9]{2})(?::?([0-9]{2})(?::?([0-9]{2})(?:[.,]([0-9]++))?)?)?"
    r"(?:Z|([+-][0-9]{2})(?::?([0-9]{2}))?)?\z"
)
_HOUR_SECONDS, _DAY_SECONDS = 3_600, 86_400


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with optional ``T``, fraction and offset (default UTC). Return null if invalid."""
    with_zone = F.when(text.rlike(rf"{_LOCAL_TIME}\z"), F.concat(text, F.lit("Z")))
    return with_zone.when(text.rlike(rf"{_LOCAL_TIME}{_OFFSET}\z"), text).try_cast(
        "timestamp"
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Like :func:`parse_timestamp`, but also accept shorter ISO-8601 formats such as ``20250505T1000+04``."""
    # Omitted fields leave a dangling separator and are then zero-filled.
    expanded = F.regexp_replace(text, _ISO_8601, "$1-$2-$3T$4:$5:$6.$7+$8:$9")
    zero_filled = F.regexp_replace(
        F.regexp_replace(expanded, r"\+(?=[+-])", ""), "(?<=[:.+])(?![0-9])", "00"
    )
    return F.coalesce(
        parse_timestamp(text),
        F.when(text.rlike(_ISO_8601), zero_filled).try_cast("timestamp"),
    )


def utc_hour(timestamp: Column | str) -> Column:
    return F.floor(
        F.pmod(F.unix_seconds(timestamp), F.lit(_DAY_SECONDS)) / _HOUR_SECONDS
    ).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _DAY_SECONDS).cast("int")
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / (_HOUR_SECONDS * 1e6)
