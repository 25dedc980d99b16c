"""Messages of the live feed, ``(message_id, topic, payload)``, decoded the same way in batches and streams."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.functions.buses import nullify_missing_bus_id
from hopline.functions.evaluation import evaluate_once
from hopline.functions.numbers import finite_or_null
from hopline.functions.text import strip
from hopline.functions.times import parse_iso_timestamp

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# For each kind of column, the type as which its JSON value is parsed. The number types turn other values into
# null by themselves. The string type would accept anything, so text is parsed as a variant and checked.
_PARSE_TYPES = {
    "text": "variant",
    "time": "variant",
    "bus": "variant",
    "integer": "bigint",
    "number": "double",
}
_CONVERTERS = {
    "time": parse_iso_timestamp,
    "bus": lambda text: nullify_missing_bus_id(strip(text)),
    "number": finite_or_null,
}


@dataclass(frozen=True)
class Topic:
    """``columns`` maps each stored column to its JSON key and kind. ``required`` ones must not be null."""

    name: str
    columns: dict[str, tuple[str, str]]
    required: tuple[str, ...] = ()


GPS = Topic(
    "gps",
    {
        "bus_id": ("bus_id", "bus"),
        "route": ("route", "text"),
        "lat": ("lat", "number"),
        "lon": ("lon", "number"),
        "status": ("status", "text"),
        "recorded_at": ("timestamp", "time"),
    },
    required=("bus_id", "lat", "lon"),
)
WEATHER = Topic(
    "weather",
    {
        "city": ("city", "text"),
        "temperature": ("temperature", "number"),
        "humidity": ("humidity", "number"),
        "weather_condition": ("condition", "text"),
        "recorded_at": ("timestamp", "time"),
    },
)
SCHEDULE = Topic(
    "schedule",
    {
        "route": ("route", "text"),
        "recommended_buses": ("recommended_buses", "integer"),
        "predicted_demand": ("predicted_demand", "integer"),
        "decision": ("decision", "text"),
        "recorded_at": ("timestamp", "time"),
    },
)
TOPICS = {topic.name: topic for topic in (GPS, WEATHER, SCHEDULE)}


def decode(messages: DataFrame, topic: Topic) -> DataFrame:
    """One row per message of the topic: its id, the topic's columns, its ``payload``, and a ``reason`` if rejected."""
    payloads = (
        messages.filter(F.col("topic") == topic.name)
        .select("message_id", "payload")
        .distinct()
    )
    parsed = _with_json_body(
        payloads,
        ", ".join(
            f"{key}: {_PARSE_TYPES[kind]}" for key, kind in topic.columns.values()
        ),
    )
    values, refined = {}, {}
    for name, (key, kind) in topic.columns.items():
        value = F.col("body")[key]
        if _PARSE_TYPES[kind] == "variant":
            value = F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
        values[name] = value
        refined[name] = (
            _CONVERTERS[kind](F.col(name)) if kind in _CONVERTERS else F.col(name)
        )
    reason = F.when(F.col("body").isNull(), "no complete JSON object")
    for name in topic.required:
        reason = reason.when(F.col(name).isNull(), f"no usable {name}")
    decoded = parsed.withColumns(values).select(
        "message_id", evaluate_once(**refined), "payload", "body"
    )
    return decoded.withColumn("reason", reason).drop("body")


def _with_json_body(payloads: DataFrame, fields: str) -> DataFrame:
    """Add ``body``, a struct of the given fields, which is null unless the payload is exactly one JSON object.

    The parser stops after one value and ignores what follows. The payload is therefore put in a list, with its
    own hash behind it: that hash turns up as the second item only if the first was all there is.
    """
    seal = F.xxhash64("payload")
    sealed = F.concat(
        F.lit("["), "payload", F.lit(',{"_seal":'), seal.cast("string"), F.lit("}]")
    )
    parsed = payloads.select(
        "*",
        evaluate_once(
            items=F.from_json(
                sealed, f"array<struct<{fields}, _seal: bigint>>", _STRICT_JSON_OPTIONS
            )
        ),
    )
    return parsed.withColumn(
        "body", F.when(F.get("items", 1)["_seal"] == seal, F.get("items", 0))
    )


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.filter("reason IS NULL").drop("payload", "reason")


def rejected(decoded: DataFrame) -> DataFrame:
    return decoded.filter("reason IS NOT NULL").select(
        "message_id", "reason", "payload"
    )
