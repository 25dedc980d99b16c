"""Read Parquet and CSV tables, handling missing columns and inconsistent column names."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from hopline.functions.numbers import parse_decimal
from hopline.functions.text import strip
from hopline.functions.times import parse_timestamp
from hopline.runtime import files
from hopline.runtime.storage import create_small_dataframe

log = logging.getLogger(__name__)

# DDL schemas of the input tables.
SCHEMAS = {
    "social_edges": "src bigint, dst bigint",
    "edge_lines": "file_name string, line_no bigint, line string",
    "engine_runs": (
        "run_id bigint, engine_name string, dataset_file string, "
        "summary array<struct<metric string, metric_value string>>, "
        "timings array<struct<stage string, time_seconds string>>, top_nodes array<string>, log_text string"
    ),
    "embeddings": "vec_id bigint, embedding array<float>",
    "csv_lines": "file_path string, line_no bigint, line string",
    "bus_stops": "stop_id bigint, stop_name string, latitude string, longitude string",
    "route_stops": (
        "route_id string, route_name string, seq int, stop_name string, lat double, lon double, stop_id bigint"
    ),
    "bus_capacity": "bus_id string, bus_type string, seating_capacity int",
    "timetable": (
        "trip_id string, origin string, destination string, service_type string, brand_class string, via string, "
        "departure_time string, source_doc string, batch_id string"
    ),
    "gps_pings": (
        "bus_id string, recorded_at timestamp, lat double, lon double, speed double, route_id string, status string, "
        "delay_min double"
    ),
    "feed_messages": "message_id bigint, topic string, payload string",
    "city_coordinates": "entry_no bigint, city string, lat string, lon string, display_name string, lookup_text string",
    "place_aliases": "spelling string, city string",
}

# Standard CSV. Using a nullValue that never occurs makes an empty field null and a quoted "" an empty string.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "\0",
    "enforceSchema": False,
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive work if the input partitions would leave at least half the cores idle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Read a CSV file with a header, or a directory of such files.

    Columns in ``schema`` are cast to their declared types (null if invalid); the rest remain strings. Without
    a schema, Spark infers the types in an extra pass. ``multi_line`` allows line breaks in quoted fields,
    but makes files non-splittable, so each is read by a single task.
    """
    df = spark.read.csv(
        path, inferSchema=schema is None, multiLine=multi_line, **_CSV_OPTIONS
    )
    if schema is None:
        return df
    types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }

    def cast_column(header: str) -> Column:
        name = header.strip().lower()
        if name not in types:
            return _quoted_column(header)
        if types[name] == "timestamp":
            return parse_timestamp(strip(_quoted_column(header))).alias(name)
        return _quoted_column(header).try_cast(types[name]).alias(name)

    return df.select(*map(cast_column, df.columns))


def read_optional_table(
    spark: SparkSession, *paths: str | None, schema: str | None = None
) -> DataFrame | None:
    """Read the Parquet or CSV table at the first path that contains one, or return None if none does."""
    for path in filter(None, paths):
        file_name = files.find_first_data_file(spark, path)
        if file_name:
            is_parquet = file_name.endswith(".parquet") or path.endswith(".parquet")
            return (
                spark.read.parquet(path)
                if is_parquet
                else read_csv(spark, path, schema)
            )
        log.warning("No table at %s", path)
    return None


def read_table(
    spark: SparkSession, *paths: str, schema: str | None = None
) -> DataFrame:
    """Like :func:`read_optional_table`, but raise ``FileNotFoundError`` if no table is found."""
    df = read_optional_table(spark, *paths, schema=schema)
    if df is None:
        raise FileNotFoundError(f"No Parquet or CSV files at {' or '.join(paths)}")
    return df


def conform_to_schema(
    spark: SparkSession, df: DataFrame | None, schema: str, required: Sequence[str]
) -> DataFrame:
    """Select and cast the columns in ``schema``, filling missing ones with null.

    Return an empty DataFrame if ``df`` is None or lacks a ``required`` column.
    """
    if df is None or any(find_column(df, name) is None for name in required):
        return create_small_dataframe(spark, [], schema)
    columns = []
    for field in StructType.fromDDL(schema):
        column = find_column(df, field.name)
        columns.append(
            (F.lit(None) if column is None else column)
            .try_cast(field.dataType)
            .alias(field.name)
        )
    return df.select(*columns)


def find_column(df: DataFrame, *names: str) -> Column | None:
    """Return the column for the first lowercase name that matches, ignoring header case and surrounding whitespace."""
    headers = {header.strip().lower(): header for header in reversed(df.columns)}
    return next(
        (_quoted_column(headers[name]) for name in names if name in headers), None
    )


def find_numeric_column(df: DataFrame, *names: str) -> Column | None:
    """Like :func:`find_column`, but cast to double. Strings are trimmed and parsed strictly."""
    column = find_column(df, *names)
    if column is None:
        return None
    is_string = isinstance(df.select(column).schema[0].dataType, StringType)
    return parse_decimal(strip(column)) if is_string else column.cast("double")


def _quoted_column(header: str) -> Column:
    return F.col("`" + header.replace("`", "``") + "`")
