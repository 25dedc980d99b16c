"""Parse a landing folder of CSV files with differing headers, given as ``(file_path, line_no, line)`` rows.

Spark's CSV reader applies one header to all files. Here each file's header is parsed once and joined to
its lines, so any number of schemas can be read in one pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopline.functions.evaluation import evaluate_once
from hopline.functions.numbers import parse_decimal, parse_integer
from hopline.functions.text import strip
from hopline.functions.times import parse_timestamp
from hopline.runtime.storage import materialize
from hopline.sources.lines import read_lines

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of all CSV files at or below ``path``."""
    return read_lines(spark, path, "*.csv", "file_path")


def filter_csv_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("file_path").endswith(".csv"))


def _split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Return null if a quote is unclosed or misplaced."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields = F.transform(
        F.regexp_extract_all(
            F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
        ),
        unquote,
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), fields
    )


def _unwrap_quoted_line(fields: Column) -> Column:
    """Split a line that parsed as a single field because the exporter quoted the whole line."""
    return F.when(
        F.col("wrapped") & (F.size(fields) == 1), F.split(fields[0], ",")
    ).otherwise(fields)


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return ``(file_path, wrapped, headers)`` for each file with a parseable header."""
    fields = F.col("fields")
    return (
        filter_csv_lines(lines)
        .filter("line_no = 1 AND line <> ''")
        .select("file_path", evaluate_once(fields=_split_fields(F.col("line"))))
        .filter(fields.isNotNull())
        .withColumn("wrapped", (F.size(fields) == 1) & fields[0].contains(","))
        .select(
            "file_path",
            "wrapped",
            F.transform(_unwrap_quoted_line(fields), strip).alias("headers"),
        )
    )


def _parse_data_lines(
    lines: DataFrame, headers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join data lines to their file's header, adding the parsed ``fields`` and a ``reason`` for rejected lines."""
    # Materializing the headers gives Spark size statistics: it broadcasts them if small and shuffles otherwise.
    data_lines = (
        filter_csv_lines(lines)
        .filter("line_no <> 1 AND line <> ''")
        .join(materialize(headers), "file_path", how)
    )
    parsed = data_lines.select(
        "*", evaluate_once(fields=_split_fields(F.col("line")))
    ).withColumn("fields", _unwrap_quoted_line(F.col("fields")))
    reason = (
        F.when(F.col("headers").isNull(), "no readable header")
        .when(F.col("fields").isNull(), "unclosed or misplaced quote")
        .when(F.size("fields") > F.size("headers"), "more fields than the header")
    )
    return parsed.withColumn("reason", reason)


def records(lines: DataFrame) -> DataFrame:
    """Parse valid data lines into ``(file_path, line_no, headers, cells)``. Empty and missing fields become null."""
    cells = F.zip_with("fields", "headers", lambda field, _: F.when(field != "", field))
    return (
        _parse_data_lines(lines, _parse_headers(lines))
        .filter("reason IS NULL")
        .select("file_path", "line_no", "headers", cells.alias("cells"))
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return ``(file_path, line_no, reason, line)`` for the non-empty data lines that :func:`records` rejects."""
    return (
        _parse_data_lines(lines, _parse_headers(lines), "left")
        .filter("reason IS NOT NULL")
        .select("file_path", "line_no", "reason", "line")
    )


def select_columns(
    lines: DataFrame, positions: dict[str, Column], required: Sequence[str]
) -> DataFrame:
    """Select one string column per entry in ``positions`` from the files that have all ``required`` columns.

    ``positions`` maps each name to an expression for its 1-based index in ``headers`` (0 or null if absent).
    """
    headers = _parse_headers(lines).withColumns(
        {f"{name}_at": index.cast("int") for name, index in positions.items()}
    )
    for name in required:
        headers = headers.filter(F.col(f"{name}_at") > 0)
    cells = {
        name: F.nullif(F.get("fields", F.col(f"{name}_at") - 1), F.lit(""))
        for name in positions
    }
    return (
        _parse_data_lines(lines, headers)
        .filter("reason IS NULL")
        .select("file_path", "line_no", evaluate_once(**cells))
    )


def first_header_position(name: str) -> Column:
    """Return the 1-based position of the first header that equals ``name`` when lowercased."""
    return F.array_position(
        F.transform("headers", lambda header: F.lower(header)), name
    )


def last_header_position(name: str) -> Column:
    """Return the 1-based position of the last header that equals ``name`` when lowercased."""
    return F.array_max(
        F.transform(
            "headers", lambda header, index: F.when(F.lower(header) == name, index + 1)
        )
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double, timestamp or string) that fits each column of each file."""
    cells = records(lines).select(
        "file_path",
        "headers",
        F.posexplode(F.transform("cells", strip)).alias("index", "cell"),
    )
    cell = F.col("cell")
    cell_type = (
        F.when(parse_integer(cell).isNotNull(), "bigint")
        .when(parse_decimal(cell).isNotNull(), "double")
        .when(parse_timestamp(cell).isNotNull(), "timestamp")
        .when(cell != "", "string")
    )
    by_column = cells.withColumn("kind", cell_type).groupBy(
        "file_path",
        F.expr("index + 1 AS column_no"),
        F.expr("headers[index] AS column_name"),
    )

    def all_types_in(*type_names: str) -> Column:
        return F.bool_and(F.col("kind").isin(*type_names))

    inferred = (
        F.when(all_types_in("bigint"), "bigint")
        .when(all_types_in("bigint", "double"), "double")
        .when(all_types_in("timestamp"), "timestamp")
    )
    return by_column.agg(
        F.count("kind").alias("filled_cells"),
        inferred.otherwise("string").alias("inferred_type"),
    )
