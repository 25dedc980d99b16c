"""Normalization of raw place names, transcribed from departure boards, to canonical city names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.functions.evaluation import evaluate_once
from hopline.functions.text import slugify, squeeze, strip, title_case

# Slugs of service labels that appear on departure boards instead of a place name.
SERVICE_LABELS = [
    "ordinary",
    "ord",
    "exp",
    "city volvo",
    "p",
    "t",
    "google",
    "gtttc",
    "b c",
]


def with_canonical_city(
    df: DataFrame, aliases: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    """Add the canonical city name for ``input_col`` as ``output_col``, and its lookup key as ``<output_col>_slug``.

    ``aliases`` has columns ``(spelling, city)``. Nulls and values that are not place names map to an empty string.
    """
    unpunctuated = strip(
        F.regexp_replace(F.coalesce(input_col, F.lit("")), r"[\[\]()_./]", " ")
    )
    cleaned = df.select(
        "*",
        evaluate_once(
            _cleaned=squeeze(F.regexp_replace(unpunctuated, r"-[0-9]++\z", ""))
        ),
    )
    join_key = F.col(f"{output_col}_slug")
    joined = cleaned.withColumn(f"{output_col}_slug", slugify("_cleaned", " ")).join(
        aliases.selectExpr("spelling AS _spelling", "city AS _alias"),
        join_key == F.col("_spelling"),
        "left",
    )
    canonical_name = F.when(join_key.isin("", *SERVICE_LABELS), "").otherwise(
        F.coalesce("_alias", title_case("_cleaned"))
    )
    return joined.select(
        *df.columns, join_key, evaluate_once(**{output_col: canonical_name})
    )


def place_names(timetable: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return ``(raw_name, slug, city, mentions)`` for every distinct origin or destination."""
    mentions = timetable.select(
        F.explode(F.array("origin", "destination")).alias("raw_name")
    ).dropna()
    normalized = with_canonical_city(
        mentions.groupBy("raw_name").agg(F.count("*").alias("mentions")),
        aliases,
        "raw_name",
        "city",
    )
    return normalized.selectExpr("raw_name", "city_slug AS slug", "city", "mentions")
