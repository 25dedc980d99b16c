"""Maintain the persistent geocoding cache and the list of cities without coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.operators.ordering import with_row_number
from hopline.operators.transit.gazetteer import (
    PLACE_COLUMNS,
    known_places,
    locate_cities,
)
from hopline.runtime.parallel import run_concurrently
from hopline.runtime.storage import materialize
from hopline.sources.sinks import write_parquet
from hopline.sources.tables import SCHEMAS, conform_to_schema, read_optional_table


def update_gazetteer(
    routes: DataFrame, folder: str, city_coordinates: DataFrame | None = None
) -> DataFrame:
    """Geocode the cities in the materialized ``routes`` and return every place with its ``place_state``.

    Entries in ``<folder>/cache`` take precedence over the optional ``city_coordinates`` table.
    The cache is append-only, so existing entries are never modified or lost.
    """
    spark = routes.sparkSession
    cache_path = f"{folder}/cache"
    missing_path = f"{folder}/missing"

    def conform_coordinates(df: DataFrame | None) -> DataFrame:
        return conform_to_schema(
            spark, df, SCHEMAS["city_coordinates"], required=["city", "lat", "lon"]
        )

    cache_entries = conform_coordinates(read_optional_table(spark, cache_path))
    cached_places = known_places(cache_entries)
    places = locate_cities(
        routes,
        cached_places.unionByName(
            known_places(conform_coordinates(city_coordinates)).join(
                cached_places, "city", "left_anti"
            )
        ),
    )
    located_places = places.filter("place_state <> 'missing'")

    def append_to_cache() -> None:
        max_entry_no = cache_entries.agg(
            F.coalesce(F.max("entry_no"), F.lit(0))
        ).first()[0]
        new_entries = with_row_number(
            located_places.join(cached_places, "city", "left_anti"),
            ["city"],
            "entry_no",
            start=max_entry_no + 1,
        )
        string_columns = [F.col(name).cast("string") for name in PLACE_COLUMNS]
        new_entries.select("entry_no", *string_columns).write.parquet(
            cache_path, mode="append"
        )

    def update_missing_cities() -> None:
        missing_cities = places.filter("place_state = 'missing'").select("city")
        previously_missing = read_optional_table(spark, missing_path)
        if previously_missing is not None:
            missing_cities = materialize(
                missing_cities.union(
                    previously_missing.join(located_places, "city", "left_anti")
                ).distinct()
            )
        write_parquet(missing_cities, missing_path)

    run_concurrently(spark, append_to_cache, update_missing_cities)
    return places
