"""Run the nightly transit load and report on its outputs.

The load reads ``raw/`` and writes ``processed/``, ``results/`` and ``serving/``, all under its root directory.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopline.functions.numbers import finite_or_null
from hopline.operators.transit.chain import (
    UNREACHABLE,
    analyse_chain,
    chain_links,
    chain_path,
    stop_chain,
)
from hopline.operators.transit.stops import with_stop_names
from hopline.runtime.parallel import run_concurrently
from hopline.runtime.storage import materialize
from hopline.sources.sinks import ServingStore, write_csv_tables, write_parquet
from hopline.sources.tables import SCHEMAS, find_numeric_column, read_table

# Schemas of the six inputs, applied when an input is read from CSV.
INPUT_SCHEMAS = {
    "stops": SCHEMAS["bus_stops"],
    "routes": SCHEMAS["route_stops"],
    "gps": SCHEMAS["gps_pings"],
    "weather": SCHEMAS["feed_messages"],
    "schedule": SCHEMAS["timetable"],
    "capacity": SCHEMAS["bus_capacity"],
}
# Name and type of the value column that each CSV result contains alongside stop_id.
RESULTS = {
    "pagerank": ("pagerank", "double"),
    "distances": ("distance_from_source", "bigint"),
    "components": ("component_id", "bigint"),
}
EXAMPLE_JOURNEY = (101, 130)
REPORTED_TABLES = ["stops", "routes", "gps", "weather", "schedule", "route_analysis"]


def read_raw_inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read each input from ``<root>/raw/<name>.csv`` or from the CSV or Parquet directory ``<root>/raw/<name>``."""
    return {
        name: read_table(
            spark, f"{root}/raw/{name}.csv", f"{root}/raw/{name}", schema=schema
        )
        for name, schema in INPUT_SCHEMAS.items()
    }


def load_transit(
    inputs: dict[str, DataFrame],
    root: str,
    source_stop: int | None = None,
    update_serving: bool = True,
) -> DataFrame:
    """Deduplicate and write the inputs, analyse the stop chain and return the saved analysis."""
    spark = inputs["stops"].sparkSession
    serving_store = ServingStore(spark, f"{root}/serving")

    def write_table(name: str, df: DataFrame) -> DataFrame:
        saved_df = write_parquet(df, f"{root}/processed/{name}")
        if update_serving:
            serving_store.replace(name, saved_df)
        return saved_df

    def analyse_stops() -> DataFrame:
        chain = stop_chain(write_table("stops", _clean_stops(inputs["stops"])))
        analysis = analyse_chain(chain, source_stop)
        links = chain_links(chain).selectExpr(
            "source_stop AS stop_id", "destination_stop AS next_stop"
        )
        results = {
            name: analysis.select("stop_id", column)
            for name, (column, _) in RESULTS.items()
        }
        return run_concurrently(
            spark,
            lambda: write_table("route_analysis", analysis),
            lambda: write_parquet(links, f"{root}/processed/stop_links"),
            lambda: write_csv_tables(f"{root}/results", **results),
        )[0]

    write_tasks = [
        partial(write_table, name, df.distinct())
        for name, df in inputs.items()
        if name != "stops"
    ]
    return run_concurrently(spark, analyse_stops, *write_tasks)[0]


def _clean_stops(raw_df: DataFrame) -> DataFrame:
    coordinates = {
        name: finite_or_null(find_numeric_column(raw_df, name))
        for name in ("latitude", "longitude")
    }
    return (
        raw_df.dropna(subset=["stop_id", "stop_name"])
        .distinct()
        .withColumns(coordinates)
    )


def transit_report(
    spark: SparkSession,
    root: str,
    num_hubs: int = 10,
    journey: tuple[int, int] = EXAMPLE_JOURNEY,
) -> DataFrame:
    """Report top hubs, an example path, components, reachability and row counts from :func:`load_transit` outputs."""
    ranks, distances, components = (
        spark.read.csv(
            f"{root}/results/{name}",
            f"stop_id bigint, {column} {data_type}",
            header=True,
        )
        for name, (column, data_type) in RESULTS.items()
    )
    tables = {
        name: spark.read.parquet(f"{root}/processed/{name}") for name in REPORTED_TABLES
    }
    top_hubs = (
        ranks.select("stop_id", F.round("pagerank", 6).alias("rank_score"))
        .orderBy(F.desc("rank_score"), "stop_id")
        .limit(num_hubs)
    )
    path = chain_path(ranks, *journey).withColumnRenamed("step", "amount")
    reachability = distances.agg(
        F.count_if(F.col("distance_from_source") < UNREACHABLE).alias("reachable"),
        F.count("*").alias("all"),
    )
    sections = [
        (
            "hub",
            with_stop_names(top_hubs, tables["stops"]).withColumnRenamed(
                "stop_id", "item"
            ),
        ),
        (
            "path",
            with_stop_names(path, tables["stops"]).withColumnRenamed("stop_id", "item"),
        ),
        (
            "component",
            components.groupBy(F.col("component_id").alias("item")).agg(
                F.count("*").alias("amount")
            ),
        ),
        ("reach", reachability.unpivot([], None, "item", "amount")),
        ("table", row_counts(tables).toDF("item", "amount")),
    ]
    section_dfs = [
        df.withColumns(
            {"section_name": F.lit(name), "item": F.col("item").cast("string")}
        )
        for name, df in sections
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), section_dfs
    )
    report = materialize(
        combined_df.select("section_name", "item", "stop_name", "rank_score", "amount")
    )
    _write_report_tables(report, f"{root}/report")
    return report


def _write_report_tables(report: DataFrame, output: str) -> None:
    def select_section(name: str, *columns: str) -> DataFrame:
        return report.filter(F.col("section_name") == name).selectExpr(*columns)

    hubs = select_section("hub", "bigint(item) AS stop_id", "stop_name", "rank_score")
    path = select_section("path", "amount AS step", "item AS stop_id", "stop_name")
    components = select_section(
        "component", "item AS component_id", "amount AS stop_count"
    )
    write_csv_tables(
        output,
        top_hubs=hubs.orderBy(F.desc("rank_score"), "stop_id"),
        example_path=path.orderBy("step"),
        component_sizes=components.orderBy(F.desc("stop_count")),
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Return ``(table_name, row_count)`` for each table. For Parquet, Spark only needs to read the file footers."""
    counts = [
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, counts)
