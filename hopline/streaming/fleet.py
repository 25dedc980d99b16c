"""Tables updated incrementally from the GPS ping stream. Late-arriving data is never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hopline.operators.fleet.live import latest_positions
from hopline.operators.fleet.readings import FIX_COLUMNS, clean_fixes, speed_since
from hopline.operators.ordering import with_sequence_context
from hopline.runtime.parallel import run_concurrently
from hopline.runtime.storage import (
    materialize,
    materialize_with_metrics,
    temporary_tables,
)
from hopline.streaming.stores import ChangeLog, append_batch, read_table_or_empty

_POSITION_SCHEMA = "recorded_at timestamp, lat double, lon double"
_SPEEDS_SCHEMA = f"bus_id string, {_POSITION_SCHEMA}, speed double"


def _open_positions_table(store: str) -> ChangeLog:
    return ChangeLog(
        f"{store}/table",
        f"bus_id string, {_POSITION_SCHEMA}, route_id string, status string",
        ["bus_id"],
    )


def track_positions(pings: DataFrame, store: str) -> DataStreamWriter:
    """Upsert each bus's latest GPS fix into the store for :func:`stored_positions`. State is one row per bus."""
    return _build_upsert_writer(
        latest_positions(clean_fixes(pings)), store, _open_positions_table(store)
    )


def stored_positions(spark: SparkSession, store: str) -> DataFrame:
    return _open_positions_table(store).read(spark)


def _open_hourly_speed_table(store: str) -> ChangeLog:
    schema = "window_start timestamp, window_end timestamp, readings bigint, avg_speed double"
    return ChangeLog(f"{store}/table", schema, ["window_start"])


def track_hourly_speed(pings: DataFrame, store: str) -> DataStreamWriter:
    """Upsert the average reported speed per UTC hour into the store for :func:`stored_hourly_speed`.

    State grows by only 24 rows a day, so no watermark is needed and late data is still included.
    """
    by_hour = (
        clean_fixes(pings)
        .filter("speed IS NOT NULL")
        .groupBy(F.window("recorded_at", "1 hour"))
    )
    aggregates = by_hour.agg(
        F.count("*").alias("readings"), F.avg("speed").alias("avg_speed")
    )
    hourly_speeds = aggregates.selectExpr(
        "window.start AS window_start",
        "window.end AS window_end",
        "readings",
        "avg_speed",
    )
    return _build_upsert_writer(hourly_speeds, store, _open_hourly_speed_table(store))


def stored_hourly_speed(spark: SparkSession, store: str) -> DataFrame:
    return _open_hourly_speed_table(store).read(spark)


def _build_upsert_writer(
    aggregates: DataFrame, store: str, table: ChangeLog
) -> DataStreamWriter:
    writer = aggregates.writeStream.outputMode("update")
    return writer.option("checkpointLocation", f"{store}/checkpoint").foreachBatch(
        table.upsert
    )


def _open_instants_table(store: str) -> ChangeLog:
    """Open the instants table, which has one row per ``(bus_id, recorded_at)``.

    Among fixes with the same key, only the first in sort order can get a derived ``speed``; ``lat``, ``lon`` and
    ``unreported`` describe that fix. ``last`` is the instant's last fix, and ``before`` is the previous instant's.
    """
    schema = f"{_SPEEDS_SCHEMA}, unreported boolean, last struct<{_POSITION_SCHEMA}>, before struct<{_POSITION_SCHEMA}>"
    return ChangeLog(f"{store}/instants", schema, ["recorded_at", "bus_id"])


def track_speeds(pings: DataFrame, store: str) -> DataStreamWriter:
    """Write each GPS fix's reported or derived speed to the store; :func:`stored_speeds` reads them as one table.

    A late fix changes the next fix's derived speed, so each batch upserts its own instants and their successors.
    History is read only from the batch's earliest timestamp onward: each stored instant includes its predecessor,
    however old, and a fix with no successor takes its predecessor from the bus's latest stored fix.
    """
    instants = _open_instants_table(store)
    latest_fixes = ChangeLog(
        f"{store}/track_ends",
        f"bus_id string, last struct<{_POSITION_SCHEMA}>",
        ["bus_id"],
    )

    @temporary_tables()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        new_fixes, metrics = materialize_with_metrics(
            batch_df, earliest=F.min(F.unix_micros("recorded_at"))
        )
        candidates = new_fixes.selectExpr(
            "bus_id",
            "struct(recorded_at, lat, lon) AS last",
            "struct(lat, lon, speed IS NULL AS unreported) AS first",
            "true AS touched",
        )
        if batch_id > 0:
            earliest_per_bus = materialize(
                new_fixes.groupBy("bus_id").agg(F.min("recorded_at").alias("since"))
            )
            min_event_time = F.timestamp_micros(
                F.lit(metrics["earliest"]).cast("bigint")
            )
            recent_instants = instants.versions(spark, batch_id).filter(
                F.col("recorded_at") >= min_event_time
            )
            bus_history = materialize(
                recent_instants.join(earliest_per_bus, "bus_id").filter(
                    "recorded_at >= since"
                )
            )
            for stored_df in (
                bus_history.selectExpr(
                    "bus_id", "last", "struct(lat, lon, unreported) AS first"
                ),
                bus_history.filter("before IS NOT NULL").selectExpr(
                    "bus_id", "before AS last"
                ),
                latest_fixes.versions(spark, batch_id).join(
                    earliest_per_bus, "bus_id", "left_semi"
                ),
            ):
                candidates = candidates.unionByName(stored_df, allowMissingColumns=True)
        updates = materialize(_get_affected_instants(candidates))
        run_concurrently(
            spark,
            lambda: append_batch(
                new_fixes.filter("speed IS NOT NULL"), f"{store}/reported", batch_id
            ),
            lambda: instants.upsert(updates, batch_id),
            lambda: latest_fixes.upsert(updates.filter("ends_track"), batch_id),
        )

    timestamped_fixes = (
        clean_fixes(pings).filter("recorded_at IS NOT NULL").select(*FIX_COLUMNS)
    )
    return timestamped_fixes.writeStream.option(
        "checkpointLocation", f"{store}/checkpoint"
    ).foreachBatch(process_batch)


def _get_affected_instants(candidates: DataFrame) -> DataFrame:
    """Merge new and stored rows per instant, then recompute the ``touched`` instants and their immediate successors."""
    by_instant = candidates.groupBy(
        "bus_id", F.col("last.recorded_at").alias("recorded_at")
    )
    merged = by_instant.agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("touched").alias("new"),
    )
    tracks = with_sequence_context(
        materialize(merged), "bus_id", ["recorded_at"], carry=["last", "new"]
    )
    affected = tracks.filter("new OR before.new").selectExpr(
        "bus_id",
        "recorded_at",
        "first.*",
        "last",
        "before.last AS before",
        "after IS NULL AS ends_track",
    )
    return affected.withColumn(
        "speed", F.when(F.col("unreported"), speed_since(F.col("before")))
    )


def stored_speeds(spark: SparkSession, store: str) -> DataFrame:
    reported = read_table_or_empty(spark, f"{store}/reported", _SPEEDS_SCHEMA).select(
        *FIX_COLUMNS, F.lit(False).alias("derived")
    )
    return reported.union(
        _open_instants_table(store)
        .read(spark)
        .filter("speed IS NOT NULL")
        .select(*FIX_COLUMNS, F.lit(True))
    )
