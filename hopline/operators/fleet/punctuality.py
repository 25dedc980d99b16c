"""Punctuality metrics based on the latest report from each bus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.functions.buses import ON_TIME, delay_class
from hopline.functions.numbers import is_finite
from hopline.operators.fleet.readings import identified
from hopline.operators.ordering import top_per_group


def latest_bus_states(pings: DataFrame) -> DataFrame:
    """Return the latest complete report for each bus, with its ``delay_class``.

    Uses an aggregation so that buses with many reports do not cause data skew.
    """
    reports = identified(
        pings.dropna(subset=["recorded_at", "route_id"]).filter(
            is_finite("speed") & is_finite("delay_min")
        )
    )
    latest = reports.groupBy("bus_id").agg(
        F.max(F.struct("recorded_at", "delay_min", "speed", "route_id")).alias("state")
    )
    return latest.select(
        "bus_id", "state.*", delay_class(F.col("state.delay_min")).alias("delay_class")
    )


def route_status_summary(states: DataFrame) -> DataFrame:
    """Summarise each route: bus counts by delay class, percentage not on time, and mean delay and speed."""
    delay_class_col = F.col("delay_class")
    return states.groupBy("route_id").agg(
        F.count("*").alias("buses"),
        F.count_if(delay_class_col == ON_TIME).alias("on_time_buses"),
        F.count_if(delay_class_col == "Moderate").alias("moderate_buses"),
        F.count_if(delay_class_col == "Delayed").alias("delayed_buses"),
        (100 * F.count_if(delay_class_col != ON_TIME) / F.count("*")).alias(
            "not_on_time_pct"
        ),
        F.avg("delay_min").alias("avg_delay_min"),
        F.avg("speed").alias("avg_speed"),
    )


def most_delayed(states: DataFrame, top_k: int = 8) -> DataFrame:
    """Return the ``top_k`` most delayed buses on each route, ranked from 1."""
    ranked = top_per_group(
        states, ["route_id"], [F.desc("delay_min"), F.desc("speed"), "bus_id"], top_k
    )
    return ranked.select(
        "route_id",
        "rank_no",
        "bus_id",
        "recorded_at",
        "delay_min",
        "speed",
        "delay_class",
    )
