"""The stop chain: a synthetic undirected path graph that connects the stops in id order.

Traversing the chain would take one iteration per stop. Instead, all results are computed in closed form
from each stop's position, at the cost of a single sort.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline.operators.graph.pagerank import RESET
from hopline.operators.ordering import with_row_number, with_row_number_and_count

# Sentinel distance written to result files for unreachable stops.
UNREACHABLE = 2**63 - 1


def stop_chain(stops: DataFrame) -> DataFrame:
    """Return ``(stop_id, place, pagerank)`` per distinct stop id, where ``place`` is the 0-based position."""
    chain, length = with_row_number_and_count(
        stops.select("stop_id").dropna().distinct(), ["stop_id"], "place", start=0
    )
    return chain.withColumn("pagerank", _chain_pagerank(F.col("place"), length))


def _chain_pagerank(position: Column, length: int) -> Column:
    """Compute the exact fixed point of PageRank on a path graph.

    An interior stop's contribution to each neighbour satisfies ``2 y[i] = reset + damping (y[i-1] + y[i+1])``.
    The solution is 1/2 plus a term that decays geometrically from each end. The boundary condition,
    ``y[0] = reset + damping y[1]``, determines that term's coefficient.
    """
    if length < 2:
        return F.lit(1.0)
    damping, last = 1 - RESET, length - 1
    decay = (1 - math.sqrt(1 - damping**2)) / damping
    coefficient = (RESET / 2) / (
        1 + decay**last - damping * (decay + decay ** (last - 1))
    )
    degree = F.when(position.isin(0, last), 1).otherwise(2)
    return degree * (
        0.5 + coefficient * (F.pow(decay, position) + F.pow(decay, last - position))
    )


def chain_links(chain: DataFrame) -> DataFrame:
    """Return a unit-cost edge from each stop to the next, with the PageRank of both endpoints."""
    sources = chain.selectExpr(
        "place", "stop_id AS source_stop", "pagerank AS source_pagerank"
    )
    destinations = chain.selectExpr(
        "place - 1 AS place",
        "stop_id AS destination_stop",
        "pagerank AS destination_pagerank",
    )
    return sources.join(destinations, "place").selectExpr(
        "source_stop",
        "destination_stop",
        "1 AS estimated_cost",
        "source_pagerank",
        "destination_pagerank",
    )


def analyse_chain(chain: DataFrame, source: int | None = None) -> DataFrame:
    """Return each stop's PageRank, component and hop distance from ``source`` (default: the smallest id)."""
    is_source = F.col("place") == 0 if source is None else F.col("stop_id") == source
    first_stop, source_position = chain.agg(
        F.min("stop_id"), F.max(F.when(is_source, F.col("place")))
    ).first()
    distance = (
        F.lit(UNREACHABLE)
        if source_position is None
        else F.abs(F.col("place") - source_position)
    )
    return chain.select(
        "stop_id",
        "pagerank",
        F.lit(first_stop).cast("bigint").alias("component_id"),
        distance.alias("distance_from_source"),
    )


def chain_path(
    stops: DataFrame, source: int, target: int, default_length: int = 21
) -> DataFrame:
    """Return the path ``(step, stop_id)`` over the distinct ``stops``; empty if the target precedes the source.

    An unknown source falls back to the first stop, and an unknown target to the last of the first
    ``default_length`` stops in id order.
    """
    stop_ids = stops.select("stop_id")
    known_endpoints = {
        row.stop_id
        for row in stop_ids.filter(F.col("stop_id").isin(source, target)).collect()
    }
    if target not in known_endpoints:
        target = (
            stop_ids.orderBy("stop_id")
            .limit(default_length)
            .agg(F.max("stop_id"))
            .first()[0]
        )
    in_range = F.col("stop_id") <= F.lit(target)
    if source in known_endpoints:
        in_range &= F.col("stop_id") >= source
    return with_row_number(stop_ids.filter(in_range), ["stop_id"], "step").select(
        "step", "stop_id"
    )
