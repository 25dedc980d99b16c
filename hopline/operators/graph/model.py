"""The undirected graph model used by all graph operators."""

import threading
from collections.abc import Callable, Hashable
from contextvars import copy_context
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopline.functions.draws import random_sort_key
from hopline.operators.ordering import first_rows, with_row_number
from hopline.runtime.storage import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)


class Graph:
    """A simple undirected graph whose nodes are the endpoints of its edges.

    ``edges`` is a materialized table with one row ``(src, dst, weight)`` per edge, ``src < dst``. Tables
    that several operators need are computed lazily and cached.
    """

    def __init__(self, edges: DataFrame):
        self.spark: SparkSession = edges.sparkSession
        self.edges, self.edge_count = materialize_with_count(edges)
        self._shared: dict[str, Any] = {}
        self._lock = threading.RLock()
        # Cached tables must live as long as the edges, regardless of which temporary table scope first requests them.
        self._context = copy_context()

    @classmethod
    def from_pairs(cls, pairs: DataFrame, weight: Column | None = None) -> Self:
        """Build a graph from ``(src, dst)`` rows, dropping null endpoints and self-loops.

        ``weight`` aggregates all rows for an edge, in either direction, and defaults to the row count.
        """
        endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
            "dst"
        )
        weight = F.count("*") if weight is None else weight
        return cls(
            pairs.filter("src <> dst")
            .groupBy(*endpoints)
            .agg(weight.cast("bigint").alias("weight"))
        )

    @property
    def arcs(self) -> DataFrame:
        """Every edge in both directions: ``(src, dst, weight)``."""
        return self.edges.selectExpr(
            "stack(2, src, dst, dst, src) AS (src, dst)", "weight"
        )

    @property
    def nodes(self) -> DataFrame:
        """Every node with its number of neighbours: ``(id, degree)``."""
        return self._node_table()[0]

    @property
    def node_count(self) -> int:
        return self._node_table()[1]["nodes"]

    @property
    def max_degree(self) -> int:
        return self._node_table()[1]["max_degree"] or 0

    @property
    def node_places(self) -> DataFrame:
        """Every node with its 0-based index in id order: ``(id, place)``."""
        return self.shared(
            "places",
            lambda: with_row_number(self.nodes.select("id"), ["id"], "place", start=0),
        )

    def with_degrees(self, pairs: DataFrame) -> DataFrame:
        """Add ``src_degree`` and ``dst_degree`` to node pairs."""
        return with_endpoint_attribute(pairs, self.nodes, "degree")

    def sample_nodes(self, count: int, seed: int) -> DataFrame:
        """Return a deterministic random sample of ``count`` nodes."""
        return first_rows(self.nodes, [random_sort_key(seed, "id")], count)

    def sample_size(self, fraction: float) -> int:
        """Return ``fraction`` of the node count, rounded down, with a minimum of 1."""
        return max(1, int(round(self.node_count * fraction, 6)))

    def best_connected(self, count: int) -> DataFrame:
        """Return the ``count`` highest-degree nodes, breaking ties by smallest id."""
        return first_rows(self.nodes, [F.desc("degree"), "id"], count)

    def shared(self, key: Hashable, build: Callable[[], Any]) -> Any:
        """Return the cached value for ``key``, calling ``build`` to compute it on first access."""
        with self._lock:
            if key not in self._shared:
                self._shared[key] = self._context.copy().run(build)
            return self._shared[key]

    def _node_table(self) -> tuple[DataFrame, dict]:
        def build():
            degrees = self.arcs.groupBy(F.col("src").alias("id")).agg(
                F.count("*").alias("degree")
            )
            return materialize_with_metrics(
                degrees, nodes=F.count("*"), max_degree=F.max("degree")
            )

        return self.shared("nodes", build)


def distinct_directed_edges(pairs: DataFrame) -> DataFrame:
    """Deduplicate ``(src, dst)`` rows, preserving direction and dropping null endpoints and self-loops."""
    return materialize(pairs.filter("src <> dst").select("src", "dst").distinct())


def with_endpoint_attribute(
    pairs: DataFrame, nodes: DataFrame, column: str, how: str = "inner"
) -> DataFrame:
    """Join a node column onto pairs as ``src_<column>`` and ``dst_<column>``.

    ``nodes`` should be materialized so that Spark can split join partitions skewed by high-degree nodes.
    """
    joined = pairs
    for endpoint in ("src", "dst"):
        joined = joined.join(
            nodes.selectExpr(f"id AS {endpoint}", f"{column} AS {endpoint}_{column}"),
            endpoint,
            how,
        )
    return joined.select(*pairs.columns, f"src_{column}", f"dst_{column}")
