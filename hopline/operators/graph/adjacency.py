"""Message passing over cached, pre-partitioned adjacency lists for iterative graph algorithms."""

import threading
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline.operators.graph.model import Graph
from hopline.runtime.loops import IterationContext, estimate_partition_count

# Nodes with a higher degree are hubs, whose adjacency lists are split into shards of about this length.
MAX_LIST_LENGTH = 50_000
# Hub ids are broadcast, so on very large graphs the degree threshold is raised to stay within this many hubs.
MAX_HUBS = 4_000_000
# Adjacency lists may be broadcast if they have at most this many entries in total, at 8 bytes each.
MAX_BROADCAST_ARCS = 2_000_000


class NeighbourLists:
    """Adjacency lists: arcs grouped by source node, hash-partitioned and cached while any loop is using them.

    ``ordinary`` holds ``(id, _list)`` for non-hub nodes. Hub lists are sharded across partitions in ``hubs`` as
    ``(id, _shard, _list)`` rows. ``hub_shards`` maps each hub to its shards and is partitioned by hub id.
    """

    def __init__(self, graph: Graph, arcs: DataFrame, partitions: int, hub_degree: int):
        self.payload = [name for name in arcs.columns if name not in ("src", "dst")]
        self.ordinary = self.hubs = self.hub_shards = None
        self._graph = graph
        self._arcs = arcs
        self._hub_degree = hub_degree
        self._store = IterationContext(graph.spark, partitions)
        self._users, self._lock = 0, threading.Lock()

    def open(self) -> None:
        with self._lock:
            if not self._users:
                self._build()
            self._users += 1

    def close(self) -> None:
        with self._lock:
            self._users -= 1
            if not self._users:
                self._store.release(self.ordinary, self.hubs, self.hub_shards)

    def _build(self) -> None:
        graph, save = self._graph, self._store.save
        arcs = self._store.enter(self._arcs).withColumnRenamed("src", "id")
        neighbours = F.collect_list(
            F.struct("dst", *self.payload) if self.payload else "dst"
        )
        if graph.edge_count > self._hub_degree and graph.max_degree > self._hub_degree:
            hubs = F.broadcast(
                graph.nodes.filter(F.col("degree") > self._hub_degree).toDF(
                    "id", "_degree"
                )
            )
            shard = F.pmod(
                F.xxhash64("dst"), F.ceil(F.col("_degree") / MAX_LIST_LENGTH)
            ).alias("_shard")
            self.hubs = save(
                arcs.join(hubs, "id")
                .groupBy("id", shard)
                .agg(neighbours.alias("_list"))
            ).cache()
            self.hub_shards = save(
                self.hubs.select("id", "_shard").repartition("id")
            ).cache()
            arcs = arcs.join(hubs, "id", "left_anti")
        # The trailing null is a sentinel for the node's message to itself.
        self.ordinary = save(
            arcs.groupBy("id").agg(F.array_append(neighbours, None).alias("_list"))
        ).cache()


class Adjacency(IterationContext):
    """Iteration context for graph algorithms. The state has one row per node ``id``, or per ``lane`` and ``id``.

    The state is co-partitioned with the adjacency lists, so each iteration shuffles only its pre-aggregated
    messages. A hub's state is replicated to every shard of its list.

    ``lanes`` is the number of independent computations on the same graph, such as searches from different
    sources, numbered from 0. With multiple lanes and a small enough graph, the lists are broadcast and the
    state is partitioned by lane, so iterations need no shuffle.

    ``arcs`` overrides the graph's arcs; columns other than ``src`` and ``dst`` become the message payload.
    If it is omitted, concurrent loops share their adjacency lists.

    Set ``sparse`` when the state covers few nodes, such as a search frontier. Hash joins then use the state
    as the build side instead of the lists.
    """

    def __init__(
        self,
        graph: Graph,
        lanes: int | None = None,
        arcs: DataFrame | None = None,
        sparse: bool = False,
    ):
        arc_count = 2 * graph.edge_count
        self.keys = ["id"] if lanes is None else ["lane", "id"]
        self._graph, self._sparse = graph, sparse
        self._by_lane = (lanes or 1) > 1 and arc_count <= MAX_BROADCAST_ARCS
        partitions = estimate_partition_count(graph.spark, arc_count * (lanes or 1))
        super().__init__(
            graph.spark, min(partitions, lanes) if self._by_lane else partitions
        )

        layout = self.partitions, (
            arc_count if self._by_lane else max(MAX_LIST_LENGTH, arc_count // MAX_HUBS)
        )
        if arcs is None:
            self._lists = graph.shared(
                layout,
                lambda: NeighbourLists(graph, graph.arcs.drop("weight"), *layout),
            )
        else:
            self._lists = NeighbourLists(graph, arcs, *layout)
        self._lists.open()

    def __exit__(self, *exc_info) -> None:
        self._lists.close()
        super().__exit__(*exc_info)

    @property
    def has_hubs(self) -> bool:
        return self._lists.hubs is not None

    def place(self, state: DataFrame) -> DataFrame:
        """Move ``state`` into the iteration context and apply the partitioning used by all later states."""
        state = self.enter(state)
        return (
            state.repartitionById(self.partitions, "lane")
            if self._by_lane
            else state.repartition(*self.keys)
        )

    def nodes(self) -> DataFrame:
        """Return ``(id, degree)`` for all nodes, for use as an initial state."""
        if not self.has_hubs:
            return self._lists.ordinary.selectExpr(
                "id", "bigint(size(_list) - 1) AS degree"
            )
        return self.place(self._graph.nodes)

    def gather(
        self,
        state: DataFrame,
        senders: str = "true",
        keep: Sequence[str] = (),
        passing: str = "true",
        **aggs: str,
    ) -> DataFrame:
        """Send state rows to neighbours and aggregate each node's incoming messages into its new state.

        Rows matching the SQL predicate ``senders`` are sent to all neighbours; every row is also sent to its
        own node. The SQL aggregates in ``aggs`` can reference the sent row's columns, its ``sender``, and
        ``own``, which flags a node's message to itself. Columns in ``keep`` are preserved, and are null for
        nodes with no previous state. Messages failing the SQL predicate ``passing`` are dropped before the shuffle.
        """
        keep_aggs = {name: f"max({name}) FILTER (WHERE own)" for name in keep}
        return (
            self.inbox(state, senders)
            .filter(passing)
            .groupBy(*self.keys)
            .agg(*_aliased_exprs({**keep_aggs, **aggs}))
        )

    def tally(self, state: DataFrame, by: str, **aggs: str) -> DataFrame:
        """Aggregate messages like :meth:`gather`, but return one row per node and distinct ``by`` value received."""
        messages = self.inbox(state)
        if not self.has_hubs and not self._by_lane:
            # No node receives many messages, so one shuffle serves this aggregation and the caller's next, by node.
            messages = messages.repartition(*self.keys)
        return messages.groupBy(*self.keys, by).agg(*_aliased_exprs(aggs))

    def chain(self, state: DataFrame) -> DataFrame:
        # Steps in the same query plan reuse a single broadcast of the adjacency lists.
        return state if self._by_lane else super().chain(state)

    def inbox(self, state: DataFrame, senders: str = "true") -> DataFrame:
        """Return the messages for :meth:`gather`, keyed by recipient ``id`` but not yet shuffled."""
        lists = self._lists
        columns = [name for name in state.columns if name != "id"]
        if self._sparse and not self._by_lane:
            messages = state.hint("shuffle_hash").join(lists.ordinary, "id", "left")
        else:
            messages = state.join(
                lists.ordinary.hint("broadcast" if self._by_lane else "shuffle_hash"),
                "id",
                "left",
            )
        messages = messages.selectExpr(
            *columns,
            "id AS sender",
            f"explode_outer(if({senders}, _list, NULL)) AS _entry",
        )
        if lists.hubs is not None:
            replicas = (
                state.filter(senders)
                .join(lists.hub_shards.hint("shuffle_hash"), "id")
                .repartition("id", "_shard")
            )
            shard_states = replicas.join(
                lists.hubs.hint("shuffle_hash"), ["id", "_shard"]
            )
            messages = messages.union(
                shard_states.selectExpr(
                    *columns, "id AS sender", "explode(_list) AS _entry"
                )
            )
        receiver = "_entry.dst" if lists.payload else "_entry"
        payload = [f"_entry.{name}" for name in lists.payload]
        return messages.selectExpr(
            "*",
            *payload,
            f"coalesce({receiver}, sender) AS id",
            "_entry IS NULL AS own",
        )


def _aliased_exprs(exprs: dict[str, str]) -> list[Column]:
    return [F.expr(f"{sql} AS {name}") for name, sql in exprs.items()]
