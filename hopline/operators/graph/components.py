"""Connected components of a whole graph or of many subgraphs at once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.operators.graph.adjacency import Adjacency
from hopline.operators.graph.model import Graph, with_endpoint_attribute
from hopline.operators.groups import with_group_totals
from hopline.runtime.storage import materialize

# Propagation iterations between convergence checks. A small-world graph converges within their sum.
PROPAGATION_STRIDES = (8, 4, 4, 4)
# Number of nested subgraphs that get a bit in the bigint core mask. Any further ones are solved without a core.
_CORE_BITS = 62


def connected_components(graph: Graph) -> DataFrame:
    """Return ``(id, component, component_size)``, identifying each component by its smallest node id."""
    return _with_component_ids(graph, component_labels(graph))


def component_shares(graph: Graph) -> DataFrame:
    """Like :func:`connected_components`, adding ``component_share``, the component's fraction of all nodes."""
    labels = component_labels(graph)
    node_count = labels.agg(F.count("*")).scalar()
    return _with_component_ids(graph, labels).withColumn(
        "component_share", F.col("component_size") / node_count
    )


def _with_component_ids(graph: Graph, labels: DataFrame) -> DataFrame:
    aggregations = {"component": (F.min, "id"), "component_size": (F.sum, F.lit(1))}
    return with_group_totals(
        labels, "label", aggregations, at_most=graph.edge_count + 1
    ).drop("label")


def component_sizes(graph: Graph) -> DataFrame:
    """Return one ``(component, size)`` row per component."""
    sizes = (
        component_labels(graph)
        .groupBy("label")
        .agg(F.min("id").alias("component"), F.count("*").alias("size"))
    )
    return sizes.drop("label")


def largest_component_sizes(
    graph: Graph, members: DataFrame, lanes: int
) -> dict[int, int]:
    """Return the largest component size per lane, where ``members`` defines each subgraph as ``(lane, id)`` rows."""
    sizes = component_labels(graph, members, lanes).groupBy("lane", "label").count()
    return dict.fromkeys(range(lanes), 0) | dict(
        sizes.groupBy("lane").max("count").collect()
    )


def largest_nested_component_sizes(
    graph: Graph, nodes: DataFrame, steps: int
) -> list[int]:
    """Return the largest component size at each step. A node ``(id, last_step)`` is present through ``last_step``.

    A single bitmask propagation, with one bit per step, marks a core: the nodes reached from that step's
    highest-degree node. A converged core with at least half of the step's nodes is the largest component.
    Any other core is contracted to a single node, and only the edges outside it are searched.
    """
    cores = _propagate_core_masks(graph, nodes.filter("last_step >= 0"))
    nodes_by_step = cores.selectExpr(
        "explode(sequence(0, last_step)) AS step", "core", "fresh"
    )
    agg_exprs = (
        "count(*) AS nodes",
        f"count_if({_has_step('core')}) AS core",
        f"any({_has_step('fresh')}) AS growing",
    )
    core_sizes = [0] * steps
    largest_sizes = [0] * steps
    unresolved_steps = []
    for stats in nodes_by_step.groupBy("step").agg(*map(F.expr, agg_exprs)).collect():
        core_sizes[stats.step], largest_sizes[stats.step] = stats.core, max(
            1, stats.core
        )
        if stats.growing or 2 * stats.core < stats.nodes:
            unresolved_steps.append(stats.step)
    if not unresolved_steps:
        return largest_sizes

    # Give every node a separate id per step, and contract each core to a single negative id.
    endpoint_exprs = [
        f"if({_has_step(f'{endpoint}.core')}, -1, {endpoint}.number) * {steps} + step"
        for endpoint in ("src_node", "dst_node")
    ]
    remaining_nodes = cores.filter(F.col("last_step") >= min(unresolved_steps))
    edges = with_endpoint_attribute(
        graph.edges,
        remaining_nodes.selectExpr("id", "struct(number, last_step, core) AS node"),
        "node",
    )
    edges_by_step = edges.withColumn("step", F.explode(F.lit(sorted(unresolved_steps))))
    contracted_edges = edges_by_step.filter(
        "step <= least(src_node.last_step, dst_node.last_step)"
    ).selectExpr(*endpoint_exprs)
    labels = component_labels(Graph.from_pairs(contracted_edges.toDF("src", "dst")))
    sizes = labels.groupBy(F.expr(f"pmod(id, {steps}) AS step"), "label").agg(
        F.expr("count_if(id >= 0) AS size"), F.expr("any(id < 0) AS with_core")
    )
    for step, has_core, size in (
        sizes.groupBy("step", "with_core").max("size").collect()
    ):
        largest_sizes[step] = max(
            largest_sizes[step], size + has_core * core_sizes[step]
        )
    return largest_sizes


def _has_step(mask: str) -> str:
    return f"getbit({mask}, least(step, {_CORE_BITS})) = 1"


def _propagate_core_masks(graph: Graph, nodes: DataFrame) -> DataFrame:
    """Add a unique ``number`` and bitmasks of the steps where the node is in the ``core`` or new to it (``fresh``)."""
    top_degree_nodes = (
        nodes.join(graph.nodes, "id")
        .groupBy("last_step")
        .agg(F.expr("max(struct(degree, id)) AS best"))
    )
    seed_candidates = top_degree_nodes.selectExpr(
        f"explode(sequence(0, least(last_step, {_CORE_BITS - 1}))) AS step", "best"
    )
    seeds = seed_candidates.groupBy("step").agg(F.expr("max(best).id AS id"))
    seed_masks = seeds.groupBy("id").agg(F.expr("bit_or(shiftleft(1L, step)) AS core"))
    initial_state = materialize(
        nodes.join(F.broadcast(seed_masks), "id", "left")
        .fillna(0)
        .withColumn("fresh", F.col("core"))
    )
    received_mask = f"(heard & (shiftleft(1L, least(last_step + 1, {_CORE_BITS})) - 1))"
    with Adjacency(graph) as adjacency:

        def propagate_masks(state: DataFrame) -> DataFrame:
            merged = adjacency.gather(
                state, "fresh <> 0", ["last_step", "core"], heard="bit_or(core)"
            )
            return merged.filter("last_step IS NOT NULL").selectExpr(
                "id",
                "last_step",
                f"{received_mask} & ~core AS fresh",
                f"{received_mask} AS core",
            )

        state = adjacency.place(initial_state)
        for iterations in PROPAGATION_STRIDES:
            state, metrics = adjacency.advance(
                state,
                propagate_masks,
                iterations,
                moving=F.expr("count_if(fresh <> 0)"),
            )
            if not metrics["moving"]:
                break
        return adjacency.result(
            state.withColumn("number", F.monotonically_increasing_id())
        )


def component_labels(
    graph: Graph, members: DataFrame | None = None, lanes: int | None = None
) -> DataFrame:
    """Assign each node an arbitrary ``label`` that uniquely identifies its component.

    Nodes start with random labels and propagate the minimum along the edges. If convergence is slow, as on a path
    graph, each region with the same label is contracted to a node and the much smaller graph is solved recursively.
    The number of iterations is therefore logarithmic in the diameter.
    """
    with Adjacency(graph, lanes) as adjacency:

        def propagate_min_label(state: DataFrame) -> DataFrame:
            label_decreased = "min(label) < max(label) FILTER (WHERE own)"
            # Non-member nodes have no state row of their own, so their fresh flag is null and they are dropped.
            return adjacency.gather(
                state, "fresh", label="min(label)", fresh=label_decreased
            ).filter("fresh IS NOT NULL")

        # On a single bigint xxhash64 is a bijection, so the labels are random yet distinct.
        if members is None:
            state = adjacency.nodes().selectExpr(
                "id", "xxhash64(bigint(id)) AS label", "true AS fresh"
            )
        else:
            label_sql = "xxhash64(monotonically_increasing_id()) AS label"
            state = adjacency.save(
                adjacency.place(members).selectExpr("*", label_sql, "true AS fresh")
            )
        for iterations in PROPAGATION_STRIDES:
            state, metrics = adjacency.advance(
                state, propagate_min_label, iterations, moving=F.count_if("fresh")
            )
            if not metrics["moving"]:
                return adjacency.result(state.drop("fresh"))
        regions = adjacency.result(state)
    return _merge_regions(graph, regions)


def _merge_regions(graph: Graph, regions: DataFrame) -> DataFrame:
    """Merge adjacent regions after partial propagation. Every boundary edge has a newly relabelled endpoint."""
    lane_cols = ["lane"] if "lane" in regions.columns else []
    frontier = regions.filter("fresh").selectExpr(
        *lane_cols, "id AS src", "label AS near"
    )
    dst_labels = regions.selectExpr(*lane_cols, "id AS dst", "label AS far")
    boundary_edges = (
        graph.arcs.join(frontier, "src")
        .join(dst_labels, [*lane_cols, "dst"])
        .selectExpr("near AS src", "far AS dst")
    )
    contracted = Graph.from_pairs(boundary_edges)
    if not contracted.edge_count:
        return regions.drop("fresh")
    label_mapping = materialize(
        connected_components(contracted).selectExpr("id AS label", "component")
    )
    return regions.join(label_mapping, "label", "left").selectExpr(
        *lane_cols, "id", "coalesce(component, label) AS label"
    )
