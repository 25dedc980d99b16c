"""Exact top-k link suggestions per node by Adamic-Adar score, without enumerating all pairs of a hub's neighbours.

A neighbourhood (the ``circle`` column) is the set of common neighbours of some given nodes. Small neighbourhoods
are compared pairwise. In a large one, each node is paired only with the members with the smallest ids, which outrank
any other member that has no further common neighbour with it. A member that does have one also appears in a narrower
neighbourhood, and neighbourhoods are refined until all are small.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.operators.graph.model import Graph, with_endpoint_attribute
from hopline.operators.ordering import with_sequence_context, top_per_group
from hopline.runtime.loops import union_all
from hopline.runtime.storage import materialize, materialize_with_metrics

# Maximum neighbourhood size for a full pairwise comparison. A node with more neighbours is a hub.
SMALL_NEIGHBOURHOOD_SIZE = 64


def link_suggestions(graph: Graph, count: int = 10) -> DataFrame:
    """Return ``(id, suggested_id, rank_no, common_neighbors, adamic_adar)`` for each node's top ``count`` candidates.

    Candidates are all nodes two hops away, ranked by score rounded to 9 decimals, breaking ties by smallest id.
    """
    # Use a decimal so that sums are order-independent and both directions of a pair get the same score.
    weight_sql = "CAST(1 / ln(degree) AS decimal(18, 17)) AS weight"
    neighbour_weights = graph.nodes.filter("degree > 1").selectExpr(
        "id AS dst", "degree", weight_sql
    )
    weighted_arcs = materialize(
        graph.arcs.drop("weight")
        .join(neighbour_weights, "dst")
        .withColumnRenamed("src", "id")
    )
    hub_arcs_by_node = weighted_arcs.filter(
        F.col("degree") > SMALL_NEIGHBOURHOOD_SIZE
    ).groupBy("id")
    hubs = materialize(
        hub_arcs_by_node.agg(F.collect_list(F.struct("dst", "weight")).alias("hubs"))
    )

    candidate_dfs = []
    members = weighted_arcs.selectExpr(
        "string(dst) AS circle", "dst AS last", "id", "weight"
    )
    while True:
        ranked_members = with_sequence_context(
            members, "circle", ["id"], carry=["id"]
        ).select(*members.columns, "position", "length")
        neighbourhoods, metrics = materialize_with_metrics(
            ranked_members.filter("length > 1"), largest=F.max("length")
        )
        candidate_dfs.append(_weighted_candidate_pairs(graph, neighbourhoods, count))
        if (metrics["largest"] or 0) <= SMALL_NEIGHBOURHOOD_SIZE:
            break
        large_neighbourhoods = neighbourhoods.filter(
            F.col("length") > SMALL_NEIGHBOURHOOD_SIZE
        ).join(hubs, "id")
        refined = large_neighbourhoods.withColumn("hub", F.explode("hubs.dst")).filter(
            "hub > last"
        )
        members = refined.selectExpr(
            "concat(circle, ',', hub) AS circle",
            "hub AS last",
            "id",
            "CAST(NULL AS decimal(18, 17)) AS weight",
        )

    pairs = (
        union_all(candidate_dfs)
        .groupBy("src", "dst")
        .agg(F.count("weight").alias("others"), F.sum("weight").alias("sum"))
    )
    unlinked_pairs = with_endpoint_attribute(
        pairs.join(graph.arcs, ["src", "dst"], "left_anti"), hubs, "hubs", "left"
    )
    score_sql = "aggregate(common, nvl(sum, 0)::decimal(28, 17), (total, hub) -> (total + hub.weight)::decimal(28, 17))"
    scored = unlinked_pairs.withColumn(
        "common", F.expr("nvl(array_intersect(src_hubs, dst_hubs), array())")
    ).selectExpr(
        "src AS id",
        "dst AS suggested_id",
        "others + size(common) AS common_neighbors",
        f"double({score_sql}) AS adamic_adar",
    )
    top_suggestions = top_per_group(
        scored, ["id"], [F.round("adamic_adar", 9).desc(), "suggested_id"], count
    )
    return top_suggestions.select(
        "id", "suggested_id", "rank_no", "common_neighbors", "adamic_adar"
    )


def _weighted_candidate_pairs(
    graph: Graph, neighbourhoods: DataFrame, count: int
) -> DataFrame:
    """Return candidate pairs ``(src, dst, weight)``; only small, unrefined neighbourhoods contribute a weight."""
    # This limit leaves at least ``count`` candidates after excluding the node itself and its neighbours.
    limit_sql = f"if(length <= {SMALL_NEIGHBOURHOOD_SIZE}, length, least(length, {count + 1} + degree))"
    sources = neighbourhoods.join(graph.nodes, "id").selectExpr(
        "circle",
        f"explode(sequence(1, {limit_sql})) AS position",
        "id AS src",
        f"if(length <= {SMALL_NEIGHBOURHOOD_SIZE}, weight, NULL) AS weight",
    )
    destinations = neighbourhoods.selectExpr("circle", "position", "id AS dst")
    return (
        sources.join(destinations, ["circle", "position"])
        .filter("src <> dst")
        .select("src", "dst", "weight")
    )
