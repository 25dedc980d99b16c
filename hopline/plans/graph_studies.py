"""In-depth graph studies. Each writes CSV results to its own directory and returns its main result table."""

import logging
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopline.operators.communities import measures
from hopline.operators.communities.labels import label_propagation
from hopline.operators.communities.louvain import local_communities, renumbered
from hopline.operators.embeddings.clustering import best_grouping, groupings
from hopline.operators.embeddings.projection import principal_coordinates
from hopline.operators.embeddings.similarity import most_similar
from hopline.operators.embeddings.skipgram import skip_gram
from hopline.operators.embeddings.walks import biased_walks
from hopline.operators.graph import views
from hopline.operators.graph.betweenness import betweenness
from hopline.operators.graph.centrality import (
    closeness,
    eigenvector_centrality,
    influence_scores,
)
from hopline.operators.graph.cores import core_numbers
from hopline.operators.graph.degrees import degree_distribution
from hopline.operators.graph.model import Graph
from hopline.operators.graph.triangles import structural_holes
from hopline.operators.groups import group_sizes
from hopline.operators.links.features import link_features
from hopline.operators.links.models import compare_classifiers, likeliest_links
from hopline.operators.links.pairs import training_pairs, unlinked_pairs
from hopline.operators.resilience.cascade import cascade_failure
from hopline.operators.resilience.health import network_health
from hopline.operators.resilience.removal import removal_curves
from hopline.operators.resilience.vulnerability import node_vulnerability
from hopline.runtime.parallel import run_concurrently
from hopline.runtime.storage import materialize, create_small_dataframe
from hopline.sources.sinks import write_csv_tables, write_parquet
from hopline.sources.tables import read_optional_table

log = logging.getLogger(__name__)

# Paths of the results read by downstream studies, relative to the upstream study's output directory.
ASSIGNMENT, INFLUENCE = "assignment", "influence"
EXPORTED_DIMENSIONS = 32


def run_centrality_study(
    graph: Graph,
    output: str,
    betweenness_share: float = 0.05,
    closeness_share: float = 0.10,
) -> DataFrame:
    """Combine five centrality measures into an influence score; also write core numbers and structural holes."""
    (closeness_scores, betweenness_scores), eigenvector_scores, cores, holes = (
        run_concurrently(
            graph.spark,
            # Run these two sequentially: each traversal can use the entire per-batch disk budget.
            lambda: (
                closeness(graph, closeness_share),
                betweenness(graph, betweenness_share),
            ),
            lambda: eigenvector_centrality(graph),
            lambda: core_numbers(graph),
            lambda: structural_holes(graph),
        )
    )
    scores = influence_scores(
        graph.nodes, betweenness_scores, closeness_scores, eigenvector_scores, cores
    )
    shell_sizes = group_sizes(cores, "coreness").orderBy("coreness")
    write_csv_tables(
        output,
        **{INFLUENCE: scores},
        core_numbers=cores,
        core_sizes=shell_sizes,
        structural_holes=holes,
    )
    return scores


def run_community_study(graph: Graph, output: str) -> DataFrame:
    """Detect communities by optimising modularity and write their members, profiles, bridge nodes and similar pairs."""
    partition = local_communities(graph)
    for pass_stats in partition.passes:
        log.info("Pass %d: %d communities, modularity %.6f", *astuple(pass_stats))
    members = materialize(renumbered(partition.members))
    assignment = members.toDF("node_id", "community_id", "community_size").withColumn(
        "modularity", F.lit(partition.modularity)
    )
    passes = create_small_dataframe(
        graph.spark,
        map(astuple, partition.passes),
        "pass_no int, communities bigint, modularity double",
    )
    write_csv_tables(
        output,
        **{ASSIGNMENT: assignment},
        passes=passes.coalesce(1),
        profiles=measures.community_profiles(graph, members),
        bridge_nodes=measures.bridge_nodes(graph, members).withColumn(
            "connects_to", F.to_json("connects_to")
        ),
        similar_communities=measures.community_similarity(graph, members).orderBy(
            F.desc("jaccard")
        ),
    )
    return assignment


def run_link_prediction_study(
    graph: Graph,
    output: str,
    communities: DataFrame | None = None,
    num_candidates: int = 5000,
    seed: int = 42,
) -> DataFrame:
    """Train link classifiers, save the best model and write its most probable links.

    Predictions are made on ``num_candidates`` random unlinked pairs.
    If ``communities`` is not provided, it is computed with label propagation.
    """
    labelled_pairs, candidate_pairs, communities = run_concurrently(
        graph.spark,
        lambda: training_pairs(graph, seed=seed),
        lambda: unlinked_pairs(graph, num_candidates, seed),
        lambda: label_propagation(graph) if communities is None else communities,
    )
    pairs = materialize(
        labelled_pairs.unionByName(candidate_pairs, allowMissingColumns=True)
    )
    features = link_features(graph, pairs.select("src", "dst").distinct(), communities)
    pair_features = materialize(pairs.join(features, ["src", "dst"]))
    model_comparison = compare_classifiers(
        pair_features.filter("label IS NOT NULL"), seed
    )
    for row in model_comparison.report.collect():
        log.info("Held-out AUC of %s: %.4f", row.model_name, row.auc)
    predictions, _ = run_concurrently(
        graph.spark,
        lambda: materialize(
            likeliest_links(
                model_comparison.best,
                pair_features.filter("label IS NULL").drop("label"),
            )
        ),
        lambda: model_comparison.best.write().overwrite().save(f"{output}/model"),
    )
    scores = model_comparison.report.withColumn(
        "importances", F.to_json("importances")
    ).coalesce(1)
    write_csv_tables(output, predicted_links=predictions, model_scores=scores)
    return predictions


def run_resilience_study(graph: Graph, output: str) -> DataFrame:
    """Write baseline network health, removal curves, a cascading failure simulation and per-node vulnerability."""
    curves, baseline, cascade, vulnerability = run_concurrently(
        graph.spark,
        lambda: removal_curves(graph),
        lambda: network_health(graph),
        lambda: cascade_failure(graph),
        lambda: node_vulnerability(graph),
    )
    log.info("Intact network: %s", baseline.first().asDict())
    for final_step in cascade.tail(1):
        log.info("End of the cascade: %s", final_step.asDict())
    write_csv_tables(
        output,
        removal_curves=curves.coalesce(1),
        baseline=baseline,
        cascade=cascade.coalesce(1),
        vulnerability=vulnerability,
    )
    return curves


def run_cluster_study(vectors: DataFrame, output: str, seed: int = 42) -> DataFrame:
    """Cluster ``(vec_id, embedding)`` rows and write the silhouette score per k and cluster sizes for the best k."""
    spark = vectors.sparkSession
    clusterings = groupings(vectors, seed=seed)
    best = best_grouping(clusterings)
    silhouettes = [(clustering.k, clustering.silhouette) for clustering in clusterings]
    sizes = best.sizes if best else []
    log.info(
        "Silhouette by number of clusters: %s; sizes of the best: %s",
        dict(silhouettes),
        sizes,
    )
    write_csv_tables(
        output,
        silhouettes=create_small_dataframe(
            spark, silhouettes, "k int, silhouette double"
        ).coalesce(1),
        cluster_sizes=create_small_dataframe(
            spark, enumerate(sizes), "cluster_id int, size bigint"
        ).coalesce(1),
    )
    if best is None:
        return create_small_dataframe(
            spark, [], "vec_id bigint, cluster_id int, best_k int, silhouette double"
        )
    return best.members.select(
        "vec_id",
        "cluster_id",
        F.lit(best.k).alias("best_k"),
        F.lit(best.silhouette).alias("silhouette"),
    )


def run_embedding_study(graph: Graph, output: str, seed: int = 42) -> DataFrame:
    """Train node embeddings, cluster them and project them to 2D. The model is saved as a Parquet table."""
    model = write_parquet(
        skip_gram(biased_walks(graph, seed=seed), seed=seed), f"{output}/model"
    )
    vectors = model.selectExpr("node_id AS vec_id", "embedding")
    clusters, projection, similar_nodes = run_concurrently(
        graph.spark,
        lambda: run_cluster_study(vectors, output, seed),
        lambda: principal_coordinates(vectors, min_vectors=2),
        lambda: most_similar(vectors),
    )
    # Fall back to a single cluster if the graph is too small for every candidate k.
    nodes = projection.join(clusters, "vec_id", "left").selectExpr(
        "vec_id AS node_id",
        "coalesce(cluster_id, 0) AS cluster_id",
        "x",
        "y",
        "embedding",
    )
    nodes = materialize(nodes)
    embedding_exprs = [
        f"embedding[{dim}] AS emb_{dim}" for dim in range(EXPORTED_DIMENSIONS)
    ]
    write_csv_tables(
        output,
        embeddings=nodes.selectExpr(
            "node_id", "cluster_id AS cluster", "x", "y", *embedding_exprs
        ),
        similar_nodes=similar_nodes,
    )
    return nodes


def export_for_viewers(
    graph: Graph,
    output: str,
    communities: DataFrame | None = None,
    influence: DataFrame | None = None,
) -> DataFrame:
    """Export node and edge tables for graph visualisation tools.

    If ``communities`` is not provided, it is computed with label propagation.
    """
    communities, edges = run_concurrently(
        graph.spark,
        lambda: label_propagation(graph) if communities is None else communities,
        lambda: views.edge_table(graph),
    )
    nodes = materialize(views.node_table(graph, communities, influence))
    legend = views.community_legend(nodes)
    distribution = degree_distribution(graph.nodes)
    write_csv_tables(
        output,
        nodes=nodes,
        edges=edges,
        legend=legend,
        degree_distribution=distribution,
    )
    return nodes.drop("influence")


def load_communities(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Read the :func:`run_community_study` assignment as ``(id, community)``, or return None if it is missing."""
    df = read_optional_table(spark, path, schema="node_id bigint, community_id bigint")
    return (
        None
        if df is None
        else df.selectExpr("node_id AS id", "community_id AS community")
    )


def load_influence(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Read the :func:`run_centrality_study` scores as ``(id, influence_score)``, or return None if they are missing."""
    df = read_optional_table(spark, path, schema="id bigint, influence_score double")
    return None if df is None else df.select("id", "influence_score")
