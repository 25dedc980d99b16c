"""Metrics for the social network in ``social_edges``, treated as an undirected graph."""

from pyspark.sql import DataFrame, SparkSession

from hopline.operators.graph import (
    centrality,
    components,
    cores,
    degrees,
    pagerank,
    paths,
    triangles,
    views,
)
from hopline.operators.graph.betweenness import betweenness
from hopline.operators.graph.model import Graph, distinct_directed_edges
from hopline.operators.groups import with_group_size
from hopline.plans import graph_studies
from hopline.runtime.storage import new_output_dir
from hopline.sources.sinks import write_json, write_parquet
from hopline.sources.tables import table


def social_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Load the social graph, weighting each edge by its number of source rows."""
    return Graph.from_pairs(table(spark, data_dir, "social_edges"))


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's out-degree, in-degree, undirected degree and degree centrality."""
    return degrees.degree_centrality(
        degrees.degrees(table(spark, data_dir, "social_edges"))
    )


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree distribution and its fitted power-law exponent."""
    return degrees.degree_distribution(
        degrees.degrees(table(spark, data_dir, "social_edges"))
    )


def pagerank_five_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five PageRank iterations for a quick estimate of influence."""
    return pagerank.pagerank(social_graph(spark, data_dir), iterations=5)


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank to convergence."""
    return pagerank.converged_pagerank(social_graph(spark, data_dir))


def triangles_and_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's triangle count and local clustering coefficient."""
    return triangles.clustering(social_graph(spark, data_dir))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's connected component, with the component's size and fraction of all nodes."""
    return components.component_shares(social_graph(spark, data_dir))


def landmark_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hop distances to the three highest-degree nodes and write them to Parquet as one map per node."""
    graph = social_graph(spark, data_dir)
    distances = paths.landmark_distances(graph, paths.degree_landmarks(graph))
    write_parquet(
        paths.distance_maps(graph, distances), new_output_dir(spark, "distance_maps")
    )
    return distances


def directed_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five PageRank iterations, treating each row as a directed edge from ``src`` to ``dst``."""
    directed_edges = distinct_directed_edges(table(spark, data_dir, "social_edges"))
    return pagerank.directed_pagerank(Graph.from_pairs(directed_edges), directed_edges)


def directed_landmark_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hop distances to the three highest-degree nodes along directed edges from ``src`` to ``dst``."""
    directed_edges = distinct_directed_edges(table(spark, data_dir, "social_edges"))
    graph = Graph.from_pairs(directed_edges)
    return paths.landmark_distances(
        graph, paths.degree_landmarks(graph), directed_edges
    )


def betweenness_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate betweenness centrality from a 5% sample of source nodes."""
    return betweenness(social_graph(spark, data_dir), sample_share=0.05)


def closeness_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate closeness centrality from a 10% sample of source nodes."""
    return centrality.closeness(social_graph(spark, data_dir), sample_share=0.10)


def eigenvector_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's eigenvector centrality."""
    return centrality.eigenvector_centrality(social_graph(spark, data_dir))


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's k-core number and the size of its k-shell."""
    graph = social_graph(spark, data_dir)
    return with_group_size(
        cores.core_numbers(graph),
        "coreness",
        "shell_size",
        at_most=2 * graph.edge_count,
    )


def structural_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Burt's constraint, which is low for brokers whose neighbours are not adjacent to each other."""
    return triangles.structural_holes(social_graph(spark, data_dir))


def hub_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edges among the highest-degree nodes for an interactive view and write nodes and edges as JSON."""
    hubs, edges = views.hub_subgraph(social_graph(spark, data_dir))
    output_dir = new_output_dir(spark, "hub_subgraph")
    write_json(hubs, f"{output_dir}/nodes")
    write_json(edges, f"{output_dir}/edges")
    return edges


def centrality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the centrality study and return each node's influence score with its five component metrics."""
    return graph_studies.run_centrality_study(
        social_graph(spark, data_dir), new_output_dir(spark, "centrality")
    )


def graph_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the graph for visualization tools and return the node table."""
    return graph_studies.export_for_viewers(
        social_graph(spark, data_dir), new_output_dir(spark, "graph_export")
    )
