"""Community detection queries on the social graph."""

from pyspark.sql import DataFrame, SparkSession

from hopline.operators.communities import labels, louvain, measures
from hopline.operators.graph.model import Graph
from hopline.operators.groups import with_group_size
from hopline.plans.graph_studies import run_community_study
from hopline.queries.graph import social_graph
from hopline.runtime.storage import new_output_dir


def _load_labelled_graph(spark: SparkSession, data_dir: str) -> tuple[Graph, DataFrame]:
    graph = social_graph(spark, data_dir)
    return graph, labels.label_propagation(graph)


def label_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's community and community size after five label propagation iterations."""
    graph, communities = _load_labelled_graph(spark, data_dir)
    return with_group_size(
        communities, "community", "community_size", at_most=graph.edge_count + 1
    )


def partition_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of modularity and size statistics for the label propagation communities."""
    return measures.partition_quality(*_load_labelled_graph(spark, data_dir))


def community_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, density and conductance of each label propagation community."""
    return measures.community_profiles(*_load_labelled_graph(spark, data_dir))


def bridge_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes with neighbours in other label propagation communities, listing those communities."""
    return measures.bridge_nodes(*_load_labelled_graph(spark, data_dir))


def community_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the largest label propagation communities by Jaccard similarity of their adjacent communities."""
    return measures.community_similarity(*_load_labelled_graph(spark, data_dir))


def community_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's community at every level of the Louvain hierarchy."""
    return louvain.community_hierarchy(social_graph(spark, data_dir))


def community_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the community study and return each node's community."""
    return run_community_study(
        social_graph(spark, data_dir), new_output_dir(spark, "communities")
    )
