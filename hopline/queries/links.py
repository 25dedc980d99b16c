"""Link prediction queries on the social graph."""

from pyspark.sql import DataFrame, SparkSession

from hopline.operators.communities.labels import label_propagation
from hopline.operators.links import features, models, pairs, suggestions
from hopline.plans.graph_studies import run_link_prediction_study
from hopline.queries.graph import social_graph
from hopline.runtime.parallel import run_concurrently
from hopline.runtime.storage import materialize, new_output_dir


def link_training_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20% of the edges and an equal number of non-edges as labelled training pairs."""
    return pairs.training_pairs(social_graph(spark, data_dir))


def link_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight link features for every edge and every pair of consecutive nodes in id order."""
    graph = social_graph(spark, data_dir)
    node_pairs, communities = run_concurrently(
        spark,
        lambda: pairs.edges_and_successive_ids(graph),
        lambda: label_propagation(graph),
    )
    return features.link_features(graph, node_pairs, communities)


def link_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate random forest, gradient-boosted tree and logistic regression link classifiers on held-out pairs."""
    graph = social_graph(spark, data_dir)
    labelled_pairs, communities = run_concurrently(
        spark,
        lambda: materialize(pairs.training_pairs(graph)),
        lambda: label_propagation(graph),
    )
    examples = labelled_pairs.join(
        features.link_features(graph, labelled_pairs, communities), ["src", "dst"]
    )
    return models.compare_classifiers(examples).report


def link_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the link prediction study and return the top 50 predicted links."""
    return run_link_prediction_study(
        social_graph(spark, data_dir), new_output_dir(spark, "link_prediction")
    )


def link_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten link suggestions per node, ranked over all its two-hop neighbours."""
    return suggestions.link_suggestions(social_graph(spark, data_dir))
