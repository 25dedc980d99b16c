"""Queries on the social graph's resilience to node removal."""

from pyspark.sql import DataFrame, SparkSession

from hopline.operators.resilience import cascade, health, vulnerability
from hopline.plans.graph_studies import run_resilience_study
from hopline.queries.graph import social_graph
from hopline.runtime.storage import new_output_dir


def network_health_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of baseline metrics for the intact graph: largest component, efficiency and clustering."""
    return health.network_health(social_graph(spark, data_dir))


def cascade_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate cascading overload failures after removing 5% of the nodes."""
    return cascade.cascade_failure(social_graph(spark, data_dir))


def node_vulnerability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reduction in the largest component's size caused by removing each node."""
    return vulnerability.node_vulnerability(social_graph(spark, data_dir))


def resilience_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the resilience study and return the curves for random and targeted node removal."""
    return run_resilience_study(
        social_graph(spark, data_dir), new_output_dir(spark, "resilience")
    )
