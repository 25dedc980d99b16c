"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from hopline.operators.graph.adjacency import Adjacency
from hopline.operators.graph.model import with_endpoint_attribute
from hopline.queries import fleet, landing, runs
from hopline.runtime.storage import materialize


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def extract_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: (.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def test_graph_iteration_shuffles_only_messages(village, plan_of):
    with Adjacency(village) as adjacency:
        state = adjacency.save(
            adjacency.gather(adjacency.nodes(), degree="sum(degree)")
        )
        assert (
            extract_operators(
                plan_of(adjacency.gather(state, degree="sum(degree)"))
            ).count("Exchange")
            == 1
        )
        assert (
            extract_operators(
                plan_of(
                    adjacency.tally(state, "degree", n="count(*)").groupBy("id").max()
                )
            ).count("Exchange")
            == 1
        )


def test_endpoint_join_splits_skewed_partitions_on_untuned_session(spark, plan_of):
    session = spark.newSession()
    for key, value in {
        "adaptive.forceOptimizeSkewedJoin": "false",
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
    }.items():
        session.conf.set(f"spark.sql.{key}", value)
    star_edges = materialize(
        session.range(1, 50_000, numPartitions=4).selectExpr("0L AS src", "id AS dst")
    )
    joined_df = with_endpoint_attribute(
        star_edges,
        materialize(session.range(50_000).selectExpr("id", "1 AS degree")),
        "degree",
    )
    totals_df = joined_df.groupBy().sum("src_degree", "dst_degree")
    assert totals_df.collect() == [(49_999, 49_999)]
    assert "skew=true" in plan_of(totals_df)


def test_gps_clean_speeds_scans_pings_once(spark, data_dir, plan_of):
    speeds_df = fleet.gps_clean_speeds(spark, data_dir)
    speeds_df.collect()
    plan = plan_of(speeds_df)
    final_plan = plan.partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == final_plan.count("ReusedExchange") == 1
    assert extract_scanned_columns(plan) == {
        "bus_id",
        "recorded_at",
        "lat",
        "lon",
        "speed",
    }


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark, data_dir, plan_of):
    assert re.search(
        r"row_number\(\), 8, Partial",
        plan_of(fleet.most_delayed_buses(spark, data_dir)),
    )


def test_compare_top_nodes_prunes_unused_columns(spark, data_dir, plan_of):
    assert extract_scanned_columns(
        plan_of(runs.compare_top_nodes(spark, data_dir))
    ) == {"run_id", "engine_name", "top_nodes"}


def test_demand_forecasts_pushes_down_filter_and_avoids_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(landing.demand_forecasts(spark, data_dir))
    assert "StringStartsWith(file_path,forecasts/" in plan
    assert "Exchange" not in extract_operators(plan)
