import logging
import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from hopline.runtime import storage
from hopline.runtime.loops import IterationContext
from hopline.runtime.parallel import run_concurrently
from hopline.runtime.storage import get_shared_dir
from tests.support import get_active_shuffle_ids, collect_sorted_rows


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    configured_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session("yarn", {}))


def test_iteration_context_preserves_caller_config_and_removes_only_own_checkpoints(
    spark,
):
    def list_checkpoints() -> set[Path]:
        return set(Path(urlparse(get_shared_dir(spark)).path).glob("rdd-*"))

    get_shared_dir(spark)
    caller_df = spark.range(5).checkpoint()
    checkpoints_before = list_checkpoints()
    with IterationContext(spark, partitions=2) as loop:
        converged_df = loop.settle(
            loop.enter(caller_df),
            lambda state: state.withColumn("id", F.greatest(F.col("id") - 1, F.lit(0))),
            "id > 0",
            stride=1,
        )
        assert len(list_checkpoints() - checkpoints_before) == 1
        loop.release(caller_df)
        result_df = loop.result(converged_df)
    assert not list_checkpoints() - checkpoints_before
    assert (
        result_df.sparkSession is spark and collect_sorted_rows(result_df) == [(0,)] * 5
    )
    assert caller_df.count() == 5
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_metrics_are_computed_from_materialized_rows_on_observation_timeout(
    spark, monkeypatch
):
    monkeypatch.setattr(Observation, "get", property(lambda _: time.sleep(5) or {}))
    monkeypatch.setattr(storage, "OBSERVATION_PATIENCE_SECONDS", 0.1)
    assert storage.materialize_with_metrics(spark.range(5), total=F.sum("id"))[1] == {
        "total": 10
    }


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: "second") == [
        3,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_checkpoint_releases_all_upstream_shuffles(spark):
    def halve_and_deduplicate(state):
        return state.selectExpr("id DIV 2 AS id").distinct()

    shuffle_ids_before = get_active_shuffle_ids(spark)
    with IterationContext(spark, partitions=2) as loop:
        checkpointed_df = loop.save(
            loop.repeat(loop.enter(spark.range(16)), halve_and_deduplicate, 3)
        )
        assert not get_active_shuffle_ids(spark) - shuffle_ids_before
        assert collect_sorted_rows(checkpointed_df) == [(0,), (1,)]
