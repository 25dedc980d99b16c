"""Iterative DataFrame computation with fixed partitioning and reliable checkpoints."""

import functools
import math
from collections.abc import Callable, Iterable, Sequence
from itertools import batched
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopline.runtime import files
from hopline.runtime.storage import materialize, get_shared_dir, store_with_metrics

Step = Callable[[DataFrame], DataFrame]

# Below the minimum, task startup overhead dominates; above the maximum, a task may run out of memory.
MIN_PARTITION_ROWS = 20_000
MAX_PARTITION_ROWS = 2_000_000
# Above this limit, tracking shuffle blocks costs more than running larger tasks.
MAX_PARTITIONS = 200_000

# Checkpoints only preserve hash partitioning when adaptive query execution is off, and size
# estimates are unreliable after a few iterations. Loops therefore choose join strategies explicitly.
_LOOP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    # These two settings let every iteration reuse the generated code compiled for the first.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # The first-level aggregate hash map targets a few hot keys and does not help when every node is a key.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def estimate_partition_count(spark: SparkSession, rows: int) -> int:
    """Estimate a partition count for ``rows`` rows that uses the available cores without oversized tasks."""
    cores = spark.sparkContext.defaultParallelism
    core_aligned_partitions = cores * math.ceil(rows / MAX_PARTITION_ROWS / cores)
    return max(
        2,
        min(
            core_aligned_partitions,
            math.ceil(rows / MIN_PARTITION_ROWS),
            MAX_PARTITIONS,
        ),
    )


def get_deterministic_partition_count(rows: int) -> int:
    """Return a cluster-independent partition count for algorithms whose random draws depend on partitioning."""
    return max(
        2,
        min(
            math.ceil(math.sqrt(rows / MIN_PARTITION_ROWS) + rows / MAX_PARTITION_ROWS),
            MAX_PARTITIONS,
        ),
    )


@functools.lru_cache(maxsize=32)
def _create_loop_session(spark: SparkSession, partitions: int) -> SparkSession:
    session = spark.newSession()
    for key, value in {
        **_LOOP_SETTINGS,
        "spark.sql.shuffle.partitions": str(partitions),
    }.items():
        session.conf.set(key, value)
    return session


def bind_to_session(rows: DataFrame, session: SparkSession) -> DataFrame:
    """Bind a DataFrame to ``session``. This works because a union inherits the session of its left side."""
    return (
        session.range(0).drop("id").limit(0).unionByName(rows, allowMissingColumns=True)
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name, using a balanced tree to keep planning cheap for many inputs."""
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(union_all(dfs[mid:])) if mid else dfs[0]


class IterationContext:
    """Context manager for the session and checkpoints of an iterative computation.

    DataFrames are planned in a separate session, so the caller's configuration is unchanged and loops
    can run concurrently. Checkpoints are deleted on exit, so materialize any output first with
    :meth:`result`.
    """

    def __init__(self, spark: SparkSession, partitions: int):
        get_shared_dir(spark)
        self.partitions = partitions
        self._caller = spark
        self._session = _create_loop_session(spark, partitions)
        self._checkpoints: list[DataFrame] = []
        self._chained: list[DataFrame] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        self.release(*self._checkpoints)

    def enter(self, rows: DataFrame) -> DataFrame:
        """Bind the caller's DataFrame to the loop session."""
        return bind_to_session(rows, self._session)

    def result(self, rows: DataFrame) -> DataFrame:
        """Materialize a loop DataFrame and return it in the caller's session."""
        # This job does not end in a checkpoint, so Spark writes the upstream lazy checkpoints.
        self._checkpoints += self._chained
        self._chained = []
        return materialize(rows, self._caller)

    def save(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` to the shared directory, preserving partitioning, and clean up upstream shuffles."""
        checkpoint_df = rows.checkpoint()
        # Relying on garbage collection would let shuffle files from every iteration accumulate on the executors.
        rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
        self._checkpoints.append(checkpoint_df)
        self._chained = []
        return checkpoint_df

    def save_measured(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint like :meth:`save` and also return aggregate metrics computed in the same pass."""
        return store_with_metrics(rows, self.save, metrics)

    def release(self, *dfs: DataFrame) -> None:
        """Delete the checkpoint files of the given DataFrames, ignoring any not checkpointed by this context."""
        for df in dfs:
            if df in self._checkpoints:
                self._checkpoints.remove(df)
                if df.is_cached:
                    df.unpersist()
                checkpoint_file = df._jdf.logicalPlan().rdd().getCheckpointFile()
                if checkpoint_file.isDefined():
                    fs, hadoop_path = files.resolve_hadoop_path(
                        self._caller, checkpoint_file.get()
                    )
                    fs.delete(hadoop_path, True)

    def chain(self, state_df: DataFrame) -> DataFrame:
        """Truncate the plan between steps with a lazy checkpoint. Only the job's final state is written."""
        checkpoint_df = state_df.checkpoint(eager=False)
        self._chained.append(checkpoint_df)
        return checkpoint_df

    def repeat(
        self, state_df: DataFrame, step: Step, iterations: int, stride: int = 10
    ) -> DataFrame:
        """Apply ``step`` for a fixed number of iterations, checkpointing every ``stride`` steps."""
        for iteration in range(iterations):
            if iteration:
                state_df = (
                    self.chain(state_df) if iteration % stride else self.save(state_df)
                )
            state_df = step(state_df)
        return state_df

    def advance(
        self, state_df: DataFrame, step: Step, iterations: int, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Apply ``step`` ``iterations`` times, release ``state_df`` and return the new checkpoint and its metrics."""
        state_and_metrics = self.save_measured(
            self.repeat(state_df, step, iterations), **metrics
        )
        self.release(state_df)
        return state_and_metrics

    def sweep(
        self, initial_df: DataFrame, steps: Iterable[Step], stride: int = 8
    ) -> DataFrame:
        """Apply each step to the previous step's output and return the union of ``initial_df`` and all outputs."""
        state_df, result_dfs = initial_df, [initial_df]
        for step_batch in batched(steps, stride):
            batch_dfs = []
            for step in step_batch:
                state_df = IterationContext.chain(self, step(state_df))
                batch_dfs.append(
                    state_df.withColumn(
                        "_last", F.lit(len(batch_dfs) == len(step_batch) - 1)
                    )
                )
            checkpoint_df = self.save(union_all(batch_dfs))
            state_df = checkpoint_df.filter("_last").drop("_last")
            result_dfs.append(checkpoint_df.drop("_last"))
        return union_all(result_dfs)

    def settle(
        self, state_df: DataFrame, step: Step, active_condition: str, stride: int = 4
    ) -> DataFrame:
        """Apply ``step`` until no row matches the SQL ``active_condition``, checking every ``stride`` steps."""
        while True:
            state_df, metrics = self.advance(
                state_df, step, stride, busy=F.count_if(F.expr(active_condition))
            )
            if not metrics["busy"]:
                return state_df
