"""Materialize intermediate results to shared storage so that they survive executor loss."""

import contextlib
import contextvars
import logging
import tempfile
import threading
import uuid
import weakref
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hopline.runtime import files

log = logging.getLogger(__name__)

OBSERVATION_PATIENCE_SECONDS = 3.0

_setup_lock = threading.Lock()
_scratch_dirs: dict[str, str] = {}
# The path of each materialized table, and the tables in each active temporary_tables() scope, innermost last.
_table_paths: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()
_active_scopes: contextvars.ContextVar[tuple[list[DataFrame], ...]] = (
    contextvars.ContextVar("open_blocks", default=())
)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. A cluster must name its own, since
    all executors have to see it.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not checkpoint_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="hopline-"))
        return sc.getCheckpointDir()


def new_output_dir(spark: SparkSession, name: str) -> str:
    """Return a unique output directory path, for jobs run without an explicit one."""
    output_dir = f"{get_shared_dir(spark)}/outputs/{name}-{uuid.uuid4().hex[:12]}"
    log.info("%s writes to %s", name, output_dir)
    return output_dir


def _get_scratch_dir(spark: SparkSession) -> str:
    """Get or create the directory for intermediate tables, which is deleted when the application exits."""
    shared_dir = get_shared_dir(spark)
    with _setup_lock:
        if shared_dir not in _scratch_dirs:
            scratch_dir = f"{shared_dir}/scratch-{uuid.uuid4().hex}"
            filesystem, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
            filesystem.mkdirs(hadoop_path)
            filesystem.deleteOnExit(hadoop_path)
            _scratch_dirs[shared_dir] = scratch_dir
        return _scratch_dirs[shared_dir]


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, using ``spark`` if given or their own session otherwise.

    Besides truncating lineage, this gives Spark accurate size statistics for deciding whether to
    broadcast the table.
    """
    spark = spark or rows.sparkSession
    path = f"{_get_scratch_dir(spark)}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _table_paths[table] = path
    for scope in _active_scopes.get()[-1:]:
        scope.append(table)
    return table


def drop_materialized(table: DataFrame) -> None:
    """Immediately delete a table created by :func:`materialize`. This is a no-op for other DataFrames."""
    path = _table_paths.pop(table, None)
    if path:
        filesystem, hadoop_path = files.resolve_hadoop_path(table.sparkSession, path)
        filesystem.delete(hadoop_path, True)


@contextlib.contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, drop the tables materialized in a block or decorated function, except those passed to :func:`keep`."""
    scope: list[DataFrame] = []
    token = _active_scopes.set((*_active_scopes.get(), scope))
    try:
        yield
    finally:
        _active_scopes.reset(token)
        for table in scope:
            drop_materialized(table)


def keep(table: DataFrame) -> DataFrame:
    """Exempt a table from the current :func:`temporary_tables` cleanup, moving it to the enclosing scope, if any."""
    *outer_scopes, current_scope = _active_scopes.get()
    current_scope.remove(table)
    if outer_scopes:
        outer_scopes[-1].append(table)
    return table


def store_with_metrics(
    rows: DataFrame,
    store_fn: Callable[[DataFrame], DataFrame],
    metrics: dict[str, Column],
) -> tuple[DataFrame, dict[str, Any]]:
    """Write ``rows`` with ``store_fn`` and return the stored table and the metrics observed during the write."""
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    observation, observed_metrics = Observation(), {}
    stored_df = store_fn(rows.observe(observation, *aggregates))
    # Observed metrics arrive through Spark's event queue, which drops events when full. Observation.get could
    # then block forever, so fall back to aggregating the stored table after a timeout.
    metrics_thread = threading.Thread(
        target=lambda: observed_metrics.update(observation.get), daemon=True
    )
    metrics_thread.start()
    metrics_thread.join(OBSERVATION_PATIENCE_SECONDS)
    return stored_df, observed_metrics or stored_df.agg(*aggregates).first().asDict()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics without a second pass."""
    return store_with_metrics(rows, materialize, metrics)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    stored_df, metrics = materialize_with_metrics(rows, rows_written=F.count("*"))
    return stored_df, metrics["rows_written"]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
