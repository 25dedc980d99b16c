"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline.operators.graph.components import component_labels
from hopline.operators.graph.model import Graph
from hopline.runtime.storage import keep, materialize, temporary_tables

# A join key with more rows than this is salted into buckets of this size.
ROWS_PER_SALT = 256
# The list of salted keys is broadcast, so its size is capped. Any other key has too small a share to cause skew.
MAX_SALTED_KEYS = 10_000

_REMOVE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_bytes(column: Column | str = "text") -> Column:
    """Cast a string column to UTF-8 bytes aliased as ``text``, treating null as empty."""
    return F.coalesce(column, F.lit("")).cast("binary").alias("text")


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage to save executor disk and memory.

    Its shuffle files, which can be as large as the corpus, are removed immediately rather than at the next full
    garbage collection. Arrow batches sent to Python are copied several times off-heap, so the batch size is capped at
    8 MB unless the session already sets a limit. The cap stays in place and also applies to the caller's later queries.
    """
    conf = rows.sparkSession.conf
    conf.set(_BATCH_BYTES, conf.get(_BATCH_BYTES, "8m"))
    previous_cleanup = conf.get(_REMOVE_SHUFFLE_FILES)
    conf.set(_REMOVE_SHUFFLE_FILES, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_REMOVE_SHUFFLE_FILES, previous_cleanup)


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _fits_broadcast(table: DataFrame) -> bool:
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def skew_safe_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join arbitrarily skewed ``rows`` to a materialized ``table`` with few rows per key.

    The table is broadcast if it is within Spark's broadcast threshold. Otherwise rows with a hot key are salted by a
    hash of ``salt_by``, and the matching table rows are replicated for each salt. If the ``count`` of each join key
    in ``rows`` is already available, pass it as ``counts``.
    """
    join_keys = list(join_keys)
    if _fits_broadcast(table):
        return rows.join(F.broadcast(table), join_keys, how)
    counts = rows.groupBy(*join_keys).count() if counts is None else counts
    num_salts = F.least(
        F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(4 * shuffle_partitions(rows))
    )
    by_hot_key = counts.filter(F.col("count") > ROWS_PER_SALT).groupBy(
        F.xxhash64(*join_keys).alias("_hot")
    )
    top_hot_keys = (
        by_hot_key.agg(F.max(num_salts).alias("_salts"))
        .orderBy(F.desc("_salts"), "_hot")
        .limit(MAX_SALTED_KEYS)
    )
    salt_lookup = F.broadcast(rows.sparkSession.createDataFrame(top_hot_keys.toArrow()))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_count = df.join(
            salt_lookup, F.xxhash64(*join_keys) == F.col("_hot"), "left"
        ).fillna({"_salts": 1})
        return with_salt_count.withColumn("_salt", salt).drop("_hot", "_salts")

    salted_rows = add_salt(rows, F.pmod(F.xxhash64(*salt_by), "_salts"))
    replicated_table = add_salt(table, F.explode(F.expr("sequence(0L, _salts - 1)")))
    return salted_rows.join(replicated_table, [*join_keys, "_salt"], how).drop("_salt")


def build_comparison_tiles(
    members: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Split the pairwise comparisons within groups of any size into bounded tiles distributed across all tasks.

    Each member has a ``slice`` index and its group's number of ``slices``. The first ``open_slices`` slices are paired
    with every slice; the rest are not paired with each other. Returns the key and the arrays ``left`` and ``right``
    of the members' ``columns``. ``diagonal`` is true when a slice is paired with itself.
    """
    by_slice = members.groupBy(key, "slice", "slices", "open_slices")
    slices = by_slice.agg(F.collect_list(F.struct(*columns)).alias("members"))
    left_slices = slices.filter("slice < open_slices").selectExpr(
        key,
        "slice AS row",
        "explode(sequence(slice, slices - 1)) AS column",
        "members AS left",
    )
    right_slices = slices.selectExpr(
        key,
        "explode(sequence(0, least(slice, open_slices - 1))) AS row",
        "slice AS column",
        "members AS right",
    )
    return left_slices.join(right_slices, [key, "row", "column"]).selectExpr(
        key, "left", "right", "row = column AS diagonal"
    )


@temporary_tables()
def components(links: DataFrame) -> DataFrame:
    """Return ``(id, component)`` for the vertices of ``(src, dst)`` edges, labeling components by their smallest id."""
    labels = component_labels(Graph.from_pairs(links))
    component_ids = stage(
        labels.groupBy("label").agg(
            F.min("id").alias("component"), F.count("*").alias("count")
        )
    )
    return keep(
        stage(
            skew_safe_join(
                labels, component_ids, ["label"], ["id"], counts=component_ids
            ).select("id", "component")
        )
    )
