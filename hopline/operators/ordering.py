"""Row numbering and lag/lead for data too large to sort in one task.

A window sorts each of its partitions in a single task. Here large inputs are range-partitioned into
blocks, each block is processed independently, and only small per-block summaries are exchanged.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopline.runtime.storage import materialize_with_metrics

Order = Sequence[Column | str]

# Maximum k for Spark's top-k operator, which merges k rows from every partition in one task.
MAX_TOP_K = 10_000
# Maximum group size that a window may sort in one task.
MAX_WINDOW_ROWS = 250_000
# If there are more skewed keys than this, every key is treated as skewed.
_MAX_LISTED_KEYS = 1_000
# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_PARTITION_ROW_MASK = (1 << 33) - 1


def _sorted_blocks(df: DataFrame, order_by: Order) -> tuple[DataFrame, dict]:
    """Materialize ``df`` in sorted blocks, adding the ``_block`` id and the ``_row`` index within the block.

    The input partition id breaks ties, so even heavily duplicated sort keys spread over many blocks.
    Materializing pins the sampled range boundaries, which could otherwise change on recomputation.
    """
    sorted_df = (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )
    indexed_df = sorted_df.withColumns(
        {
            "_block": F.spark_partition_id(),
            "_row": F.monotonically_increasing_id().bitwiseAND(_PARTITION_ROW_MASK),
        }
    )
    return materialize_with_metrics(
        indexed_df, total=F.count("*"), last_block=F.max("_block")
    )


def with_row_number_and_count(
    df: DataFrame, order_by: Order, output_col: str, start: int = 1
) -> tuple[DataFrame, int]:
    """Like :func:`with_row_number`, but also return the row count."""
    blocks, metrics = _sorted_blocks(df, order_by)
    last_block = metrics["last_block"] or 0
    block_sizes = dict(blocks.groupBy("_block").count().collect()) if last_block else {}
    block_offsets = accumulate(
        (block_sizes.get(block, 0) for block in range(last_block)), initial=start
    )
    row_number = F.expr(
        f"array({', '.join(f'{offset}L' for offset in block_offsets)})[_block] + _row"
    )
    return (
        blocks.withColumn(output_col, row_number).drop("_block", "_row"),
        metrics["total"],
    )


def with_row_number(
    df: DataFrame, order_by: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Add a gapless global row number, ordered by ``order_by``, as the bigint column ``output_col``."""
    return with_row_number_and_count(df, order_by, output_col, start)[0]


def first_rows(df: DataFrame, order_by: Order, count: int) -> DataFrame:
    """Return the first ``count`` rows in sort order. Safe to use when ``count`` grows with the data."""
    if count <= MAX_TOP_K:
        return df.orderBy(*order_by).limit(count)
    return (
        with_row_number(df, order_by, "_place")
        .filter(F.col("_place") <= count)
        .drop("_place")
    )


def top_ranked(
    df: DataFrame, order_by: Order, count: int, output_col: str = "rank_no"
) -> DataFrame:
    """Return the first ``count`` rows in sort order, with a leading 1-based rank column. For small counts only."""
    top_rows = df.orderBy(*order_by).limit(count)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(output_col), "*"
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    count: int,
    output_col: str = "rank_no",
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based rank.

    For counts up to 1000 Spark prunes each group before the shuffle, so skewed groups are not a problem.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, rank).filter(F.col(output_col) <= count)


def with_sequence_context(
    df: DataFrame, key: str, order_by: Order, carry: Sequence[str]
) -> DataFrame:
    """Add each row's position in its group and its first, last, lag and lead values. ``key`` must not be null.

    Adds ``position`` (1-based), the group's ``length``, and four structs of the ``carry`` columns:
    the group's ``head`` and ``tail`` rows, and the rows ``before`` and ``after`` this one (null at
    group boundaries). Spark prunes the columns that the caller doesn't select.
    """
    payload = F.struct(*carry)
    skewed_groups = df.groupBy(key).count().filter(F.col("count") > MAX_WINDOW_ROWS)
    skewed_keys = [
        row[key]
        for row in skewed_groups.orderBy(key).limit(_MAX_LISTED_KEYS + 1).collect()
    ]
    if not skewed_keys:
        return _sequence_by_window(df, [key], order_by, payload)
    if len(skewed_keys) > _MAX_LISTED_KEYS:
        return _sequence_by_blocks(df, key, order_by, payload)
    is_skewed = F.col(key).isin(skewed_keys)
    return _sequence_by_window(
        df.filter(~is_skewed), [key], order_by, payload
    ).unionByName(_sequence_by_blocks(df.filter(is_skewed), key, order_by, payload))


def _sequence_by_window(
    df: DataFrame, keys: Sequence[str], order_by: Order, payload: Column
) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy(*order_by)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "position": F.row_number().over(ordered_window).cast("bigint"),
            "length": F.count("*").over(full_window),
            "head": F.first(payload).over(full_window),
            "tail": F.last(payload).over(full_window),
            "before": F.lag(payload).over(ordered_window),
            "after": F.lead(payload).over(ordered_window),
        }
    )


def _sequence_by_blocks(
    df: DataFrame, key: str, order_by: Order, payload: Column
) -> DataFrame:
    """Evaluate the windows per block, then adjust for block boundaries using one summary row per group and block."""
    blocks, _ = _sorted_blocks(df, [key, *order_by])
    block_summaries = blocks.groupBy(key, "_block").agg(
        F.count("*").alias("size"),
        F.min_by(payload, "_row").alias("opens"),
        F.max_by(payload, "_row").alias("closes"),
    )
    ordered_window = Window.partitionBy(key).orderBy("_block")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_context = F.struct(
        (F.sum("size").over(ordered_window) - F.col("size")).alias("skipped"),
        F.sum("size").over(full_window).alias("length"),
        F.first("opens").over(full_window).alias("head"),
        F.last("closes").over(full_window).alias("tail"),
        F.lag("closes").over(ordered_window).alias("before"),
        F.lead("opens").over(ordered_window).alias("after"),
    )
    per_block_df = _sequence_by_window(blocks, [key, "_block"], ["_row"], payload)
    adjusted_df = per_block_df.join(
        block_summaries.select(key, "_block", block_context.alias("_seam")),
        [key, "_block"],
    ).withColumns(
        {
            "position": F.col("position") + F.col("_seam.skipped"),
            "length": F.col("_seam.length"),
            "head": F.col("_seam.head"),
            "tail": F.col("_seam.tail"),
            "before": F.coalesce("before", "_seam.before"),
            "after": F.coalesce("after", "_seam.after"),
        }
    )
    return adjusted_df.drop("_block", "_row", "_seam")
