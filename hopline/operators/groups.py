"""Group aggregates attached to each row, with salting to spread skewed groups over many tasks.

The input needs an ``id`` column that is unique within each group. ``at_most`` is a guaranteed upper bound on
group size; if it is small enough, a plain window is used instead, which needs fewer shuffles.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopline.operators import ordering

Total = tuple[Callable[[Column | str], Column], Column | str]

# Number of leading hash bits used to split a group into buckets when computing offsets.
_SLICE_BITS = 14


def _with_salt(df: DataFrame) -> DataFrame:
    salt_count = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn("_salt", F.pmod(F.xxhash64("id"), F.lit(salt_count)))


def with_group_totals(
    df: DataFrame, key: str, aggregations: dict[str, Total], at_most: float = math.inf
) -> DataFrame:
    """Add one column per ``name: (function, value)``, aggregated over all rows with the same ``key``.

    The function must be able to merge its own partial aggregates, as ``sum``, ``min`` and ``max`` can.
    """
    group_window = Window.partitionBy(key)
    if at_most <= ordering.MAX_WINDOW_ROWS:
        return df.withColumns(
            {
                name: agg_fn(value).over(group_window)
                for name, (agg_fn, value) in aggregations.items()
            }
        )
    salted = _with_salt(df)
    partial_totals = salted.groupBy(key, "_salt").agg(
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items()]
    )
    group_totals = partial_totals.withColumns(
        {
            name: agg_fn(name).over(group_window)
            for name, (agg_fn, _) in aggregations.items()
        }
    )
    return salted.join(group_totals, [key, "_salt"]).select(*df.columns, *aggregations)


def with_group_size(
    df: DataFrame, key: str, output_col: str, at_most: float = math.inf
) -> DataFrame:
    """Add the number of rows that share each row's ``key``."""
    return with_group_totals(df, key, {output_col: (F.sum, F.lit(1))}, at_most)


def with_offsets(
    df: DataFrame, key: str, size: Column, output_col: str, at_most: float = math.inf
) -> DataFrame:
    """Add each row's 0-based offset within its group: the exclusive prefix sum of ``size``.

    The row order is arbitrary but deterministic, depending only on the ids.
    """
    id_hash = F.xxhash64("id")
    if at_most <= ordering.MAX_WINDOW_ROWS:
        return df.withColumn(
            output_col,
            F.sum(size).over(Window.partitionBy(key).orderBy(id_hash)) - size,
        )
    bucketed = df.withColumn("_slice", F.shiftright(id_hash, 64 - _SLICE_BITS))
    bucket_sizes = bucketed.groupBy(key, "_slice").agg(F.sum(size).alias("_size"))
    bucket_offset = F.sum("_size").over(
        Window.partitionBy(key).orderBy("_slice")
    ) - F.col("_size")
    offset_in_bucket = (
        F.sum(size).over(Window.partitionBy(key, "_slice").orderBy(id_hash)) - size
    )
    joined = bucketed.join(
        bucket_sizes.select(key, "_slice", bucket_offset.alias("_start")),
        [key, "_slice"],
    )
    return joined.select(
        *df.columns, (F.col("_start") + offset_in_bucket).alias(output_col)
    )


def group_sizes(df: DataFrame, key: str) -> DataFrame:
    """Return one row per ``key`` with its row count as ``size``."""
    return df.groupBy(key).agg(F.count("*").alias("size"))
