from collections import Counter
from itertools import combinations, product

from pyspark.sql import functions as F

from hopline.llm.frames import skew_safe_join, stage, build_comparison_tiles
from tests.support import collect_sorted_rows


def test_join_spreads_hot_key_across_partitions_without_dropping_or_duplicating_rows(
    spark, frame, as_if_huge
):
    skewed_df = spark.range(400).selectExpr(
        "id", "CASE WHEN id < 390 THEN 'hot' WHEN id < 399 THEN string(id) END AS key"
    )
    lookup_df = stage(
        frame(
            [("hot", 1), ("395", 2), ("unused", 3), (None, 4)], "key string, value int"
        )
    )
    joined_df = skew_safe_join(
        skewed_df, lookup_df, ["key"], ["id"], "left"
    ).withColumn("task", F.spark_partition_id())
    actual = collect_sorted_rows(joined_df, "id", "value", "task")
    assert sorted(row[:2] for row in actual) == [
        (n, 1 if n < 390 else 2 if n == 395 else None) for n in range(400)
    ]
    assert max(Counter(partition_id for _, _, partition_id in actual).values()) < 150


def test_tiles_cover_each_pair_once_unless_both_slices_are_closed(spark):
    members_df = spark.range(20).selectExpr(
        "'group' AS key", "id", "id % 5 AS slice", "5L AS slices", "2L AS open_slices"
    )
    pair_counts = Counter(
        frozenset((a.id, b.id))
        for tile in build_comparison_tiles(members_df, "key", ["id"]).collect()
        for a, b in (
            combinations(tile.left, 2)
            if tile.diagonal
            else product(tile.left, tile.right)
        )
    )
    assert pair_counts == Counter(
        frozenset((a, b))
        for a, b in combinations(range(20), 2)
        if min(a % 5, b % 5) < 2
    )
