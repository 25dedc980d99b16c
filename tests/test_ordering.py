import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hopline.operators.groups import with_group_size, with_offsets
from hopline.operators.ordering import with_row_number
from tests.support import assert_rows_equal, collect_sorted_rows

# Skewed data: one hot key holds most of the rows, and most of those are duplicates of a single row.
VALUES = {"hot": [*[5] * 60, *range(20)], "warm": range(9), "lone": [1]}
ROWS = [(key, value) for key, values in VALUES.items() for value in values]


@pytest.fixture
def skewed(frame):
    return frame(
        random.Random(1).sample(ROWS, len(ROWS)), "key string, value int"
    ).repartition(6)


def test_with_row_number_handles_empty_input(skewed):
    assert (
        collect_sorted_rows(with_row_number(skewed.filter("value < 0"), ["value"], "n"))
        == []
    )


def test_salting_preserves_group_sizes_and_offsets(frame):
    df = frame(
        [(n, key, value + 1) for n, (key, value) in enumerate(ROWS)],
        "id bigint, key string, size int",
    )
    group_sizes = Counter(key for key, _ in ROWS)
    assert_rows_equal(
        with_group_size(df, "key", "members").select("key", "members"),
        [(key, group_sizes[key]) for key, _ in ROWS],
    )

    offsets = collect_sorted_rows(
        with_offsets(df, "key", F.col("size"), "start"), "key", "start", "size", "id"
    )
    assert offsets == collect_sorted_rows(
        with_offsets(df, "key", F.col("size"), "start", at_most=100),
        "key",
        "start",
        "size",
        "id",
    )
    end_offsets = Counter()
    for key, start, size, _ in sorted(offsets):
        assert start == end_offsets[key]
        end_offsets[key] += size
