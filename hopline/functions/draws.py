"""Randomness from hashes: the same on every run, whatever the partitioning or the task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_sort_key(seed: int, *columns: str) -> Column:
    """A sort key that shuffles rows: the MD5 of ``<seed>:<value>:...``, which any tool can reproduce."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *columns))


def deterministic_uniform(seed: int | str, *columns: Column | str) -> Column:
    """A number in [0, 1) that depends only on the seed and the columns' values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(str(seed)), *columns), 11) / float(
        1 << 53
    )
