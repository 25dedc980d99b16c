"""Audit replicas of a web archive with Merkle trees.

Each file has a tree whose leaves are its records. A node hashes, in order, the children that start in its offset
range. Each level's ranges are sixteen times as wide as those below, up to a root that covers the whole file. Files
with matching roots are skipped; otherwise only the mismatched branches are traversed down to the records.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopline.llm.frames import skew_safe_join, stage
from hopline.runtime import files
from hopline.runtime.storage import keep, temporary_tables

# A level 1 node covers 2 ** 16 bytes; a node at any higher level covers 2 ** 4 child nodes.
RANGE_BITS, BRANCH_BITS = 16, 4

_DETAIL_COLUMNS = ("length", "readable", "record_id", "target_uri")


@dataclass(frozen=True)
class MerkleTrees:
    """Persisted Merkle trees for one replica's files. Stored with an archive, they can also detect changes over time.

    ``levels`` holds the ``(file, node, digest)`` rows of each level. Level 0 contains the records, with their offsets
    as ``node``, and the last level contains one root per file.
    """

    levels: list[DataFrame]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        height = int(files.read_text(spark, f"{path}/height"))
        return cls(
            [spark.read.parquet(f"{path}/level-{level}") for level in range(height + 1)]
        )

    @property
    def roots(self) -> DataFrame:
        return self.levels[-1].select("file", "digest")

    def level(self, index: int) -> DataFrame:
        """Return a level's nodes. Levels above the top return the roots, so trees of any height can be compared."""
        return self.levels[min(index, len(self.levels) - 1)]


def _parent_bits(level: int) -> int:
    return BRANCH_BITS if level else RANGE_BITS


def build_trees(records: DataFrame, path: str) -> MerkleTrees:
    """Build Merkle trees from the output of :func:`hopline.llm.warc.hash_records` and write them to a new directory.

    Rows without a file or an offset are dropped, and a null digest is treated as empty. Rows with the same file and
    offset are deduplicated by taking the maximum. Other columns are ignored. Empty input produces no trees.
    """
    spark = records.sparkSession
    by_offset = records.filter("file IS NOT NULL AND offset >= 0").groupBy(
        "file", F.col("offset").alias("node")
    )
    leaf = F.max(
        F.struct(F.coalesce("digest", F.lit(b"")).alias("digest"), *_DETAIL_COLUMNS)
    )
    levels: list[DataFrame] = []

    def write_level(nodes: DataFrame) -> None:
        nodes.write.parquet(f"{path}/level-{len(levels)}")
        levels.append(
            spark.read.schema(nodes.schema).parquet(f"{path}/level-{len(levels)}")
        )

    write_level(by_offset.agg(leaf.alias("leaf")).select("file", "node", "leaf.*"))
    max_node = levels[0].agg(F.max("node")).first()[0] or 0
    while max_node or len(levels) == 1:
        level = len(levels) - 1
        by_parent = levels[level].groupBy(
            "file", F.shiftright("node", _parent_bits(level)).alias("parent")
        )
        parents = by_parent.agg(
            F.sort_array(F.collect_list(F.struct("node", "digest"))).alias("children")
        )
        children_expr = "array_join(transform(children, child -> child.node || ':' || hex(child.digest)), ',')"
        # An internal node with one child inherits its digest, so the root digest is independent of tree height.
        digest_expr = f"if({level} > 0 AND size(children) = 1, children[0].digest, unhex(sha2('{level};' || {children_expr}, 256)))"
        write_level(
            parents.selectExpr("file", "parent AS node", f"{digest_expr} AS digest")
        )
        max_node >>= _parent_bits(level)
    files.write_text(spark, f"{path}/height", str(len(levels) - 1))
    return MerkleTrees(levels)


def diff_trees(primary: MerkleTrees, replica: MerkleTrees) -> list[DataFrame]:
    """Return the mismatched nodes ``(file, node, primary, replica)`` of each level, from the roots to the records.

    ``primary`` and ``replica`` are structs of the node's remaining columns, or null if that side lacks the node. Only
    the children of mismatched nodes are compared.
    """
    level_diffs: list[DataFrame] = []
    for level in reversed(range(max(len(primary.levels), len(replica.levels)))):
        sides = []
        for name, trees in {"primary": primary, "replica": replica}.items():
            nodes = trees.level(level)
            side = nodes.select(
                "file", "node", F.struct(*nodes.columns[2:]).alias(name)
            )
            if level_diffs:
                children = side.withColumn(
                    "parent", F.shiftright("node", _parent_bits(level))
                )
                mismatched_parents = level_diffs[-1].selectExpr(
                    "file", "node AS parent"
                )
                side = children.join(
                    mismatched_parents, ["file", "parent"], "left_semi"
                ).drop("parent")
            sides.append(side)
        joined = sides[0].join(sides[1], ["file", "node"], "full")
        level_diffs.append(
            stage(joined.filter("NOT primary.digest <=> replica.digest"))
        )
    return level_diffs


@temporary_tables()
def audit(primary: MerkleTrees, replica: MerkleTrees) -> DataFrame:
    """Report corruption, with one row for each ``file`` and ``offset`` at which the replicas' records differ.

    Each row contains the record's ``length``, ``record_id`` and ``target_uri``, both digests, and the ``problem``:

    - ``moved``: the record is intact but at another offset in the other replica, because bytes were lost or added.
    - ``unreadable_in_primary``, ``unreadable_in_replica``: the bytes on that side cannot be parsed as a record.
    - ``missing_in_primary``, ``missing_in_replica``: only the other replica has the record.
    - ``altered``: both have a well-formed record, with different bytes.

    Identical replicas, including empty ones, produce an empty report.
    """
    annotated = mismatches = diff_trees(primary, replica)[-1]
    for side, other_side in ("primary", "replica"), ("replica", "primary"):
        other_digests = mismatches.selectExpr(
            "file", f"{other_side}.digest AS wanted", f"true AS {side}_moved"
        ).distinct()
        with_join_key = annotated.withColumn("wanted", F.col(f"{side}.digest"))
        annotated = skew_safe_join(
            with_join_key, stage(other_digests), ["file", "wanted"], ["node"], "left"
        )
        annotated = annotated.withColumn(
            f"only_{side}", F.expr(f"if({side}_moved IS NULL, {side}, NULL)")
        )
    problem_expr = """CASE
        WHEN only_primary IS NULL AND only_replica IS NULL THEN 'moved'
        WHEN NOT only_replica.readable THEN 'unreadable_in_replica'
        WHEN NOT only_primary.readable THEN 'unreadable_in_primary'
        WHEN only_replica IS NULL THEN 'missing_in_replica'
        WHEN only_primary IS NULL THEN 'missing_in_primary'
        ELSE 'altered' END"""
    readable_exprs = "if(only_primary.readable, only_primary, NULL), if(only_replica.readable, only_replica, NULL)"
    with_record = annotated.withColumn(
        "record",
        F.expr(
            f"coalesce({readable_exprs}, only_primary, only_replica, primary, replica)"
        ),
    )
    report = with_record.selectExpr(
        "file",
        "node AS offset",
        "record.length",
        f"{problem_expr} AS problem",
        "record.record_id",
        "record.target_uri",
        "lower(hex(primary.digest)) AS primary_sha256",
        "lower(hex(replica.digest)) AS replica_sha256",
    )
    return keep(stage(report))
