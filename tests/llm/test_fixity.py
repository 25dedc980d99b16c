"""Fixity tests using synthetic WARC archives with simulated corruption."""

import gzip
import hashlib
import random
from itertools import accumulate

import pytest

from hopline.llm.fixity import MerkleTrees, audit, build_trees, diff_trees
from hopline.llm.warc import hash_records
from tests.support import assert_rows_equal, collect_by_key, collect_sorted_rows

LEAVES_SCHEMA = "file string, offset long, length long, digest binary, readable boolean, record_id string, target_uri string"


def record(number: int, size: int = 900) -> bytes:
    header = f"WARC/1.1\r\nWARC-Record-ID: <{number:04}>\r\nwarc-target-uri: a.test\r\nContent-Length: {size}\r\n\r\n"
    return header.encode() + random.Random(number).randbytes(size) + b"\r\n\r\n"


def flip_bit(data: bytes, offset: int) -> bytes:
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


@pytest.fixture
def archive(tmp_path):
    def write_archive(name: str, files: dict[str, list[bytes]]) -> str:
        (tmp_path / name / "deep").mkdir(parents=True)
        for file, records in files.items():
            (tmp_path / name / file).write_bytes(b"".join(records))
        return str(tmp_path / name)

    return write_archive


@pytest.fixture
def trees_of(spark, archive, tmp_path):
    return lambda name, files: build_trees(
        hash_records(spark, archive(name, files)), str(tmp_path / f"{name}-trees")
    )


@pytest.mark.parametrize("split_bytes", [70_001, 1 << 27])
def test_records_cover_every_byte_once_regardless_of_split_size(
    spark, archive, split_bytes
):
    uncompressed = [
        record(0, 0),
        *map(record, range(1, 70)),
        record(70, 150_000),
        *map(record, range(71, 90)),
    ]
    files = {
        "a b.warc": uncompressed,
        "deep/b.warc.gz": [gzip.compress(data) for data in uncompressed],
    }
    expected = []
    for name, records in files.items():
        records[5], records[70], records[-1] = (
            flip_bit(records[5], 0),
            flip_bit(records[70], 1),
            records[-1][:-9],
        )
        for n, (data, end_offset) in enumerate(
            zip(records, accumulate(map(len, records)), strict=True)
        ):
            fields = (
                (False, None, None)
                if n in (5, 70, 89)
                else (True, f"<{n:04}>", "a.test")
            )
            expected.append(
                (
                    name,
                    end_offset - len(data),
                    len(data),
                    hashlib.sha256(data).digest(),
                    *fields,
                )
            )
    archive_dir = archive(
        "one", files | {"empty.warc": [], "notes.txt": [b"no archive"]}
    )
    assert_rows_equal(hash_records(spark, archive_dir, split_bytes), expected)


def test_diff_traverses_only_the_corrupted_branch(spark, trees_of, tmp_path):
    records = list(map(record, range(2500)))
    trees_of("primary", {"big.warc": records, "small.warc": records[:3]})
    primary = MerkleTrees.open(spark, str(tmp_path / "primary-trees"))
    records[2000] = flip_bit(records[2000], 500)
    replica = trees_of("replica", {"big.warc": records, "small.warc": records[:3]})
    offset = 2000 * len(records[0])
    diff_path = [
        collect_sorted_rows(level_df, "file", "node")
        for level_df in diff_trees(primary, replica)
    ]
    assert diff_path == [[("big.warc", offset >> bits)] for bits in (24, 20, 16, 0)]
    assert collect_sorted_rows(
        audit(primary, replica), "offset", "problem", "record_id"
    ) == [(offset, "altered", "<2000>")]
    assert collect_sorted_rows(audit(primary, primary)) == []


def test_audit_classifies_corruption_across_different_tree_heights(trees_of):
    a, b, c = map(record, range(3))
    compressed = [gzip.compress(data) for data in (a, b)]
    unchanged_files = {"same.warc": [a, b]}
    large_file_records = [record(7, 70_000), a]
    corrupted = [flip_bit(compressed[0], 99), compressed[1]]
    primary = trees_of(
        "primary",
        unchanged_files
        | {
            "cut.warc": [a, b, c],
            "rot.warc.gz": compressed,
            "tall.warc": large_file_records,
        },
    )
    replica = trees_of(
        "replica",
        unchanged_files
        | {"cut.warc": [a, c], "rot.warc.gz": corrupted, "new.warc": [c]},
    )
    assert len(primary.levels) > len(replica.levels)
    assert (
        collect_by_key(primary.roots, "file", "digest")["same.warc"]
        == collect_by_key(replica.roots, "file", "digest")["same.warc"]
    )
    assert collect_sorted_rows(
        audit(primary, replica), "file", "record_id", "problem"
    ) == [
        ("cut.warc", "<0001>", "missing_in_replica"),
        ("cut.warc", "<0002>", "moved"),
        ("new.warc", "<0002>", "missing_in_primary"),
        ("rot.warc.gz", "<0000>", "unreadable_in_replica"),
        ("tall.warc", "<0000>", "missing_in_replica"),
        ("tall.warc", "<0007>", "missing_in_replica"),
    ]


def test_handles_edge_case_rows_and_empty_replica(frame, cluttered, trees_of, tmp_path):
    leaves = [
        (None, 0, b"x"),
        ("a", None, b"x"),
        ("a", 0, None),
        ("a", 9, b"\1"),
        ("a", 9, b"\2"),
        ("a", 9, b"\2"),
    ]
    rows = [
        (file, offset, None, digest, None, None, None)
        for file, offset, digest in leaves
    ]
    primary = build_trees(cluttered(frame(rows, LEAVES_SCHEMA)), str(tmp_path / "odd"))
    empty_replica = trees_of("empty", {})
    assert collect_sorted_rows(
        audit(primary, empty_replica), "offset", "problem", "primary_sha256"
    ) == [
        (0, "missing_in_replica", ""),
        (9, "missing_in_replica", "02"),
    ]
    assert collect_sorted_rows(audit(empty_replica, empty_replica)) == []
