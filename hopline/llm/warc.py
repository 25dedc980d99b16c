"""Streaming reader for WARC files, uncompressed or with one gzip member per record, that tolerates corrupt data."""

import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from hopline.runtime import files
from hopline.runtime.raw_files import open_file

MAX_HEADER_BYTES = 1 << 20
_READ_BYTES, _BUFFER_BYTES = 1 << 13, 1 << 20
_PLAIN_START = b"WARC/1."
_GZIP_START = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "readable": pa.bool_(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
    }
)


def hash_records(
    spark: SparkSession, folder: str, split_bytes: int = 1 << 27
) -> DataFrame:
    """Hash every record in the ``*.warc`` and ``*.warc.gz`` files under ``folder``, returning one row per record.

    Each row has the ``file`` path relative to the folder, the ``offset``, ``length`` and SHA-256 ``digest`` of the
    stored bytes, and the ``record_id`` and ``target_uri``. A corrupt byte range, up to the next valid record, is
    emitted as a row with ``readable`` set to false, so every stored byte is hashed. Each task processes the records
    that start within one file split of ``split_bytes`` bytes.
    """
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    root = fs.makeQualified(hadoop_path).toString().rstrip("/")
    listing = spark.read.format("binaryFile").load(
        root, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    splits = listing.selectExpr(
        "path",
        f"explode(sequence(0L, greatest(length - 1, 0), {split_bytes})) AS first",
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            with open_file(split["path"]) as stream:
                reader = _ArchiveReader(stream, split["path"].removeprefix(f"{root}/"))
                for records in batched(
                    reader.records(split["first"], split["first"] + split_bytes), 4096
                ):
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    return splits.repartition(max(splits.count(), 1)).mapInArrow(
        read_splits, from_arrow_schema(_RECORD_SCHEMA)
    )


class _ArchiveReader:
    """Reader for a single open WARC file. Records are streamed, so they do not need to fit in memory."""

    def __init__(self, stream: pa.NativeFile, name: str):
        self._stream = stream
        self._name = name
        self._size = stream.size()
        self._zipped = name.endswith(".gz")
        self._buffer, self._buffer_at = b"", 0

    def records(self, start: int, end: int) -> Iterator[dict]:
        """Yield the records that start in ``[start, end)``, and any corrupt byte ranges that follow them."""
        offset = self._next_record(start, end) if start else 0
        if offset >= end:
            return
        while offset < self._size:
            parsed = self._parse(offset)
            if parsed and offset >= end:
                return
            record_end, header = parsed or (
                self._next_record(offset + 1, self._size),
                b"",
            )
            digest = hashlib.sha256()
            for position in range(offset, record_end, _READ_BYTES):
                digest.update(
                    self._read(position, min(_READ_BYTES, record_end - position))
                )
            yield {
                "file": self._name,
                "offset": offset,
                "length": record_end - offset,
                "digest": digest.digest(),
                "readable": bool(parsed),
                "record_id": _get_header_field(header, b"WARC-Record-ID"),
                "target_uri": _get_header_field(header, b"WARC-Target-URI"),
            }
            offset = record_end

    def _read(self, offset: int, size: int) -> bytes:
        buffer_offset = offset - self._buffer_at
        if buffer_offset < 0 or min(offset + size, self._size) > self._buffer_at + len(
            self._buffer
        ):
            self._buffer_at, buffer_offset = offset, 0
            self._buffer = (
                self._stream.read_at(max(size, _BUFFER_BYTES), offset)
                if offset < self._size
                else b""
            )
        return self._buffer[buffer_offset : buffer_offset + size]

    def _next_record(self, start: int, end: int) -> int:
        """Return the offset of the first valid record from ``start``, or at least ``end`` if none starts before it."""
        magic = _GZIP_START if self._zipped else _PLAIN_START
        for position in range(start, min(end, self._size), _READ_BYTES):
            for match in re.finditer(
                re.escape(magic), self._read(position, _READ_BYTES + len(magic) - 1)
            ):
                if self._parse(position + match.start()):
                    return position + match.start()
        return end

    def _parse(self, offset: int) -> tuple[int, bytes] | None:
        """Return the end offset and header of the record at ``offset``, or None if no valid record starts there."""
        return self._parse_member(offset) if self._zipped else self._parse_plain(offset)

    def _parse_plain(self, offset: int) -> tuple[int, bytes] | None:
        prefix = self._read(offset, _READ_BYTES)
        header, length = _parse_record_header(
            prefix if _BLANK_LINE in prefix else self._read(offset, MAX_HEADER_BYTES)
        )
        return (
            (offset + length, header)
            if length and self._read(offset + length - 4, 4) == _BLANK_LINE
            else None
        )

    def _parse_member(self, offset: int) -> tuple[int, bytes] | None:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        prefix = b""
        while not decompressor.eof:
            compressed = self._read(offset, _READ_BYTES)
            if not compressed:
                return None
            try:
                prefix += decompressor.decompress(compressed)[
                    : MAX_HEADER_BYTES - len(prefix)
                ]
            except zlib.error:
                return None
            offset += len(compressed)
        header, length = _parse_record_header(prefix)
        return (offset - len(decompressor.unused_data), header) if length else None


def _parse_record_header(prefix: bytes) -> tuple[bytes, int]:
    """Parse a record's leading bytes into its header and total length. The length is 0 if the header is invalid."""
    header, blank_line, _ = prefix.partition(_BLANK_LINE)
    content_length = _get_header_field(header, b"Content-Length") or ""
    is_valid = (
        header.startswith(_PLAIN_START)
        and blank_line
        and re.fullmatch("[0-9]{1,18}", content_length)
    )
    return header, (
        len(header) + int(content_length) + 2 * len(_BLANK_LINE) if is_valid else 0
    )


def _get_header_field(header: bytes, name: bytes) -> str | None:
    match = re.search(rb"(?i)\n" + name + rb":([^\r\n]*)", header)
    return match and match[1].strip().decode(errors="replace")
