"""Token ID storage in raw binary shards, with a minimal perfect hash index for constant-time document lookup.

A store is a directory containing:

- ``shards/NNNNNN.ids``: the raw little-endian token IDs of consecutive documents. Concatenated in numeric order,
  the shards form the training stream.
- ``index/NNNNNN.mph``: one index partition. It contains the key count (uint64), the pilots (int32), and one slot
  per key with a fingerprint and the document's shard, length and offset. Keys themselves aren't stored; the
  fingerprint is used to reject unknown keys.
- ``catalog``: a Parquet table of ``(doc_id, shard, offset, n_tokens)``, for bulk reads.
- ``manifest.json``: written last, so its presence marks the store as complete.
"""

import hashlib
import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hopline.llm.arrays import (
    bounded_slices,
    unpack_records,
    lengths_to_offsets,
    run_bounds,
    iter_text_chunks,
    pack_records,
)
from hopline.llm.encoding import SharedEncoder
from hopline.llm.frames import stage
from hopline.llm.perfect_hash import (
    bucket_count,
    bucket_indices,
    find_pilots,
    slot_indices,
)
from hopline.runtime import files
from hopline.runtime.raw_files import create_file, open_file
from hopline.runtime.storage import temporary_tables

KEYS_PER_INDEX_PART = 100_000
# Number of token IDs read from a shard per task and per batch.
IDS_PER_TASK, IDS_PER_BATCH = 1 << 21, 1 << 20

_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<u4"), ("n_tokens", "<u4"), ("offset", "<u8")]
)
_LOCATION_COLUMNS = ("shard", "offset", "n_tokens")
_LOCATION_SCHEMA = ", ".join(f"{name} bigint" for name in _LOCATION_COLUMNS)


@dataclass(frozen=True)
class TokenStore:
    """A persisted token store. ``shard_starts`` holds each shard's stream offset, followed by the total token count."""

    folder: str
    id_type: str
    end_id: int
    index_parts: int = 1
    shard_starts: Sequence[int] = (0,)

    @classmethod
    def open(cls, folder: str) -> Self:
        with open_file(f"{folder}/manifest.json") as manifest:
            return cls(folder, **json.loads(manifest.read()))

    def get(self, doc_id: int | str) -> np.ndarray | None:
        """Return a document's token IDs, or None if not found. Doesn't require Spark, so data loaders can use it."""
        key = np.frombuffer(
            hashlib.sha256(str(doc_id).encode()).digest()[:16], ">u8"
        ).astype(np.uint64)[None]
        with open_file(
            self._index_path((int(key[0, 0]) >> 32) % self.index_parts)
        ) as index:
            num_keys = int.from_bytes(index.read(8), "little")
            if not num_keys:
                return None
            pilot = np.frombuffer(
                index.read_at(4, 8 + 4 * int(bucket_indices(key, num_keys)[0])), "<i4"
            )
            slot_offset = (
                8
                + 4 * bucket_count(num_keys)
                + _SLOT_DTYPE.itemsize * int(slot_indices(key, pilot, num_keys)[0])
            )
            (slot,) = np.frombuffer(
                index.read_at(_SLOT_DTYPE.itemsize, slot_offset), _SLOT_DTYPE
            )
        if slot["fingerprint"] != key[0, 1]:
            return None
        with open_file(self.shard_path(slot["shard"])) as shard:
            return self._read_ids(shard, int(slot["offset"]), int(slot["n_tokens"]))

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up each distinct ``doc_id`` of ``keys`` in the index, skipping misses. Same schema as :meth:`scan`."""
        lookups = (
            self._with_keys(keys.select("doc_id").distinct())
            .repartition("part")
            .sortWithinPartitions("part")
        )
        return self._read(
            lookups.mapInArrow(
                self._locate,
                f"doc_id {dict(lookups.dtypes)['doc_id']}, {_LOCATION_SCHEMA}",
            )
        )

    def scan(self, spark: SparkSession) -> DataFrame:
        """Read all rows as ``doc_id``, ``start`` (stream offset), ``n_tokens`` and little-endian uint32 ``ids``."""
        return self._read(spark.read.parquet(f"{self.folder}/catalog"))

    def shard_path(self, shard: int) -> str:
        return f"{self.folder}/shards/{shard:06d}.ids"

    def _index_path(self, part: int) -> str:
        return f"{self.folder}/index/{part:06d}.mph"

    def _with_keys(self, df: DataFrame) -> DataFrame:
        digest = F.sha2(F.col("doc_id").cast("string"), 256)
        part = (
            F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % self.index_parts
        )
        return df.filter("doc_id IS NOT NULL").withColumns(
            {"key": F.unhex(F.substring(digest, 1, 32)), "part": part}
        )

    def _write_index(self, catalog: DataFrame) -> None:
        def write_part(part: pa.Table, entries: pa.Table) -> pa.Table:
            keys = _keys(entries)
            pilots = find_pilots(keys)
            slots = np.zeros(len(keys), _SLOT_DTYPE)
            slot_ids = slot_indices(
                keys, pilots[bucket_indices(keys, len(keys))], len(keys)
            )
            slots["fingerprint"][slot_ids] = keys[:, 1]
            for name in _LOCATION_COLUMNS:
                slots[name][slot_ids] = entries[name].to_numpy()
            with create_file(self._index_path(part["part"][0].as_py())) as index:
                index.write(
                    len(keys).to_bytes(8, "little") + pilots.tobytes() + slots.tobytes()
                )
            return part

        first_locations = (
            catalog.groupBy("doc_id")
            .agg(F.min(F.struct(*_LOCATION_COLUMNS)).alias("place"))
            .select("doc_id", "place.*")
        )
        parts = (
            catalog.sparkSession.range(self.index_parts).toDF("part").groupBy("part")
        )
        written = parts.cogroup(
            self._with_keys(first_locations).groupBy("part")
        ).applyInArrow(write_part, "part bigint")
        written.write.format("noop").mode("append").save()

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, lookups in _runs(batches, "part"):
            with open_file(self._index_path(part)) as index:
                num_keys = int.from_bytes(index.read(8), "little")
                pilots = np.frombuffer(index.read(4 * bucket_count(num_keys)), "<i4")
                slots = np.frombuffer(index.read(), _SLOT_DTYPE)
            if num_keys:
                keys = _keys(pa.table(lookups))
                entries = slots[
                    slot_indices(keys, pilots[bucket_indices(keys, num_keys)], num_keys)
                ]
                locations = {
                    name: entries[name].astype(np.int64) for name in _LOCATION_COLUMNS
                }
                yield pa.record_batch(
                    {"doc_id": lookups["doc_id"], **locations}
                ).filter(entries["fingerprint"] == keys[:, 1])

    def _read_ids(self, shard: pa.NativeFile, offset: int, count: int) -> np.ndarray:
        width = np.dtype(self.id_type).itemsize
        return np.frombuffer(
            shard.read_at(count * width, offset * width), self.id_type, count
        )

    def _read(self, locations: DataFrame) -> DataFrame:
        sorted_locations = locations.repartition(
            "shard", F.expr(f"offset DIV {IDS_PER_TASK}")
        ).sortWithinPartitions(*_LOCATION_COLUMNS)
        schema = f"doc_id {dict(locations.dtypes)['doc_id']}, start bigint, n_tokens bigint, ids binary"
        return sorted_locations.mapInArrow(self._payloads, schema)

    def _payloads(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, locations in _runs(batches, "shard"):
            with open_file(self.shard_path(shard_id)) as shard:
                for rows in bounded_slices(
                    locations["n_tokens"].to_numpy(), IDS_PER_BATCH
                ):
                    offsets, counts = (
                        locations["offset"][rows].to_numpy(),
                        locations["n_tokens"][rows].to_numpy(),
                    )
                    ids = [
                        self._read_ids(shard, *extent)
                        for extent in zip(
                            offsets.tolist(), counts.tolist(), strict=True
                        )
                    ]
                    payloads = pack_records(
                        np.concatenate(ids, dtype="<u4"), lengths_to_offsets(counts)
                    )
                    metadata = {
                        "doc_id": locations["doc_id"][rows],
                        "start": offsets + self.shard_starts[shard_id],
                    }
                    yield pa.record_batch(
                        {**metadata, "n_tokens": counts, "ids": payloads}
                    )


def _runs(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for start, end in pairwise(run_bounds(batch[column].to_numpy())):
            yield batch[column][start].as_py(), batch[start:end]


def _keys(table: pa.Table) -> np.ndarray:
    return unpack_records(table["key"], ">u8").astype(np.uint64).reshape(-1, 2)


@temporary_tables()
def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    order: Sequence[Column | str] = ("doc_id",),
) -> TokenStore:
    """Tokenize each ``text`` in full, append ``end_id``, and write the token IDs to a new folder in ascending ``order``.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file. One shard is written per shuffle partition, and token
    IDs are stored as uint16 if the vocabulary fits.

    Null text is treated as empty and produces only ``end_id``. Every row is written, with nulls sorted first and
    ties broken by ``doc_id`` and a hash of the text. The index points to the first row of a duplicated ``doc_id``
    and excludes null IDs. Other columns are ignored, and empty input produces an empty store.
    """
    spark = documents.sparkSession
    fs, path = files.resolve_hadoop_path(spark, folder)
    if fs.exists(path):
        raise FileExistsError(f"{folder} exists already")
    with open_file(tokenizer_path) as tokenizer_file:
        tokenizer_json = tokenizer_file.read().decode()
    id_type = (
        "<u2"
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        < 1 << 16
        else "<u4"
    )
    layout = TokenStore(fs.makeQualified(path).toString(), id_type, end_id)
    shared_encoder = SharedEncoder(spark.sparkContext, tokenizer_json)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder.get()
        shard_id = TaskContext.get().partitionId()
        tokens_written = 0
        with create_file(layout.shard_path(shard_id)) as shard:
            for chunk in iter_text_chunks(batches, 1 << 21, rows=1 << 14):
                ids = encoder.encode(chunk["text"].to_pylist())
                bounds = lengths_to_offsets([len(doc_tokens) for doc_tokens in ids])
                shard.write(
                    np.insert(np.concatenate(ids), bounds[1:], end_id).astype(id_type)
                )
                offsets = tokens_written + bounds + np.arange(len(bounds))
                locations = {
                    "shard": np.full(len(ids), shard_id),
                    "offset": offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                yield pa.record_batch({"doc_id": chunk["doc_id"], **locations})
                tokens_written = offsets[-1]
                pa.default_memory_pool().release_unused()

    text = F.make_valid_utf8(F.coalesce("text", F.lit(""))).cast("binary").alias("text")
    # Use the input partition ID as the final tiebreaker so heavily duplicated rows spread across shards, avoiding skew.
    df = documents.select(
        F.struct(*order).alias("order"),
        "doc_id",
        text,
        F.spark_partition_id().alias("origin"),
    )
    sorted_df = df.orderBy("order", "doc_id", F.xxhash64("text"), "origin").select(
        "doc_id", "text"
    )
    catalog = stage(
        sorted_df.mapInArrow(
            write_shard, f"doc_id {dict(df.dtypes)['doc_id']}, {_LOCATION_SCHEMA}"
        )
    )
    shared_encoder.close()
    catalog.write.parquet(f"{layout.folder}/catalog")

    shard_stats = (
        catalog.groupBy("shard")
        .agg(F.sum("n_tokens").alias("ids"), F.count("*").alias("rows"))
        .collect()
    )
    sizes = {row.shard: row.ids for row in shard_stats}
    starts = lengths_to_offsets(
        [sizes.get(shard, 0) for shard in range(max(sizes, default=-1) + 1)]
    ).tolist()
    num_parts = max(
        math.ceil(sum(row.rows for row in shard_stats) / KEYS_PER_INDEX_PART),
        len(shard_stats),
        1,
    )
    store = replace(layout, index_parts=num_parts, shard_starts=starts)
    store._write_index(catalog)
    with create_file(f"{store.folder}/manifest.json") as manifest:
        manifest.write(
            json.dumps(
                {
                    name: value
                    for name, value in asdict(store).items()
                    if name != "folder"
                }
            ).encode()
        )
    return store
