"""Exact substring deduplication: remove every long repeated substring from a corpus using a distributed suffix array.

Most of a corpus contains no repeats, so two lossless prefilters reduce the number of suffixes to sort. First,
identical texts are deduplicated. Then each window of the minimum match length selects an anchor, a long substring
determined only by the window's bytes. Equal windows have equal anchors, so a window with a unique anchor is itself
unique. The remaining candidate windows are compared exactly using the suffix array.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopline.llm import suffix_array
from hopline.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    unpack_records,
    mix64,
    odd_multipliers,
    run_bounds,
    iter_text_chunks,
    pack_records,
    find_true_runs,
)
from hopline.llm.frames import skew_safe_join, stage, text_bytes
from hopline.llm.suffix_array import BLOCK_SCHEMA, serialize_block, deserialize_blocks
from hopline.runtime.storage import drop_materialized, keep, temporary_tables

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
# Long texts are split into overlapping pieces of this many windows to bound row and block sizes.
PIECE_WINDOWS = 1 << 16
ANCHORS_PER_BUCKET = 1 << 18
BLOCKS_PER_TASK = 24

# A run of ``windows`` consecutive windows from ``start`` in a piece, all sharing the anchor at ``start + lead``.
_RUN_DTYPE = np.dtype(
    [
        ("anchor", "<i8"),
        ("piece", "<i8"),
        ("start", "<u2"),
        ("windows", "u1"),
        ("lead", "u1"),
        ("seen_twice", "?"),
    ]
)


def remove_repeats(documents: DataFrame, length: int = 200) -> DataFrame:
    """Remove from each ``text`` all bytes covered by a ``length``-byte substring that occurs more than once.

    All occurrences are removed, including overlapping ones within a text. Matches are computed on the original
    input and never cross text boundaries. Each output row has ``doc_id``, ``n_bytes``, the maximal removed ``spans``
    as half-open byte ranges, the remaining bytes as ``kept``, and those bytes decoded as ``text``, with partially
    removed characters replaced by U+FFFD.

    Null text is treated as empty. IDs are passed through and may be null or duplicated; duplicate rows count as
    repeats like any other copy. Other columns are ignored, and empty input produces empty output.
    """
    if length < 12:
        raise ValueError("Strings of under 12 bytes repeat by chance")
    rows = documents.select("doc_id", text_bytes()).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    repeats = _find_repeated_spans(rows.filter(F.length("text") >= length), length)
    with_spans = skew_safe_join(
        rows, repeats.drop("count"), ["digest"], ["doc_id"], "left", counts=repeats
    )
    schema = f"doc_id {dict(rows.dtypes)['doc_id']}, n_bytes bigint, spans {SPANS_TYPE}, kept binary"
    cleaned = with_spans.select("doc_id", "text", "spans").mapInArrow(
        _remove_spans, schema
    )
    return cleaned.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))


@temporary_tables()
def _find_repeated_spans(rows: DataFrame, length: int) -> DataFrame:
    """Return ``(digest, count, spans)`` for each distinct text with a repeat. Spans are sorted and may overlap."""
    texts = rows.groupBy("digest").agg(
        F.any_value("text").alias("text"), F.count("*").alias("count")
    )
    exploded = texts.selectExpr(
        "*",
        f"explode(sequence(0L, length(text) - {length}, {PIECE_WINDOWS})) AS offset",
    )
    piece_text = F.expr(f"substring(text, offset + 1, {PIECE_WINDOWS + length - 1})")
    with_size = exploded.withColumn("text", piece_text).withColumn(
        "size", F.length("text").cast("bigint")
    )
    pieces = stage(with_size.withColumn("piece", F.monotonically_increasing_id()))
    catalog = stage(pieces.drop("text"))
    regions = _find_candidate_regions(
        pieces, length, catalog.agg(F.sum("size")).first()[0] or 0
    )
    drop_materialized(pieces)

    spans = catalog.filter("count > 1").selectExpr(
        "piece", "0L AS start", "size AS end"
    )
    region_bytes = regions.agg(F.sum("size")).first()[0]
    if region_bytes:
        spans = spans.union(_spans_by_suffix_array(regions, length, region_bytes))
    absolute_span = F.expr("struct(offset + start AS start, offset + end AS end)")
    by_text = spans.join(catalog, "piece").groupBy("digest", "count")
    return keep(
        stage(by_text.agg(F.sort_array(F.collect_list(absolute_span)).alias("spans")))
    )


def _anchor_candidate_count(length: int) -> int:
    """Return how many leading window positions are anchor candidates. The sliding minimum needs a power of two."""
    return min(128, 1 << (length // 3).bit_length() - 1)


@temporary_tables()
def _find_candidate_regions(
    pieces: DataFrame, length: int, total_bytes: int
) -> DataFrame:
    """Return maximal regions of windows with non-unique anchors as ``(piece, start, size, text, anchor, lead)``.

    ``anchor`` is the region's minimum anchor hash, and ``lead`` is that anchor's byte offset within the region.
    """
    estimated_anchors = 2 * total_bytes // _anchor_candidate_count(length)
    buckets = max(
        4 * pieces.sparkSession.sparkContext.defaultParallelism,
        estimated_anchors // ANCHORS_PER_BUCKET,
    )
    partition_runs = partial(_partition_runs, length=length, buckets=buckets)
    bucketed = pieces.select("piece", "text").mapInArrow(
        partition_runs, "bucket bigint, runs binary"
    )
    schema = "piece bigint, start bigint, end bigint, anchor bigint, anchor_at bigint"
    runs = stage(
        bucketed.groupBy("bucket").applyInArrow(_runs_with_shared_anchors, schema)
    )

    window_spec = Window.partitionBy("piece").orderBy("start")
    is_region_start = ~F.col("start").eqNullSafe(F.lag("end").over(window_spec))
    with_region_id = runs.withColumn("opens", is_region_start).withColumn(
        "region", F.count_if("opens").over(window_spec)
    )
    regions = with_region_id.groupBy("piece", "region").agg(
        F.min("start").alias("start"),
        (F.max("end") - F.min("start") + length - 1).alias("size"),
        F.min("anchor").alias("anchor"),
        (F.min_by("anchor_at", "anchor") - F.min("start")).alias("lead"),
    )
    with_text = regions.drop("region").join(pieces.select("piece", "text"), "piece")
    return keep(
        stage(with_text.withColumn("text", F.expr("substring(text, start + 1, size)")))
    )


def _anchor_runs(chunk: pa.RecordBatch, length: int) -> np.ndarray:
    """Group a chunk's windows into runs sharing an anchor, which starts at the leftmost minimum hash (minimizer)."""
    texts = chunk["text"].to_pylist()
    num_candidates = _anchor_candidate_count(length)
    data = b"".join(texts)
    ends = np.cumsum([len(text) for text in texts])
    count = len(data) - length + num_candidates
    # Store each position in the low 32 bits of its hash so that the minimum also gives the argmin.
    min_hashes = np.ndarray(count, "<u8", data, strides=(1,)) * GOLDEN_RATIO_64
    min_hashes.view("<u4")[::2] = np.arange(count, dtype=np.uint32)
    for exponent in range(num_candidates.bit_length() - 1):
        min_hashes = np.minimum(
            min_hashes[: -(1 << exponent)], min_hashes[1 << exponent :]
        )
    anchor_pos = min_hashes.astype(np.int32)
    for end in ends:
        anchor_pos[end - length + 1 : end] = -1

    bounds = run_bounds(anchor_pos)
    within_one_text = anchor_pos[bounds[:-1]] >= 0
    starts = bounds[:-1][within_one_text]
    text_indices = np.searchsorted(ends, starts, "right")
    num_words = (length - num_candidates + 1) // 8
    anchors = sliding_window_view(np.frombuffer(data, np.uint8), 8 * num_words)[
        anchor_pos[starts]
    ].view("<u8")
    runs = np.zeros(len(starts), _RUN_DTYPE)
    runs["anchor"] = mix64((anchors ^ anchors >> 32) @ odd_multipliers(num_words)).view(
        np.int64
    )
    runs["piece"], runs["start"] = (
        chunk["piece"].to_numpy()[text_indices],
        starts - np.append(0, ends)[text_indices],
    )
    runs["windows"], runs["lead"] = (
        np.diff(bounds)[within_one_text],
        anchor_pos[starts] - starts,
    )
    return runs


def _sort_runs_by_anchor(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort runs by anchor and flag duplicate anchors. Return the runs and a mask of each anchor's first run."""
    runs = runs.take(np.argsort(runs["anchor"]))
    is_first = run_start_mask(runs["anchor"])
    runs["seen_twice"] |= ~(is_first & np.append(is_first[1:], True))
    return runs, is_first


def _partition_runs(
    batches: Iterator[pa.RecordBatch], length: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Bucket runs by anchor. An anchor's later runs in a batch are already flagged as duplicates, so they are salted."""
    for batch in batches:
        runs, is_first = _sort_runs_by_anchor(
            np.concatenate(
                [
                    _anchor_runs(chunk, length)
                    for chunk in iter_text_chunks([batch], 1 << 16)
                ]
            )
        )
        bucket = (
            np.where(
                is_first, runs["anchor"], runs["anchor"] ^ runs["piece"] + runs["start"]
            )
            % buckets
        )
        order = np.argsort(bucket)
        bounds = run_bounds(bucket[order])
        yield pa.record_batch(
            {
                "bucket": bucket[order[bounds[:-1]]],
                "runs": pack_records(runs.take(order), bounds),
            }
        )


def _runs_with_shared_anchors(parcels: pa.Table) -> pa.Table:
    runs, _ = _sort_runs_by_anchor(unpack_records(parcels["runs"], _RUN_DTYPE))
    shared = runs[runs["seen_twice"]]
    piece, start, anchor = (
        shared[field].astype(np.int64) for field in ("piece", "start", "anchor")
    )
    end = start + shared["windows"]
    anchor_pos = start + shared["lead"]
    return pa.table(
        {
            "piece": piece,
            "start": start,
            "end": end,
            "anchor": anchor,
            "anchor_at": anchor_pos,
        }
    )


def _spans_by_suffix_array(
    regions: DataFrame, length: int, total_bytes: int
) -> DataFrame:
    """Return ``(piece, start, end)`` for every run of repeated windows in the candidate regions."""
    cores = regions.sparkSession.sparkContext.defaultParallelism
    block_bytes = suffix_array.BLOCK_BYTES
    partitions = cores * math.ceil(total_bytes / block_bytes / BLOCKS_PER_TASK / cores)
    # Duplicate passages usually share a minimum anchor. Co-locate them in a block so equal records are shuffled once.
    sort_keys = "anchor", "piece", "start"
    sorted_regions = regions.repartitionByRange(
        partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    pack = partial(
        _pack_blocks,
        length=length,
        period=suffix_array.sampling_period(length),
        block_bytes=block_bytes,
    )
    blocks = stage(sorted_regions.mapInArrow(pack, BLOCK_SCHEMA))
    drop_materialized(regions)
    marked = suffix_array.mark_repeats(blocks, length, total_bytes, partitions)
    return marked.mapInArrow(
        partial(_extract_spans, length=length), "piece bigint, start bigint, end bigint"
    )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], length: int, period: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate regions into blocks, padding to align each region's minimum anchor to a multiple of ``period``."""
    chunks = iter_text_chunks(batches, block_bytes, rows=block_bytes)
    for block_id, chunk in enumerate(chunks, TaskContext.get().partitionId() << 32):
        text = bytearray()
        suffix_mask = bytearray()
        offsets = []
        for region, anchor_offset in zip(
            chunk["text"].to_pylist(), chunk["lead"].to_pylist(), strict=True
        ):
            padding = bytes(-(len(text) + anchor_offset) % period)
            offsets.append(len(text) + len(padding))
            text += padding + region
            suffix_mask += (
                padding + b"\1" * (len(region) - length + 1) + bytes(length - 1)
            )
        metadata = {
            "place": np.array(offsets),
            "piece": chunk["piece"].to_numpy(),
            "start": chunk["start"].to_numpy(),
        }
        yield serialize_block(
            block_id,
            {
                "text": np.array(text),
                "wanted": np.frombuffer(suffix_mask, bool),
                **metadata,
            },
        )


def _extract_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, block in deserialize_blocks(batch):
            repeated = np.zeros_like(block["wanted"])
            repeated[block["wanted"]] = block["repeated"]
            run_starts, run_lengths = find_true_runs(repeated)
            region = np.searchsorted(block["place"], run_starts, "right") - 1
            start = run_starts - block["place"][region] + block["start"][region]
            end = start + run_lengths + length - 1
            yield pa.record_batch(
                {"piece": block["piece"][region], "start": start, "end": end}
            )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for chunk in iter_text_chunks(batches, 1 << 21):
        texts = chunk["text"].to_pylist()
        spans = [
            _merge_spans(doc_spans or []) for doc_spans in chunk["spans"].to_pylist()
        ]
        cleaned = [
            _bytes_outside_spans(text, doc_spans)
            for text, doc_spans in zip(texts, spans, strict=True)
        ]
        sizes, spans = [len(text) for text in texts], pa.array(spans, spans_type)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": sizes,
                "spans": spans,
                "kept": cleaned,
            }
        )


def _merge_spans(spans: list[dict[str, int]]) -> list[dict[str, int]]:
    merged = spans[:1]
    for span in spans[1:]:
        if span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _bytes_outside_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return b"".join(text[start:end] for start, end in zip(starts, ends, strict=True))
