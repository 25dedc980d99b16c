"""Distributed suffix sorting using the difference-cover algorithm (DC3).

Based on Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction" (2006):

1. Sort the triples that start at positions 1 and 2 modulo 3, and use their ranks as lexicographic names.
2. Recurse on the string of names, which ranks the suffixes at those sampled positions.
3. Merge in the remaining suffixes. For any two positions there is a shift below 3 that maps both to sampled
   positions, so each comparison needs only a few symbols and one rank.
4. Compare adjacent suffixes in the merged order.

Only the first ``depth`` symbols of a suffix are compared. Suffixes with the same prefix share a rank (by exact
comparison, not hashing), and the recursion ends after a few levels regardless of repeat length.

The text is split into blocks, stored as ``(block, arrays)`` rows by :func:`serialize_block`, and each block holds
its own strings of names. Each sort is a distributed sample sort: a block's distinct records are shuffled to buckets
and ranked, and the ranks are joined back to the block. This limits skew, since even a very frequent string adds
only a few records per block to a bucket.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.llm.arrays import (
    unpack_records,
    lengths_to_offsets,
    run_bounds,
    pack_records,
)
from hopline.llm.frames import stage
from hopline.runtime.storage import drop_materialized

BLOCK_SCHEMA = "block bigint, arrays binary"
# Target text bytes per block and records per sort bucket.
BLOCK_BYTES = 1 << 18
BUCKET_RECORDS = 1 << 18
# Buckets per range. A block emits one packed row per range, and one task sorts the range's buckets sequentially.
RANGE_BUCKETS = 8
# Bounds the sample used to choose splitters. Larger inputs get larger buckets instead.
MAX_BUCKETS = 100_000
SAMPLES_PER_BUCKET = 36
# Recursion base case: suffixes of up to this many symbols are no longer than merge records, so sort them directly.
DIRECT_DEPTH = 7

# A block holds the ``text`` bytes and the ``wanted`` mask, which selects the start positions of suffixes to sort.
# Symbols, names and records are rows of big-endian bytes, sized to fit their values.
Block = dict[str, np.ndarray]


def serialize_block(number: int, block: Block) -> pa.RecordBatch:
    uncompressed = io.BytesIO()
    compressed = pa.BufferOutputStream()
    np.savez(uncompressed, **block)
    with pa.CompressedOutputStream(compressed, "zstd") as stream:
        stream.write(uncompressed.getbuffer())
    return pa.record_batch(
        {"block": [number], "arrays": [compressed.getvalue().to_pybytes()]}
    )


def deserialize_blocks(rows: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, Block]]:
    for block_id, compressed in zip(
        rows["block"].to_pylist(), rows["arrays"], strict=True
    ):
        uncompressed = pa.CompressedInputStream(
            pa.BufferReader(compressed.as_buffer()), "zstd"
        ).read()
        yield block_id, dict(np.load(io.BytesIO(uncompressed)))


def sampling_period(depth: int) -> int:
    """Return the alignment at which copies produce equal records at every level, so a block can deduplicate them."""
    return (
        1 if depth <= DIRECT_DEPTH else 3 * sampling_period(_full_triple_count(depth))
    )


def mark_repeats(
    blocks: DataFrame, depth: int, text_bytes: int, partitions: int
) -> DataFrame:
    """Add a ``repeated`` mask to each block, flagging ``wanted`` suffixes with a duplicate ``depth``-byte prefix.

    Each ``wanted`` suffix must have at least ``depth`` bytes left in its block. The materialized input table is
    dropped as a side effect.
    """
    target_records = min(BUCKET_RECORDS, text_bytes // (partitions * RANGE_BUCKETS))
    bucket_records = max(target_records, text_bytes // MAX_BUCKETS, SAMPLES_PER_BUCKET)
    for sort in _plan_sorts(0, depth):
        blocks = _sample_sort(blocks, sort, bucket_records, partitions)
    return blocks


def _plan_sorts(level: int, depth: int) -> Iterator["_Sort"]:
    """Yield the sort passes that rank a level's required suffixes by their first ``depth`` symbols."""
    if depth <= DIRECT_DEPTH:
        yield _ShortSuffixSort(level, depth)
        return
    # Level 0 needs no naming pass: byte triples are short enough to use directly as names.
    if level:
        yield _SampledTripleSort(level)
    yield from _plan_sorts(level + 1, _full_triple_count(depth))
    yield _MergedSuffixSort(level, depth)


def _full_triple_count(depth: int) -> int:
    """Return the number of complete triples that fit in ``depth`` symbols after any shift."""
    return (depth - 2) // 3


def _sampled_triples(symbols: np.ndarray) -> np.ndarray:
    """Return the triples at positions 1 modulo 3, followed by those at 2 modulo 3."""
    count = -(-len(symbols) // 3)
    padded = np.pad(symbols, [(0, 4), (0, 0)])
    return np.concatenate(
        [padded[residue : residue + 3 * count].reshape(count, -1) for residue in (1, 2)]
    )


def _level_symbols(block: Block, level: int) -> np.ndarray:
    if level > 1:
        return block[f"names{level}"]
    return (
        _sampled_triples(_level_symbols(block, 0)) if level else block["text"][:, None]
    )


def _required_suffixes(block: Block, level: int) -> np.ndarray:
    """Return a mask of the suffixes to rank: sampled ones 0 to 2 positions after one the parent level requires."""
    if not level:
        return block["wanted"]
    parent_mask = _required_suffixes(block, level - 1)
    padded = np.pad(parent_mask, (2, -len(parent_mask) % 3))
    required = padded[2:] | padded[1:-1] | padded[:-2]
    return np.concatenate([required[1::3], required[2::3]])


def _symbol_windows(
    symbols: np.ndarray, starts: np.ndarray, length: int = 1
) -> np.ndarray:
    """Return the bytes of the ``length`` symbols at each start position."""
    width = symbols.shape[1]
    windows = np.ndarray(
        len(symbols) - length + 1, f"V{length * width}", symbols, strides=(width,)
    )
    return windows[starts].view(np.uint8).reshape(len(starts), length * width)


def _to_byte_strings(keys: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(keys).view(f"S{keys.shape[1]}").ravel()


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Dense-rank byte rows lexicographically, refining each pass by as many bytes as fit in a uint64 with the rank."""
    ranks, offset = np.zeros(len(keys), np.int64), 0
    while offset < keys.shape[1]:
        step = min(
            (64 - int(ranks.max(initial=0)).bit_length()) // 8, keys.shape[1] - offset
        )
        digits = np.zeros((len(keys), 8), np.uint8)
        digits[:, 8 - step :] = keys[:, offset : offset + step]
        _, ranks = np.unique(
            ranks.view(np.uint64) << 8 * step | digits.view(">u8").ravel(),
            return_inverse=True,
        )
        offset += step
    return ranks


@dataclass
class _Sort:
    """Base class for a sort pass over all blocks. By default, records are compared as byte strings."""

    level: int

    def positions(self, block: Block) -> np.ndarray:
        return np.flatnonzero(_required_suffixes(block, self.level))

    def records(self, block: Block, positions: np.ndarray) -> np.ndarray:
        raise NotImplementedError

    def splitters(self, sample: np.ndarray) -> np.ndarray:
        return sample[
            np.argsort(self.rank(sample))[SAMPLES_PER_BUCKET::SAMPLES_PER_BUCKET]
        ]

    def buckets(self, records: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        return np.searchsorted(_to_byte_strings(splitters), _to_byte_strings(records))

    def rank(self, records: np.ndarray) -> np.ndarray:
        return _dense_ranks(records)

    def store(self, block: Block, ranks: np.ndarray, repeated: np.ndarray) -> None:
        """Store this pass's result in the block and drop the arrays that later passes don't need."""
        block.pop(f"names{self.level}", None)
        block.pop("ranks", None)
        block.update({"ranks": ranks} if self.level else {"repeated": repeated})


class _SampledTripleSort(_Sort):
    """Assigns lexicographic names to a level's sampled triples, producing the next level's symbols."""

    def positions(self, block: Block) -> np.ndarray:
        return np.arange(len(_required_suffixes(block, self.level + 1)))

    def records(self, block: Block, positions: np.ndarray) -> np.ndarray:
        return _symbol_windows(
            _sampled_triples(_level_symbols(block, self.level)), positions
        )

    def store(self, block: Block, ranks: np.ndarray, repeated: np.ndarray) -> None:
        block[f"names{self.level + 1}"] = ranks


@dataclass
class _ShortSuffixSort(_Sort):
    """Ranks the suffixes of the deepest level directly by their first ``depth`` symbols."""

    depth: int

    def records(self, block: Block, positions: np.ndarray) -> np.ndarray:
        return _symbol_windows(_level_symbols(block, self.level), positions, self.depth)


@dataclass
class _MergedSuffixSort(_Sort):
    """Ranks all suffixes of a level, given the ranks of its sampled suffixes.

    Each record contains a header byte (symbol width and position modulo 3), the suffix's first two symbols, the
    trailing symbols not covered by an unshifted rank, and the ranks at the two shifts that map to sampled
    positions: 1 and 2 for residue 0, 0 and 1 for residue 1, 0 and 2 for residue 2.
    """

    depth: int

    @property
    def _uncovered(self) -> int:
        return self.depth - 3 * _full_triple_count(self.depth)

    def records(self, block: Block, positions: np.ndarray) -> np.ndarray:
        symbols = _level_symbols(block, self.level)
        is_ranked = _required_suffixes(block, self.level + 1)
        rank_rows = np.cumsum(is_ranked) - 1
        triple_index = positions // 3
        residue = positions - 3 * triple_index
        mod1_rows = rank_rows[triple_index + (residue == 2)]
        mod2_rows = rank_rows[triple_index + len(is_ranked) // 2]
        fields = [
            (symbols.shape[1] << 2 | residue).astype(np.uint8)[:, None],
            _symbol_windows(symbols, positions, 2),
            _symbol_windows(
                symbols, positions + self.depth - self._uncovered, self._uncovered
            ),
            _symbol_windows(
                block["ranks"], np.where(residue == 2, mod2_rows, mod1_rows)
            ),
            _symbol_windows(
                block["ranks"], np.where(residue == 2, mod1_rows, mod2_rows)
            ),
        ]
        return np.hstack(fields)

    def _keys(
        self, records: np.ndarray, residue: int, shift: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and sort keys (``shift`` symbols, a rank, trailing symbols) for the given residue."""
        rows = np.flatnonzero(records[:, 0] & 3 == residue)
        selected = _symbol_windows(records, rows)
        width = int(records[0, 0]) >> 2
        _, head, tail, ranks = np.hsplit(
            selected, np.cumsum([1, 2 * width, self._uncovered * width])
        )
        rank = np.hsplit(ranks, 2)[0 if shift == 0 or (residue, shift) == (0, 1) else 1]
        return rows, np.hstack(
            [head[:, : shift * width], rank, tail[:, shift * width :]]
        )

    def splitters(self, sample: np.ndarray) -> np.ndarray:
        mod1_sample = sample[sample[:, 0] & 3 == 1]
        step = SAMPLES_PER_BUCKET // 3
        return (
            mod1_sample[np.argsort(self.rank(mod1_sample))[step::step]]
            if len(mod1_sample)
            else mod1_sample
        )

    def buckets(self, records: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        buckets = np.empty(len(records), np.int64)
        for residue, shift in enumerate((1, 0, 0)):
            rows, keys = self._keys(records, residue, shift)
            buckets[rows] = super().buckets(keys, self._keys(splitters, 1, shift)[1])
        return buckets

    def rank(self, records: np.ndarray) -> np.ndarray:
        # Each shift ranks the suffixes of two residues; those of the third get -1.
        ranks_by_shift = np.full((3, len(records)), -1)
        for shift, residues in enumerate([(1, 2), (0, 1), (0, 2)]):
            rows, keys = zip(
                *(self._keys(records, residue, shift) for residue in residues),
                strict=True,
            )
            ranks_by_shift[shift, np.concatenate(rows)] = _dense_ranks(
                np.concatenate(keys)
            )

        # Place each unsampled suffix after the last sampled suffix (of either residue) less than or equal to it.
        unsampled = ranks_by_shift[0] < 0
        predecessor_ranks = ranks_by_shift[0].copy()
        for shift_ranks in ranks_by_shift[1:]:
            sampled = ~unsampled & (shift_ranks >= 0)
            last_sampled = np.full(len(records), -1)
            last_sampled[shift_ranks[sampled]] = ranks_by_shift[0, sampled]
            candidate_ranks = np.maximum.accumulate(last_sampled)[
                shift_ranks[unsampled]
            ]
            predecessor_ranks[unsampled] = np.maximum(
                predecessor_ranks[unsampled], candidate_ranks
            )
        merged_order = np.argsort(
            predecessor_ranks << 32 | np.where(unsampled, ranks_by_shift[1] + 1, 0)
        )

        # Adjacent suffixes have the same prefix if they tie under a shift that ranks both.
        sorted_ranks = ranks_by_shift.take(merged_order, axis=1)
        same_prefix = (
            (sorted_ranks[:, 1:] == sorted_ranks[:, :-1]) & (sorted_ranks[:, 1:] >= 0)
        ).any(axis=0)
        ranks = np.empty(len(records), np.int64)
        ranks[merged_order] = lengths_to_offsets(~same_prefix)
        return ranks


def _sample_splitters(
    blocks: DataFrame, sort: _Sort, bucket_records: int
) -> np.ndarray:
    def sample_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, block in deserialize_blocks(batch):
                positions = sort.positions(block)
                rng = np.random.default_rng(block_id)
                sampled = rng.choice(
                    positions,
                    rng.binomial(len(positions), SAMPLES_PER_BUCKET / bucket_records),
                )
                yield pa.record_batch(
                    {
                        "record": pack_records(
                            sort.records(block, sampled), np.arange(len(sampled) + 1)
                        )
                    }
                )

    sample = blocks.mapInArrow(sample_records, "record binary").toArrow()["record"]
    return (
        sort.splitters(unpack_records(sample, np.uint8).reshape(len(sample), -1))
        if len(sample)
        else np.empty((0, 0))
    )


def _partition_records(
    block: Block, sort: _Sort, splitters: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct records sorted by bucket, their bucket IDs, and each position's record index."""
    records = sort.records(block, sort.positions(block))
    count, width = records.shape
    encoded = pa.Array.from_buffers(
        pa.binary(width), count, [None, pa.py_buffer(records)]
    ).dictionary_encode()
    distinct = np.frombuffer(
        encoded.dictionary.buffers()[1], np.uint8, len(encoded.dictionary) * width
    )
    distinct = distinct.reshape(-1, width)
    buckets = (
        sort.buckets(distinct, splitters)
        if len(splitters)
        else np.zeros(len(distinct), np.int64)
    )
    order = np.argsort(
        buckets.astype(np.min_scalar_type(len(splitters))), kind="stable"
    )
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return (
        _symbol_windows(distinct, order),
        buckets[order],
        inverse_order[encoded.indices.to_numpy()],
    )


def _sample_sort(
    blocks: DataFrame, sort: _Sort, bucket_records: int, partitions: int
) -> DataFrame:
    """Rank records globally across all blocks and materialize the updated blocks."""
    splitters = blocks.sparkSession.sparkContext.broadcast(
        _sample_splitters(blocks, sort, bucket_records)
    )

    def partition_by_range(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, block in deserialize_blocks(batch):
                records, buckets, _ = _partition_records(block, sort, splitters.value)
                ranges, local_buckets = np.divmod(buckets, RANGE_BUCKETS)
                bounds = run_bounds(ranges)
                labelled = np.column_stack([local_buckets.astype(np.uint8), records])
                keys = {
                    "block": np.full(len(bounds) - 1, block_id),
                    "range": ranges[bounds[:-1]].astype(np.int32),
                }
                yield pa.record_batch(
                    {
                        **keys,
                        "size": np.diff(bounds),
                        "records": pack_records(labelled, bounds),
                    }
                )

    def rank_range(group: pa.Table) -> pa.Table:
        bounds = lengths_to_offsets(group["size"].to_numpy())
        labelled = unpack_records(group["records"], np.uint8).reshape(bounds[-1], -1)
        packed_ranks = np.empty(len(labelled), "<u4")
        num_ranks = 0
        order = np.argsort(labelled[:, 0], kind="stable")
        for rows in np.split(order, run_bounds(labelled[order, 0])[1:-1]):
            ranks = sort.rank(
                np.ascontiguousarray(_symbol_windows(labelled, rows)[:, 1:])
            )
            packed_ranks[rows] = (num_ranks + ranks) << 1 | (
                np.bincount(ranks)[ranks] > 1
            )
            num_ranks += ranks.max() + 1
        keys = {"block": group["block"], "range": group["range"]}
        return pa.table(
            {
                **keys,
                "ranks_used": np.full(len(group), num_ranks),
                "answers": pack_records(packed_ranks, bounds),
            }
        )

    bucketed = blocks.mapInArrow(
        partition_by_range, "block bigint, range int, size bigint, records binary"
    )
    # Ranges are similar in size, so round-robin assignment balances partitions better than hash partitioning.
    by_range = bucketed.repartitionById(partitions, "range").groupBy("range")
    ranked = stage(
        by_range.applyInArrow(
            rank_range, "block bigint, range int, ranks_used bigint, answers binary"
        )
    )
    stride = ranked.agg(F.max("ranks_used")).first()[0]
    rank_bytes = -(
        -(stride * (len(splitters.value) // RANGE_BUCKETS + 1)).bit_length() // 8
    )

    def update_block(block_rows: pa.Table, rank_rows: pa.Table) -> pa.Table:
        ((block_id, block),) = deserialize_blocks(block_rows)
        # Recomputing the partitioning uses far less disk than persisting it.
        _, buckets, record_indices = _partition_records(block, sort, splitters.value)
        packed_ranks = unpack_records(rank_rows.sort_by("range")["answers"], "<u4")
        ranks = (
            (buckets // RANGE_BUCKETS * stride + (packed_ranks >> 1))[record_indices]
            .astype(">u8")
            .view(np.uint8)
            .reshape(-1, 8)
        )
        repeated = (packed_ranks & 1).astype(bool) | (np.bincount(record_indices) > 1)
        sort.store(
            block,
            np.ascontiguousarray(ranks[:, -rank_bytes:]),
            repeated[record_indices],
        )
        return pa.Table.from_batches([serialize_block(block_id, block)])

    grouped_blocks, grouped_ranks = (
        df.repartition(partitions, "block").groupBy("block") for df in (blocks, ranked)
    )
    updated = stage(
        grouped_blocks.cogroup(grouped_ranks).applyInArrow(update_block, BLOCK_SCHEMA)
    )
    drop_materialized(blocks)
    drop_materialized(ranked)
    splitters.destroy()
    return updated
