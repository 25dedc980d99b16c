"""NumPy and Arrow utilities for executor-side code."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Process texts in small chunks so that intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 1 << 10


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def odd_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Generate deterministic pseudo-random odd 64-bit integers from the seed."""
    return (
        mix64(
            (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32))
            * GOLDEN_RATIO_64
        )
        | 1
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from the previous value. The first entry is always true."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and lengths of the maximal runs of true values."""
    transitions = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return transitions[::2], transitions[1::2] - transitions[::2]


def hash_spans(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each full span ``values[start:start + length]``, reading in 8-byte blocks."""
    starts = starts * values.itemsize
    lengths = lengths * values.itemsize
    block_view = np.ndarray(
        values.nbytes + 1, "<u8", values.tobytes() + bytes(8), strides=(1,)
    )
    hashes = (
        mix64(block_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        n_extra_blocks = (lengths[long_spans] - 1) // 8
        span_idx = np.repeat(long_spans, n_extra_blocks)
        offsets = 8 * concat_ranges(1, n_extra_blocks)
        blocks = (
            block_view[starts[span_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(mix64(blocks) + offsets.astype(np.uint64)),
            lengths_to_offsets(n_extra_blocks)[:-1],
        )
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


def bounded_slices(
    sizes: np.ndarray, target_size: int, rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Yield consecutive slices of at most ``rows`` rows, each smaller than ``target_size`` excluding its last row."""
    slice_ids = (
        lengths_to_offsets(sizes)[:-1] // target_size + np.arange(len(sizes)) // rows
    )
    return (
        slice(start, end) for start, end in pairwise(run_bounds(slice_ids).tolist())
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = CHUNK_BYTES,
    rows: int = CHUNK_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``target_bytes`` bytes of ``text``. Individual texts are never split."""
    for batch in batches:
        for row_slice in bounded_slices(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes, rows
        ):
            yield batch[row_slice]


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.Array:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def pack_records(records: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack fixed-width records into one binary value per segment defined by ``bounds``.

    Shuffling records of a few bytes as individual rows would cost several times their size.
    """
    offsets = (bounds * records[:1].nbytes).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack_records(packed: pa.ChunkedArray, dtype: np.dtype | type | str) -> np.ndarray:
    """Concatenate packed binary values and decode them as one array of ``dtype``."""
    return np.frombuffer(b"".join(packed.to_numpy()), dtype)
