"""Minimal perfect hashing using hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys are rows of two 64-bit hashes. The first selects a bucket, which holds two keys on average. Each bucket has a
pilot value, found by search, that maps its keys to slots without collisions; ``n`` keys fill exactly ``n`` slots.
"""

import numpy as np

from hopline.llm.arrays import GOLDEN_RATIO_64, mix64, lengths_to_offsets

KEYS_PER_BUCKET = 2


def bucket_count(num_keys: int) -> int:
    return num_keys // KEYS_PER_BUCKET + 1


def bucket_indices(keys: np.ndarray, table_size: int) -> np.ndarray:
    return (mix64(keys[:, 0]) % np.uint64(bucket_count(table_size))).view(np.int64)


def slot_indices(keys: np.ndarray, pilots: np.ndarray, table_size: int) -> np.ndarray:
    """Map keys to slots using their buckets' pilots. A negative pilot encodes the slot of a single-key bucket."""
    displaced = mix64(
        keys[..., 0] ^ mix64(keys[..., 1] + pilots.astype(np.uint64) * GOLDEN_RATIO_64)
    ) % np.uint64(table_size)
    return np.where(pilots < 0, ~pilots, displaced.view(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find the pilots for distinct keys. Buckets are batched by size and processed largest first."""
    table_size = len(keys)
    buckets = bucket_indices(keys, len(keys))
    if len(np.unique(keys.view("V16"))) < table_size:
        raise ValueError("The keys of a perfect hash must be distinct")
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(table_size))
    keys_by_bucket = keys[np.argsort(buckets)]
    offsets = lengths_to_offsets(bucket_sizes)
    pilots = np.zeros(len(bucket_sizes), "<i4")
    occupied = np.zeros(table_size, bool)
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == bucket_size)
        while len(pending):
            slots = slot_indices(
                keys_by_bucket[offsets[pending, None] + np.arange(bucket_size)],
                pilots[pending, None],
                table_size,
            )
            _, inverse, slot_counts = np.unique(
                slots, return_inverse=True, return_counts=True
            )
            collision_free = (~occupied[slots] & (slot_counts[inverse] == 1)).all(
                axis=1
            )
            occupied[slots[collision_free]] = True
            pending = pending[~collision_free]
            pilots[pending] += 1
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
