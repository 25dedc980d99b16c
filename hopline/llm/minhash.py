"""Near-duplicate document detection with b-bit MinHash (Li and König, "b-bit minwise hashing", 2010).

Documents are assigned to LSH buckets by banding their MinHash values. Only the low bits of each value are kept, packed
into a signature of a few 64-bit words. Counting the bits that differ between two signatures determines which of a
bucket's candidates need an exact comparison.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.llm.arrays import (
    run_start_mask,
    hash_spans,
    hash_windows,
    lists_to_matrix,
    matrix_to_lists,
    mix64,
    odd_multipliers,
    lengths_to_offsets,
    run_bounds,
    iter_text_chunks,
    find_true_runs,
)
from hopline.llm.frames import (
    components,
    skew_safe_join,
    stage,
    text_bytes,
    build_comparison_tiles,
)
from hopline.operators.graph.components import component_labels
from hopline.operators.graph.model import Graph
from hopline.runtime.storage import keep, temporary_tables
from hopline.sources.tables import repartition_if_needed

# Buckets are compared in slices of SLICE_MEMBERS. A document counts once more per SHINGLES_PER_MEMBER shingles.
SLICE_MEMBERS, SHINGLES_PER_MEMBER = 512, 1_024
# A pair is pruned if its estimated similarity is more than this many standard deviations below the threshold.
ESTIMATE_MARGIN = 5

# All documents in the same tile are compared pairwise on their full shingle sets.
_CANDIDATES = "tile bigint, id bigint"
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class MinHash:
    """Similarity criteria and MinHash sketch parameters for near-duplicate detection.

    A text's shingle set holds its distinct n-grams of ``shingle_words`` words; a shorter text forms a single shingle.
    Words are split on ASCII whitespace, and ASCII letters are lowercased. With the defaults, the false negative rate
    is about four in a million for a pair exactly at the threshold, and about two in a billion at similarity 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    permutations: int = 256
    bits: int = 2
    band_rows: int = 6

    def __post_init__(self):
        if self.permutations % 64 or not 0 < self.band_rows <= self.permutations:
            raise ValueError(
                "The permutations must be a multiple of 64 and fill at least one band"
            )
        if (
            self.shingle_words < 1
            or not 0 < self.bits <= 32
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "Need at least one word per shingle, 1 to 32 bits and a threshold above 0, up to 1"
            )

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each text's full shingle set as sorted 64-bit hashes."""
        data = np.frombuffer(b" ".join(texts).lower(), np.uint8)
        word_starts, word_lengths = find_true_runs(
            (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        )
        text_offsets = np.searchsorted(
            word_starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        # Pad each text with zeros so that a short text still fills one shingle.
        padding = self.shingle_words - 1
        word_counts = np.diff(text_offsets)
        padded = np.insert(
            hash_spans(data, word_starts, word_lengths),
            np.repeat(text_offsets[1:], padding),
            0,
        )
        shingles = hash_windows(padded, self.shingle_words)
        starts = text_offsets[:-1] + padding * np.arange(len(texts))
        counts = np.maximum(word_counts - padding, word_counts > 0)
        sorted_shingles = (
            np.sort(shingles[start : start + count])
            for start, count in zip(starts, counts, strict=True)
        )
        return [hashes[run_start_mask(hashes)] for hashes in sorted_shingles]

    def minima(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return each set's minimum under each permutation, mixed so that the low bits are uniform."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        shingles = np.concatenate(shingle_sets).astype(np.uint32) | 1
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        minima = np.zeros((len(shingle_sets), self.permutations), np.uint64)
        if len(shingles):
            multipliers = odd_multipliers(self.permutations).astype(np.uint32)
            minima[sizes > 0] = np.transpose(
                [
                    np.minimum.reduceat(shingles * multiplier, starts)
                    for multiplier in multipliers
                ]
            )
        return mix64(minima)

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of the minima into 64-bit words, one bit plane at a time, least significant first."""
        bit_planes = [
            np.packbits((minima >> bit & 1).astype(bool), axis=1)
            for bit in range(self.bits)
        ]
        return np.hstack(bit_planes).view(np.int64)

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        num_bands = self.permutations // self.band_rows
        weighted = (minima * odd_multipliers(self.permutations, seed=1))[
            :, : num_bands * self.band_rows
        ]
        return (
            weighted.reshape(len(minima), num_bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from signatures, correcting for low-bit collisions between different minima.

        The first axis indexes a signature's 64-bit words.
        """
        words_per_plane = self.permutations // 64
        mismatches = 0
        for word in range(words_per_plane):
            mismatch_bits = np.bitwise_or.reduce(
                left[word::words_per_plane] ^ right[word::words_per_plane]
            )
            mismatches = mismatches + np.bitwise_count(
                mismatch_bits.view(np.uint64)
            ).astype(np.int32)
        collision_prob = 0.5**self.bits
        return (1 - mismatches / self.permutations - collision_prob) / (
            1 - collision_prob
        )

    @property
    def lowest_estimate(self) -> float:
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.threshold
        stddev = math.sqrt(match_prob * (1 - match_prob) / self.permutations) / (
            1 - collision_prob
        )
        return self.threshold - ESTIMATE_MARGIN * stddev


@temporary_tables()
def near_duplicates(documents: DataFrame, method: MinHash | None = None) -> DataFrame:
    """Cluster documents that meet the Jaccard threshold and return ``(doc_id, n_shingles, component_id, kept)``.

    ``component_id`` is the smallest id in the connected component, and that document is ``kept``. Every edge is
    verified on the full shingle sets. Documents with identical sets are deduplicated first. Each bucket's members are
    then compared only with its smallest id, which connects a group of near duplicates in linear time. Members still
    in different components are compared tile by tile, which handles buckets of any size without dropping candidates
    or materializing all of a bucket's pairs.

    Null or blank texts match nothing. Rows with a null id are dropped. Rows sharing an id produce one row, with their
    largest set size and the edges of all their texts. Other columns are ignored. Empty input returns no rows.
    """
    method = method or MinHash()
    texts = documents.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint").alias("id"), text_bytes()
    )
    sketches = stage(_compute_sketches(repartition_if_needed(texts), method))
    by_digest = sketches.filter("size > 0").groupBy("digest")
    sketch_aggs = [
        F.any_value(name).alias(name) for name in ("size", "signature", "bands")
    ]
    distinct_sketches = stage(
        by_digest.agg(
            F.min("id").alias("id"), F.count("*").alias("count"), *sketch_aggs
        )
    )
    representatives = distinct_sketches.filter("count > 1").selectExpr(
        "digest", "id AS src", "count"
    )
    exact_duplicates = skew_safe_join(
        sketches.selectExpr("digest", "id AS dst"),
        representatives,
        ["digest"],
        ["dst"],
        counts=representatives,
    )

    members = stage(_bucket_members(distinct_sketches))
    pivot_edges = _verify_candidates(
        _pivot_candidates(members, distinct_sketches, method), texts, method
    )
    initial_labels = component_labels(Graph.from_pairs(pivot_edges))
    cross_component_edges = _verify_candidates(
        _cross_component_candidates(members, initial_labels, distinct_sketches, method),
        texts,
        method,
    )

    component_ids = components(
        exact_duplicates.select("src", "dst")
        .union(pivot_edges)
        .union(cross_component_edges)
    )
    sizes = (
        sketches.groupBy("id")
        .agg(F.max("size").alias("n_shingles"))
        .join(component_ids, "id", "left")
    )
    result = sizes.selectExpr(
        "id AS doc_id", "n_shingles", "coalesce(component, id) AS component_id"
    )
    return keep(stage(result.withColumn("kept", F.expr("doc_id = component_id"))))


def _compute_sketches(texts: DataFrame, method: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingle_sets = method.shingle_sets(chunk["text"].to_pylist())
            minima = method.minima(shingle_sets)
            yield pa.record_batch(
                {
                    "id": chunk["id"],
                    "size": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        hashlib.sha256(shingles).digest()[:16]
                        for shingles in shingle_sets
                    ],
                    "signature": matrix_to_lists(method.signatures(minima)),
                    "bands": matrix_to_lists(method.band_keys(minima)),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "id long, size long, digest binary, signature array<long>, bands array<long>",
    )


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return ``(bucket, id, weight, pivot)`` for each bucket member except the pivot, the bucket's smallest id."""
    entries = sketches.selectExpr(
        "explode(bands) AS bucket",
        "id",
        f"1 + size DIV {SHINGLES_PER_MEMBER} AS weight",
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("id").alias("pivot"), F.count("*").alias("count")
    )
    candidate_buckets = stage(buckets.filter("count > 1"))
    return skew_safe_join(
        entries,
        candidate_buckets.drop("count"),
        ["bucket"],
        ["id"],
        counts=candidate_buckets,
    ).filter("id <> pivot")


def _pivot_candidates(
    members: DataFrame, sketches: DataFrame, method: MinHash
) -> DataFrame:
    """Return a two-document tile for each member whose signature is similar to its pivot's."""

    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            estimates = method.estimate(
                lists_to_matrix(batch["left"]).T, lists_to_matrix(batch["right"]).T
            )
            yield batch.select(["src", "dst"]).filter(
                estimates >= method.lowest_estimate
            )

    pairs = stage(members.selectExpr("pivot AS src", "id AS dst").distinct())
    with_left = skew_safe_join(
        pairs, sketches.selectExpr("id AS src", "signature AS left"), ["src"], ["dst"]
    )
    similar_pairs = with_left.join(
        sketches.selectExpr("id AS dst", "signature AS right"), "dst"
    ).mapInArrow(filter_similar_pairs, pairs.schema)
    return similar_pairs.selectExpr(
        "xxhash64(src, dst) AS tile", "stack(2, src, dst) AS id"
    )


def _cross_component_candidates(
    members: DataFrame, labels: DataFrame, sketches: DataFrame, method: MinHash
) -> DataFrame:
    """Return each tile's members whose signature is similar to that of a tile member from another component."""
    with_component = members.join(labels, "id", "left").selectExpr(
        "*", "nvl(label, xxhash64('alone', id)) AS component"
    )
    weights_by_bucket = (
        with_component.groupBy("bucket", "component")
        .agg(F.sum("weight").alias("count"))
        .groupBy("bucket")
    )
    bucket_totals = weights_by_bucket.agg(
        F.max(F.struct("count", "component")).alias("largest"),
        F.sum("count").alias("count"),
    )
    mixed_buckets = stage(
        bucket_totals.filter("count > largest.count").selectExpr(
            "bucket",
            "count",
            "largest.component AS main",
            f"ceil(largest.count / {SLICE_MEMBERS}) AS main_slices",
            f"ceil((count - largest.count) / {SLICE_MEMBERS}) AS open_slices",
        )
    )
    # Members of a bucket's largest component don't need to be compared with each other.
    with_slice = skew_safe_join(
        with_component, mixed_buckets, ["bucket"], ["id"], counts=mixed_buckets
    ).selectExpr(
        "*",
        "open_slices + main_slices AS slices",
        "if(component = main, open_slices + pmod(xxhash64(id), main_slices), pmod(xxhash64(id), open_slices)) AS slice",
    )
    with_sketch = with_slice.join(
        sketches.select("id", "size", "signature", "bands"), "id"
    )

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, left, right, is_diagonal in zip(*batch.columns, strict=True):
                ids = _tile_candidates(
                    bucket.as_py(),
                    left.values,
                    right.values,
                    is_diagonal.as_py(),
                    method,
                )
                if len(ids):
                    tile_id = mix64(ids.view(np.uint64)).view(np.int64).sum()
                    yield pa.record_batch(
                        {"tile": np.full(len(ids), tile_id), "id": ids}
                    )

    return build_comparison_tiles(
        with_sketch, "bucket", ["id", "component", "size", "signature", "bands"]
    ).mapInArrow(find_candidates, _CANDIDATES)


def _tile_candidates(
    bucket: int,
    left: pa.StructArray,
    right: pa.StructArray,
    is_diagonal: bool,
    method: MinHash,
) -> np.ndarray:
    signatures = [
        np.ascontiguousarray(lists_to_matrix(side.field("signature")).T)
        for side in (left, right)
    ]
    estimates = method.estimate(signatures[0][:, :, None], signatures[1][:, None, :])
    rows, columns = np.nonzero(estimates >= method.lowest_estimate)

    def get_pair_values(field: str) -> tuple[np.ndarray, np.ndarray]:
        return (
            left.field(field).to_numpy()[rows],
            right.field(field).to_numpy()[columns],
        )

    passes_size_filter = np.minimum(
        *get_pair_values("size")
    ) + 1 > method.threshold * np.maximum(*get_pair_values("size"))
    is_candidate = (
        passes_size_filter
        & np.not_equal(*get_pair_values("component"))
        & (np.less(*get_pair_values("id")) | (not is_diagonal))
    )
    rows, columns = rows[is_candidate], columns[is_candidate]
    # A pair that shares several buckets is only handled in the first one.
    for left_keys, right_keys in zip(
        *(lists_to_matrix(side.field("bands")).T for side in (left, right)), strict=True
    ):
        if not len(rows) or left_keys[0] == bucket:
            break
        keys_differ = left_keys[rows] != right_keys[columns]
        rows, columns = rows[keys_differ], columns[keys_differ]
    return np.union1d(*get_pair_values("id"))


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, method: MinHash
) -> DataFrame:
    """Compare the full shingle sets within each tile and return ``(src, dst)`` edges spanning its components."""
    candidates = stage(candidates)
    candidate_texts = texts.join(
        stage(candidates.select("id").distinct()), "id", "left_semi"
    )
    by_tile = skew_safe_join(candidates, candidate_texts, ["id"], ["tile"]).groupBy(
        "tile"
    )

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources, destinations = [], []
            for tile in batch["documents"]:
                ids = tile.values.field("id").to_numpy()
                shingle_sets = method.shingle_sets(tile.values.field("text").tolist())
                sources.append(
                    ids[
                        _component_roots(
                            _similarity_adjacency_matrix(shingle_sets, method.threshold)
                        )
                    ]
                )
                destinations.append(ids)
            yield pa.record_batch(
                {"src": np.concatenate(sources), "dst": np.concatenate(destinations)}
            )

    tile_documents = by_tile.agg(
        F.collect_list(F.struct("id", "text")).alias("documents")
    )
    return stage(
        tile_documents.mapInArrow(verify_tiles, "src bigint, dst bigint").filter(
            "src <> dst"
        )
    )


def _similarity_adjacency_matrix(
    shingle_sets: Sequence[np.ndarray], threshold: float
) -> np.ndarray:
    """Find pairs that meet the threshold by multiplying the incidence matrix of shared shingles by its transpose."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    set_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[order][is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1

    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    block_width = _MATRIX_CELLS // len(shingle_sets)
    for start, end in pairwise(run_bounds(columns // block_width)):
        incidence = np.zeros(
            (len(shingle_sets), columns[end - 1] % block_width + 1), np.float32
        )
        incidence[set_indices[start:end], columns[start:end] % block_width] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    return (intersections > 0) & (
        denominator * intersections
        >= numerator * (sizes[:, None] + sizes - intersections)
    )


def _component_roots(linked: np.ndarray) -> np.ndarray:
    """Return, for each row of a symmetric adjacency matrix, the smallest row index in its connected component."""
    roots = np.arange(len(linked))
    while not np.array_equal(
        new_roots := np.minimum(roots, np.where(linked, roots, len(roots)).min(axis=1)),
        roots,
    ):
        roots = new_roots[new_roots]
    return roots
