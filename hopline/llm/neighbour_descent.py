"""Near-duplicate detection for embeddings using NN-descent (Dong, Charikar and Li, 2011).

Each vector keeps a short list of its nearest neighbours found so far. The lists are initialized from random projection
trees and refined by scoring neighbours of neighbours. A list is saturated when every entry meets the threshold: it may
be missing links, so its capacity is doubled. A recall audit against brute-force search determines when to stop.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hopline.llm.arrays import (
    GOLDEN_RATIO_64,
    bounded_slices,
    run_start_mask,
    lists_to_matrix,
    mix64,
    concat_ranges,
    run_bounds,
    to_list_array,
)
from hopline.llm.frames import (
    components,
    skew_safe_join,
    shuffle_partitions,
    stage,
    build_comparison_tiles,
)
from hopline.runtime.storage import (
    drop_materialized,
    keep,
    create_small_dataframe,
    temporary_tables,
)

log = logging.getLogger(__name__)

# Vectors per shard for candidate scoring, and per slice for tiled comparison of a dense component.
SHARD_VECTORS, SLICE_VECTORS = 2_048, 512
# Refinement continues while it finds new links or replaces more than this fraction of the neighbour list entries.
SETTLED_SHARE = 0.05
MAX_REFINEMENTS, MAX_FORESTS = 20, 8
# The audit sample is broadcast, so it grows by at most this many vectors per pass.
AUDIT_PASS_VECTORS = 8_192

_LISTS = "id bigint, neighbours array<bigint>, cosines array<double>, links bigint"
_NUMBERS_AT_ONCE = 1 << 19


@dataclass(frozen=True)
class NNDescent:
    """Similarity threshold and search parameters for NN-descent.

    A neighbour list holds ``capacity`` entries and can grow to ``max_capacity``. Each of the ``trees`` trees compares
    a vector with about twice ``leaf_size`` others, and each refinement compares it with the lists of about ``guides``
    sampled neighbours. More trees are added until the mean recall of the audit sample reaches ``min_recall``. The
    sample starts with ``audit_size`` vectors and grows until ``audit_linked`` have links, or it covers all vectors.
    """

    threshold: float = 0.98
    capacity: int = 8
    max_capacity: int = 128
    trees: int = 8
    leaf_size: int = 128
    guides: int = 6
    audit_size: int = 2_000
    min_recall: float = 0.99
    audit_linked: int = 300

    def shortlists(
        self, query_ids: np.ndarray, candidate_ids: np.ndarray, cosines: np.ndarray
    ) -> pa.RecordBatch:
        """Return each query's top candidates as ``neighbours`` and ``cosines``, with its ``links`` listed first.

        Links are ordered by hash rather than by similarity. If they exceed the maximum capacity, the list then
        samples the whole cluster instead of concentrating on its densest part.
        """
        pair_hashes = mix64(
            mix64(query_ids.view(np.uint64)) * GOLDEN_RATIO_64
            + candidate_ids.view(np.uint64)
        )
        hash_order = np.argsort(pair_hashes)
        pair_indices = hash_order[
            run_start_mask(query_ids[hash_order])
            | run_start_mask(candidate_ids[hash_order])
        ]
        pair_indices = pair_indices[
            np.lexsort(
                [
                    -np.minimum(cosines[pair_indices], self.threshold),
                    query_ids[pair_indices],
                ]
            )
        ]
        bounds = run_bounds(query_ids[pair_indices])
        link_counts = np.diff(
            np.append(0, np.cumsum(cosines[pair_indices] >= self.threshold))[bounds]
        )
        capacities = np.full(len(link_counts), self.capacity)
        while (
            saturated := (link_counts >= capacities) & (capacities < self.max_capacity)
        ).any():
            capacities[saturated] = np.minimum(
                2 * capacities[saturated], self.max_capacity
            )
        lengths = np.minimum(np.diff(bounds), capacities)
        top_indices = pair_indices[concat_ranges(bounds[:-1], lengths)]
        list_columns = {
            "neighbours": to_list_array(candidate_ids[top_indices], lengths),
            "cosines": to_list_array(cosines[top_indices], lengths),
        }
        return pa.record_batch(
            {
                "id": query_ids[pair_indices[bounds[:-1]]],
                **list_columns,
                "links": np.minimum(link_counts, lengths),
            }
        )

    def mutual_shortlists(
        self, left_ids: np.ndarray, right_ids: np.ndarray, cosines: np.ndarray
    ) -> pa.RecordBatch:
        """Build candidate lists from both directions of each scored pair."""
        return self.shortlists(
            np.append(left_ids, right_ids),
            np.append(right_ids, left_ids),
            np.tile(cosines, 2),
        )


@temporary_tables()
def near_duplicate_vectors(
    embeddings: DataFrame, method: NNDescent | None = None
) -> DataFrame:
    """Link ``(vec_id, embedding, label)`` rows that share a label and meet the cosine similarity threshold.

    Returns ``vec_id``, its ``n_links``, ``component_id`` (the smallest id in its connected component), ``kept``
    (whether it has that id) and the run's ``audited_recall``. Cosines are computed in double precision, and no link
    is below the threshold. Identical vectors are deduplicated first. A vector whose links reach the maximum list
    capacity is compared with all vectors of its label, and the links of its whole component are counted exactly, tile
    by tile, without being materialized. Recall is the mean fraction of an audited vector's true links counted in
    ``n_links``, excluding its exact duplicates. It is null if there are no such links.

    Vectors that are null, zero, unlabelled, or contain a null or non-finite value are never linked, nor are vectors
    of different dimensions. Rows with a null id are dropped, and for duplicate ids the smallest row by label and
    vector is used. Other columns are ignored. Empty input produces empty output.
    """
    method = method or NNDescent()
    by_id = embeddings.filter("vec_id IS NOT NULL").groupBy(
        F.col("vec_id").cast("bigint").alias("vec_id")
    )
    deduplicated = by_id.agg(F.min(F.struct("label", "embedding")).alias("row")).select(
        "vec_id", "row.*"
    )
    is_valid = "label IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
    group_expr = f"if({is_valid}, concat(size(embedding), ':', label), NULL) AS group"
    vectors = stage(
        deduplicated.selectExpr("vec_id", group_expr, "embedding AS vector")
    )
    valid_vectors = vectors.filter("group IS NOT NULL")
    nodes = stage(
        valid_vectors.groupBy("group", "vector").agg(
            F.min("vec_id").alias("id"), F.count("*").alias("count")
        )
    )

    node_components, link_counts, recall = _search_with_recall_audit(nodes, method)
    per_node = (
        nodes.join(node_components, "id", "left")
        .join(link_counts, "id", "left")
        .filter("count > 1 OR component IS NOT NULL")
    )
    link_exprs = (
        "coalesce(linked, 0) + count - 1 AS n_links",
        "coalesce(component, id) AS component",
    )
    linked_nodes = stage(per_node.selectExpr("group", "vector", "count", *link_exprs))
    per_vector = skew_safe_join(
        valid_vectors,
        linked_nodes,
        ["group", "vector"],
        ["vec_id"],
        counts=linked_nodes,
    )
    all_vectors = vectors.select("vec_id").join(per_vector, "vec_id", "left")
    result = all_vectors.selectExpr(
        "vec_id", "nvl(n_links, 0) AS n_links", "nvl(component, vec_id) AS component_id"
    )
    extra_columns = {
        "kept": F.expr("vec_id = component_id"),
        "audited_recall": F.lit(recall).cast("double"),
    }
    return keep(stage(result.withColumns(extra_columns)))


def _search_with_recall_audit(
    nodes: DataFrame, method: NNDescent
) -> tuple[DataFrame, DataFrame, float | None]:
    """Return the components, link counts and audited recall for materialized ``(id, group, vector, count)`` rows."""
    num_shards = max(
        shuffle_partitions(nodes), math.ceil(nodes.count() / SHARD_VECTORS)
    )
    ground_truth = _sample_ground_truth(nodes, method)
    neighbour_lists = create_small_dataframe(nodes.sparkSession, [], _LISTS)
    for forest_index in range(MAX_FORESTS):
        neighbour_lists, total_links, _ = _merge_candidates(
            neighbour_lists, _initial_candidates(nodes, method, forest_index), method
        )
        for iteration in range(
            forest_index * MAX_REFINEMENTS, (forest_index + 1) * MAX_REFINEMENTS
        ):
            candidates = _score_candidates(
                _neighbours_of_neighbours(neighbour_lists, method, iteration),
                nodes,
                num_shards,
                method,
            )
            prev_total_links, (neighbour_lists, total_links, update_rate) = (
                total_links,
                _merge_candidates(neighbour_lists, candidates, method),
            )
            if total_links == prev_total_links and update_rate <= SETTLED_SHARE:
                break
        edges = neighbour_lists.selectExpr(
            "id AS src", "explode(slice(neighbours, 1, links)) AS dst"
        )
        node_components = _merge_bridged_components(
            components(edges), nodes, neighbour_lists, method
        )
        link_counts = stage(
            _count_linked_vectors(
                nodes, neighbour_lists, edges, node_components, method
            )
        )
        recall = (
            ground_truth.join(link_counts, "id", "left")
            .agg(F.expr("avg(coalesce(linked, 0) / true_links)"))
            .first()[0]
        )
        if recall is None or recall >= method.min_recall:
            return node_components, link_counts, recall
    log.warning(
        "The audited recall is only %.3f; use more trees or larger leaves", recall
    )
    return node_components, link_counts, recall


def _unit_vectors(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = lists_to_matrix(list_array).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _group_by_value(
    rows: pa.Table | pa.RecordBatch, values: pa.Array | pa.ChunkedArray
) -> Iterator[tuple]:
    """Yield each distinct value with its rows, preserving row order."""
    distinct_values = pc.unique(values)
    group_indices = pc.index_in(values, distinct_values).to_numpy()
    order = np.argsort(group_indices, kind="stable")
    for value, (start, end) in zip(
        distinct_values.to_pylist(),
        pairwise(run_bounds(group_indices[order])),
        strict=True,
    ):
        yield value, rows.take(order[start:end])


def _initial_candidates(
    nodes: DataFrame, method: NNDescent, forest_index: int
) -> DataFrame:
    """Generate candidates by sorting vectors by their random projection tree paths and comparing nearby rows.

    Leaves are contiguous ranges of the sort order, so their size does not depend on the vector distribution.
    """
    tree_ids = range(forest_index * method.trees, (forest_index + 1) * method.trees)

    def compute_tree_paths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimensions, rows in _group_by_value(
                batch, pc.list_value_length(batch["vector"])
            ):
                vectors = _unit_vectors(rows["vector"])
                for tree_id in tree_ids:
                    sign_bits = (
                        vectors
                        @ np.random.default_rng(tree_id).standard_normal(
                            (dimensions, 64)
                        )
                        > 0
                    )
                    paths = (
                        np.packbits(sign_bits, axis=1)
                        .view(">i8")
                        .ravel()
                        .astype(np.int64)
                    )
                    tree_keys = pc.binary_join_element_wise(
                        str(tree_id), rows["group"], ":"
                    )
                    yield pa.record_batch(
                        {
                            "tree": tree_keys,
                            "path": paths,
                            "id": rows["id"],
                            "vector": rows["vector"],
                        }
                    )

    def score_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, rows in _group_by_value(batch, batch["tree"]):
                for leaf_start in range(0, len(rows), method.leaf_size):
                    window_start = max(0, leaf_start - method.leaf_size // 2)
                    window = rows[window_start : leaf_start + method.leaf_size * 3 // 2]
                    yield _leaf_candidates(
                        window,
                        slice(
                            leaf_start - window_start,
                            leaf_start - window_start + method.leaf_size,
                        ),
                        method,
                    )

    schema = (
        f"tree string, path bigint, id bigint, vector {dict(nodes.dtypes)['vector']}"
    )
    tree_paths = nodes.select("id", "group", "vector").mapInArrow(
        compute_tree_paths, schema
    )
    return tree_paths.orderBy("tree", "path", F.xxhash64("id", "tree")).mapInArrow(
        score_leaves, _LISTS
    )


def _leaf_candidates(
    window: pa.RecordBatch, leaf: slice, method: NNDescent
) -> pa.RecordBatch:
    ids = window["id"].to_numpy()
    vectors = _unit_vectors(window["vector"])
    cosines = vectors[leaf] @ vectors.T
    cutoff_index = max(len(ids) - 1 - method.capacity, 0)
    cutoffs = np.minimum(
        np.partition(cosines, cutoff_index, axis=1)[:, [cutoff_index]], method.threshold
    )
    rows, columns = np.nonzero((cosines >= cutoffs) & (ids[leaf, None] != ids))
    return method.mutual_shortlists(
        ids[leaf][rows], ids[columns], cosines[rows, columns]
    )


def _neighbours_of_neighbours(
    neighbour_lists: DataFrame, method: NNDescent, iteration: int
) -> DataFrame:
    """Return ``(id, candidates)`` from the lists of freshly sampled neighbours, excluding existing neighbours.

    A sampled vector also gets the lists of at most two reverse neighbours, which bounds the work for hub nodes.
    """
    shuffled_neighbours = f"sort_array(transform(neighbours, guide -> struct(xxhash64(id, guide, {iteration}) AS draw, guide AS guide)))"
    forward_edges = neighbour_lists.selectExpr(
        "id", f"inline(slice({shuffled_neighbours}, 1, {method.guides}))"
    )
    reverse_edges = forward_edges.groupBy("guide", F.pmod("draw", F.lit(2))).agg(
        F.min_by("id", "draw").alias("id")
    )
    sampled_edges = forward_edges.select("id", "guide").union(
        reverse_edges.select("guide", "id")
    )
    two_hop_lists = skew_safe_join(
        sampled_edges,
        neighbour_lists.selectExpr("id AS guide", "neighbours AS shown"),
        ["guide"],
        ["id"],
    )
    candidates = (
        two_hop_lists.groupBy("id")
        .agg(F.flatten(F.collect_list("shown")).alias("seen"))
        .join(neighbour_lists, "id")
    )
    return candidates.selectExpr(
        "id", "array_except(seen, array_append(neighbours, id)) AS candidates"
    )


def _score_candidates(
    candidates: DataFrame, nodes: DataFrame, num_shards: int, method: NNDescent
) -> DataFrame:
    """Score candidates in the shards that hold their vectors. A query vector is shuffled once to each such shard."""
    vectors = nodes.selectExpr("id", "size(vector) AS length", "vector")
    queries = candidates.join(vectors, "id")
    queries = queries.withColumn(
        "homes",
        F.expr(f"transform(candidates, other -> pmod(xxhash64(other), {num_shards}))"),
    )
    sharded_queries = queries.selectExpr(
        "*", "explode(array_distinct(homes)) AS shard"
    ).selectExpr(
        "shard",
        "length",
        "id",
        "vector",
        "filter(candidates, (other, i) -> homes[i] = shard) AS others",
    )
    sharded_vectors = vectors.selectExpr(
        f"pmod(xxhash64(id), {num_shards}) AS home",
        "length AS n",
        "id AS other",
        "vector AS held",
    )

    def score_shard(query_table: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("other")
        candidate_ids = shard["other"].to_numpy()
        candidate_vectors = _unit_vectors(shard["held"])
        counts = pc.list_value_length(query_table["others"]).to_numpy()
        cosines = [np.empty(0)]
        for chunk in bounded_slices(
            counts * candidate_vectors.shape[1], _NUMBERS_AT_ONCE, _NUMBERS_AT_ONCE
        ):
            indices = np.searchsorted(
                candidate_ids, pc.list_flatten(query_table["others"][chunk]).to_numpy()
            )
            query_vectors = np.repeat(
                _unit_vectors(query_table["vector"][chunk]), counts[chunk], axis=0
            )
            cosines.append(
                np.einsum("ij,ij->i", query_vectors, candidate_vectors[indices])
            )
        pairs = (
            np.repeat(query_table["id"].to_numpy(), counts),
            pc.list_flatten(query_table["others"]).to_numpy(),
        )
        return pa.table(method.mutual_shortlists(*pairs, np.concatenate(cosines)))

    return (
        sharded_queries.groupBy("shard", "length")
        .cogroup(sharded_vectors.groupBy("home", "n"))
        .applyInArrow(score_shard, _LISTS)
    )


def _merge_candidates(
    neighbour_lists: DataFrame, candidates: DataFrame, method: NNDescent
) -> tuple[DataFrame, int, float]:
    """Merge in the candidates. Return the materialized lists, their total links and the fraction of new entries."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last vector of a batch may have more candidates in the next, so carry its partial list over.
        carryover = []
        for batch in batches:
            rows = pa.Table.from_batches(
                [*carryover, batch.cast(carryover[0].schema) if carryover else batch]
            )
            query_ids = np.repeat(
                rows["id"].to_numpy(),
                pc.list_value_length(rows["neighbours"]).to_numpy(),
            )
            candidate_ids, cosines = (
                pc.list_flatten(rows[name]).to_numpy()
                for name in ("neighbours", "cosines")
            )
            merged = method.shortlists(query_ids, candidate_ids, cosines)
            yield merged[:-1]
            carryover = [merged[-1:]]
        yield from carryover

    merged = stage(
        neighbour_lists.union(candidates)
        .repartition("id")
        .sortWithinPartitions("id")
        .mapInArrow(merge_partition, _LISTS)
    )
    with_previous = merged.join(
        neighbour_lists.selectExpr("id", "neighbours AS before"), "id", "left"
    )
    update_rate_expr = F.expr(
        "try_divide(sum(size(array_except(neighbours, before))), sum(size(neighbours)))"
    )
    total_links, update_rate = with_previous.agg(
        F.sum("links"), update_rate_expr
    ).first()
    drop_materialized(neighbour_lists)
    log.info("%s links; %s of the entries are new", total_links, update_rate)
    return merged, total_links or 0, update_rate or 0.0


def _sample_ground_truth(nodes: DataFrame, method: NNDescent) -> DataFrame:
    """Return ``(id, true_links)`` for a random sample of at least ``audit_linked`` linked vectors, or all if fewer."""
    remaining = hashed_nodes = nodes.select(
        "id", "group", "vector", F.xxhash64("id").alias("draw")
    )
    ground_truth, sample_size = [], method.audit_size
    while len(sample := remaining.orderBy("draw").limit(sample_size).toArrow()):
        ground_truth += _brute_force_links(sample, nodes, method)
        if len(ground_truth) >= method.audit_linked or len(sample) < sample_size:
            break
        # On a single bigint xxhash64 is a bijection, so no vector is skipped.
        remaining = hashed_nodes.filter(F.col("draw") > pc.max(sample["draw"]).as_py())
        sample_size = min(2 * sample_size, AUDIT_PASS_VECTORS)
    return create_small_dataframe(
        nodes.sparkSession, ground_truth, "id bigint, true_links bigint"
    )


def _brute_force_links(
    sample: pa.Table, nodes: DataFrame, method: NNDescent
) -> list[Row]:
    """Return ``(id, true_links)`` for sampled vectors with links, counting all other nodes and their duplicates."""
    by_group = _group_by_value(sample, sample["group"])
    broadcast_sample = nodes.sparkSession.sparkContext.broadcast(
        {
            group: (rows["id"].to_numpy(), _unit_vectors(rows["vector"]))
            for group, rows in by_group
        }
    )

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, rows in _group_by_value(batch, batch["group"]):
                if group not in broadcast_sample.value:
                    continue
                query_ids, query_vectors = broadcast_sample.value[group]
                link_counts = np.zeros(len(query_ids), np.int64)
                for start in range(0, len(rows), SLICE_VECTORS):
                    chunk = rows[start : start + SLICE_VECTORS]
                    is_similar = (
                        query_vectors @ _unit_vectors(chunk["vector"]).T
                        >= method.threshold
                    )
                    link_counts += (
                        is_similar & (query_ids[:, None] != chunk["id"].to_numpy())
                    ) @ chunk["count"].to_numpy()
                yield pa.record_batch(
                    {
                        "id": query_ids[link_counts > 0],
                        "links": link_counts[link_counts > 0],
                    }
                )

    ground_truth = (
        nodes.mapInArrow(count_links, "id bigint, links bigint")
        .groupBy("id")
        .agg(F.sum("links"))
        .collect()
    )
    broadcast_sample.destroy()
    return ground_truth


def _merge_bridged_components(
    node_components: DataFrame,
    nodes: DataFrame,
    neighbour_lists: DataFrame,
    method: NNDescent,
) -> DataFrame:
    """Return ``(id, component)`` after merging components linked by a vector whose links reach ``max_capacity``.

    Its list may have dropped the only link between two components, so the vector is compared with its whole group.
    """
    overflowing = neighbour_lists.filter(
        F.col("links") >= method.max_capacity
    ).selectExpr("id", "true AS overflows")
    if overflowing.isEmpty():
        return node_components
    flagged_nodes = nodes.select("id", "group", "vector").join(
        overflowing, "id", "left"
    )
    group_sizes = flagged_nodes.groupBy("group").agg(
        F.count("*").alias("count"), F.count("overflows").alias("open")
    )
    overflow_slices = f"ceil(open / {SLICE_VECTORS})"
    regular_slices = f"ceil((count - open) / {SLICE_VECTORS})"
    slice_count_exprs = (
        f"{overflow_slices} AS open_slices",
        f"{overflow_slices} + {regular_slices} AS slices",
    )
    dense_groups = stage(
        group_sizes.filter("open > 0").selectExpr("group", "count", *slice_count_exprs)
    )
    members = skew_safe_join(
        flagged_nodes.join(node_components, "id", "left"),
        dense_groups.drop("count"),
        ["group"],
        ["id"],
        counts=dense_groups,
    )
    slice_expr = "if(overflows, pmod(xxhash64(id), open_slices), open_slices + pmod(xxhash64(id), slices - open_slices))"
    sliced = members.withColumns(
        {"slice": F.expr(slice_expr), "component": F.coalesce("component", "id")}
    )

    def find_cross_component_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"], strict=True):
                left, right = left.values, right.values
                src_components = left.field("component").to_numpy()
                dst_components = right.field("component").to_numpy()
                if (
                    is_cross_component := src_components[:, None] != dst_components
                ).any():
                    cosines = (
                        _unit_vectors(left.field("vector"))
                        @ _unit_vectors(right.field("vector")).T
                    )
                    rows, columns = np.nonzero(
                        is_cross_component & (cosines >= method.threshold)
                    )
                    pairs = np.unique(
                        [src_components[rows], dst_components[columns]], axis=1
                    )
                    yield pa.record_batch({"src": pairs[0], "dst": pairs[1]})

    cross_edges = build_comparison_tiles(
        sliced, "group", ["component", "vector"]
    ).mapInArrow(find_cross_component_edges, "src bigint, dst bigint")
    bridges = stage(cross_edges.distinct())
    if bridges.isEmpty():
        return node_components
    merged = components(bridges)
    relabelled = skew_safe_join(
        node_components,
        merged.toDF("component", "merged"),
        ["component"],
        ["id"],
        "left",
    )
    newly_linked = merged.join(node_components, "id", "left_anti")
    return stage(
        relabelled.selectExpr("id", "coalesce(merged, component) AS component").union(
            newly_linked
        )
    )


def _count_linked_vectors(
    nodes: DataFrame,
    neighbour_lists: DataFrame,
    edges: DataFrame,
    node_components: DataFrame,
    method: NNDescent,
) -> DataFrame:
    """Return ``(id, linked)``: the number of vectors linked to each node, including their exact duplicates."""
    overflowing = neighbour_lists.filter(
        F.col("links") >= method.max_capacity
    ).selectExpr("id", "true AS overflows")
    by_component = node_components.join(overflowing, "id", "left").groupBy("component")
    dense_components = by_component.agg(
        F.count("*").alias("count"), F.max("overflows").alias("overflows")
    ).filter("overflows")
    dense_components = stage(
        dense_components.selectExpr(
            "component", "count", f"ceil(count / {SLICE_VECTORS}) AS slices"
        )
    )
    members = skew_safe_join(
        node_components,
        dense_components.drop("count"),
        ["component"],
        ["id"],
        counts=dense_components,
    )

    sparse_edges = edges.join(members.selectExpr("id AS src"), "src", "left_anti")
    sparse_edges = sparse_edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (id, other)"
    ).distinct()
    list_counts = sparse_edges.join(
        nodes.selectExpr("id AS other", "count AS linked"), "other"
    ).select("id", "linked")

    def count_tile_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, left, right, is_diagonal in zip(*batch.columns, strict=True):
                left, right = left.values, right.values
                is_similar = (
                    _unit_vectors(left.field("vector"))
                    @ _unit_vectors(right.field("vector")).T
                    >= method.threshold
                )
                if is_diagonal.as_py():
                    is_similar &= (
                        left.field("id").to_numpy()[:, None]
                        < right.field("id").to_numpy()
                    )
                yield pa.record_batch(
                    {
                        "id": left.field("id"),
                        "linked": is_similar @ right.field("count").to_numpy(),
                    }
                )
                yield pa.record_batch(
                    {
                        "id": right.field("id"),
                        "linked": left.field("count").to_numpy() @ is_similar,
                    }
                )

    sliced = members.join(nodes, "id").selectExpr(
        "*", "slices AS open_slices", "pmod(xxhash64(id), slices) AS slice"
    )
    tile_counts = build_comparison_tiles(
        sliced, "component", ["id", "count", "vector"]
    ).mapInArrow(count_tile_links, "id bigint, linked bigint")
    return (
        list_counts.union(tile_counts)
        .groupBy("id")
        .agg(F.sum("linked").alias("linked"))
    )
