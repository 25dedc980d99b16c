import math

import numpy as np
import pytest

from hopline.llm import neighbour_descent, queries
from hopline.llm.neighbour_descent import NNDescent, near_duplicate_vectors
from hopline.sources.tables import table
from tests import brute_force
from tests.support import assert_rows_equal, collect_by_key, collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def deduplicate_brute_force(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    component_ids = brute_force.components(
        brute_force.neighbours(ids[np.argwhere(adjacency)].tolist())
    )
    link_counts = zip(ids.tolist(), adjacency.sum(axis=1).tolist(), strict=True)
    return [
        (
            vec_id,
            count,
            component_ids.get(vec_id, vec_id),
            component_ids.get(vec_id, vec_id) == vec_id,
        )
        for vec_id, count in link_counts
    ]


def generate_clustered_vectors(
    cluster_sizes: list[int], spread: float, labels: int = 1
) -> list[tuple]:
    rng = np.random.default_rng(0)
    vectors = np.repeat(
        rng.normal(size=(len(cluster_sizes), 24)), cluster_sizes, axis=0
    )
    vectors = (vectors + spread * rng.normal(size=vectors.shape)).astype(np.float32)
    return [
        (n, vector, n % labels)
        for n, vector in enumerate(rng.permutation(vectors).tolist())
    ]


def test_query_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    expected = deduplicate_brute_force(
        collect_sorted_rows(table(spark, data_dir, "embeddings"))
    )
    assert_rows_equal(
        queries.near_duplicate_embeddings(spark, data_dir).drop("audited_recall"),
        expected,
    )


def test_counts_all_links_in_clusters_exceeding_initial_and_max_capacity(
    frame, monkeypatch, as_if_huge
):
    monkeypatch.setattr(neighbour_descent, "SLICE_VECTORS", 40)
    rows = generate_clustered_vectors(
        [400, 100, 30, *[4] * 30, *[1] * 200], spread=0.07, labels=2
    )
    rows += [
        (1000 + n, vector, label) for n, (_, vector, label) in enumerate(rows[:20] * 5)
    ]
    assert_rows_equal(
        near_duplicate_vectors(frame(rows, VECTORS_SCHEMA)),
        [(*row, 1.0) for row in deduplicate_brute_force(rows)],
    )


def test_single_bridge_edge_merges_two_dense_clusters(frame, monkeypatch, as_if_huge):
    monkeypatch.setattr(neighbour_descent, "SLICE_VECTORS", 40)
    # Vectors match within 11.5 degrees, so only those at 10 and 20 degrees connect the clusters at 0 and 30.
    angles = np.radians(
        [*np.linspace(0, 1, 100), 10, 20, *np.linspace(29, 30, 100), 90]
    )
    vectors = (
        np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32).tolist()
    )
    rows = [
        (1000 * label + n, vector, label)
        for label in range(3)
        for n, vector in enumerate(vectors)
    ]
    result_df = near_duplicate_vectors(
        frame(rows, VECTORS_SCHEMA), NNDescent(max_capacity=8)
    )
    assert_rows_equal(result_df, [(*row, 1.0) for row in deduplicate_brute_force(rows)])


def test_merges_vectors_missing_from_neighbour_lists_into_saturated_component(frame):
    nodes = [
        (1, "a", [1.0, 0.25]),
        (2, "a", [1.0, 0.1]),
        (3, "a", [1.0, 0.0]),
        (0, "b", [1.0, 0.1]),
    ]
    result_df = neighbour_descent._merge_bridged_components(
        frame([(2, 2), (3, 2)], "id bigint, component bigint"),
        frame(nodes, "id bigint, group string, vector array<float>"),
        frame([(2, 1), (3, 1)], "id bigint, links bigint"),
        NNDescent(capacity=1, max_capacity=1),
    )
    assert collect_sorted_rows(result_df) == [(1, 1), (2, 1), (3, 1)]


def test_refinement_recovers_links_missed_by_trees_and_audit_reports_recall(
    frame, monkeypatch
):
    rows = generate_clustered_vectors([12] * 50, spread=0.07)
    true_link_counts = {
        vec_id: count for vec_id, count, *_ in deduplicate_brute_force(rows)
    }
    monkeypatch.setattr(neighbour_descent, "MAX_FORESTS", 1)

    def measure_recall() -> float:
        result_df = near_duplicate_vectors(
            frame(rows, VECTORS_SCHEMA), NNDescent(trees=2, leaf_size=2)
        )
        actual = collect_by_key(result_df, "vec_id", "n_links", "audited_recall")
        assert all(
            actual[vec_id][0] <= count for vec_id, count in true_link_counts.items()
        )
        recall = np.mean(
            [
                actual[vec_id][0] / count
                for vec_id, count in true_link_counts.items()
                if count
            ]
        )
        assert actual[0][1] == pytest.approx(recall)
        return recall

    assert measure_recall() > 0.97
    monkeypatch.setattr(neighbour_descent, "MAX_REFINEMENTS", 0)
    assert measure_recall() < 0.6


def test_audit_sample_grows_when_links_are_rare(frame, monkeypatch):
    rows = generate_clustered_vectors([*[2] * 12, *[1] * 600], spread=0.13)
    true_link_counts = {
        vec_id: count for vec_id, count, *_ in deduplicate_brute_force(rows) if count
    }
    monkeypatch.setattr(neighbour_descent, "MAX_FORESTS", 1)
    monkeypatch.setattr(neighbour_descent, "MAX_REFINEMENTS", 0)
    result_df = near_duplicate_vectors(
        frame(rows, VECTORS_SCHEMA), NNDescent(trees=1, leaf_size=2, audit_size=10)
    )
    actual = collect_by_key(result_df, "vec_id", "n_links", "audited_recall")
    recall = np.mean(
        [actual[vec_id][0] / count for vec_id, count in true_link_counts.items()]
    )
    assert 0 < recall < 1
    assert actual[0][1] == pytest.approx(recall)


def test_recall_is_null_without_links(frame):
    result_df = near_duplicate_vectors(
        frame([(1, [1.0, 0.0], 0), (2, [0.0, 1.0], 0)], VECTORS_SCHEMA)
    )
    assert collect_sorted_rows(result_df) == [
        (1, 0, 1, True, None),
        (2, 0, 2, True, None),
    ]
    assert dict(result_df.dtypes)["audited_recall"] == "double"


def test_capacity_grows_only_for_saturated_neighbour_lists():
    similarities = {
        1: [0.99] * 3 + [0.5] * 30,
        2: [0.99] * 4 + [0.5] * 30,
        3: [0.99] * 9 + [0.5] * 30,
        4: [0.99] * 40,
    }
    source_ids = np.repeat(
        list(similarities), [len(scores) for scores in similarities.values()]
    )
    candidates = (
        source_ids,
        np.arange(len(source_ids)),
        np.concatenate(list(similarities.values())),
    )
    neighbour_lists = (
        NNDescent(capacity=4, max_capacity=16)
        .shortlists(*(np.tile(column, 2) for column in candidates))
        .to_pylist()
    )
    assert [(len(set(row["neighbours"])), row["links"]) for row in neighbour_lists] == [
        (4, 3),
        (8, 4),
        (16, 9),
        (16, 16),
    ]


def test_handles_edge_case_rows(frame, cluttered):
    def make_unit_vector(degrees: float) -> list[float]:
        return [math.cos(math.radians(degrees)), math.sin(math.radians(degrees))]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(100 + n, vector, 0) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (1, make_unit_vector(0), 0),
        (2, make_unit_vector(11.4), 0),
        (3, make_unit_vector(22.8), 0),
        (4, make_unit_vector(34.4), 0),
        (None, make_unit_vector(0), 0),
    ]
    rows += [
        (5, [3e30, 0.0], 0),
        (5, [3e30, 0.0], 0),
        (5, make_unit_vector(0), 1),
        (6, make_unit_vector(0), 1),
        (7, [1.0, 0.0, 0.0], 0),
    ]
    rows += [
        (8, make_unit_vector(0), None),
        (9, make_unit_vector(0), None),
        (-2, [1.0] * 5000, 0),
        (-1, [2.0] * 5000, 0),
    ]
    expected = {vec_id: (0, vec_id) for vec_id, *_ in rows if vec_id is not None}
    expected |= {1: (2, 1), 2: (3, 1), 3: (1, 1), 5: (2, 1), -2: (1, -2), -1: (1, -2)}
    result_df = near_duplicate_vectors(cluttered(frame(rows, VECTORS_SCHEMA)))
    assert collect_by_key(result_df, "vec_id", "n_links", "component_id") == expected


def test_handles_empty_input(frame):
    assert collect_sorted_rows(near_duplicate_vectors(frame([], VECTORS_SCHEMA))) == []
