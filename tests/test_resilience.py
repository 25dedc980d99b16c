import random
from itertools import combinations

import pytest
from hopline.plans.graph_studies import run_resilience_study
from tests import brute_force
from tests.support import assert_rows_equal, read_csv_rows

SAMPLE_GRAPH = brute_force.neighbours(brute_force.SAMPLE_EDGES)


def generate_random_edges(
    seed: int, num_nodes: int, num_edges: int
) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


def compute_reference_health(graph: brute_force.AdjacencyMap) -> tuple:
    num_nodes = len(graph)
    inverse_distance_sum = sum(
        1 / hops
        for node in graph
        for hops in brute_force.bfs_distances(graph, node).values()
        if hops
    )
    closed_triplet_flags = [
        [b in graph[a] for a, b in combinations(neighbours, 2)]
        for neighbours in graph.values()
    ]
    avg_clustering = (
        sum(sum(flags) / len(flags) for flags in closed_triplet_flags if flags)
        / num_nodes
    )
    efficiency = brute_force.efficiency(graph, list(graph))
    return (
        num_nodes,
        brute_force.largest_component(graph),
        inverse_distance_sum / (num_nodes * (num_nodes - 1)),
        efficiency,
        avg_clustering,
    )


def test_resilience_study_output_matches_brute_force(village, tmp_path):
    def read_output(name: str) -> list[tuple]:
        return [
            tuple(map(float, record.values()))
            for record in read_csv_rows(tmp_path / name)
        ]

    def as_floats(rows) -> list[tuple]:
        return [tuple(map(float, row)) for row in rows]

    expected_curves = brute_force.removal_curves(SAMPLE_GRAPH)
    assert_rows_equal(run_resilience_study(village, str(tmp_path)), expected_curves)
    assert len(read_csv_rows(tmp_path / "removal_curves")) == len(expected_curves)
    assert_rows_equal(
        read_output("baseline"), as_floats([compute_reference_health(SAMPLE_GRAPH)])
    )
    assert_rows_equal(
        read_output("cascade"),
        as_floats(brute_force.cascade(SAMPLE_GRAPH, len(SAMPLE_GRAPH) // 20)),
    )
    assert_rows_equal(
        read_output("vulnerability"), as_floats(brute_force.vulnerability(SAMPLE_GRAPH))
    )
