from itertools import pairwise

import pytest
from hopline.operators.graph.components import (
    connected_components,
    largest_component_sizes,
)
from tests import brute_force
from tests.support import assert_rows_equal, collect_sorted_rows

SAMPLE_GRAPH = brute_force.neighbours(brute_force.SAMPLE_EDGES)


def test_graph_drops_nulls_and_self_loops_and_weights_duplicate_edges(village):
    assert_rows_equal(
        village.edges,
        [
            (*endpoints, weight)
            for endpoints, weight in brute_force.weights(
                brute_force.SAMPLE_EDGES
            ).items()
        ],
    )
    assert_rows_equal(
        village.nodes,
        [(node, len(neighbours)) for node, neighbours in SAMPLE_GRAPH.items()],
    )


def test_connected_components_contracts_long_paths(graph_of):
    components_df = connected_components(
        graph_of([*pairwise(range(3000)), *pairwise(range(5000, 5200))])
    )
    assert collect_sorted_rows(components_df.drop("id").distinct()) == [
        (0, 3000),
        (5000, 200),
    ]


def test_contraction_does_not_merge_components_across_subgraphs(graph_of, frame):
    subgraph_nodes = [(0, node) for node in range(150)] + [
        (1, node) for node in range(150) if node != 60
    ]
    largest_sizes = largest_component_sizes(
        graph_of(pairwise(range(150))),
        frame(subgraph_nodes, "lane int, id bigint"),
        lanes=3,
    )
    assert largest_sizes == {0: 150, 1: 89, 2: 0}
