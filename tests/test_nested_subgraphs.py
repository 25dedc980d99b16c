from itertools import pairwise

from hopline.operators.graph.components import largest_nested_component_sizes
from tests import brute_force


def test_finds_largest_component_outside_core_or_when_partially_traversed(
    graph_of, frame
):
    edges = [
        *pairwise(range(40)),
        *[(0, leaf) for leaf in range(40, 45)],
        *pairwise(range(100, 112)),
    ]
    node_last_steps = [
        (node, {30: 0, 5: 1}.get(node, 63)) for node in brute_force.neighbours(edges)
    ]
    largest_sizes = largest_nested_component_sizes(
        graph_of(edges), frame(node_last_steps, "id bigint, last_step int"), steps=65
    )
    assert largest_sizes == [45, 35, *[24] * 62, 0]
