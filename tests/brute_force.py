"""Brute-force reference implementations of graph metrics, suitable only for small graphs."""

import hashlib
import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

AdjacencyMap = dict[int, set[int]]


def _build_sample_edges() -> list[tuple]:
    """Build four communities, a hub, a path, a cycle on a cut vertex, small components, and edges to be ignored."""
    rng = random.Random(7)
    communities = [range(start, start + 9) for start in (0, 10, 20, 30)]
    edges = [
        edge
        for community in communities
        for edge in combinations(community, 2)
        if rng.random() < 0.55
    ]
    edges += [(8, 10), (18, 20), (17, 22), (28, 30)]
    edges += [(2**62, node) for node in [*range(0, 28, 3), 50, 51]]
    edges += pairwise([38, 40, 41, 42, 43])
    edges += pairwise([5, -1, -2, -3, -4, 5])
    edges += [(60, 61), (61, 62), (62, 60), (-(2**63), 2**63 - 1)]
    return [
        *edges,
        (10, 8),
        (8, 10),
        (7, 7),
        (99, 99),
        (None, 3),
        (98, None),
        (None, None),
    ]


SAMPLE_EDGES = _build_sample_edges()


def weights(edges) -> Counter:
    return Counter(
        tuple(sorted(edge)) for edge in edges if None not in edge and edge[0] != edge[1]
    )


def neighbours(edges) -> AdjacencyMap:
    adjacency = defaultdict(set)
    for a, b in weights(edges):
        adjacency[a].add(b)
        adjacency[b].add(a)
    return dict(adjacency)


def without(graph: AdjacencyMap, removed: set[int]) -> AdjacencyMap:
    return {
        node: adjacent - removed
        for node, adjacent in graph.items()
        if node not in removed
    }


def shuffled(items, seed: int) -> list:
    return sorted(
        items, key=lambda item: hashlib.md5(f"{seed}:{item}".encode()).hexdigest()
    )


def bfs_distances_and_path_counts(
    graph: AdjacencyMap, source: int
) -> tuple[dict[int, int], Counter]:
    distances = {source: 0}
    path_counts = Counter({source: 1})
    queue = [source]
    for node in queue:
        for neighbour in graph[node]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
            if distances[neighbour] == distances[node] + 1:
                path_counts[neighbour] += path_counts[node]
    return distances, path_counts


def bfs_distances(graph: AdjacencyMap, source: int) -> dict[int, int]:
    return bfs_distances_and_path_counts(graph, source)[0]


def components(graph: AdjacencyMap) -> dict[int, int]:
    component_ids = {}
    for node in sorted(graph):
        if node not in component_ids:
            component_ids |= dict.fromkeys(bfs_distances(graph, node), node)
    return component_ids


def largest_component(graph: AdjacencyMap) -> int:
    return max(Counter(components(graph).values()).values(), default=0)


def pagerank(graph: AdjacencyMap, iterations: int) -> dict[int, float]:
    ranks = dict.fromkeys(graph, 1.0)
    for _ in range(iterations):
        ranks = {
            node: 0.15
            + 0.85
            * sum(ranks[neighbour] / len(graph[neighbour]) for neighbour in graph[node])
            for node in graph
        }
    return ranks


def labels(graph: AdjacencyMap) -> dict[int, int]:
    node_labels = {node: node for node in graph}
    for _ in range(5):
        label_counts = {
            node: Counter(node_labels[neighbour] for neighbour in graph[node])
            for node in graph
        }
        node_labels = {
            node: max(sorted(counts), key=counts.get)
            for node, counts in label_counts.items()
        }
    return node_labels


def betweenness(graph: AdjacencyMap, sources: list[int]) -> dict[int, float]:
    bfs_results = {node: bfs_distances_and_path_counts(graph, node) for node in graph}
    scores = dict.fromkeys(graph, 0.0)
    for source in sources:
        distances, path_counts = bfs_results[source]
        for via in distances.keys() - {source}:
            via_distances, via_path_counts = bfs_results[via]
            targets = [
                target
                for target in distances
                if target != via
                and distances[via] + via_distances[target] == distances[target]
            ]
            scores[via] += sum(
                path_counts[via] * via_path_counts[target] / path_counts[target]
                for target in targets
            )
    node_count = len(graph)
    return {
        node: score * node_count / len(sources) / ((node_count - 1) * (node_count - 2))
        for node, score in scores.items()
    }


def closeness(
    graph: AdjacencyMap, sources: list[int]
) -> dict[int, tuple[int, int, float]]:
    bfs_results = [bfs_distances(graph, source) for source in sources]
    distances_by_node = {
        node: [distances[node] for distances in bfs_results if distances.get(node)]
        for node in graph
    }
    return {
        node: (
            len(distances),
            sum(distances),
            (
                len(distances) ** 2 / ((len(graph) - 1) * sum(distances))
                if distances
                else 0.0
            ),
        )
        for node, distances in distances_by_node.items()
    }


def eigenvector_centrality(
    graph: AdjacencyMap, max_iterations: int = 100, tolerance: float = 1e-6
) -> dict[int, float]:
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(max_iterations):
        sums = {
            node: sum(scores[neighbour] for neighbour in graph[node]) for node in graph
        }
        norm = math.hypot(*sums.values())
        scores, previous_scores = {
            node: total / norm for node, total in sums.items()
        }, scores
        if all(abs(scores[node] - previous_scores[node]) < tolerance for node in graph):
            break
    return scores


def coreness(graph: AdjacencyMap) -> dict[int, int]:
    core_numbers, k = {}, 1
    while graph:
        low_degree_nodes = {node for node in graph if len(graph[node]) <= k}
        core_numbers |= dict.fromkeys(low_degree_nodes, k)
        graph, k = without(graph, low_degree_nodes), k + (not low_degree_nodes)
    return core_numbers


def modularity(edges, membership: dict[int, int]) -> float:
    edge_weights = weights(edges)
    volumes = Counter()
    total_weight = edge_weights.total()
    for edge, weight in edge_weights.items():
        for node in edge:
            volumes[membership[node]] += weight
    internal_weight = sum(
        weight
        for (a, b), weight in edge_weights.items()
        if membership[a] == membership[b]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def sequential_louvain(edges) -> list[float]:
    """Return the modularity after each Louvain level, moving one node or previous-level community at a time."""
    graph = neighbours(edges)
    edge_weights = weights(edges)
    weighted_adjacency = {
        node: {
            neighbour: edge_weights[min(node, neighbour), max(node, neighbour)]
            for neighbour in graph[node]
        }
        for node in graph
    }
    membership, modularities = {node: node for node in graph}, []
    volumes = Counter({node: sum(weighted_adjacency[node].values()) for node in graph})
    total_volume = volumes.total()
    while True:
        supernodes = [
            [node for node in graph if membership[node] == label]
            for label in sorted(set(membership.values()))
        ]
        initial_membership = membership
        previous_membership = None
        while membership is not previous_membership:
            previous_membership = membership
            for supernode in map(set, supernodes):
                current_label, strength, community_weights = (
                    membership[min(supernode)],
                    0,
                    Counter(),
                )
                for neighbour, weight in (
                    pair
                    for node in supernode
                    for pair in weighted_adjacency[node].items()
                ):
                    strength += weight
                    community_weights[membership[neighbour]] += weight * (
                        neighbour not in supernode
                    )
                volumes[current_label] -= strength
                best_label = max(
                    [current_label, *sorted(community_weights)],
                    key=lambda label: total_volume * community_weights[label]
                    - strength * volumes[label],
                )
                volumes[best_label] += strength
                if best_label != current_label:
                    membership = membership | dict.fromkeys(supernode, best_label)
        if membership is initial_membership:
            return modularities
        modularities.append(modularity(edges, membership))


def efficiency(graph: AdjacencyMap, sources: list[int]) -> float:
    inverse_distances = [
        1 / distance
        for source in sources
        for distance in bfs_distances(graph, source).values()
        if distance
    ]
    return sum(inverse_distances) / len(inverse_distances) if inverse_distances else 0.0


def removal_curves(graph: AdjacencyMap) -> list[tuple]:
    node_count, rows = len(graph), []
    for strategy in ("random", "degree_targeted"):
        remaining = graph
        for step in range(node_count + 1):
            if strategy == "degree_targeted" and 5 * len(remaining) < node_count:
                break
            sampled_efficiency = efficiency(
                remaining, shuffled(remaining, 99)[: 100 if step else 200]
            )
            rows.append(
                (
                    strategy,
                    step,
                    len(remaining),
                    1 - len(remaining) / node_count,
                    largest_component(remaining) / node_count,
                    sampled_efficiency,
                )
            )
            if not remaining:
                break
            by_degree = [
                node
                for _, node in sorted(
                    (-len(adjacent), node) for node, adjacent in remaining.items()
                )
            ]
            remaining = without(
                remaining,
                set(
                    (shuffled(remaining, 42) if strategy == "random" else by_degree)[
                        : max(1, node_count // 20)
                    ]
                ),
            )
    return rows


def cascade(
    graph: AdjacencyMap, initial_failures: int, cumulative: bool = True
) -> list[tuple]:
    loads = {node: float(len(adjacent)) for node, adjacent in graph.items()}
    newly_failed = set(shuffled(graph, 42)[:initial_failures])
    failed = set()
    rows = []
    while newly_failed and len(rows) <= 51:
        failed |= newly_failed
        remaining = without(graph, failed)
        rows.append(
            (
                len(rows),
                len(newly_failed),
                len(failed),
                len(remaining) / len(graph),
                largest_component(remaining) / len(graph),
            )
        )
        for node in failed if cumulative else newly_failed:
            for neighbour in graph[node] - failed:
                loads[neighbour] += len(graph[node]) / len(graph[node] - failed)
        newly_failed = {
            node for node in remaining if loads[node] > 2 * len(graph[node]) + 1e-9
        }
    return rows


def vulnerability(graph: AdjacencyMap) -> list[tuple]:
    baseline_size = largest_component(graph)
    losses = {
        node: baseline_size - largest_component(without(graph, {node}))
        for node in graph
    }
    return [
        (node, len(graph[node]), loss, loss / len(graph))
        for node, loss in losses.items()
    ]


def link_features(
    graph: AdjacencyMap,
    membership: dict[int, int],
    a: int,
    b: int,
    exclude_direct_edge: bool = True,
) -> tuple:
    has_edge = b in graph[a]
    if exclude_direct_edge:
        graph = graph | {a: graph[a] - {b}, b: graph[b] - {a}}
    common_neighbours = graph[a] & graph[b]
    all_neighbours = graph[a] | graph[b]
    three_hop_walks = sum(len(graph[via] & graph[b]) for via in graph[a])
    return (
        a,
        b,
        has_edge,
        len(common_neighbours),
        len(common_neighbours) / len(all_neighbours) if all_neighbours else 0.0,
        math.fsum(1 / math.log(len(graph[via])) for via in common_neighbours),
        math.fsum(1 / len(graph[via]) for via in common_neighbours),
        len(graph[a]) * len(graph[b]),
        int(membership[a] == membership[b]),
        min(5, bfs_distances(graph, a).get(b, 5)),
        0.005 * len(common_neighbours)
        + 0.000025 * (three_hop_walks - len(common_neighbours)),
    )
