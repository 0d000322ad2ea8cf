"""Brute-force reference implementations of the graph algorithms, using Python sets."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

from tests.support.networks import read_rows

Graph = dict[int, set[int]]


def build_adjacency_sets(links) -> Graph:
    """Map each user in a valid link to their out-neighbors, ignoring null friends and self-loops."""
    adjacency: Graph = {}
    for user, friend, *_ in links:
        if friend is not None and friend != user:
            adjacency.setdefault(user, set()).add(friend)
            adjacency.setdefault(friend, set())
    return adjacency


def build_friend_graph(links) -> Graph:
    """Build the undirected graph of reciprocated links, omitting users with no friends."""
    adjacency = build_adjacency_sets(links)
    graph = {
        user: {f for f in neighbors if user in adjacency[f]}
        for user, neighbors in adjacency.items()
    }
    return {user: friends for user, friends in graph.items() if friends}


def read_friend_graph(data_dir: str) -> Graph:
    return build_friend_graph(read_rows(data_dir, "friend_links"))


def bfs_distances(graph: Graph, source: int) -> dict[int, int]:
    """Return the hop distance from ``source`` to each reachable node, nearest first."""
    distances, queue = {source: 0}, [source]
    for user in queue:
        for friend in graph[user] - distances.keys():
            distances[friend] = distances[user] + 1
            queue.append(friend)
    return distances


def connected_components(graph: Graph) -> dict[int, tuple[int, int]]:
    """Map each node to the smallest id and the size of its connected component."""
    components: dict[int, tuple[int, int]] = {}
    for user in sorted(graph):
        if user not in components:
            members = bfs_distances(graph, user)
            components.update(dict.fromkeys(members, (user, len(members))))
    return components


def strong_components(adjacency: Graph) -> list[tuple]:
    reachable = {user: set(bfs_distances(adjacency, user)) for user in adjacency}
    members = {
        user: {other for other in reachable[user] if user in reachable[other]}
        for user in adjacency
    }
    core_root = min(adjacency, key=lambda user: (-len(members[user]), user))

    def get_bow_tie_region(user: int) -> str:
        regions = {(True, True): "core", (True, False): "in", (False, True): "out"}
        return regions.get(
            (core_root in reachable[user], user in reachable[core_root]), "apart"
        )

    return sorted(
        (user, min(ids), len(ids), get_bow_tie_region(user))
        for user, ids in members.items()
    )


def maximal_cliques(graph: Graph) -> list[list[int]]:
    cliques = []
    candidates = [[user] for user in graph]
    for members in candidates:
        common_neighbors = set.intersection(*(graph[member] for member in members))
        candidates += [
            [*members, other] for other in common_neighbors if other > members[-1]
        ]
        if not common_neighbors and len(members) >= 3:
            cliques.append(members)
    return sorted(cliques)


def core_numbers(graph: Graph) -> dict[int, int]:
    cores, remaining, k = {}, set(graph), 1
    while remaining:
        peeled = {user for user in remaining if len(graph[user] & remaining) <= k}
        cores.update(dict.fromkeys(peeled, k))
        remaining -= peeled
        k += not peeled
    return cores


def truss(graph: Graph, min_support: int) -> Graph:
    while True:
        pruned_graph = {
            user: {
                friend
                for friend in friends
                if len(friends & graph[friend]) >= min_support
            }
            for user, friends in graph.items()
        }
        if pruned_graph == graph:
            return pruned_graph
        graph = pruned_graph


def propagate_locations(graph: Graph, locations: dict[int, tuple]) -> dict[int, tuple]:
    """Infer ``(state, city, wave, votes)`` for each unlabeled user reachable from a known location."""
    locations, estimates, iteration = dict(locations), {}, 1
    while True:
        new_locations = {}
        for user in graph.keys() - locations.keys():
            votes = Counter(
                locations[friend] for friend in graph[user] if friend in locations
            )
            if votes:
                new_locations[user] = min(
                    votes, key=lambda location: (-votes[location], location)
                )
                estimates[user] = (
                    *new_locations[user],
                    iteration,
                    votes[new_locations[user]],
                )
        if not new_locations:
            return estimates
        locations.update(new_locations)
        iteration += 1


def page_rank(adjacency: Graph, damping: float = 0.85) -> dict[int, float]:
    index = {user: n for n, user in enumerate(adjacency)}
    num_nodes = len(adjacency)
    transitions = np.zeros((num_nodes, num_nodes))
    for user, neighbors in adjacency.items():
        targets = [index[friend] for friend in neighbors or adjacency]
        transitions[targets, index[user]] = 1 / len(targets)
    scores = np.linalg.solve(
        np.eye(num_nodes) - damping * transitions,
        np.full(num_nodes, (1 - damping) / num_nodes),
    )
    return dict(zip(adjacency, scores))


def betweenness(graph: Graph) -> dict[int, float]:
    centrality = dict.fromkeys(graph, 0.0)
    for source in graph:
        distances = bfs_distances(graph, source)
        predecessors = {
            user: [f for f in graph[user] if distances[f] < distances[user]]
            for user in distances
        }
        path_counts, dependency = {}, defaultdict(float)
        for user in distances:
            path_counts[user] = (
                sum(path_counts[pred] for pred in predecessors[user]) or 1
            )
        for user in list(distances)[:0:-1]:
            centrality[user] += dependency[user] / (len(graph) * (len(graph) - 1))
            for pred in predecessors[user]:
                dependency[pred] += (
                    path_counts[pred] / path_counts[user] * (1 + dependency[user])
                )
    return centrality


def modularity(graph: Graph, community: dict[int, int]) -> float:
    total_degree = sum(map(len, graph.values()))
    internal_degree = sum(
        community[user] == community[f] for user in graph for f in graph[user]
    )
    community_degrees = Counter(community[user] for user in graph for _ in graph[user])
    return internal_degree / total_degree - sum(
        (degree / total_degree) ** 2 for degree in community_degrees.values()
    )


def area_under_roc(positives, negatives) -> float:
    """Return the probability that a positive scores higher than a negative, counting ties as half."""
    score_diffs = np.subtract.outer(np.array(positives), np.array(negatives))
    return float((np.sign(score_diffs).mean() + 1) / 2)
