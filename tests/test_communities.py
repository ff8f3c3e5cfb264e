"""Test detection of planted communities, and the final greedy merge against brute force."""

from itertools import combinations
from random import Random

import pytest

from tillflow.operators.communities import _merge_greedily, detect_communities


def build_graph(
    edges: list[tuple[str, str, int]],
) -> tuple[list[tuple[str, str, int]], int]:
    symmetric_edges = [*edges, *[(dst, src, weight) for src, dst, weight in edges]]
    nodes = sorted({node for node, _, _ in symmetric_edges})
    degree_rows = [
        (node, node, sum(weight for src, _, weight in symmetric_edges if src == node))
        for node in nodes
    ]
    return symmetric_edges + degree_rows, sum(
        weight for _, _, weight in symmetric_edges
    )


def test_ring_of_cliques_yields_one_community_per_clique(spark, without_broadcasts):
    edges = [
        (clique + src, clique + dst, 1)
        for clique in "abcde"
        for src, dst in combinations("12345", 2)
    ]
    edges += [
        (f"{clique}1", f"{next_clique}2", 1)
        for clique, next_clique in zip("abcde", "bcdea")
    ]
    rows, total_weight = build_graph(edges)
    graph = spark.createDataFrame(rows, "node string, other string, link long")
    assignments = detect_communities(graph, total_weight, 16).collect()
    assert len(assignments) == 25
    assert sorted(
        community_id
        for _, community_id in {(node[0], label) for node, label in assignments}
    ) == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("most", [1, 3, 30])
@pytest.mark.parametrize("seed", range(5))
def test_greedy_merge_matches_brute_force(seed, most):
    rng = Random(seed)
    pairs = rng.sample(list(combinations("abcdefghijklmnopqrstuvwxyz", 2)), 20)
    rows, total_weight = build_graph(
        [(*pair, rng.randrange(1, 10**6)) for pair in pairs]
    )
    weights = {(src, dst): weight for src, dst, weight in rows}

    def modularity_gain(pair: tuple[str, str]) -> int:
        node_pairs = [(src, dst) for src in pair[0] for dst in pair[1]]
        return sum(
            weights.get((a, b), 0) * total_weight - weights[a, a] * weights[b, b]
            for a, b in node_pairs
        )

    communities = {node for node, _, _ in rows}
    while len(communities) > 1:
        best_pair = max(combinations(communities, 2), key=modularity_gain)
        if modularity_gain(best_pair) <= 0 and len(communities) <= most:
            break
        communities = communities - set(best_pair) | {"".join(best_pair)}
    assert sorted(map(sorted, _merge_greedily(rows, total_weight, most))) == sorted(
        map(sorted, communities)
    )
