"""Tests for the graph algorithms against single-machine reference implementations."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tripyard.operators import graph


def floyd_warshall(
    edges: list[tuple[int, int, int]],
) -> list[tuple[int, int, int, int]]:
    shortest = {(a, b): (cost, 1) for a, b, cost in edges if a != b}
    nodes = {node for pair in shortest for node in pair}
    for via, a, b in itertools.product(nodes, repeat=3):
        if a != b and (a, via) in shortest and (via, b) in shortest:
            candidate = tuple(
                map(sum, zip(shortest[a, via], shortest[via, b], strict=True))
            )
            shortest[a, b] = min(shortest.get((a, b), candidate), candidate)
    return [(*pair, *path) for pair, path in shortest.items()]


def solve_page_rank(edges: list[tuple[int, int, int]]) -> dict[int, float]:
    nodes = sorted({node for a, b, _ in edges for node in (a, b)})
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[nodes.index(a), nodes.index(b)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = 0.85 * weights / weights.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - transitions.T, np.full(len(nodes), 0.15 / len(nodes))
    )
    return dict(zip(nodes, ranks, strict=True))


def test_bfs_follows_edge_direction_and_picks_smallest_predecessor(frame):
    edges = [
        (0, 2),
        (0, 1),
        (1, 3),
        (2, 3),
        (3, 0),
        (9, 0),
        *((n, n + 1) for n in range(3, 7)),
    ]
    assert_same_rows(
        graph.breadth_first_search(frame("src bigint, dst bigint", *edges), 0),
        [
            (0, 0, None),
            (1, 1, 0),
            (2, 1, 0),
            (3, 2, 1),
            *((n, n - 1, n - 1) for n in range(4, 8)),
        ],
    )


def test_shortest_paths_prefer_fewer_hops_at_equal_cost(frame):
    rng = random.Random(3)
    pairs = rng.sample(list(itertools.product(range(12), repeat=2)), 40)
    edges = [(a, b, rng.randint(1, 3)) for a, b in pairs]
    edges += [(n, n + 1, 1) for n in range(20, 29)] + [(20, 29, 9), (21, 29, 9)]
    paths = graph.shortest_paths(frame("src bigint, dst bigint, cost bigint", *edges))
    assert_same_rows(paths, floyd_warshall(edges))


@pytest.mark.parametrize(
    "edges",
    [
        [(1, 2, 5), (2, 1, 1), (3, 1, 2), (3, 4, 1), (5, 5, 7)],
        [(1, 2, 1), (1, 3, 3), (1, 4, 1), (4, 5, 1)],
    ],
    ids=["cycles", "dead ends"],
)
def test_page_rank_converges_to_exact_solution(frame, edges):
    ranks = graph.page_rank(frame("src bigint, dst bigint, weight bigint", *edges))
    assert dict(ranks.collect()) == pytest.approx(solve_page_rank(edges), abs=1e-9)


def test_connected_components_with_long_chains_and_cycles(frame):
    chain = [(n, n + 1) for n in range(70)] + [(70, None)]
    cycle = [(100 + n, 100 + (n + 7) % 45) for n in range(45)] + [(99, 120)]
    edges_df = frame("node bigint, target bigint", *chain, *cycle, (500, None))
    assert_same_rows(
        graph.functional_graph_components(edges_df),
        [
            *((n, 0, 71) for n, _ in chain),
            *((n, 99, 46) for n, _ in cycle),
            (500, 500, 1),
        ],
    )
