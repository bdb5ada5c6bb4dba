"""Brute-force reference implementations of the graph operators."""

from collections import Counter, defaultdict
from itertools import permutations

import numpy as np


def edge_weights(memberships) -> Counter:
    """Count the baskets shared by each ordered pair of items, given (basket, item) rows."""
    baskets = defaultdict(set)
    for basket, item in memberships:
        if basket is not None and item is not None:
            baskets[basket].add(item)
    return Counter(
        pair for items in baskets.values() for pair in permutations(items, 2)
    )


def page_rank(weights: Counter, damping: float = 0.85) -> dict:
    """Compute PageRank by solving the linear system directly."""
    index = {item: i for i, item in enumerate(sorted({item for item, _ in weights}))}
    adjacency = np.zeros((len(index), len(index)))
    for (u, v), weight in weights.items():
        adjacency[index[u], index[v]] = weight
    system = np.eye(len(index)) - damping * adjacency / adjacency.sum(axis=0)
    scores = np.linalg.solve(system, np.full(len(index), (1 - damping) / len(index)))
    return dict(zip(index, scores, strict=True))


def component_roots(edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for edge in edges for node in edge}
    while any(roots[u] != roots[v] for u, v in edges):
        for u, v in edges:
            roots[u] = roots[v] = min(roots[u], roots[v])
    return roots
