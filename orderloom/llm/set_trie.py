"""A trie of weighted token sets for batched Jaccard similarity search."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Probes are batched to limit the token-by-probe matrix to roughly this many cells.
_TABLE_CELLS = 4 << 20


class TokenSet(NamedTuple):
    """A weighted set with ``tokens`` in descending order. ``size`` includes shingles unique to this set."""

    size: int
    tokens: np.ndarray
    weights: np.ndarray


@dataclass
class _Node:
    """A run of tokens shared by all sets in a subtree, with values that bound their similarity to any probe."""

    rows: np.ndarray
    weights: np.ndarray
    # Maximum weight that any set has below this node.
    most_remaining: int
    # Minimum weight that any set has outside the subtree: the path to this node plus its unshared shingles.
    least_settled: int
    set_number: int | None
    children: list[_Node] = field(default_factory=list)


class SetTrie:
    """A trie with frequent tokens first, so sets with the same boilerplate or source document share a path."""

    def __init__(self, sets: Sequence[TokenSet]):
        self._tokens = np.unique(
            np.concatenate([token_set.tokens for token_set in sets])
        )
        self._roots: list[_Node] = []
        order = sorted(range(len(sets)), key=lambda i: sets[i].tokens.tobytes())
        paths = [sets[i] for i in order]
        prefix_lengths = np.array(
            [
                _common_prefix_length(left.tokens, right.tokens)
                for left, right in pairwise(paths)
            ]
        )
        n_shared = np.array([path.weights.sum() for path in paths])
        n_unshared = np.array([path.size for path in paths]) - n_shared

        # The sets in a subtree occupy the contiguous range [start, end) in sorted order.
        stack = [(self._roots, 0, len(paths), 0)]
        while stack:
            siblings, start, end, depth = stack.pop()
            path, is_leaf = paths[start], end - start == 1
            split_depth = (
                len(path.tokens) if is_leaf else prefix_lengths[start : end - 1].min()
            )
            prefix_weight = int(path.weights[:split_depth].sum())
            node = _Node(
                rows=np.searchsorted(self._tokens, path.tokens[depth:split_depth]),
                weights=path.weights[depth:split_depth],
                most_remaining=int(n_shared[start:end].max()) - prefix_weight,
                least_settled=int(n_unshared[start:end].min()) + prefix_weight,
                set_number=order[start] if is_leaf else None,
            )
            siblings.append(node)
            if not is_leaf:
                split_points = (
                    start
                    + 1
                    + np.flatnonzero(prefix_lengths[start : end - 1] == split_depth)
                )
                stack += [
                    (node.children, *bounds, split_depth)
                    for bounds in pairwise([start, *split_points, end])
                ]

    def matches(
        self, probes: Sequence[TokenSet], percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (stored set index, probe indices) pairs with a Jaccard similarity of at least ``percent``."""
        batch_size = max(1, _TABLE_CELLS // len(self._tokens))
        for start in range(0, len(probes), batch_size):
            for set_index, probe_indices in self._traverse(
                probes[start : start + batch_size], percent
            ):
                yield set_index, start + probe_indices

    def _traverse(
        self, probes: Sequence[TokenSet], percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        tokens = np.concatenate([probe.tokens for probe in probes])
        probe_indices = np.repeat(
            np.arange(len(probes)), [len(probe.tokens) for probe in probes]
        )
        rows = np.minimum(np.searchsorted(self._tokens, tokens), len(self._tokens) - 1)
        in_trie = self._tokens[rows] == tokens
        weights = np.zeros((len(self._tokens), len(probes)), np.int32)
        weights[rows[in_trie], probe_indices[in_trie]] = np.concatenate(
            [probe.weights for probe in probes]
        )[in_trie]
        has_token = weights > 0
        suffix_weights = np.cumsum(weights, axis=0, dtype=np.int32) - weights
        sizes = np.array([probe.size for probe in probes])

        # Compute a node's overlap with each probe once and reuse it for all sets in the subtree.
        stack = [
            (self._roots[0], np.arange(len(probes)), np.zeros(len(probes), int), sizes)
        ]
        while stack:
            node, active_probes, overlap, remaining = stack.pop()
            if len(node.rows):
                overlap = overlap + np.einsum(
                    "t,tp->p",
                    node.weights,
                    has_token[node.rows].take(active_probes, axis=1),
                )
                remaining = suffix_weights[node.rows[-1], active_probes]
            max_overlap = overlap + np.minimum(remaining, node.most_remaining)
            min_union = sizes[active_probes] + node.least_settled - overlap
            # A leaf has no remaining weight, so both bounds are exact there.
            candidates = np.flatnonzero(100 * max_overlap >= percent * min_union)
            if len(candidates) and node.children:
                state = (
                    active_probes[candidates],
                    overlap[candidates],
                    remaining[candidates],
                )
                stack += [(child, *state) for child in node.children]
            elif len(candidates):
                yield node.set_number, active_probes[candidates]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())
