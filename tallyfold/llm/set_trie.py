"""Similarity join of two bounded blocks of sorted sets, using a trie.

Sets with a common prefix share a path, so the prefix's overlap with a probe is counted only once.
All probes traverse the trie together, and each is pruned at the first node whose subtree cannot
contain a similar set.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple

import numpy as np


class TokenSets(NamedTuple):
    """Each set's non-empty, ascending ``tokens`` and its size, which may exceed the token count."""

    tokens: Sequence[np.ndarray]
    sizes: np.ndarray


@dataclass
class Node:
    """A compressed trie node. Single-child chains are merged into one ``edge`` of tokens.

    Attributes:
        members: Indices of the sets that end at this node.
        least_size: Size of the smallest set in this node's subtree.
        longest_rest: Maximum number of tokens after the edge for any set in the subtree.
    """

    edge: np.ndarray
    members: list[int]
    least_size: int
    longest_rest: int
    children: list["Node"] = field(default_factory=list)


def build_trie(sets: TokenSets) -> list[Node]:
    """Build a compressed trie of the sets and return the children of its root."""
    tokens, root_children = sets.tokens, []
    sorted_indices = sorted(
        range(len(tokens)), key=lambda index: tokens[index].astype(">i8").tobytes()
    )
    stack = [(root_children, sorted_indices, 0)]
    while stack:
        siblings, indices, depth = stack.pop()
        for _, group in groupby(indices, key=lambda index: tokens[index][depth]):
            subtree = list(group)
            # The sets are sorted, so the common prefix of the first and last is common to all.
            end = _common_prefix_length(tokens[subtree[0]], tokens[subtree[-1]])
            node = Node(
                edge=tokens[subtree[0]][depth:end],
                members=[index for index in subtree if len(tokens[index]) == end],
                least_size=sets.sizes[subtree].min(),
                longest_rest=max(len(tokens[index]) for index in subtree) - end,
            )
            siblings.append(node)
            stack.append((node.children, subtree[len(node.members) :], end))
    return root_children


def find_similar_pairs(
    stored: TokenSets, probes: TokenSets, threshold: Fraction
) -> np.ndarray:
    """Return a stored-by-probe mask of the pairs whose Jaccard similarity meets the threshold."""
    vocabulary, ranks = np.unique(np.concatenate(stored.tokens), return_inverse=True)
    split_points = np.cumsum([len(tokens) for tokens in stored.tokens])[:-1]
    trie = build_trie(TokenSets(np.split(ranks, split_points), stored.sizes))

    n_probes = len(probes.sizes)
    probe_tokens = np.concatenate(probes.tokens)
    probe_indices = np.repeat(
        np.arange(n_probes), [len(tokens) for tokens in probes.tokens]
    )
    ranks = np.searchsorted(vocabulary, probe_tokens)
    in_vocabulary = vocabulary.take(ranks, mode="clip") == probe_tokens
    has_token = np.zeros((len(vocabulary), n_probes), bool)
    has_token[ranks[in_vocabulary], probe_indices[in_vocabulary]] = True
    postings = probe_indices[in_vocabulary] * len(vocabulary) + ranks[in_vocabulary]

    def count_tokens_after(rank: int, active: np.ndarray) -> np.ndarray:
        bounds = active * len(vocabulary) + np.array([[rank + 1], [len(vocabulary)]])
        return np.diff(np.searchsorted(postings, bounds), axis=0)[0]

    def meets_threshold(
        overlap: np.ndarray, size: int, active: np.ndarray
    ) -> np.ndarray:
        union = size + probes.sizes[active] - overlap
        return overlap * threshold.denominator >= union * threshold.numerator

    similar = np.zeros((len(stored.sizes), n_probes), bool)
    stack = [(node, np.arange(n_probes), np.zeros(n_probes, np.int64)) for node in trie]
    while stack:
        node, active, overlap = stack.pop()
        overlap = overlap + has_token[node.edge][:, active].sum(axis=0)
        for member in node.members:
            similar[member, active] = meets_threshold(
                overlap, stored.sizes[member], active
            )
        if node.children:
            max_overlap = overlap + np.minimum(
                count_tokens_after(node.edge[-1], active), node.longest_rest
            )
            can_match = meets_threshold(max_overlap, node.least_size, active)
            if can_match.any():
                stack += [
                    (child, active[can_match], overlap[can_match])
                    for child in node.children
                ]
    return similar


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:length] != second[:length])
    return mismatches[0] if len(mismatches) else length
