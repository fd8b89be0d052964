"""A compressed trie of ordered sets for Jaccard similarity search."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple

import numpy as np


class OrderedSet(NamedTuple):
    """A set's total size and the tokens it shares with any other set, in ascending order."""

    size: int
    tokens: np.ndarray


class Node:
    """A trie node for the sets that share their first `depth` tokens. Children are built lazily."""

    def __init__(self, sets: Sequence[OrderedSet], members: list[int], start: int = 0):
        self._sets = sets
        self._children: list[Node] | None = None
        self.members = np.array(members)
        label = sets[members[0]].tokens[start:]
        for member in members[1:]:
            label = _common_prefix(label, sets[member].tokens[start:])
        self.label, self.depth = label, start + len(label)
        self.ending = [
            member for member in members if len(sets[member].tokens) == self.depth
        ]
        self.longest_rest = (
            max(len(sets[member].tokens) for member in members) - self.depth
        )
        self.least_size = min(sets[member].size for member in members)

    def children(self) -> list[Node]:
        if self._children is None:
            tokens = {
                member: self._sets[member].tokens for member in self.members.tolist()
            }
            next_tokens = sorted(
                (t[self.depth], m) for m, t in tokens.items() if len(t) > self.depth
            )
            self._children = [
                Node(self._sets, [member for _, member in branch], self.depth)
                for _, branch in groupby(next_tokens, lambda entry: entry[0])
            ]
        return self._children


def find_similar_members(
    root: Node,
    sets: Sequence[OrderedSet],
    probe: OrderedSet,
    threshold: Fraction,
    should_visit: Callable[[np.ndarray], bool],
) -> Iterator[int]:
    """Yield the members whose Jaccard similarity to `probe` is at least `threshold`.

    The overlap along a path is computed once for all sets in its subtree. A subtree is pruned if
    its smallest set would miss the threshold even with the shorter of the two remaining suffixes
    fully matched, or if `should_visit` returns False for its members.
    """
    size_factor = threshold.numerator
    overlap_factor = threshold.numerator + threshold.denominator

    def meets_threshold(overlap: int, size: int) -> bool:
        return overlap_factor * overlap >= size_factor * (probe.size + size)

    stack = [(root, 0, len(probe.tokens))]
    while stack:
        node, overlap, probe_remaining = stack.pop()
        if not should_visit(node.members):
            continue
        if len(node.label):
            positions = probe.tokens.searchsorted(node.label, "right")
            overlap += np.count_nonzero(probe.tokens[positions - 1] == node.label)
            probe_remaining = len(probe.tokens) - int(positions[-1])
        if meets_threshold(
            overlap + min(probe_remaining, node.longest_rest), node.least_size
        ):
            yield from (
                member
                for member in node.ending
                if meets_threshold(overlap, sets[member].size)
            )
            stack.extend((child, overlap, probe_remaining) for child in node.children())


def _common_prefix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a = a[: len(b)]
    mismatches = (a != b[: len(a)]).nonzero()[0]
    return a[: mismatches[0]] if len(mismatches) else a
