"""Signature trees and dual-tree traversal for comparing the sets within one task.

Each node stores the bitwise OR of its members' token bitmaps and the range of their sizes. The bits
shared by two nodes give an upper bound on the overlap of any two members, so one check can prune a
whole block of pairs. Each token has its own bit, so the bound is exact between two leaves.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np


@dataclass(slots=True)
class Node:
    """A signature tree node that summarizes the sets in its subtree.

    ``most_shared`` is the maximum member size, counting only tokens that could overlap.
    ``least_own`` is the minimum number of tokens unique to a member, which only enlarge a union.
    ``label`` identifies a leaf. An internal node gets one once all its leaves are known to be
    connected.
    """

    bitmap: int
    least_size: int
    most_shared: int
    least_own: int
    label: int | None = None
    members: int = 1
    children: tuple[Node, ...] = ()


def make_leaves(
    tokens: np.ndarray, offsets: np.ndarray, sizes: Sequence[int], labels: Sequence[int]
) -> list[Node]:
    """Build one leaf per set. Tokens that occur in only one set are omitted from the bitmaps."""
    _, codes, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    width = int(np.count_nonzero(counts > 1))
    bit_indices = np.where(counts > 1, np.cumsum(counts > 1) - 1, width)[codes]
    leaves = []
    for (start, end), size, label in zip(
        pairwise(offsets.tolist()), sizes, labels, strict=True
    ):
        flags = np.zeros(width + 1, bool)
        flags[bit_indices[start:end]] = True
        bitmap = int.from_bytes(np.packbits(flags[:width]).tobytes())
        leaves.append(
            Node(bitmap, size, bitmap.bit_count(), size - bitmap.bit_count(), label)
        )
    return leaves


def build_tree(leaves: Sequence[Node]) -> Node:
    """Build a balanced binary tree. Pruning works best when adjacent leaves are similar."""
    if len(leaves) == 1:
        return leaves[0]
    left = build_tree(leaves[: len(leaves) // 2])
    right = build_tree(leaves[len(leaves) // 2 :])
    return Node(
        left.bitmap | right.bitmap,
        min(left.least_size, right.least_size),
        max(left.most_shared, right.most_shared),
        min(left.least_own, right.least_own),
        left.label if left.label == right.label else None,
        len(leaves),
        (left, right),
    )


class Traversal:
    """Find pairs of leaves with a Jaccard similarity of at least ``threshold``.

    With ``spanning``, find only enough edges to preserve the connected components. Nodes that are
    already connected are skipped, so a cluster of near-duplicates takes roughly linear time.
    """

    def __init__(self, threshold: Fraction, spanning: bool) -> None:
        self._numerator, self._denominator = threshold.as_integer_ratio()
        self._spanning = spanning
        self._parents: dict[int, int] = {}
        self._pairs: list[tuple[int, int]] = []

    def links(self) -> Iterator[tuple[int, int]]:
        """Yield the edges found so far, larger label first.

        Spanning edges point to the smallest label in their component.
        """
        yield from self._pairs
        yield from ((label, self._root(label)) for label in self._parents)

    def within(self, node: Node) -> None:
        """Compare the leaves of one tree with each other."""
        if node.label is None:
            left, right = node.children
            self.within(left)
            self.within(right)
            self.between(left, right)
            self._relabel(node)

    def between(self, a: Node, b: Node) -> None:
        """Compare the leaves of one tree with those of another."""
        max_overlap = min(
            (a.bitmap & b.bitmap).bit_count(), a.most_shared, b.most_shared
        )
        min_difference = max(a.least_size - max_overlap, a.least_own) + max(
            b.least_size - max_overlap, b.least_own
        )
        if (
            max_overlap * self._denominator
            < (max_overlap + min_difference) * self._numerator
        ):
            return
        if self._connected(a, b):
            return
        # Expand an unlabeled node first to isolate its outliers, for which the bound is tight.
        if (a.label is None, a.members) < (b.label is None, b.members):
            a, b = b, a
        if a.children:
            for child in a.children:
                self.between(child, b)
            self._relabel(a)
        elif self._spanning:
            min_root, max_root = sorted((self._root(a.label), self._root(b.label)))
            self._parents[max_root] = min_root
        else:
            self._pairs.append((max(a.label, b.label), min(a.label, b.label)))

    def _connected(self, a: Node, b: Node) -> bool:
        return None not in (a.label, b.label) and self._root(a.label) == self._root(
            b.label
        )

    def _relabel(self, node: Node) -> None:
        if node.label is None and self._connected(*node.children):
            node.label = node.children[0].label

    def _root(self, label: int) -> int:
        parents = self._parents
        while label in parents:
            grandparent = parents.get(parents[label], parents[label])
            parents[label] = grandparent
            label = grandparent
        return label
