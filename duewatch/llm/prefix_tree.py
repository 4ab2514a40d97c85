"""In-memory Jaccard self-join of a bounded number of ordered sets, using a single prefix tree traversal."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from duewatch.llm.hashing import sizes_to_offsets


class _Node(NamedTuple):
    """A node covering the sets in the range [`first`, `after`) in tree order, which share a prefix of `depth` items."""

    first: int
    after: int
    depth: int
    edge: np.ndarray
    longest_path: int
    smallest_set: int
    children: list


class PrefixTree:
    """A compressed trie over sets whose items follow the same sort order. Each set has its own leaf.

    Items unique to one set cannot contribute to an overlap, so they count toward its size but are not in its path.
    """

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        sizes = np.array([len(items) for items in sets])
        _, ranks, frequencies = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        shared_rank = np.where(frequencies > 1, np.cumsum(frequencies > 1) - 1, -1)
        paths = [
            path[path >= 0]
            for path in np.split(shared_rank[ranks], sizes.cumsum()[:-1])
        ]
        self._set_at = np.array(
            sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes())
        )
        self._paths = [paths[i] for i in self._set_at]
        self._sizes = sizes[self._set_at]
        self._lengths = np.array([len(path) for path in self._paths])
        self._root = self._build()

        # Store the same sets for the probe side of the join, as bit vectors and as one flat sorted array.
        self._n_items = int(shared_rank.max()) + 1
        items = np.concatenate(self._paths)
        set_indices = np.repeat(np.arange(len(sets)), self._lengths)
        self._bits = np.zeros((self._n_items // 64 + 1, len(sets)), np.uint64)
        np.add.at(
            self._bits.ravel(),
            (items >> 6) * len(sets) + set_indices,
            _item_bitmasks(items),
        )
        self._listed, self._list_ends = (
            set_indices * self._n_items + items,
            sizes_to_offsets(self._lengths)[1:],
        )

    def similar(self, threshold: Fraction) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (set, matches) as input indices for Jaccard similarity >= `threshold`, reporting each pair once.

        All sets probe the tree in one traversal. Overlaps with a node's path are computed once and reused for its
        whole subtree. A probe is pruned when its similarity upper bound is below the threshold. The bound uses the
        subtree's smallest set and assumes that all remaining items of the probe or of the subtree's longest path
        match, whichever are fewer. Subtrees with no probes are skipped. At a leaf, the bound is exact.
        """
        all_probes = np.arange(len(self._paths))
        stack = [(self._root, all_probes, np.zeros_like(all_probes), self._lengths)]
        while stack:
            node, probes, overlaps, remaining = stack.pop()
            if len(node.edge):
                overlaps = overlaps + self._overlaps(node.edge, probes)
                remaining = self._items_after(node.edge[-1], probes)
            max_overlap = overlaps + np.minimum(
                remaining, node.longest_path - node.depth
            )
            min_union = node.smallest_set + self._sizes[probes] - max_overlap
            active = (probes > node.first) & (
                max_overlap * threshold.denominator >= min_union * threshold.numerator
            )
            if not active.any():
                continue
            state = probes[active], overlaps[active], remaining[active]
            stack.extend((child, *state) for child in node.children)
            if not node.children:
                yield int(self._set_at[node.first]), self._set_at[state[0]]

    def _build(self) -> _Node:
        prefix_lengths = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(self._paths)], np.int64
        )

        def create_node(start: int, end: int, parent_depth: int) -> _Node:
            depth = int(
                prefix_lengths[start : end - 1].min(initial=self._lengths[start])
            )
            max_length = int(self._lengths[start:end].max())
            min_size = int(self._sizes[start:end].min())
            return _Node(
                start,
                end,
                depth,
                self._paths[start][parent_depth:depth],
                max_length,
                min_size,
                [],
            )

        root = create_node(0, len(self._paths), 0)
        stack = [root]
        while stack:
            node = stack.pop()
            if node.after - node.first > 1:
                splits = (
                    node.first
                    + 1
                    + np.flatnonzero(
                        prefix_lengths[node.first : node.after - 1] == node.depth
                    )
                )
                child_ranges = pairwise([node.first, *splits.tolist(), node.after])
                node.children.extend(
                    create_node(start, end, node.depth) for start, end in child_ranges
                )
                stack.extend(node.children)
        return root

    def _overlaps(self, edge: np.ndarray, probes: np.ndarray) -> np.ndarray:
        word_indices, word_starts = np.unique(edge >> 6, return_index=True)
        masks = np.bitwise_or.reduceat(_item_bitmasks(edge), word_starts)
        shared_bits = self._bits[word_indices[:, None], probes] & masks[:, None]
        return np.bitwise_count(shared_bits).sum(axis=0, dtype=np.int64)

    def _items_after(self, item: int, probes: np.ndarray) -> np.ndarray:
        return self._list_ends[probes] - np.searchsorted(
            self._listed, probes * self._n_items + item, side="right"
        )


def _item_bitmasks(items: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (items & 63).astype(np.uint64)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    return mismatches[0] if len(mismatches) else min_length
