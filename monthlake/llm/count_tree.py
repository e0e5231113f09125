"""An R-tree over count vectors that generates candidates for set similarity search.

Tokens are hashed into groups, and each set is represented by its vector of counts per group. The
overlap of two sets is at most the sum of their element-wise minima. The same bound holds for a set
and the upper corner of a bounding box, so entire subtrees can be pruned.

See Zhang et al., "A Transformation-Based Framework for KNN Set Similarity Search" (2020).
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

_FANOUT = 8
_MAX_GROUPS = 4096


class CountTree:
    """A packed R-tree of sets, each given as an array of distinct token hashes."""

    def __init__(self, sets: Sequence[np.ndarray], threshold: Fraction):
        self._threshold = threshold
        self._sizes = np.array([len(tokens) for tokens in sets])
        # Use more groups than tokens so that hash collisions rarely hide differences between sets.
        num_groups = min(
            _MAX_GROUPS, 2 << (int(self._sizes.sum()) // len(sets)).bit_length()
        )
        self._points = np.empty(
            (len(sets), num_groups), np.min_scalar_type(self._sizes.max())
        )
        for point, tokens in zip(self._points, sets):
            point[:] = np.bincount(tokens & (num_groups - 1), minlength=num_groups)

        self._entries = np.concatenate(list(self._tile(np.arange(len(sets)))))
        self._levels = [(self._points[self._entries], self._sizes[self._entries])]
        while len(self._levels[0][1]) > _FANOUT:
            corners, min_sizes = self._levels[0]
            offsets = np.arange(0, len(corners), _FANOUT)
            parents = np.maximum.reduceat(corners, offsets), np.minimum.reduceat(
                min_sizes, offsets
            )
            self._levels.insert(0, parents)

    def search(self, query: int, is_eligible: np.ndarray) -> np.ndarray:
        """Return the indices of eligible candidates for set ``query``, most likely match first."""
        nodes = np.arange(len(self._levels[0][1]))
        for level, (_, child_sizes) in zip(self._levels, self._levels[1:]):
            unpruned = nodes[self._leeway(query, level, nodes) >= 0]
            children = (unpruned[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            nodes = children[children < len(child_sizes)]
        nodes = nodes[is_eligible[self._entries[nodes]]]
        margins = self._leeway(query, self._levels[-1], nodes)
        ranked_indices = np.argsort(-margins, kind="stable")[
            : np.count_nonzero(margins >= 0)
        ]
        return self._entries[nodes[ranked_indices]]

    def _leeway(self, query: int, level: tuple, nodes: np.ndarray) -> np.ndarray:
        """Return each node's margin, negative if no set in its subtree can meet the threshold."""
        corners, min_sizes = level
        overlap = np.minimum(corners[nodes], self._points[query]).sum(
            axis=1, dtype=corners.dtype
        )
        overlap = overlap.astype(np.int64)
        union = self._sizes[query] + np.maximum(min_sizes[nodes] - overlap, 0)
        return overlap * self._threshold.denominator - union * self._threshold.numerator

    def _tile(self, members: np.ndarray) -> Iterator[np.ndarray]:
        """Yield leaves in order by splitting into full subtrees along the highest-variance axis."""
        if len(members) <= _FANOUT:
            yield members
            return
        coordinates = np.column_stack([self._sizes[members], self._points[members]])
        sort_key = coordinates[:, coordinates.var(axis=0).argmax()]
        members = members[np.argsort(sort_key, kind="stable")]
        subtree_size = _FANOUT
        while subtree_size * _FANOUT < len(members):
            subtree_size *= _FANOUT
        for start in range(0, len(members), subtree_size):
            yield from self._tile(members[start : start + subtree_size])


def find_verified_edges(
    sets: Sequence[np.ndarray],
    query_indices: np.ndarray,
    labels: np.ndarray,
    threshold: Fraction,
    merge_labels: bool,
) -> list[tuple[int, int, float]]:
    """Return (query, match, Jaccard similarity) edges between similar sets with different labels.

    With ``merge_labels``, each edge merges both components into the smaller label, in place. Pairs
    that are already connected are skipped, so a cluster of n near-duplicates takes about n checks.
    """
    tree, edges = CountTree(sets, threshold), []
    visited = np.zeros(len(sets), bool)
    for query in query_indices:
        visited[query] = True
        is_eligible = ~visited & (labels != labels[query])
        candidates = tree.search(query, is_eligible) if is_eligible.any() else []
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            overlap = len(
                np.intersect1d(sets[query], sets[candidate], assume_unique=True)
            )
            union = len(sets[query]) + len(sets[candidate]) - overlap
            if overlap * threshold.denominator < union * threshold.numerator:
                continue
            edges.append((query, candidate, overlap / union))
            if merge_labels:
                min_label, max_label = sorted(labels[[query, candidate]])
                labels[labels == max_label] = min_label
                candidates = candidates[labels[candidates] != min_label]
    return edges
