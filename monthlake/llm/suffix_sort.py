"""Suffix sorting using mergesort with logarithmic-time comparisons.

A binary search over polynomial prefix hashes finds the longest common prefix (LCP) of two suffixes,
and the next byte determines their order. Because hashes can collide, the result is verified against
the raw bytes, and the sort is retried with a different base if verification fails.
"""

from collections.abc import Iterable
from itertools import count

import numpy as np

from monthlake.llm.arrays import powers, run_starts

_FIRST_BASE = 0x9E3779B97F4A7C15


def sort_suffixes(
    suffixes: np.ndarray, groups: np.ndarray, bases: Iterable[int] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and LCP array within each run of equal ``groups`` values.

    ``suffixes`` has one row of bytes per suffix, truncated to the required comparison depth. The
    LCP array holds the number of leading bytes each sorted suffix shares with its predecessor, or
    -1 at the start of a group.
    """
    is_group_start = run_starts(groups)
    for base in bases or count(_FIRST_BASE, 2):
        hashed = _HashedSuffixes(suffixes, base)
        order = _mergesort(hashed, is_group_start)
        previous = order[:-1][~is_group_start[1:]]
        current = order[~is_group_start]
        lcp = np.full(len(order), -1)
        lcp[~is_group_start] = hashed.extension(previous, current)
        if _verify_suffix_order(
            suffixes[previous], suffixes[current], lcp[~is_group_start]
        ):
            return order, lcp
    raise ValueError("hashes collided under every base")


class _HashedSuffixes:
    """Vectorized pairwise suffix comparison using prefix hashes."""

    def __init__(self, suffixes: np.ndarray, base: int):
        self._suffixes = suffixes
        self._depth = suffixes.shape[1]
        terms = suffixes * powers(base, self._depth)
        self._hashes = np.cumsum(terms, axis=1, out=terms).ravel()

    def extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest common prefix of each pair of suffixes."""
        left = left * self._depth - 1
        right = right * self._depth - 1
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(self._depth.bit_length())):
            candidate = np.minimum(lcp + (1 << bit), self._depth)
            lcp = np.where(
                self._hashes[left + candidate] == self._hashes[right + candidate],
                candidate,
                lcp,
            )
        return lcp

    def in_order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each ``left`` suffix is lexicographically <= its ``right`` suffix."""
        mismatch_index = np.minimum(self.extension(left, right), self._depth - 1)
        return (
            self._suffixes[left, mismatch_index]
            <= self._suffixes[right, mismatch_index]
        )


def _mergesort(hashed: _HashedSuffixes, is_group_start: np.ndarray) -> np.ndarray:
    """Run a bottom-up mergesort, vectorized across all merges at each level.

    Each suffix in a left run is positioned by binary search in the right run. Suffixes from the
    right run fill the remaining positions.
    """
    positions = np.arange(len(is_group_start))
    bounds = np.append(positions[is_group_start], len(positions))
    group = np.cumsum(is_group_start) - 1
    offset_in_group = positions - bounds[group]
    group_end = bounds[group + 1]
    order, width = positions, 1
    while width <= offset_in_group.max():
        right_start = positions - offset_in_group % (2 * width) + width
        is_left = (positions < right_start) & (right_start < group_end)
        left_suffixes = order[is_left]
        low = right_start[is_left]
        high = np.minimum(low + width, group_end[is_left])
        while (active := np.flatnonzero(low < high)).size:
            middle = (low[active] + high[active]) >> 1
            precedes = hashed.in_order(left_suffixes[active], order[middle])
            high[active[precedes]], low[active[~precedes]] = (
                middle[precedes],
                middle[~precedes] + 1,
            )
        # Keep insertion points monotonic, or a hash collision could map two suffixes to one slot.
        rank_in_right = np.maximum.accumulate(low) - right_start[is_left]
        from_left = np.zeros(len(positions), bool)
        from_left[positions[is_left] + rank_in_right] = True
        merged = np.empty_like(order)
        merged[from_left], merged[~from_left] = left_suffixes, order[~is_left]
        order, width = merged, 2 * width
    return order


def _verify_suffix_order(
    previous: np.ndarray, current: np.ndarray, lcp: np.ndarray
) -> bool:
    """Check the order and LCP of adjacent suffixes, which is enough to verify the whole sort."""
    pairs = np.arange(len(lcp))
    mismatch_index = (previous != current).argmax(axis=1)
    previous_byte = previous[pairs, mismatch_index]
    current_byte = current[pairs, mismatch_index]
    actual_lcp = np.where(
        previous_byte == current_byte, previous.shape[1], mismatch_index
    )
    return bool((previous_byte <= current_byte).all() and (actual_lcp == lcp).all())
