"""Array routines for exact substring deduplication: split texts into fragments and compare them.

A window is a substring of the minimum length that counts as a duplicate. Its anchor (minimizer) is
the shorter, fixed-length substring with the smallest hash, so identical windows have the same anchor
at the same offset. The windows of a text that share an anchor form a fragment, and only fragments
with equal anchors need to be compared.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from monthlake.llm.arrays import powers, run_starts, mix64
from monthlake.llm.suffix_sort import sort_suffixes

MAX_WINDOWS = 1 << 15

_BASE = 0xD1342543DE82EF95
_OFFSET_BITS = 24


class Fragmenter:
    """Splits text chunks of at most ``MAX_WINDOWS`` windows into fragments."""

    def __init__(self, length: int, anchor_length: int):
        if not 0 < anchor_length <= length < 1 << (_OFFSET_BITS - 1):
            raise ValueError(
                "an anchor must have at least one byte and fit into a window"
            )
        self.length = length
        self.anchor_length = anchor_length

    @cached_property
    def _powers(self) -> list[np.ndarray]:
        return [
            powers(base, MAX_WINDOWS + self.length)
            for base in (_BASE, pow(_BASE, -1, 2**64))
        ]

    def cut(self, chunk: bytes) -> np.ndarray:
        """Return a (4, n) array of each fragment's anchor hash, start, end and anchor position."""
        if len(chunk) < self.length:
            return np.empty((4, 0), np.int64)
        data = np.frombuffer(chunk, np.uint8)
        width = self.anchor_length
        base_powers, inverse_powers = self._powers
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * base_powers[: len(data)], out=prefix_sums[1:])
        positions = np.arange(len(data) - width + 1, dtype=np.uint64)
        hashes = mix64(
            (prefix_sums[width:] - prefix_sums[:-width])
            * inverse_powers[: len(positions)]
        )

        minimizers = hashes << _OFFSET_BITS | positions
        span = 1
        while (step := min(span, self.length - width + 1 - span)) > 0:
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step
        starts = np.flatnonzero(run_starts(minimizers))
        anchors = (minimizers[starts] % (1 << _OFFSET_BITS)).astype(np.int64)
        ends = np.append(starts[1:], len(minimizers)) + self.length - 1
        return np.array([hashes[anchors].view(np.int64), starts, ends, anchors])


def find_repeated_windows(
    fragments: pa.Array, anchor_offsets: np.ndarray, groups: np.ndarray, length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Find the windows that also occur in an earlier fragment of the same group.

    ``fragments`` holds each fragment's bytes and ``anchor_offsets`` the number of bytes before its
    anchor, sorted by group and then from earliest to latest. Two windows with the same anchor offset
    are equal if the suffixes at their anchors share a long enough prefix, in both the forward and
    the reversed text. Each condition is equivalent to being in the same suffix array interval.

    Yields, for each anchor offset: the offset, the indices of fragments whose window is a duplicate,
    and the indices of those whose window is a first occurrence.
    """
    fragments = fragments.cast(pa.large_binary())
    bounds = np.frombuffer(fragments.buffers()[1], np.int64)[fragments.offset :][
        : len(fragments) + 1
    ]
    padded = np.pad(
        np.frombuffer(fragments.buffers()[2], np.uint8)[bounds[0] : bounds[-1]], length
    )
    anchors = bounds[:-1] - bounds[0] + anchor_offsets + length
    max_offset = max(int(anchor_offsets.max()), 1)
    # A suffix can overrun into the next fragment. This is safe because no window extends that far.
    forward = _LcpIntervals(sliding_window_view(padded, length)[anchors], groups)
    backward = _LcpIntervals(
        sliding_window_view(padded, max_offset)[anchors - max_offset, ::-1], groups
    )

    min_offsets = anchor_offsets - (np.diff(bounds) - length)
    id_bits = len(fragments).bit_length()
    for offset in range(max_offset + 1):
        indices = np.flatnonzero((min_offsets <= offset) & (offset <= anchor_offsets))
        window_keys = forward.number(
            indices, length - offset
        ) << id_bits | backward.number(indices, offset)
        order = np.argsort(window_keys, kind="stable")
        is_first = run_starts(window_keys[order])
        yield offset, indices[order[~is_first]], indices[order[is_first]]


class _LcpIntervals:
    """A suffix array partitioned into longest common prefix (LCP) intervals."""

    def __init__(self, suffixes: np.ndarray, groups: np.ndarray):
        order, self._common = sort_suffixes(np.ascontiguousarray(suffixes), groups)
        self._rank = np.empty_like(order)
        self._rank[order] = np.arange(len(order))

    def number(self, suffix_indices: np.ndarray, prefix_length: int) -> np.ndarray:
        """Return interval ids, equal for a group's suffixes sharing their first ``prefix_length`` bytes."""
        return np.cumsum(self._common < prefix_length)[self._rank[suffix_indices]]
