"""NumPy routines for near-duplicate passage search: MinHash signatures and Jaccard similarity.

The token with the smallest hash is the min-hash of every subsequence that contains it. Splitting
there and recursing on both sides builds the Cartesian tree of the hashes. Each node is a compact
window: a (left, centre, right) triple representing all subsequences within those bounds that contain
the centre. Only about 2n/w nodes are wide enough for a passage of w tokens.

See Peng et al., "Near-Duplicate Sequence Search at Scale for Large Language Model Memorization
Evaluation" (2023).
"""

from collections.abc import Sequence

import numpy as np

from monthlake.llm.arrays import distinct, mix64

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER_INVERSE = np.uint32(pow(0x9E3779B1, -1, 2**32))


def compact_windows(hashes: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """Return the left, centre and exclusive right positions of nodes at least ``width`` wide.

    ``hashes`` holds 32-bit values for concatenated texts delimited by ``bounds``. The trees for all
    texts are built together, level by level. The result has one column per node, ordered by centre.
    """
    text_starts = np.repeat(bounds[:-1], np.diff(bounds))
    # Break ties with a permutation of the offsets to keep the tree shallow for runs of equal hashes.
    tiebreakers = (np.arange(len(hashes)) - text_starts).astype(
        np.uint32
    ) * _HASH_MULTIPLIER
    packed_keys = np.append(hashes.astype(np.uint64) << 32 | tiebreakers, np.uint64(0))
    spans = np.column_stack([bounds[:-1], bounds[1:]])
    levels = [np.empty((3, 0), np.int64)]
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= width]):
        left, right = spans.T
        min_keys = np.minimum.reduceat(packed_keys, spans.ravel())[::2]
        centre = (
            text_starts[left] + min_keys.astype(np.uint32) * _HASH_MULTIPLIER_INVERSE
        )
        levels.append(np.array([left, centre, right]))
        spans = np.column_stack([left, centre, centre + 1, right]).reshape(-1, 2)
    nodes = np.concatenate(levels, axis=1)
    return nodes[:, np.argsort(nodes[1])]


def signature_intervals(
    tokens: np.ndarray, bounds: np.ndarray, width: int, seeds: Sequence[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group all ``width``-token passages by MinHash signature, using one hash function per seed.

    Each function's compact windows partition the passage start offsets into intervals. Intersecting
    them across functions gives intervals with a constant signature. For each interval, returns the
    signature hash, the first and last start offsets, and the position of one of its min-hashes.
    """
    intervals_by_seed = []
    for seed in seeds:
        hashes = mix64(tokens + np.uint64(seed << 32)) >> 32
        left, centre, right = compact_windows(hashes, bounds, width)
        starts, ends = np.maximum(left, centre - width + 1), np.minimum(
            centre, right - width
        )
        intervals_by_seed.append((starts, ends, centre))

    first_start = distinct(
        np.concatenate([starts for starts, _, _ in intervals_by_seed])
    )
    signature = np.full(len(first_start), seeds[0] << 32, np.uint64)
    last_start = len(tokens)
    for starts, ends, centres in intervals_by_seed:
        window_index = np.searchsorted(starts, first_start, "right") - 1
        centre = centres[window_index]
        last_start = np.minimum(last_start, ends[window_index])
        signature = mix64(signature + tokens[centre])
    return signature.view(np.int64), first_start, last_start, centre


def sliding_jaccard(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    """Return the Jaccard similarity of each aligned ``width``-token window in two equal-length
    arrays of 32-bit tokens. Values are undefined for windows that extend past the end.
    """
    union = sliding_distinct_count(np.column_stack([left, right]).ravel(), 2 * width)[
        ::2
    ]
    return (
        sliding_distinct_count(left, width)
        + sliding_distinct_count(right, width)
        - union
    ) / union


def sliding_distinct_count(tokens: np.ndarray, width: int) -> np.ndarray:
    """Count distinct tokens per sliding window, as ``width`` minus the repeats within the window."""
    packed_keys = np.sort(
        tokens.astype(np.uint64) << 32 | np.arange(len(tokens), dtype=np.uint64)
    )
    positions = packed_keys.astype(np.uint32).astype(np.int64)
    is_repeat = (packed_keys[1:] >> 32 == packed_keys[:-1] >> 32) & (
        np.diff(positions) < width
    )
    increments = np.bincount(
        np.maximum(positions[1:][is_repeat] - width + 1, 0), minlength=len(tokens)
    )
    return width - np.cumsum(
        increments - np.bincount(positions[:-1][is_repeat] + 1, minlength=len(tokens))
    )
