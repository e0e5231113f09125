"""Array steps that several operators run inside their tasks."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

import numpy as np
from xxhash import xxh3_64_intdigest

# The multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of 64-bit values in which every bit depends on all others."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def powers(base: int, count: int) -> np.ndarray:
    """The first to the ``count``-th power of ``base``, modulo 2 ** 64."""
    return np.cumprod(np.full(count, base, np.uint64))


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` words, in order and with A to Z in lower case.

    Fewer words make one shingle, and no words none.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(len(words) - width + 1, 1)
    shingles = hashes[:count]
    for offset in range(1, min(width, len(words))):
        shingles = shingles * _MIX_MULTIPLIERS[0] + hashes[offset : offset + count]
    return mix64(shingles)


def word_starts(text: bytes) -> np.ndarray:
    """The offset of each word that ``bytes.split`` finds."""
    is_space = _IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    return np.flatnonzero(is_space[:-1] & ~is_space[1:])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any of the columns."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = reduce(or_, [column[1:] != column[:-1] for column in columns])
    return starts


def distinct(values: np.ndarray) -> np.ndarray:
    """The values once each, in ascending order. For hashes this is faster than ``np.unique``."""
    ascending = np.sort(values)
    return ascending[run_starts(ascending)]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join half-open spans that overlap or touch, given in ascending order of their starts.

    Returns the index of the span that opens each union, and where the union ends.
    """
    reach = np.maximum.accumulate(ends)
    opening = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    return opening, np.maximum.reduceat(ends, opening)


def split_outside_spans(
    text: bytes, starts: Sequence[int], ends: Sequence[int]
) -> list[bytes]:
    """The parts of a text before, between and after disjoint, ascending spans."""
    return [text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])]
