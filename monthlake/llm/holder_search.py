"""Match passages against all earlier excerpts with the same signature, without an all-pairs scan.

Two filters prune the search. The overlap filter drops passages with too many unshared tokens to
match anything. The prefix filter limits candidates to excerpts that contain one of the passage's
rarest tokens. Both filters are exact, and shared boilerplate alone passes neither.

See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from monthlake.llm.arrays import run_starts
from monthlake.llm.compact_windows import sliding_distinct_count


class ExcerptIndex:
    """An inverted index over excerpts of at least ``width`` tokens each.

    ``tokens`` holds the concatenated excerpts, delimited by ``bounds``. ``groups`` holds zero-based
    group ids, and ``documents`` is ascending within each group. An excerpt is compared with those
    from earlier documents in its group.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        bounds: np.ndarray,
        groups: np.ndarray,
        documents: np.ndarray,
        width: int,
        threshold: float,
    ):
        self.tokens = tokens
        self.bounds = bounds
        self.groups = groups
        self.width, self.threshold = width, threshold
        self.owners = np.repeat(np.arange(len(groups)), np.diff(bounds))
        keys = groups[self.owners] << 32 | tokens
        positions = np.arange(len(tokens))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        self.holders = self.owners[order]
        # For each position, ``holders[begin:end]`` is the token's posting list of earlier excerpts.
        self.begin, self.end = np.empty((2, len(tokens)), np.int64)
        self.begin[order] = np.maximum.accumulate(positions * run_starts(keys))
        self.end[order] = np.maximum.accumulate(
            positions * run_starts(keys, documents[self.holders])
        )
        self.is_start = positions + width <= bounds[1:][self.owners]
        self.sizes = np.where(
            self.is_start, sliding_distinct_count(tokens, width), width
        )
        self.smallest = np.minimum.reduceat(self.sizes, bounds[:-1])

    def excerpt(self, excerpt_id: int) -> np.ndarray:
        """Return the tokens of one excerpt."""
        return self.tokens[self.bounds[excerpt_id] : self.bounds[excerpt_id + 1]]

    def matches(
        self, removed: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Find one match per passage, skipping those that could only drop already ``removed`` tokens.

        Yields the excerpt id, the matching excerpt's id, a mask of the passages it matched, and the
        pairwise similarity matrix for the passages of the two excerpts.
        """
        eligible_starts = self._hopeful(removed)
        excerpt_ids, first_indices = np.unique(
            self.owners[eligible_starts], return_index=True
        )
        for excerpt_id, starts in zip(
            excerpt_ids.tolist(), np.split(eligible_starts, first_indices[1:])
        ):
            query_tokens = self.excerpt(excerpt_id)
            offset = self.bounds[excerpt_id]
            visited = set()
            pending = np.zeros(len(query_tokens) - self.width + 1, bool)
            pending[starts - offset] = True
            while pending.any():
                passage_idx = pending.argmax()
                for candidate_id in self._candidates(offset + passage_idx, visited):
                    similarities = _pairwise_jaccard(
                        query_tokens, self.excerpt(candidate_id), self.width
                    )
                    matched = pending & (similarities.max(axis=1) >= self.threshold)
                    if matched.any():
                        yield excerpt_id, candidate_id, matched, similarities
                        pending &= ~matched
                    if matched[passage_idx]:
                        break
                pending[passage_idx] = False

    def _hopeful(self, removed: np.ndarray) -> np.ndarray:
        """Return the starts of passages that share enough tokens with earlier documents to match."""
        is_shared = self.end > self.begin
        starts = np.flatnonzero(self.is_start)
        cum_shared = np.append(0, np.cumsum(is_shared))
        cum_retained = np.append(0, np.cumsum(~removed))
        group_min_sizes = np.minimum.reduceat(
            self.smallest, np.flatnonzero(run_starts(self.groups))
        )
        query_sizes = self.sizes[starts]
        min_sizes = group_min_sizes[self.groups[self.owners[starts]]]
        max_overlap = np.minimum(
            cum_shared[starts + self.width] - cum_shared[starts], query_sizes
        )
        starts = starts[
            max_overlap / (query_sizes + np.maximum(min_sizes - max_overlap, 0))
            >= self.threshold
        ]
        positions = np.flatnonzero(is_shared)
        first_shared = positions[cum_shared[starts]]
        last_shared = positions[cum_shared[starts + self.width] - 1]
        return starts[cum_retained[last_shared + 1] > cum_retained[first_shared]]

    def _candidates(self, start: int, visited: set[int]) -> Iterator[int]:
        """Yield candidate excerpts for a passage, rarest token first, and add them to ``visited``."""
        positions = (
            start
            + np.unique(self.tokens[start : start + self.width], return_index=True)[1]
        )
        by_rarity = positions[
            np.argsort(self.end[positions] - self.begin[positions], kind="stable")
        ]
        for num_missed, position in enumerate(by_rarity.tolist()):
            max_overlap = len(positions) - num_missed
            if max_overlap / len(positions) < self.threshold:
                return
            postings = self.holders[self.begin[position] : self.end[position]]
            min_union = len(positions) + np.maximum(
                self.smallest[postings] - max_overlap, 0
            )
            for candidate_id in postings[
                max_overlap / min_union >= self.threshold
            ].tolist():
                if candidate_id not in visited:
                    visited.add(candidate_id)
                    yield candidate_id


def _pairwise_jaccard(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    """Return the Jaccard similarity matrix for passages of ``left`` (rows) and ``right`` (columns)."""
    vocabulary, codes = np.unique(np.concatenate([left, right]), return_inverse=True)
    passages = sliding_window_view(codes, width)
    multi_hot = np.zeros((len(passages), len(vocabulary)))
    multi_hot[np.arange(len(passages))[:, None], passages] = 1
    left_sets = multi_hot[: len(left) - width + 1]
    right_sets = multi_hot[len(left) :]
    intersection = left_sets @ right_sets.T
    return intersection / (
        left_sets.sum(axis=1)[:, None] + right_sets.sum(axis=1) - intersection
    )
