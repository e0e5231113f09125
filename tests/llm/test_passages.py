"""Test near-duplicate passage search against a brute-force comparison of all passages."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from monthlake.llm.arrays import shingle_hashes
from monthlake.llm.compact_windows import (
    compact_windows,
    signature_intervals,
    sliding_jaccard,
)
from monthlake.llm.passages import PassageSearch, remove_repeated_passages
from tests.llm.corpus import (
    assert_extra_columns_survive,
    make_documents,
    apply_random_edits,
    make_edge_case_rows,
    make_prose,
    shingles,
)

TOKEN_SEQUENCES = st.lists(
    st.lists(st.integers(0, 9), max_size=25), min_size=1, max_size=3
)


def flatten_with_offsets(sequences):
    return np.array(sum(sequences, []), np.uint32), np.cumsum([0, *map(len, sequences)])


def words_in_near_duplicates(rows, config):
    """Return every (doc_id, word index) in a passage similar to one in an earlier document."""
    inverted_index = defaultdict(list)
    sizes = []
    covered = set()
    for doc_id, text in rows:
        tokens, width = shingles(text, config.shingle_words), config.width
        passages = [
            set(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        ]
        for start, passage in enumerate(passages):
            overlaps = Counter(
                other for token in passage for other in inverted_index[token]
            )
            similarities = [
                n / (len(passage) + sizes[other] - n) for other, n in overlaps.items()
            ]
            if max(similarities, default=0) >= config.threshold:
                covered |= {(doc_id, pos) for pos in range(start, start + config.words)}
        for passage in passages:
            for token in passage:
                inverted_index[token].append(len(sizes))
            sizes.append(len(passage))
    return covered


@settings(deadline=None)
@given(TOKEN_SEQUENCES, st.integers(1, 6))
def test_each_long_subsequence_has_one_window_centered_on_its_min_hash(
    sequences, width
):
    hashes, bounds = flatten_with_offsets(sequences)
    windows = compact_windows(hashes, bounds, width).T.tolist()
    for doc_start, doc_end in zip(bounds, bounds[1:]):
        for start in range(doc_start, doc_end):
            for end in range(start + width, doc_end + 1):
                (center,) = [
                    c for left, c, right in windows if left <= start <= c < end <= right
                ]
                assert hashes[center] == hashes[start:end].min()


@settings(deadline=None)
@given(TOKEN_SEQUENCES, st.integers(1, 6))
def test_passages_with_equal_token_sets_have_equal_signatures(sequences, width):
    tokens, bounds = flatten_with_offsets(sequences)
    signatures, starts = {}, []
    for signature, first, last, _ in zip(
        *signature_intervals(tokens, bounds, width, [0, 1])
    ):
        for start in range(first, last + 1):
            starts.append(start)
            token_set = frozenset(tokens[start : start + width])
            assert signatures.setdefault(token_set, signature) == signature
    assert starts == [
        pos for a, b in zip(bounds, bounds[1:]) for pos in range(a, b - width + 1)
    ]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=1),
    st.integers(1, 8),
)
def test_sliding_jaccard_matches_set_jaccard(pairs, width):
    left, right = np.array(pairs, np.uint32).T
    similarity = sliding_jaccard(left, right, width)
    for start in range(len(pairs) - width + 1):
        left_set = set(left[start : start + width])
        right_set = set(right[start : start + width])
        assert similarity[start] == len(left_set & right_set) / len(
            left_set | right_set
        )


def test_removal_has_90_percent_recall_and_no_false_positives(spark):
    rows = [
        (
            seed,
            f"{make_prose(seed, 40)} {apply_random_edits(make_prose(100 + seed % 8, 160), seed, seed % 11)}",
        )
        for seed in range(40)
    ]
    result = remove_repeated_passages(make_documents(spark, rows)).collect()

    removed = {
        (r.doc_id, pos)
        for r in result
        for p in r.passages
        for pos in range(p.start, p.end)
    }
    expected = words_in_near_duplicates(rows, PassageSearch())
    assert removed <= expected
    assert len(removed) >= 0.9 * len(expected) > 3000


def test_finds_duplicates_despite_earlier_non_matching_candidate(spark):
    passages = [make_prose(seed, 50).split() for seed in range(20)]
    partial_matches = [
        " ".join([*p[:38], make_prose(100 + n, 30), *p[12:]])
        for n, p in enumerate(passages)
    ]
    rows = list(
        enumerate(partial_matches + 2 * [" ".join(words) for words in passages])
    )

    result = remove_repeated_passages(
        make_documents(spark, rows), PassageSearch(bands=1)
    ).collect()

    assert sorted((row.doc_id, row.passages) for row in result if row.passages) == [
        (doc_id, [(0, 50, doc_id - 20, 1.0)]) for doc_id in range(40, 60)
    ]


@pytest.mark.parametrize("part", [4096, 16])
def test_finds_near_duplicates_despite_frequent_boilerplate(spark, monkeypatch, part):
    monkeypatch.setattr("monthlake.llm.passages._PART", part, raising=False)
    texts = [f"{make_prose(1000, 35)} {make_prose(seed, 15)}" for seed in range(150)]
    edited_texts = [
        " ".join([*text.split()[:42], "changed", *text.split()[43:]]) for text in texts
    ]

    result = remove_repeated_passages(
        make_documents(spark, enumerate(texts + edited_texts))
    ).collect()

    def compute_signatures(text):
        tokens = shingle_hashes(text.encode(), 5).astype(np.uint32)
        bounds = np.array([0, 46])
        return {
            signature_intervals(tokens, bounds, 46, [n, n + 1])[0][0] for n in (0, 2, 4)
        }

    expected = [
        n
        for n in range(150)
        if compute_signatures(texts[n]) & compute_signatures(edited_texts[n])
    ]
    assert len(expected) >= 0.9 * 150
    assert {row.doc_id: row.passages for row in result if row.passages} == {
        150 + n: [(0, 50, n, 41 / 51)] for n in expected
    }


def test_finds_duplicates_despite_partial_match_in_source_document(spark):
    paragraphs = [make_prose(seed, 42) for seed in range(30)]
    passages = [
        f"{make_prose(100 + n, 4)} {p} {make_prose(200 + n, 4)}"
        for n, p in enumerate(paragraphs)
    ]
    sources = [
        f"{p} {make_prose(300 + n, 80)} {passages[n]}" for n, p in enumerate(paragraphs)
    ]

    result = remove_repeated_passages(
        make_documents(spark, enumerate(sources + passages))
    ).collect()

    assert {row.doc_id: row.passages for row in result if row.passages} == {
        30 + n: [(0, 50, n, 1.0)] for n in range(30)
    }


def test_removes_only_duplicate_passage_and_preserves_edge_case_rows(spark):
    passage = make_prose(1, 55)
    prefix = make_prose(2, 70)
    suffix = make_prose(3, 70)
    rows = [
        (2, f"{prefix}\n{passage.replace('a', 'A')}\n{suffix}"),
        (1, f"{make_prose(4, 20)} {passage}"),
        (3, " ".join(passage.split()[:40])),
        (4, f"{make_prose(5, 60)} " * 2),
        (None, passage),
        *make_edge_case_rows(),
    ]
    docs = make_documents(spark, [(*row, row[1]) for row in rows], "given string")

    result = remove_repeated_passages(docs).collect()

    assert_extra_columns_survive(result)
    assert len(result) == len(rows)
    assert all(row.text == row.given for row in result if not row.passages)
    changed = {
        r.doc_id: (r.text, r.n_removed, r.passages[0][:3]) for r in result if r.passages
    }
    assert changed == {
        2: (f"{prefix}\n{suffix}", 55, (70, 125, 1)),
        None: ("", 55, (0, 55, 1)),
    }


def test_empty_input(spark):
    assert remove_repeated_passages(make_documents(spark, [])).isEmpty()
