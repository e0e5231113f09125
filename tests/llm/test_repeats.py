"""Tests for exact substring deduplication against a brute-force sliding window reference."""

from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from monthlake.llm.fragments import Fragmenter
from monthlake.llm.repeats import remove_repeats
from monthlake.llm.suffix_sort import sort_suffixes
from tests.llm.corpus import (
    assert_extra_columns_survive,
    make_documents,
    apply_random_edits,
    make_edge_case_rows,
    make_prose,
)


def remove_repeats_brute_force(rows, min_length):
    """Return the remaining bytes and removed spans for each distinct row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data, spans = (text or "").encode(), []
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append((span_start, start + min_length))
            seen.add(data[start : start + min_length])
        removed_offsets = {i for start, end in spans for i in range(start, end)}
        results[doc_id, text] = (
            bytes(b for i, b in enumerate(data) if i not in removed_offsets),
            spans,
        )
    return results


def assert_matches_brute_force(spark, rows, min_length, **kwargs):
    docs = make_documents(spark, [(*row, row[1]) for row in rows], "given string")
    actual = remove_repeats(docs, min_length, **kwargs).collect()
    expected = remove_repeats_brute_force(rows, min_length)
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.kept_bytes, row.spans) == expected[
            row.doc_id, row.given
        ], row.doc_id
        assert row.n_bytes - row.n_removed == len(row.kept_bytes)
    return actual


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.text("ab", min_size=9, max_size=9)), min_size=1
    )
)
def test_suffixes_are_sorted_within_groups(rows):
    rows.sort(key=lambda row: row[0])
    suffixes = np.array([list(text.encode()) for _, text in rows], np.uint8)

    order, lcp = sort_suffixes(suffixes, np.array([group for group, _ in rows]))

    assert order.tolist() == sorted(range(len(rows)), key=rows.__getitem__)
    for ((group, text), (next_group, next_text)), actual_lcp in zip(
        pairwise(sorted(rows)), lcp[1:]
    ):
        expected_lcp = max(n for n in range(10) if text[:n] == next_text[:n])
        assert actual_lcp == (expected_lcp if group == next_group else -1)


def test_detects_hash_collision_and_retries_with_next_base():
    # With base 1 the hash is the sum of the bytes, so these suffixes all collide.
    suffixes = np.array([list(text) for text in (b"baab", b"abba", b"abab")], np.uint8)
    with pytest.raises(ValueError, match="collided"):
        sort_suffixes(suffixes, np.zeros(3), bases=[1])
    assert sort_suffixes(suffixes, np.zeros(3), bases=[1, 257])[0].tolist() == [2, 1, 0]


@settings(deadline=None)
@given(st.text("abc", max_size=80), st.integers(1, 12))
def test_each_window_is_in_exactly_one_fragment_and_contains_its_anchor(
    text, anchor_length
):
    _, starts, ends, anchors = Fragmenter(12, anchor_length).cut(text.encode())
    window_starts = [
        i for start, end in zip(starts, ends) for i in range(start, end - 11)
    ]
    assert window_starts == list(range(len(text) - 11))
    assert (ends - 12 <= anchors).all() and (
        anchors + anchor_length <= starts + 12
    ).all()


def test_handles_duplicates_repeated_passages_and_edge_cases(spark):
    article = make_prose(1, 300)
    passage = make_prose(2, 40)
    rows = [
        (5, article),
        (3, article),
        (7, apply_random_edits(article, 1, 6)),
        (8, f"{make_prose(3, 30)} {passage} {make_prose(4, 30)} {passage}"),
        (9, "ha " * 200),
        (10, "x" * 99 + "é"),
        (11, "x" * 99 + "è and more"),
        (12, passage[:60]),
        (13, passage[60:120]),
        (None, passage),
        (9999, make_edge_case_rows()[3][1][30_000:70_000]),
        *make_edge_case_rows(),
    ]

    actual = assert_matches_brute_force(spark, rows, 100)

    assert_extra_columns_survive(actual)
    texts = {row.doc_id: row.text for row in actual}
    assert (texts[3], texts[5], texts[9], texts[11]) == (
        article,
        "",
        "ha ",
        " and more",
    )
    assert texts[9000] is None


def test_splitting_skewed_anchor_groups_finds_all_repeats(spark, many_tasks):
    rows = [(doc_id, make_prose(doc_id % 45, 40, "ab")) for doc_id in range(60)]
    actual = assert_matches_brute_force(
        spark, [*rows, rows[0], rows[-1]], 14, anchor_length=3, max_group=5
    )
    assert (
        0.2
        < sum(row.n_removed for row in actual) / sum(row.n_bytes for row in actual)
        < 0.8
    )


def test_empty_input(spark):
    assert remove_repeats(make_documents(spark, [])).isEmpty()
