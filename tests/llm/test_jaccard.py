"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from monthlake.llm.count_tree import CountTree
from monthlake.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from tests.llm.corpus import (
    assert_extra_columns_survive,
    make_documents,
    apply_random_edits,
    make_edge_case_rows,
    make_prose,
    shingles,
)


def make_near_duplicates():
    """Generate variants of one text, many near the threshold, and a chain of cumulative edits."""
    texts = [
        apply_random_edits(make_prose(1, 120), seed, seed % 5) for seed in range(40)
    ] + [make_prose(2, 150)]
    for seed in range(12):
        texts.append(apply_random_edits(texts[-1], seed, 2))
    texts += [f"{make_prose(3, 60)} {make_prose(seed, 40)}" for seed in range(10, 20)]
    return list(enumerate(reversed(texts)))


def expected_similar_pairs(rows, config):
    shingle_sets = [
        (doc_id, set(shingles(text, config.width))) for doc_id, text in rows
    ]
    return {
        (id_a, id_b): len(a & b) / len(a | b)
        for (id_a, a), (id_b, b) in combinations(shingle_sets, 2)
        if a and Fraction(len(a & b), len(a | b)) >= config.fraction
    }


def expected_components(rows, config):
    component_ids = {doc_id: doc_id for doc_id, _ in rows}
    for pair in expected_similar_pairs(rows, config):
        low, high = sorted(component_ids[node] for node in pair)
        component_ids = {
            doc_id: low if label == high else label
            for doc_id, label in component_ids.items()
        }
    return component_ids


@settings(deadline=None, max_examples=50)
@given(st.lists(st.sets(st.integers(-12, 12), min_size=1), min_size=1, max_size=90))
def test_count_tree_has_no_false_negatives(sets):
    tree = CountTree([np.array(sorted(tokens)) * 6 for tokens in sets], Fraction(3, 5))
    similar = {
        n for n, b in enumerate(sets) if 5 * len(sets[0] & b) >= 3 * len(sets[0] | b)
    }
    assert similar <= set(tree.search(0, np.ones(len(sets), bool)).tolist())


def test_count_tree_prunes_unrelated_sets():
    sets = list(np.random.default_rng(0).integers(0, 2**62, (300, 100)))
    assert CountTree(sets, Fraction(4, 5)).search(17, np.ones(300, bool)).tolist() == [
        17
    ]


@pytest.mark.parametrize("tile_weight", [500_000, 1200], ids=["whole blocks", "tiles"])
def test_groups_match_connected_components(spark, tile_weight):
    rows = make_near_duplicates()
    config = SimilarityConfig(4, 0.85, tile_weight)
    result = group_near_duplicates(make_documents(spark, rows), config).collect()
    assert {row.doc_id: row.component_id for row in result} == expected_components(
        rows, config
    )
    assert 12 < len({row.component_id for row in result}) < 40


def test_variants_of_one_text_skip_cross_tile_search(spark, monkeypatch):
    monkeypatch.delattr("monthlake.llm.jaccard._cross_tiles")
    words = make_prose(1, 100).split()
    rows = [(999, " ".join(words))]
    for doc_id in range(300):
        first_pos = 5 + doc_id % 40
        second_pos = 55 + doc_id % 37
        replacements = {first_pos: f"first{doc_id}", second_pos: f"second{doc_id}"}
        rows.append(
            (
                doc_id,
                " ".join(replacements.get(pos, word) for pos, word in enumerate(words)),
            )
        )

    result = group_near_duplicates(
        make_documents(spark, rows), SimilarityConfig(tile_weight=12_000)
    ).collect()

    assert {row.component_id for row in result} == {0}


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rows = make_near_duplicates()
    config = SimilarityConfig(tile_weight=5000)
    deduped_rows = sorted(
        {text: (doc_id, text) for doc_id, text in reversed(rows)}.values()
    )
    result = find_similar_pairs(make_documents(spark, rows), config).collect()
    expected = [
        (*pair, score)
        for pair, score in expected_similar_pairs(deduped_rows, config).items()
    ]
    assert sorted(result) == sorted(expected)


def test_grouping_handles_threshold_casing_short_texts_and_edge_cases(spark):
    words = make_prose(1, 23).split()
    rows = [
        (1, " ".join(words)),
        (2, "\n".join(words[:20])),
        (3, " ".join(words[4:])),
        (4, "Two Words"),
        (5, "two\twords"),
        (6, "É"),
        (7, "é"),
        (8, ""),
        (None, "two\twords"),
        *make_edge_case_rows(),
    ]

    result = group_near_duplicates(
        make_documents(spark, rows), SimilarityConfig(4, 0.85)
    ).collect()

    assert sorted(map(tuple, result), key=str) == [
        (1, 20, 1, 1),
        (2, 17, 1, 2),
        (3, 16, 3, 3),
        (4, 1, 4, 4),
        (5, 1, 4, 5),
        (6, 1, 6, 6),
        (7, 1, 7, 7),
        *[(doc_id, 0, doc_id, doc_id) for doc_id in (8, 9000, 9001, 9002)],
        (9003, 14_997, 9003, 9003),
        *[(9004, 57, 9004, 9004)] * 2,
        (9005, 57, 9005, 9005),
        (9005, 67, 9005, 9005),
        (None, 1, 4, 5),
        (None, 77, None, None),
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    text = make_prose(1, 200)
    rows = [
        (None, text),
        (3, text),
        (2, apply_random_edits(text, 1, 2)),
        (2, apply_random_edits(text, 2, 2)),
        *make_edge_case_rows(),
    ]

    deduped_rows = drop_near_duplicates(make_documents(spark, rows)).collect()

    assert_extra_columns_survive(deduped_rows)
    assert sorted((row.doc_id for row in deduped_rows), key=str) == [
        2,
        *range(9000, 9006),
        9005,
        None,
    ]


def test_empty_input(spark):
    assert group_near_duplicates(make_documents(spark, [])).isEmpty()
