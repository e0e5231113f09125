"""Test I-Match fingerprints against reference lexicons and term sets computed in Python."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import lit, xxhash64

from monthlake.llm.fingerprints import (
    build_lexicon,
    fingerprint_documents,
    fingerprint_similarity,
)
from monthlake.storage import scratch
from tests.llm.corpus import (
    assert_extra_columns_survive,
    make_documents,
    apply_random_edits,
    make_edge_case_rows,
    make_prose,
)

IDF_RANGE = (1.0, 3.0)
VOCABULARY = [f"term{i}" for i in range(600)]
TEXTS = [
    " ".join(["the", *random.Random(seed).sample(VOCABULARY, 80)])
    for seed in range(100)
]
ROWS = [
    *enumerate(TEXTS),
    (100, ", ".join(reversed(TEXTS[0].upper().split() * 2)) + " a-typo"),
    (101, TEXTS[1].rsplit(" ", 2)[0]),
    *make_edge_case_rows(),
]


def terms(text):
    return set(re.findall(r"[^\W_]+", (text or "").lower()))


def expected_lexicon():
    texts = {text or "" for _, text in ROWS}
    doc_freqs = Counter(term for text in texts for term in terms(text))
    idf_by_term = {
        term: math.log(len(texts) / count) for term, count in doc_freqs.items()
    }
    return {
        term: idf
        for term, idf in idf_by_term.items()
        if IDF_RANGE[0] <= idf <= IDF_RANGE[1]
    }


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents(spark, ROWS)


@pytest.fixture(scope="module")
def lexicon(docs):
    return build_lexicon(docs, IDF_RANGE)


@pytest.fixture(scope="module")
def prints(docs, lexicon):
    return fingerprint_documents(docs, lexicon).collect()


def test_lexicon_contains_terms_within_idf_range(lexicon):
    actual = sorted(row.idf for row in lexicon.collect())
    assert actual == pytest.approx(sorted(expected_lexicon().values()))


def test_fingerprints_match_iff_lexicon_terms_match(prints):
    lexicon_terms = expected_lexicon().keys()

    def get_fingerprint_input(row):
        matched_terms = terms(row.text) & lexicon_terms
        assert row.n_terms == len(matched_terms)
        return (
            matched_terms
            if len(matched_terms) >= 5
            else terms(row.text) or row.text or ""
        )

    assert_extra_columns_survive(prints)
    assert len(prints) == len(ROWS)
    for (row_a, a), (row_b, b) in combinations(
        [(row, get_fingerprint_input(row)) for row in prints], 2
    ):
        assert (row_a.fingerprint == row_b.fingerprint) == (a == b)


def test_lexicon_too_large_to_broadcast_gives_the_same_result(
    docs, lexicon, prints, monkeypatch
):
    monkeypatch.setattr("monthlake.llm.fingerprints.MAX_BROADCAST_TERMS", 10)
    joined = fingerprint_documents(docs, lexicon).collect()
    assert sorted(joined, key=str) == sorted(prints, key=str)


def test_text_fingerprint_is_hex_encoded_signatures(docs, lexicon, prints):
    def to_hex(signatures):
        return "-".join("" if sig is None else f"{sig % 2**64:x}" for sig in signatures)

    numeric_rows = fingerprint_documents(docs, lexicon, as_text=False).collect()

    actual = Counter((row.doc_id, to_hex(row.fingerprint)) for row in numeric_rows)
    assert actual == Counter((row.doc_id, row.fingerprint) for row in prints)
    assert all(
        len(row.fingerprint) == (49 if terms(row.text) else 1) for row in numeric_rows
    )


def test_subset_signatures_match_after_edit_changes_primary_signature(spark, prints):
    by_id = {row.doc_id: lit(row.fingerprint) for row in prints}
    pairs = [(0, 100), (1, 101), (1, 2), (9000, 9001), (9000, 9004), (9000, 1)]
    scores = (
        spark.range(1)
        .select(*[fingerprint_similarity(by_id[a], by_id[b]) for a, b in pairs])
        .first()
    )
    assert (scores[0], *scores[3:]) == (1, 1, 0, 0)
    assert scores[2] < 0.15 and 0.5 < scores[1] < 1


def test_exact_duplicates_do_not_change_lexicon(spark, lexicon):
    duplicates = [(200 + i, TEXTS[0]) for i in range(60)]
    skewed_lexicon = build_lexicon(make_documents(spark, ROWS + duplicates), IDF_RANGE)
    assert sorted(skewed_lexicon.collect()) == sorted(lexicon.collect())


def test_idf_counts_each_distinct_text_once_regardless_of_terms(spark):
    texts = ["añb x", "añb x", "Añb, x x", "x añb", "y", "?!", "--", "", None]
    docs = make_documents(spark, [*((1, text) for text in texts), (None, "y")])
    term_hashes = (
        spark.range(1)
        .select(*[xxhash64(lit(word)) for word in ("añb", "x", "y")])
        .first()
    )

    actual = dict(build_lexicon(docs, (0.0, 9.0)).collect())

    assert actual == pytest.approx(
        dict(zip(term_hashes, map(math.log, (7 / 3, 7 / 3, 7))))
    )


def test_build_lexicon_does_not_shuffle_text_column(docs, monkeypatch, capsys):
    add_files = scratch.add_files

    def explain_and_add_files(df, *args, **kwargs):
        df.explain("formatted")
        add_files(df, *args, **kwargs)

    monkeypatch.setattr(scratch, "add_files", explain_and_add_files)
    build_lexicon(docs)

    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)


def test_near_duplicates_stay_similar_when_large_cluster_lowers_idf(spark):
    text = make_prose(1, 200)
    near_duplicates = [apply_random_edits(text, seed, 2) for seed in range(60)]
    with_lexicon_terms = " ".join([text, *sorted(expected_lexicon())[:8]])
    variants = [
        text,
        text.upper().replace(" ", " \n"),
        with_lexicon_terms,
        make_prose(2, 200),
        *near_duplicates,
    ]
    docs = make_documents(spark, enumerate(variants + TEXTS))
    fingerprints_df = fingerprint_documents(docs, build_lexicon(docs, IDF_RANGE))

    original = fingerprints_df.filter("doc_id = 0").first()
    scores_df = fingerprints_df.select(
        "doc_id", fingerprint_similarity("fingerprint", lit(original.fingerprint))
    )
    scores = dict(scores_df.collect())

    assert (original.n_terms, scores[1], scores[3]) == (0, 1, 0)
    assert min(scores[doc_id] for doc_id in [2, *range(4, len(variants))]) > 0.5


def test_empty_input(spark):
    docs = make_documents(spark, [])
    assert fingerprint_documents(docs, build_lexicon(docs)).isEmpty()
