"""Test language identification using held-out accuracy on synthetic languages."""

import random
from dataclasses import replace

import numpy as np
import pytest

from monthlake.llm.language import (
    MAX_LANGUAGES,
    LanguageModel,
    build_codewords,
    identify_language,
    train_language_model,
)
from tests.llm.corpus import (
    assert_extra_columns_survive,
    make_documents,
    make_edge_case_rows,
    make_prose,
)

LANGUAGES = [f"l{i}" for i in range(9)]


def make_language_text(language, seed, num_words=40):
    """Generate text in a synthetic language. Languages share an alphabet but differ in syllables."""
    syllables = make_prose(LANGUAGES.index(language), 30).split()
    rng = random.Random(seed)
    return " ".join(
        rng.choice(syllables)[:3] + rng.choice(syllables)[:3] for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (0, make_language_text(lang, seed), lang)
        for lang in LANGUAGES
        for seed in range(10)
    ]
    rows += [rows[0]] * 50 + [(0, None, "silent"), (0, "123", "digits")]
    rows += [(*row, None) for row in make_edge_case_rows()]
    return train_language_model(make_documents(spark, rows, "lang string"))


@pytest.mark.parametrize("languages", [2, 3, 4, 5, 6, 40, MAX_LANGUAGES])
def test_codewords_meet_min_hamming_distance_with_no_constant_bits(languages):
    codewords = build_codewords(languages)
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ]
    assert distances.min() >= codewords.shape[1] / 4
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_decoding_corrects_bit_errors_and_applies_bit_weights():
    codewords = build_codewords(4)
    uniform_model = LanguageModel(
        list("abcd"), codewords, np.empty(0), np.full(codewords.shape, 1 / 7)
    )
    differing_bits = np.flatnonzero(codewords[0] != codewords[1])
    one_flipped = codewords[0].copy()
    three_flipped = codewords[0].copy()
    one_flipped[differing_bits[0]] *= -1
    three_flipped[differing_bits[:3]] *= -1
    bit_weights = uniform_model.trust.copy()
    bit_weights[0] = (three_flipped == codewords[0]) / 4

    assert uniform_model.decode(one_flipped)[0] == "a"
    assert uniform_model.decode(three_flipped)[0] == "b"
    assert replace(uniform_model, trust=bit_weights).decode(three_flipped)[0] == "a"
    assert uniform_model.decode(np.zeros(7)) == ("a", 0)


def test_classifies_held_out_texts_regardless_of_existing_label(spark, model):
    rows = [
        (0, make_language_text(lang, n).upper(), "l0", lang)
        for lang in LANGUAGES
        for n in range(10, 20)
    ]
    result = identify_language(
        make_documents(spark, rows, "lang string, truth string"), model
    ).collect()
    assert model.languages == LANGUAGES
    assert all(row.lang_pred == row.truth and not row.ambiguous for row in result)


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    rows = [
        (1, f"{make_language_text('l1', 1, 500)} {make_language_text('l2', 1, 500)}"),
        (
            2,
            f"{make_language_text('l1', 1, 3000)} {make_language_text('l2', 1, 20_000)}",
        ),
        (3, "12 + 34"),
        *make_edge_case_rows(),
    ]

    result = identify_language(make_documents(spark, rows), model).collect()

    assert_extra_columns_survive(result)
    assert len(result) == len(rows) and all(0 <= row.score <= 1 for row in result)
    by_id = {row.doc_id: row for row in result}
    assert by_id[1].ambiguous and by_id[2].lang_pred == "l2"
    assert {row.doc_id for row in result if row.lang_pred == "und"} == {
        3,
        9000,
        9001,
        9002,
    }


@pytest.mark.parametrize(
    ("taught", "answer"), [([], ("und", 0)), ([(1, "word", "x")], ("x", 1))]
)
def test_fewer_than_two_languages(spark, taught, answer):
    model = train_language_model(make_documents(spark, taught, "lang string"))
    predictions_df = identify_language(make_documents(spark, [(1, "text")]), model)
    assert predictions_df.select("lang_pred", "score").collect() == [answer]
    assert identify_language(make_documents(spark, []), model).isEmpty()


def test_training_rejects_too_many_distinct_labels(spark):
    rows = [(i, "text", str(i)) for i in range(MAX_LANGUAGES + 1)]
    with pytest.raises(ValueError, match="more than"):
        train_language_model(make_documents(spark, rows, "lang string"))
