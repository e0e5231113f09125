"""Tests for text quality metrics and the false rejection guarantee of the calibrated rules."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from monthlake.llm.quality import (
    FalseRejectionGuarantee,
    binomial_cdf,
    calibrate,
    drop_low_quality,
    evaluate_quality,
    measure_documents,
)
from tests.llm.corpus import (
    assert_extra_columns_survive,
    make_documents,
    make_edge_case_rows,
    make_prose,
    table,
)

LABEL_SCHEMA = "doc_id long, quality int"


def compute_expected_metrics(text):
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    return (
        len(words),
        sum(len(word.decode()) for word in words),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        n_repeated,
        len(words) < 50 or 2 * n_repeated > len(words),
    )


def make_noisy_text(seed, n_symbols):
    """Generate 60 words of synthetic text with ``n_symbols`` letters replaced by ``#``."""
    return (
        re.sub(r"\w", "#", make_prose(seed, 60), count=n_symbols)
        if n_symbols
        else make_prose(seed, 60)
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    parts = ["a ", "b ", "A ", "😀|", "\n", "\r\n", "\x0b", " ", "<é> "]
    rows = [
        (n, "".join(rng.choices(parts, k=n))) for n in range(150)
    ] + make_edge_case_rows()
    rows += [
        (200, make_prose(1, 49)),
        (201, make_prose(1, 50)),
        (202, f"{make_prose(1, 15)} {make_prose(1, 45)}"),
    ]
    docs = make_documents(spark, [(*row, None) for row in rows], "lang string")

    actual = evaluate_quality(docs, table(spark, [], LABEL_SCHEMA)).collect()

    assert Counter((*row[:6], row.base_failed) for row in actual) == Counter(
        (doc_id, *compute_expected_metrics(text or "")) for doc_id, text in rows
    )
    assert all(row.kept != row.base_failed for row in actual)


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 50), (3, 50), (50, 50), (930, 20_000)]
    df = table(spark, cases, "k long, n long")
    actual = [
        row[0] for row in df.select(binomial_cdf(col("k"), col("n"), 0.05)).collect()
    ]
    expected = [
        sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)) / 20**n
        for k, n in cases
    ]
    assert actual == pytest.approx(expected, rel=1e-8)


@pytest.fixture(scope="module")
def strata(spark):
    """Build a stratified corpus with labels for even document IDs.

    Good prose has few symbols, while good code has as many as some low-quality prose.
    """
    rng = random.Random(1)
    doc_specs = [("prose", 1, 0, 5)] * 1200 + [("prose", 0, 20, 100)] * 6000
    doc_specs += (
        [("code", 1, 0, 30)] * 400
        + [("rare", 1, 0, 5)] * 20
        + [("rare", 0, 90, 99)] * 20
    )
    rows = [
        (
            doc_id,
            make_noisy_text(doc_id, rng.randint(min_symbols, max_symbols)),
            lang,
            quality,
        )
        for doc_id, (lang, quality, min_symbols, max_symbols) in enumerate(doc_specs)
    ]
    docs = make_documents(spark, rows, "lang string, quality int")
    return rows, docs, docs.filter("doc_id % 2 = 0").select("doc_id", "quality")


def test_thresholds_are_relaxed_per_stratum_based_on_holdout(strata):
    _, docs, labels = strata
    calibration = calibrate(
        measure_documents(docs), labels, FalseRejectionGuarantee(good_weight=1)
    )

    by_stratum = {
        row.stratum and row.stratum.value: row
        for row in calibration.certificates.collect()
    }
    assert "symbols" in calibration.cutoffs and "capitals" not in calibration.cutoffs
    assert by_stratum["prose"].loosening < by_stratum["code"].loosening
    assert max(by_stratum["prose"].p_value, by_stratum["code"].p_value) <= 0.1 / 3
    assert by_stratum[None].loosening is None


def test_false_rejection_rate_on_unlabelled_documents_is_within_bound(strata):
    rows, docs, labels = strata
    verdicts = evaluate_quality(
        docs, labels, guarantee=FalseRejectionGuarantee(good_weight=1)
    ).collect()

    def rejection_rate(*group_key):
        rejected = [
            not v.kept
            for v in verdicts
            if v.doc_id % 2 and rows[v.doc_id][2:] == group_key
        ]
        return sum(rejected) / len(rejected)

    assert rejection_rate("prose", 1) <= 0.05 and rejection_rate("code", 1) <= 0.05
    assert rejection_rate("prose", 0) > 0.9
    assert rejection_rate("rare", 1) == rejection_rate("rare", 0) == 0


def test_duplicates_and_ambiguous_labels_do_not_count_toward_calibration(spark):
    rows = [(n, make_noisy_text(0, 0), None) for n in range(300)]
    rows += [(n, make_noisy_text(n, 90 * (n >= 600)), None) for n in range(300, 700)]
    label_rows = [(n, int(n < 600)) for n in range(700)] + [
        (n, 0) for n in range(320, 600)
    ]
    labels = table(spark, [*label_rows, (None, 1), (9004, None)], LABEL_SCHEMA)
    docs = make_documents(
        spark, rows + [(*row, "x") for row in make_edge_case_rows()], "lang string"
    )

    actual = drop_low_quality(docs, labels).collect()

    assert_extra_columns_survive(actual)
    assert len(actual) == len(rows) + len(make_edge_case_rows()) - 3


def test_empty_input(spark):
    assert drop_low_quality(
        make_documents(spark, [], "lang string"), table(spark, [], LABEL_SCHEMA)
    ).isEmpty()
