"""Test license detection on common formatting and spelling variants of known license texts."""

import textwrap

import pytest

from monthlake.llm.known_licenses import LICENSE_TEXTS, iter_license_texts
from monthlake.llm.licenses import default_catalogue, scan_licenses
from tests.llm.corpus import make_documents, make_edge_case_rows, make_prose, table

MIT = LICENSE_TEXTS["MIT"]
BSD = LICENSE_TEXTS["BSD-3-Clause"]
RESERVED_LICENSE_ID = "LicenseRef-All-Rights-Reserved"
NO_LICENSE_RESULT = ([], None, False)

# The copyright holders are fictional.
CASES = {
    "heading": (
        f"The MIT Licence\r\n\r\n© 2031 Ada\r\n{MIT}",
        (["MIT"], "permissive", True),
    ),
    "wrapping": (textwrap.fill(MIT.upper(), 17), (["MIT"], "permissive", True)),
    "comment": (
        textwrap.indent(
            f"Copyright (c) Example Ltd. All rights reserved.\n{BSD}", " * "
        ),
        (["BSD-3-Clause"], "permissive", True),
    ),
    "spelling": (
        BSD.replace("HOLDER", "OWNER").replace(" and ", " & ").replace("1.", "(a)"),
        (["BSD-3-Clause"], "permissive", True),
    ),
    "changed terms": (MIT.replace("free of charge", "for a fee"), NO_LICENSE_RESULT),
    "added terms": (f"{MIT}\nNot for commercial use.", NO_LICENSE_RESULT),
    "paragraph": (
        f"{LICENSE_TEXTS['MPL-2.0']}\n{make_prose(1, 20)}",
        (["MPL-2.0"], "copyleft", False),
    ),
    "lines": (
        f"Licensed under CC BY-NC 4.0.\n{make_prose(1, 20_000)}\n// SPDX-License-Identifier: Apache-2.0",
        (["Apache-2.0", "CC-BY-NC-4.0"], "restricted", False),
    ),
    "reservation": (
        "News\nCopyright 2031 Ada. All rights reserved.",
        ([RESERVED_LICENSE_ID], "reserved", False),
    ),
    "mention": ("This is not released under the MIT License.", NO_LICENSE_RESULT),
    "only a copyright line": ("Copyright 2031 Ada Example", NO_LICENSE_RESULT),
    "only marks": ("-" * 200_000, NO_LICENSE_RESULT),
}


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [
        (doc_id, text) for doc_id, (text, _) in enumerate(CASES.values())
    ] + make_edge_case_rows()
    return scan_licenses(
        make_documents(spark, rows), default_catalogue(spark)
    ).collect()


@pytest.mark.parametrize("case", CASES)
def test_matches_licenses_on_normalized_text(scanned, case):
    (row,) = [row for row in scanned if row.doc_id == list(CASES).index(case)]
    assert (row.licenses, row.terms, row.is_license) == CASES[case][1]


def test_each_distinct_edge_case_row_has_no_license(scanned):
    edge_case_results = [
        row[2:] for row in scanned if row.doc_id not in range(len(CASES))
    ]
    assert edge_case_results == [NO_LICENSE_RESULT] * len(set(make_edge_case_rows()))


def test_each_known_text_matches_only_its_own_license(spark):
    known_licenses = list(iter_license_texts())
    docs = make_documents(
        spark, [(doc_id, text) for doc_id, (*_, text) in enumerate(known_licenses)]
    )
    result = sorted(scan_licenses(docs, default_catalogue(spark)).collect())
    assert [(row.licenses, row.terms) for row in result] == [
        ([name], terms) for name, terms, _ in known_licenses
    ]


def test_custom_catalogue(spark):
    entries = [
        ("House", "internal", "For staff only."),
        ("Open", "permissive", "Take it"),
    ]
    entries += [entries[0], ("Blank", "permissive", None)]
    catalogue = table(spark, entries, "license string, terms string, text string")
    docs = make_documents(spark, [(1, "take it\n\nFOR STAFF ONLY"), (2, "")])
    assert [row[2:] for row in sorted(scan_licenses(docs, catalogue).collect())] == [
        (["House", "Open"], "internal", False),
        NO_LICENSE_RESULT,
    ]
    assert scan_licenses(docs.limit(0), catalogue).isEmpty()
