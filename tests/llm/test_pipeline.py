"""Tests that each corpus pipeline stage processes the output of the previous stage."""

from collections import Counter
from pathlib import Path
from urllib.parse import unquote, urlparse

import numpy as np
import pytest
from pyspark.sql.functions import col, length
from tokenizers import Tokenizer

import corpus_pipeline
from monthlake.llm.packing import assemble_sequences
from monthlake.llm.queries import END_OF_DOCUMENT_ID, VOCABULARY_FILE
from monthlake.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import (
    assert_extra_columns_survive,
    make_documents,
    apply_random_edits,
    needs_vocabularies,
    make_edge_case_rows,
    make_prose,
    table,
)

pytestmark = needs_vocabularies

METADATA_SCHEMA = "lang string, source string"
CLEAN = range(200)
JUNK = range(200, 240)
COPY = 300
NEAR_COPY = 301
QUOTING = 302
VALID_EDGE_CASE_IDS = (9003, 9004, 9005, None)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [(doc_id, make_prose(doc_id, 150)) for doc_id in CLEAN]
    # Synthetic low-quality documents, deliberately corrupted with symbols.
    rows += [(doc_id, make_prose(doc_id, 150).replace(" ", "### ")) for doc_id in JUNK]
    rows += [
        (COPY, make_prose(1, 150)),
        (NEAR_COPY, apply_random_edits(make_prose(2, 150), 1, 2)),
    ]
    rows += [
        (QUOTING, f"{make_prose(3, 60)}\n{make_prose(QUOTING, 100)}"),
        *make_edge_case_rows(),
    ]
    rows_with_metadata = [
        (*row, "en", [None, "web", "books"][i % 3]) for i, row in enumerate(rows)
    ]
    path = tmp_path_factory.mktemp("corpus")
    docs = make_documents(spark, rows_with_metadata, METADATA_SCHEMA).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(f"{path}/documents.parquet")
    labels = [(doc_id, int(doc_id in CLEAN)) for doc_id in range(10, 230)]
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def get_input_size_bytes(df):
    return sum(
        Path(unquote(urlparse(uri).path)).stat().st_size for uri in df.inputFiles()
    )


def test_each_stage_applies_its_transformation(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results.append(docs.collect())
    filtered, deduplicated, trimmed, mixed, packed = results

    assert {row.doc_id for row in filtered} == {
        *CLEAN,
        COPY,
        NEAR_COPY,
        QUOTING,
        *VALID_EDGE_CASE_IDS,
    }
    removed_counts = Counter(row.doc_id for row in filtered) - Counter(
        row.doc_id for row in deduplicated
    )
    assert removed_counts == {COPY: 1, NEAR_COPY: 1, 9004: 1}
    changed_texts = {row.text for row in trimmed} - {row.text for row in deduplicated}
    assert changed_texts == {f"\n{make_prose(QUOTING, 100)}"}
    assert all(row.n_chars == len(row.text) for row in trimmed)
    text_counts = Counter(row.text for row in mixed)
    assert (
        text_counts.keys() <= {row.text for row in trimmed}
        and max(text_counts.values()) == 2
    )
    assert_extra_columns_survive(mixed)
    assert Counter(r.doc_id for r in packed if r.start == 0) == Counter(
        r.doc_id for r in mixed
    )
    assert Counter(corpus_pipeline.run(spark, folder).collect()) == Counter(packed)


def test_packed_output_contains_tokens_of_deduplicated_text(spark, folder):
    packed_df = corpus_pipeline.run(spark, folder)
    assembled = assemble_sequences(packed_df, pad_id=0).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY_FILE))
    token_ids = tokenizer.encode(
        f"\n{make_prose(QUOTING, 100)}", add_special_tokens=False
    ).ids
    assert (chunks := packed_df.filter(col("doc_id") == QUOTING).collect())
    for row in chunks:
        assert sequences[row.sequence_id][row.offset :][: row.length] == [
            *token_ids,
            END_OF_DOCUMENT_ID,
        ]


@pytest.mark.parametrize(
    ("name", "left"), [("repeated_substrings", 9), ("source_mix", 0), ("packing", 9)]
)
def test_downstream_stage_handles_rows_normally_filtered_upstream(
    spark, folder, name, left
):
    rows = [(doc_id, text and " ") for doc_id, text in make_edge_case_rows()]
    docs = make_documents(spark, [(*row, None, None) for row in rows], METADATA_SCHEMA)
    assert dict(corpus_pipeline.STAGES)[name](spark, docs, folder).count() == left


@pytest.mark.parametrize(
    ("name", "held"), [("source_mix", "input"), ("packing", "result")]
)
def test_scratch_tables_are_smaller_than_default_parquet_output(
    spark, tmp_path, name, held
):
    rows = [(seed, make_prose(seed, 1500), "web") for seed in range(100)]
    table(spark, rows, "doc_id long, text string, source string").write.parquet(
        f"{tmp_path}/input"
    )
    docs = spark.read.parquet(f"{tmp_path}/input")

    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    result_df.write.parquet(f"{tmp_path}/result")

    assert (
        0
        < get_input_size_bytes(result_df)
        < 0.8 * get_input_size_bytes(spark.read.parquet(f"{tmp_path}/{held}"))
    )


def test_empty_input(spark, tmp_path):
    make_documents(spark, [], METADATA_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    table(spark, [], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
