"""Tests for the corpus queries on the generated dataset."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import substring
from tokenizers import Tokenizer

from monthlake.llm import queries
from monthlake.llm.mixing import training_order
from monthlake.llm.tokens import resolve_tokenizer_path
from monthlake.sql_files import load_sql
from tests.comparison import assert_matches_sql, require_data_folder
from tests.llm.corpus import needs_vocabularies, read_generated_rows


@pytest.fixture(scope="module")
def docs(generated):
    return {row["doc_id"]: row for row in read_generated_rows(generated)}


def test_near_duplicate_groups_match_reference_sql(spark, generated):
    groups_df = queries.near_duplicate_groups(spark, generated)
    assert_matches_sql(groups_df, load_sql()["near_duplicate_groups"], generated)


def test_repeated_substrings_match_reference_sql(spark):
    folder = require_data_folder("sf0.001")
    repeats_df = queries.repeated_substrings(spark, folder)
    assert_matches_sql(repeats_df, load_sql()["repeated_substrings"], folder)


def test_removes_all_passages_from_later_duplicates(spark, generated, docs):
    first_id_by_text = {
        row["text"]: doc_id for doc_id, row in sorted(docs.items(), reverse=True)
    }
    actual = queries.repeated_passages(spark, generated).collect()
    duplicates = [
        row
        for row in actual
        if first_id_by_text[docs[row.doc_id]["text"]] != row.doc_id
    ]
    assert duplicates and all(len(row.text.split()) < 50 for row in duplicates)
    assert sum(row.text == docs[row.doc_id]["text"] for row in actual) > len(docs) / 2


def test_language_predictions_are_accurate_on_holdout(spark, generated, docs):
    actual = queries.predicted_languages(spark, generated).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in actual
    )
    assert (
        np.mean([r.lang_pred == docs[r.doc_id]["lang"] for r in actual if r.held_out])
        >= 0.97
    )


def test_calibrated_rules_reject_low_quality_documents_missed_by_base_rules(
    spark, generated
):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_generated_rows(generated, "labels")
    }
    base_passed = (
        queries.quality_verdicts(spark, generated).filter("NOT base_failed").collect()
    )
    bad_kept, good_kept = (
        [row.kept for row in base_passed if labels.get(row.doc_id) == q] for q in (0, 1)
    )
    assert np.mean(good_kept) >= 0.98 and np.mean(bad_kept) <= 0.2


def test_detects_license_notices(spark, generated, docs):
    actual = queries.declared_licenses(spark, generated).collect()
    notice = "Released under the MIT License."
    expected_ids = {
        doc_id for doc_id, row in docs.items() if notice in row["text"].split("\n")
    }
    assert (
        {row.doc_id for row in actual if "MIT" in row.licenses} == expected_ids != set()
    )


def test_source_mix_is_within_tolerance_of_targets(spark, generated, docs):
    actual = queries.source_mix(spark, generated).collect()
    assert all(
        row.size == len(docs[row.doc_id]["text"].encode().split()) for row in actual
    )
    targets = {docs[row.doc_id]["source"]: row.target for row in actual}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in actual))
    for source, target in targets.items():
        source_rows = [row for row in actual if docs[row.doc_id]["source"] == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(row.taken <= 2 * row.size for row in source_rows)


def test_sampled_word_counts_match_training_order(spark, generated, docs, monkeypatch):
    def take_first_half(plan_df):
        return training_order(plan_df).filter("position < 0.5")

    monkeypatch.setattr(queries, "training_order", take_first_half, raising=False)
    actual = queries.source_mix(spark, generated).collect()
    assert sorted(row.doc_id for row in actual) == sorted(docs)
    assert 0.4 < max(position for row in actual for position in row.positions) < 0.5
    assert all(row.taken == row.size * len(row.positions) for row in actual)
    assert any(row.taken == 0 for row in actual)


@needs_vocabularies
def test_packing_has_correct_token_checksums_and_low_padding(spark, generated, docs):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.VOCABULARY_FILE))
    texts = [row["text"] for row in docs.values()]
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    token_ids = {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(docs, encodings)
    }
    sequence_lengths = Counter()
    for chunk in queries.packed_documents(spark, generated).orderBy("offset").collect():
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][chunk.start :][: chunk.length]
        )
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= 4096
    assert (
        sequence_lengths.total()
        == sum(map(len, token_ids.values()))
        > 0.99 * 4096 * len(sequence_lengths)
    )


def test_shards_are_balanced_by_bytes(spark, generated, docs):
    sizes = Counter()
    for row in (actual := queries.balanced_shards(spark, generated).collect()):
        text = docs[row.doc_id]["text"].encode()
        assert (row.size, row.text_crc32) == (len(text) + 1, zlib.crc32(text))
        sizes[row.shard] += row.size
    assert all(
        abs(sizes[n] - sizes.total() / 8) <= max(r.size for r in actual)
        for n in range(8)
    )


def test_checksums_are_computed_from_sharded_text(spark, generated, monkeypatch):
    original_shard_by_bytes = queries.shard_by_bytes

    def shard_and_truncate(*args):
        return original_shard_by_bytes(*args).withColumn(
            "text", substring("text", 1, 0)
        )

    monkeypatch.setattr(queries, "shard_by_bytes", shard_and_truncate)
    actual = queries.balanced_shards(spark, generated).collect()
    assert {(row.size, row.text_crc32) for row in actual} == {(1, zlib.crc32(b""))}
