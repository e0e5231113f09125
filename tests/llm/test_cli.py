"""End-to-end tests for the corpus CLI jobs, from input table to output table."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from monthlake.llm.cli import main
from monthlake.llm.queries import VOCABULARY_FILE
from monthlake.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import needs_vocabularies, make_prose

TEXTS = [
    make_prose(1, 80),
    make_prose(1, 80),
    make_prose(2, 80, "абвгдеж"),
    "Released under the MIT License.",
]
DOCUMENTS = {
    "doc_id": [0, 1, 2, 3],
    "text": TEXTS,
    "lang": ["en", "en", "ru", "en"],
    "source": ["web", "web", "books", "web"],
}


@pytest.fixture
def stored(tmp_path):
    def write_parquet(name, columns):
        pq.write_table(pa.table(columns), tmp_path / name)
        return str(tmp_path / name)

    return write_parquet


@pytest.fixture
def run(spark, stored, tmp_path):
    def run_job(job, *options, input_data=DOCUMENTS):
        main(
            [
                job,
                "--input",
                stored("input", input_data),
                "--output",
                f"{tmp_path}/output",
                *options,
            ]
        )
        output_table = pq.read_table(tmp_path / "output")
        return output_table.sort_by(output_table.column_names[0]).to_pydict()

    return run_job


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        ("near-duplicates", "doc_id", [0, 2, 3]),
        ("passages", "text", [TEXTS[0], "", *TEXTS[2:]]),
        ("repeats", "text", [TEXTS[0], "", *TEXTS[2:]]),
        ("licenses", "licenses", [[], [], [], ["MIT"]]),
    ],
)
def test_job_with_default_options(run, job, column, expected):
    assert run(job)[column] == expected


def test_quality_drops_short_text(run, stored):
    labels_path = stored("labels", {"doc_id": [0], "quality": [1]})
    assert run("quality", "--labels", labels_path)["doc_id"] == [0, 1, 2]


def test_languages_are_learned_from_examples(run, stored):
    result = run("language", "--examples", stored("examples", DOCUMENTS))
    assert result["lang_pred"] == DOCUMENTS["lang"]


def test_mix_includes_only_scheduled_sources(run, stored):
    schedules_path = stored("schedules", {"source": ["books"], "schedule": [[1.0]]})
    assert run("mix", "--schedules", schedules_path, "--max-epochs", "3")["doc_id"] == [
        2,
        2,
        2,
    ]


def test_output_is_partitioned_by_shard(run):
    result = run("shard", "--shards", "2")
    assert (result["text"], set(result["shard"])) == (TEXTS, {0, 1})


def test_existing_output_is_not_overwritten(run):
    assert len(set(run("fingerprints")["fingerprint"])) == 3
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("fingerprints")


@needs_vocabularies
def test_packed_sequences_contain_all_token_ids(run):
    tokenizer_path = resolve_tokenizer_path(VOCABULARY_FILE)
    result = run(
        "pack", "--tokenizer", tokenizer_path, "--end-id", "2", "--tokens", "128"
    )

    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        TEXTS, add_special_tokens=False
    )
    ids = np.frombuffer(b"".join(result["ids"]), "<u4")
    unpadded = ids[np.frombuffer(b"".join(result["loss_mask"]), bool)]
    assert sorted(unpadded) == sorted(
        token for encoding in encodings for token in [*encoding.ids, 2]
    )


@needs_vocabularies
def test_loss_token_limit_distributes_conversations_across_sequences(run):
    # Synthetic chat turns.
    turns = {
        "conv_id": [0, 0, 1, 1, 2, 2, 3, 3],
        "turn": [0, 1] * 4,
        "role": ["user", "assistant"] * 4,
        "text": ["is it late", "yes"] * 4,
    }
    options = [
        "--tokenizer",
        resolve_tokenizer_path(VOCABULARY_FILE),
        "--end-id",
        "2",
        "--loss-tokens",
        "4",
    ]
    masks = run("pack-conversations", *options, input_data=turns)["loss_mask"]
    assert [sum(mask) for mask in masks] == [4, 4]
