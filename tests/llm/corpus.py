"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import os
import random
from collections.abc import Iterable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.types import StructType

from monthlake.session import create_small_dataframe

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row id variant digest key number node count tokens order rest guess a.b".split()
)

needs_vocabularies = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="TOKENIZER_DIR does not name the vocabulary files",
)


def make_prose(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    """Generate a sequence of random words that is unique to the seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Apply random word substitutions, insertions and deletions to the text."""
    rng, words = random.Random(seed), text.split()
    for edit in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"edit{seed}x{edit}"][
            : rng.randint(0, 3)
        ]
    return " ".join(words)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank and very long texts, a duplicate row, a duplicate ID and a null ID."""
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\r\n"),
        (first_id + 3, make_prose(9001, 15_000)),
        *[(first_id + 4, make_prose(9002, 60))] * 2,
        (first_id + 5, make_prose(9003, 60)),
        (first_id + 5, make_prose(9004, 70)),
        (None, make_prose(9005, 80)),
    ]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    return create_small_dataframe(spark, rows, StructType.fromDDL(schema))


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the columns in ``extra_schema``.

    A map column and the ``CONFLICTING_COLUMNS`` are added to every row.
    """
    docs = table(
        spark, rows, ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    )
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMNS}
    return docs.withColumns(extra_columns | {"tags": create_map(lit("k"), lit("v"))})


def assert_extra_columns_survive(rows: list) -> None:
    """Assert that the columns added by ``make_documents`` are passed through unchanged."""
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )
    assert all(row.tags == {"k": "v"} for row in rows)


def read_generated_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a generated Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def shingles(text: str | None, width: int) -> list[tuple[bytes, ...]]:
    """Return all shingles of ``width`` words; a shorter non-blank text yields a single shingle."""
    words = (text or "").encode().lower().split()
    return [
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    ]
