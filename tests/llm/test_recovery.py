"""Tests that multi-stage operators return the same results when tasks fail midway and retry."""

import pytest
from pyspark.sql.functions import col, lit

from monthlake.llm.jaccard import group_near_duplicates
from monthlake.llm.passages import remove_repeated_passages
from monthlake.llm.repeats import remove_repeats
from tests.faults import make_rows_failing_once
from tests.llm.corpus import make_prose

TEXTS = [make_prose(seed, 80) for seed in range(5)]


@pytest.fixture
def docs(spark):
    """Return four copies of each text. Every task that reads them fails on its first attempt."""
    text = lit(TEXTS)[col("id") % 5]
    return make_rows_failing_once(spark, 20).select(
        col("id").alias("doc_id"), text.alias("text")
    )


@pytest.mark.parametrize("remove", [remove_repeats, remove_repeated_passages])
def test_keeps_only_first_occurrence_of_text_after_task_retry(docs, remove):
    assert [row.text for row in sorted(remove(docs).collect())] == TEXTS + [""] * 15


def test_groups_duplicates_after_task_retry(docs):
    groups = sorted(group_near_duplicates(docs).collect())
    assert [row.component_id for row in groups] == list(range(5)) * 4
