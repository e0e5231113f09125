"""Test curriculum data mixing on sources whose targets and demand can be computed by hand."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from monthlake.llm.documents import word_count
from monthlake.llm.mixing import assign_schedules, plan_mix, training_order
from tests.llm.corpus import (
    assert_extra_columns_survive,
    make_documents,
    make_edge_case_rows,
    table,
)

SCHEDULE_SCHEMA = "source string, schedule array<double>"


def create_source_documents(spark, **counts_by_source):
    sources = [
        source for source, count in counts_by_source.items() for _ in range(count)
    ]
    return table(spark, enumerate(sources), "doc_id long, source string")


def test_assigns_schedules_round_robin_in_code_point_order_nulls_last(spark):
    docs = table(spark, [("é",), (None,), ("a",), ("Z",), ("a",)], "source string")
    assignments = assign_schedules(docs, [[1], [2], [3]]).collect()
    assert dict(assignments) == {"Z": [1], "a": [2], "é": [3], None: [1]}


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    docs = create_source_documents(spark, a=10, b=75, c=315)
    schedules = table(
        spark, [("a", [2.0]), ("b", [1.0]), ("c", [2.0])], SCHEDULE_SCHEMA
    )

    plan = plan_mix(docs, lit(10), schedules).collect()

    sampled_sizes = Counter()
    for row in plan:
        sampled_sizes[row.source] += row.taken
    assert (
        {row.source: row.target for row in plan}
        == sampled_sizes
        == {"a": 200, "b": 1500, "c": 4300}
    )
    assert {row.taken for row in plan} == {10, 20}
    assert sorted(plan) == sorted(
        plan_mix(docs.repartition(5), lit(10), schedules).collect()
    )


@pytest.mark.parametrize(("volume", "times"), [(0.01, 0), (1.01, 1)])
def test_remaining_budget_selects_short_document_over_long_one(spark, volume, times):
    rows = [
        (2 * n + i, str(n), size) for n in range(12) for i, size in enumerate((10, 990))
    ]
    docs = table(spark, rows, "doc_id long, source string, words long")
    schedules = table(spark, [(str(n), [1.0]) for n in range(12)], SCHEDULE_SCHEMA)

    plan = plan_mix(docs, col("words"), schedules, volume).collect()

    assert {(row.size, len(row.positions)) for row in plan} == {
        (10, times + 1),
        (990, times),
    }
    assert all(row.positions == sorted(row.positions) for row in plan)


def test_training_order_follows_schedules_in_every_interval(spark):
    docs = create_source_documents(spark, peak=800, trough=800, unlisted=10)
    schedules = table(
        spark,
        [("peak", [0.0, 1.0, None]), ("trough", [1.0, -1.0, 1.0])],
        SCHEDULE_SCHEMA,
    )

    ordered_rows = training_order(
        plan_mix(docs, lit(1), schedules, volume=1600 / 1610)
    ).collect()

    assert len(ordered_rows) == 1600
    assert [row.position * 1600 for row in ordered_rows] == pytest.approx(
        list(range(1600)), abs=3
    )
    sources = [row.source for row in ordered_rows]
    peak_counts = [
        sources[start : start + 200].count("peak") for start in range(0, 1600, 200)
    ]
    assert peak_counts == pytest.approx([25, 75, 125, 175, 175, 125, 75, 25], abs=1)


def test_handles_edge_case_rows_and_all_duplicate_source(spark):
    rows = [(*row, None) for row in make_edge_case_rows()]
    rows += [(1, "a b c d", "copies")] * 3000 + [(2, "", "mute")]
    docs = make_documents(spark, rows, "source string")

    plan = plan_mix(docs, word_count(), assign_schedules(docs), volume=1).collect()

    assert_extra_columns_survive(plan)
    assert len(plan) == len(rows)
    assert not any(row.positions for row in plan if row.size == 0)
    duplicates = [row for row in plan if row.source == "copies"]
    assert duplicates[0].target == pytest.approx(sum(row.size for row in plan) * 3 / 5)
    assert sum(row.taken for row in duplicates) == pytest.approx(
        duplicates[0].target, abs=2
    )


def test_empty_input(spark):
    docs = create_source_documents(spark)
    assert training_order(plan_mix(docs, lit(1), assign_schedules(docs))).isEmpty()
