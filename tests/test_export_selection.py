"""Tests for billing row selection and region assignment."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from monthlake.export import Cutoff
from monthlake.export.selection import list_corrected_months, filter_export_months
from monthlake.operators.regions import Regions
from monthlake.periods import month_of
from tests.rows import create_system_table_df, create_usage_df, make_usage_row, values

DAYS = st.dates(date(2024, 10, 1), date(2025, 7, 31))
REGIONS = Regions.parse("aws:home:id", '{"https://a.example.test": "abroad"}')


@settings(max_examples=30, deadline=None, database=None)
@given(st.lists(st.tuples(st.none() | DAYS, st.none() | DAYS), max_size=25), DAYS, DAYS)
def test_selects_export_window_and_entire_corrected_months(
    spark, date_pairs, start_date, correction_cutoff
):
    rows = [
        make_usage_row(
            str(index), None, usage_date=usage_date, ingestion_date=ingestion_date
        )
        for index, (usage_date, ingestion_date) in enumerate(date_pairs)
    ]
    usage_df = create_usage_df(spark, *rows)
    cutoff = Cutoff(month_of(start_date), "given")
    export_months = {
        month_of(usage_date)
        for usage_date, ingestion_date in date_pairs
        if usage_date
        and (
            usage_date >= cutoff.start
            or (ingestion_date and ingestion_date >= correction_cutoff)
        )
    }
    expected = [
        str(index)
        for index, (usage_date, _) in enumerate(date_pairs)
        if usage_date and month_of(usage_date) in export_months
    ]

    selected_df = filter_export_months(
        usage_df, cutoff, list_corrected_months(usage_df, cutoff, correction_cutoff)
    )

    assert values(selected_df) == sorted(expected)


def test_correction_detection_requires_lookback_and_ingestion_date(spark):
    usage_df = create_usage_df(
        spark, make_usage_row("late", "2025-01-05", "2025-06-14")
    )
    cutoff = Cutoff(date(2025, 5, 1), "given")
    correction_cutoff = date(2025, 6, 8)
    assert list_corrected_months(usage_df, cutoff, correction_cutoff) == {
        date(2025, 1, 1)
    }
    assert list_corrected_months(usage_df, cutoff, None) == set()
    assert (
        list_corrected_months(
            usage_df.drop("ingestion_date"), cutoff, correction_cutoff
        )
        == set()
    )


@pytest.mark.parametrize(
    "text", ["", "  ", "{", "[]", '"text"', "null", "7", '{"url": null}']
)
def test_invalid_region_map_is_treated_as_empty(text):
    assert Regions.parse("aws:home:id", text) == Regions("home")


def test_region_is_null_when_metastore_id_has_no_region(spark):
    enriched_df = Regions.parse("plain").attach(
        create_usage_df(spark, make_usage_row("a", "2025-06-01"))
    )
    assert values(enriched_df, "region") == [None]


def test_region_lookup_preserves_row_count_and_columns(spark):
    mapped_workspace = {"workspace_id": 1, "workspace_url": "https://a.example.test"}
    case_mismatch_workspace = {
        "workspace_id": 2,
        "workspace_url": "https://A.example.test",
    }
    workspaces_df = create_system_table_df(
        spark,
        "workspaces",
        [mapped_workspace, mapped_workspace, case_mismatch_workspace],
    )
    rows = [
        make_usage_row(str(key), "2025-06-01", workspace_id=key)
        for key in (1, 2, 3, None)
    ]
    conflicting_columns = {
        "region": lit("stale"),
        "workspace_url": lit("https://a.example.test"),
    }
    usage_df = create_usage_df(spark, *rows).withColumns(conflicting_columns)

    enriched_df = REGIONS.attach(usage_df, workspaces_df)

    assert enriched_df.columns == usage_df.columns
    actual = sorted(enriched_df.select("record_id", "region").collect())
    assert actual == [("1", "abroad"), ("2", "home"), ("3", "home"), ("None", "home")]


def test_usage_without_workspace_ids_gets_the_default_region(spark):
    usage_df = create_usage_df(spark, make_usage_row("a", "2025-06-01")).drop(
        "workspace_id"
    )
    assert values(REGIONS.attach(usage_df), "region") == ["home"]


def test_workspace_with_conflicting_regions_raises(spark):
    conflicting_rows = [{"workspace_id": 1, "workspace_url": url} for url in "ab"]
    regions = Regions("home", {"a": "east", "b": "west"})
    usage_df = create_usage_df(spark, make_usage_row("a", "2025-06-01"))
    with pytest.raises(PySparkException, match="different regions"):
        regions.attach(
            usage_df, create_system_table_df(spark, "workspaces", conflicting_rows)
        ).collect()
