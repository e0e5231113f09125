"""Tests for export configuration and the cutoffs derived from it."""

from datetime import date, datetime, timedelta, timezone

import pytest

from monthlake.export import Cutoff, ExportConfig
from monthlake.export.cutoff import billing_cutoff, with_daily_cutoffs
from monthlake.schemas import DATE, struct
from monthlake.session import create_small_dataframe


@pytest.mark.parametrize(
    "wrong",
    [
        {"target": ""},
        {"target": "relative/folder"},
        {"target": "ftp://host/folder"},
        {"target": "s3://"},
        {"metastore_id": ""},
        {"retained_from": date(2025, 1, 2)},
        {"org": "  "},
        {"org": "1/../2"},
        {"cloud": "basement"},
        {"lookback": 0},
        {"metric_lookback": 0},
        {"backfill_months": -1},
        {"correction_lookback": -1},
        {"run_time": datetime(2025, 6, 15)},
    ],
    ids=str,
)
def test_validation_error_names_invalid_parameter(wrong):
    with pytest.raises(ValueError, match=f"^{next(iter(wrong))} must"):
        ExportConfig(
            **{"target": "s3://bucket", "metastore_id": "aws:home:id", **wrong}
        )


def test_parameters_are_normalized_in_root_path():
    config = ExportConfig(" s3://bucket/ ", "azure:home:id", org=" 7 ", cloud=" Azure ")
    assert config.root == "s3://bucket/org=7/cloud=azure/source=system_tables"


def test_lookbacks_are_relative_to_utc_date():
    local_run_time = datetime(2025, 6, 14, 20, tzinfo=timezone(timedelta(hours=-7)))
    config = ExportConfig("/lake", "aws:home:id", run_time=local_run_time)
    assert (config.metric_cutoff, config.correction_cutoff) == (
        date(2025, 5, 16),
        date(2025, 6, 8),
    )


@pytest.mark.parametrize(
    ("day", "watermark", "backfill", "start", "mode"),
    [
        ("2025-06-20", "2024-01-01", 4, "2025-03-01", "backfill(4mo)"),
        ("2025-06-20", None, 1, "2025-06-01", "backfill(1mo)"),
        ("2025-01-31", None, 14, "2023-12-01", "backfill(14mo)"),
        ("2025-01-10", None, 0, "2024-12-01", "first-run(prev+current month)"),
        ("2025-03-31", "2025-03-01", 0, "2025-02-01", "watermark(2025-03-01)"),
        ("2025-07-15", "2025-03-01", 0, "2025-03-01", "watermark(2025-03-01)"),
        ("2025-07-15", "2026-01-01", 0, "2025-06-01", "watermark(2026-01-01)"),
    ],
)
def test_billing_cutoff(day, watermark, backfill, start, mode):
    watermark_date = watermark and date.fromisoformat(watermark)
    cutoff = billing_cutoff(date.fromisoformat(day), watermark_date, backfill)
    assert cutoff == Cutoff(date.fromisoformat(start), mode)


def test_mid_month_cutoff_is_rejected():
    with pytest.raises(ValueError, match="a part of it"):
        Cutoff(date(2025, 5, 15), "given")


def test_dataframe_cutoffs_match_scalar_billing_cutoff(spark):
    run_date = date(2025, 1, 31)
    watermarks = [
        None,
        date(2019, 7, 1),
        date(2024, 12, 1),
        date(2025, 1, 1),
        date(2030, 1, 1),
    ]
    lakes_df = create_small_dataframe(
        spark, [(watermark,) for watermark in watermarks], struct(watermark=DATE)
    )
    for row in with_daily_cutoffs(lakes_df, run_date).collect():
        assert Cutoff(row.billing_cutoff, row.cutoff_mode) == billing_cutoff(
            run_date, row.watermark
        )
