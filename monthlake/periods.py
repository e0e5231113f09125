"""Calendar arithmetic on Python dates. A month is represented by its first day."""

from datetime import date, datetime, timedelta, timezone


def run_day(run_time: datetime) -> date:
    """Return the UTC date of ``run_time``."""
    return _to_utc(run_time).date()


def format_run_timestamp(run_time: datetime) -> str:
    """An instant as manifests and markers write it, such as 2025-06-15T18:00:00Z."""
    return _to_utc(run_time).strftime("%Y-%m-%dT%H:%M:%SZ")


def lookback_start_date(run_time: datetime, days: int) -> date:
    """Return the start date of a lookback window ending on the UTC date of ``run_time``."""
    return run_day(run_time) - timedelta(days=days)


def month_of(day: date, offset: int = 0) -> date:
    """Return the month containing ``day``, shifted by ``offset`` months."""
    year_offset, month_index = divmod(day.month - 1 + offset, 12)
    return date(day.year + year_offset, month_index + 1, 1)


def period_name(month: date) -> str:
    """Format a month as a yyyy-MM billing period."""
    return f"{month.year:04d}-{month.month:02d}"


def parse_period(name: str) -> date:
    """Parse a yyyy-MM billing period into the first day of that month."""
    return date.fromisoformat(f"{name}-01")


def _to_utc(timestamp: datetime) -> datetime:
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone, so its UTC day is unknown")
    return timestamp.astimezone(timezone.utc)
