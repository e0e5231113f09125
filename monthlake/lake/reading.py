"""Run reports on a lake while a concurrent export may be overwriting its month partitions."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from monthlake.storage.retry import RetryPolicy
from monthlake.storage.scratch import materialize
from monthlake.storage.swaps import IncompleteTableError

# Spark error classes for a file deleted before and after query planning, respectively.
_MISSING_FILE_ERRORS = ("PATH_NOT_FOUND", "FILE_NOT_EXIST")


def materialize_with_retry(
    build_report: Callable[[], DataFrame], retry: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Materialize a report, retrying with a new query plan if a concurrent write makes it fail."""
    return retry.run(
        "the report",
        lambda: materialize(build_report(), "report"),
        _is_concurrent_write_error,
    )


def _is_concurrent_write_error(error: Exception) -> bool:
    return isinstance(error, IncompleteTableError) or any(
        name in str(error) for name in _MISSING_FILE_ERRORS
    )
