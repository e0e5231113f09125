"""Fault injection helpers for failing a job at a specific step."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession


class SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing retries and error handlers."""


@contextmanager
def crash_at(owner: object, function: str, call: int = 1) -> Iterator[None]:
    """Inject a crash before call number ``call`` to ``owner.function`` and assert it is raised."""
    original = getattr(owner, function)
    call_counter = count(1)

    def crash_wrapper(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, function, crash_wrapper)
        yield


def make_rows_failing_once(spark: SparkSession, row_count: int) -> DataFrame:
    """Return a range DataFrame whose tasks fail their first attempt after yielding all rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")

    return spark.range(row_count, numPartitions=2).mapInArrow(
        fail_first_attempt, "id long"
    )
