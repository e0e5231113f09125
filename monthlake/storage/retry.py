"""Retries for writes that fail with transient errors, such as object store throttling."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class RetryPolicy:
    """Retry policy with linear backoff: the delay grows by ``pause_seconds`` after each failure."""

    attempts: int = 3
    pause_seconds: float = 2.0

    def __post_init__(self) -> None:
        if self.attempts < 1 or self.pause_seconds < 0:
            raise ValueError(
                "a write needs at least one attempt, and pauses cannot be negative"
            )

    def run(
        self,
        description: str,
        write_fn: Callable[[], Result],
        is_retryable: Callable[[Exception], bool] = lambda _: True,
    ) -> Result:
        """Call the idempotent ``write_fn``, retrying on errors that satisfy ``is_retryable``."""
        for attempt in range(1, self.attempts):
            try:
                return write_fn()
            except Exception as error:
                if not is_retryable(error):
                    raise
                log.warning(
                    "attempt %d at %s failed: %s",
                    attempt,
                    description,
                    describe_error(error),
                )
                time.sleep(attempt * self.pause_seconds)
        return write_fn()


def describe_error(error: BaseException) -> str:
    """Format an error for run summaries as its type and the first 120 characters of its message."""
    return f"{type(error).__name__}: {error!s:.120}"
