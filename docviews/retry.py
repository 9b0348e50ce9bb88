"""Retries with backoff for connection outages, which can outlast Spark's immediate task retries."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import TypeVar

Result = TypeVar("Result")


def is_connection_error(error: Exception) -> bool:
    """Return whether a Python client error indicates a refused, reset or broken connection."""
    return isinstance(error, ConnectionError)


@dataclass(frozen=True)
class ExponentialBackoff:
    """Retry policy whose delay, in seconds, doubles up to a cap. Attempts are unlimited unless ``attempts`` is set."""

    first_wait: float = 0.2
    longest_wait: float = 10.0
    attempts: int | None = None
    sleep: Callable[[float], None] = time.sleep

    def waits(self) -> Iterator[float]:
        """Yield the delays between successive attempts, indefinitely."""
        delay = self.first_wait
        while True:
            yield delay
            delay = min(2 * delay, self.longest_wait)

    def run(
        self,
        action: Callable[[], Result],
        is_transient: Callable[[Exception], bool] = is_connection_error,
    ) -> Result:
        """Retry an action until it succeeds, raises a non-transient error or runs out of attempts."""
        for attempt, delay in enumerate(self.waits(), 1):
            try:
                return action()
            except Exception as error:
                if attempt == self.attempts or not is_transient(error):
                    raise
                logging.getLogger(__name__).warning(
                    "Connection lost on attempt %d; waiting %.1f s.", attempt, delay
                )
            self.sleep(delay)
