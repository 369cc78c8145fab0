"""Calling a slow and unreliable service from inside tasks: side by side, within a rate limit, and with backoff."""

import math
import random
import sys
import threading
import time
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import cloudpickle

# This module travels with the tasks, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LONGEST_BACKOFF_SECONDS = 60.0

# What a call gave, and the error of its last attempt if it never succeeded.
CallOutcome = tuple[str | None, str | None]


@dataclass(frozen=True)
class RateLimitConfig:
    """How hard a service is pressed. With over one of ``calls_per_task`` at once, it must be safe to call from threads.

    ``calls_per_second`` holds for the whole cluster, and counts repeated attempts too. A call that raises is given up
    after so many ``attempts``. Before each further one it waits between once and twice ``backoff_seconds``, which
    doubles every time, or as long as the error's ``retry_after`` attribute asks.
    """

    calls_per_task: int = 1
    calls_per_second: float = math.inf
    attempts: int = 1
    backoff_seconds: float = 1.0

    def __post_init__(self):
        if (
            min(self.calls_per_task, self.attempts) < 1
            or self.calls_per_second <= 0
            or self.backoff_seconds < 0
        ):
            raise ValueError(f"No call can be made at {self}")


class TaskRateLimiter:
    """One task's share of a pace. Time is cut into slots of one call each, which the ``lanes`` own in turn.

    Slots are counted from the epoch, so tasks need no contact, and one that takes over a lane cannot cause a burst.
    """

    def __init__(self, pace: RateLimitConfig, number: int, lanes: int):
        self.pace = pace
        self._period = lanes / pace.calls_per_second
        self._phase = number / pace.calls_per_second
        self._last_slot = 0
        self._lock = threading.Lock()

    def call_all(self, service: Callable, requests: Iterable) -> list[CallOutcome]:
        """The outcome for each request, in order. A request that has got its answer is never sent again."""
        with ThreadPoolExecutor(self.pace.calls_per_task) as threads:
            return list(
                threads.map(lambda request: self._call(service, request), requests)
            )

    def _call(self, service: Callable, request: object) -> CallOutcome:
        backoff = self.pace.backoff_seconds
        for attempts_left in reversed(range(self.pace.attempts)):
            self._wait_for_a_slot()
            try:
                return service(request), None
            except Exception as error:
                if not attempts_left:
                    return None, f"{type(error).__name__}: {error}"
                asked = getattr(error, "retry_after", None)
                time.sleep(
                    max(
                        random.uniform(backoff, 2 * backoff),
                        asked if isinstance(asked, int | float) else 0,
                    )
                )
                backoff = min(2 * backoff, _LONGEST_BACKOFF_SECONDS)

    def _wait_for_a_slot(self) -> None:
        if self._period:
            with self._lock:
                slot = self._last_slot = max(
                    self._last_slot + 1,
                    math.ceil((time.time() - self._phase) / self._period),
                )
            time.sleep(max(0.0, slot * self._period + self._phase - time.time()))
