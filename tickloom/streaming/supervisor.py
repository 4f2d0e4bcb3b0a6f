"""Run multiple streaming services concurrently in one Spark application."""

import logging
import threading
import time
from collections.abc import Callable, Iterable
from datetime import timedelta
from types import TracebackType

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import MINUTE
from tickloom.streaming.service import (
    DEFAULT_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    Service,
    Trigger,
)

log = logging.getLogger(__name__)

_POLL_SECONDS = 0.1


class ServicesFailedError(RuntimeError):
    """Raised when one or more services fail. `failures` maps service names to their exceptions."""

    def __init__(self, failures: dict[str, Exception]):
        super().__init__(
            "; ".join(f"{name}: {error}" for name, error in failures.items())
        )
        self.failures = failures


class Supervisor:
    """Context manager that runs streaming services and stops them all on exit.

    A service failure is logged without affecting the others, and `ServicesFailedError` is raised
    on exit. An in-flight batch gets up to `grace_period` to finish before its service is stopped.
    """

    def __init__(self, spark: SparkSession, grace_period: timedelta = MINUTE):
        self._spark = spark
        self._grace = grace_period
        self._running: dict[str, StreamingQuery] = {}
        self._failures: dict[str, Exception] = {}

    def __enter__(self) -> "Supervisor":
        return self

    def __exit__(
        self,
        error_type: type[BaseException] | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        self._for_each(self._stop)
        if self._failures and error is None:
            raise ServicesFailedError(self._failures)

    def start(
        self, services: Iterable[Service], trigger: Trigger = DEFAULT_TRIGGER
    ) -> None:
        for service in services:
            try:
                self._running[service.name] = service.start(self._spark, trigger)
            except Exception as error:
                self._record_failure(service.name, error)

    def catch_up(self, services: Iterable[Service]) -> None:
        """Run `services` until each has processed the backlog available when it started."""
        self.start(services, AVAILABLE_NOW_TRIGGER)
        self._for_each(StreamingQuery.awaitTermination)

    def drain(self) -> None:
        """Wait for each service to become idle, in start order. Input must have stopped arriving."""
        self._for_each(_await_idle)

    def wait(self, stop: threading.Event) -> None:
        """Wait until `stop` is set or every service has failed."""
        while self._running and not stop.wait(_POLL_SECONDS):
            self._for_each(lambda query: query.awaitTermination(_POLL_SECONDS))

    def _stop(self, query: StreamingQuery) -> None:
        deadline = time.monotonic() + self._grace.total_seconds()
        initial_timestamp = _get_last_progress_timestamp(query)
        while (
            query.isActive
            and query.status["isDataAvailable"]
            and time.monotonic() < deadline
        ):
            if _get_last_progress_timestamp(query) != initial_timestamp:
                break
            time.sleep(_POLL_SECONDS)
        error = query.exception()
        query.stop()
        if error:
            raise error

    def _for_each(self, action: Callable[[StreamingQuery], object]) -> None:
        for name, query in list(self._running.items()):
            try:
                action(query)
            except StreamingQueryException as error:
                self._record_failure(name, error)

    def _record_failure(self, name: str, error: Exception) -> None:
        log.error("%s failed: %s", name, error)
        self._failures[name] = error
        self._running.pop(name, None)


def _await_idle(query: StreamingQuery) -> None:
    # Wait twice: the first call can return on a source poll begun before the latest input arrived.
    for _ in range(2):
        query.processAllAvailable()


def _get_last_progress_timestamp(query: StreamingQuery) -> str | None:
    """Return the start time of the last completed batch, or None if there is no progress yet."""
    progress = query.lastProgress
    return progress.timestamp if progress else None
