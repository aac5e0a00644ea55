"""Global rate limiting across connections, and exponential backoff for failed requests.

Connections run on different executors and cannot coordinate directly. Instead, they share the rate
limit through time slots assigned round-robin. Slots are aligned to a fixed epoch, so the limit also
holds across waves, restarts and task retries.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from time import sleep
from typing import Protocol

EPOCH = datetime(1970, 1, 1)


class Clock(Protocol):
    """A time source that uses naive UTC datetimes."""

    def now(self) -> datetime:
        """Return the current time."""

    def wait_until(self, time: datetime) -> None:
        """Block until at least ``time``."""


class SystemClock:
    """The system wall clock. Executor clocks are assumed to be synchronized."""

    def now(self) -> datetime:
        """Return the current time."""
        return datetime.now(UTC).replace(tzinfo=None)

    def wait_until(self, time: datetime) -> None:
        """Sleep until ``time``."""
        while (remaining_seconds := (time - self.now()).total_seconds()) > 0:
            sleep(remaining_seconds)


@dataclass
class InstantClock:
    """A simulated clock that never sleeps, for replaying a job against recorded responses."""

    time: datetime = EPOCH

    def now(self) -> datetime:
        """Return the current simulated time."""
        return self.time

    def wait_until(self, time: datetime) -> None:
        """Advance the clock to ``time`` if it is in the future."""
        self.time = max(self.time, time)


@dataclass(frozen=True)
class RateLimit:
    """A limit of ``requests`` per sliding ``window``, across all connections and including retries.

    A connection that wakes more than ``lateness`` after its slot skips that slot. Slots are spread
    over ``window + lateness``, so that late requests cannot push a window over the limit.
    """

    requests: int = 30
    window: timedelta = timedelta(minutes=1)
    lateness: timedelta = timedelta(milliseconds=300)

    def __post_init__(self) -> None:
        if self.requests < 1 or min(self.window, self.lateness) <= timedelta():
            raise ValueError(
                "the requests, the window and the lateness must be positive"
            )

    def wait_for_turn(
        self, clock: Clock, connection_index: int, num_connections: int, after: datetime
    ) -> datetime:
        """Wait for the connection's next slot later than ``after`` and return the current time."""
        interval = (self.window + self.lateness) / self.requests
        while True:
            earliest = max(clock.now(), after + timedelta.resolution)
            slot = earliest + (EPOCH + connection_index * interval - earliest) % (
                num_connections * interval
            )
            clock.wait_until(slot)
            if (now := clock.now()) - slot <= self.lateness:
                return now


@dataclass(frozen=True)
class Backoff:
    """An exponential backoff policy for retrying failed requests.

    Attributes:
        attempts: Maximum number of attempts. The default delays total 17 minutes.
        unit: Base delay. After its nth failure, a request waits ``unit * 2**n``.
        patience: Maximum single delay. A request that would have to wait longer is not retried.
    """

    attempts: int = 10
    unit: timedelta = timedelta(seconds=1)
    patience: timedelta = timedelta(hours=1)

    def wait(self, num_failures: int, retry_after: float | None) -> timedelta | None:
        """Return the delay before the next attempt, or ``None`` if there should be no retry.

        The delay is at least the ``retry_after`` seconds requested by the service.
        """
        delay_seconds = max(
            self.unit.total_seconds() * 2**num_failures, retry_after or 0
        )
        if (
            num_failures >= self.attempts
            or delay_seconds > self.patience.total_seconds()
        ):
            return None
        return timedelta(seconds=delay_seconds)
