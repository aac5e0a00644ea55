"""Run configuration."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from hashlib import sha256


@dataclass(frozen=True)
class RunSettings:
    """Candidate selection criteria and audit metadata for a run.

    Attributes:
        as_of: The logical run time, in the register's local time. Always used instead of the
            system clock, so reruns and resumed runs are deterministic.
        window_days: Lookback window for recent dealings and new properties. ``None`` selects
            the full history.
        history_start: Dealings created or settled at or before this time are never selected.
        automatic_users: The ``create_user`` values that mark a property as created automatically.
        audit_user: Stored as ``update_user`` on every updated address.
        operator: The user who started the run, recorded in the run log.
    """

    as_of: datetime
    window_days: int | None = 90
    history_start: datetime = datetime(2011, 6, 1)
    automatic_users: tuple[str, ...] = ("ADAPTER",)
    audit_user: str = "PYTHON"
    operator: str = "unattended"

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is not None:
            raise ValueError(
                "as_of must carry no time zone, like the register's own times"
            )
        if self.window_days is not None and self.window_days < 1:
            raise ValueError("window_days must be positive, or None for all of history")

    @property
    def run_id(self) -> str:
        """The id that a run's outputs are stored under. Run ids sort chronologically."""
        return self.as_of.strftime("%Y%m%d_%H%M%S")

    @property
    def digest(self) -> str:
        """A short hash of the settings that affect the result: all fields except ``operator``."""
        return sha256(repr(replace(self, operator="")).encode()).hexdigest()[:16]

    @property
    def window_start(self) -> datetime | None:
        """The exclusive lower bound of the lookback window, or ``None`` if unbounded."""
        if self.window_days is None:
            return None
        return self.as_of - timedelta(days=self.window_days)
