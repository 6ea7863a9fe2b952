"""Default timestamp for runs without an explicit `as_of`.

Each query or job reads the clock once and passes the value down, so a run that crosses midnight uses a single date.
"""

from __future__ import annotations

from datetime import datetime

_pinned: datetime | None = None


def now() -> datetime:
    """Return the frozen time if set, otherwise the system's local time."""
    return _pinned or datetime.now().replace(microsecond=0)


def freeze_time(timestamp: datetime | None) -> None:
    """Freeze this process's clock at `timestamp` to work on a snapshot of the tables. Pass None to unfreeze it."""
    global _pinned
    _pinned = timestamp
