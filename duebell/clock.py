"""Logical run time and time zone.

Jobs never read the system clock or the session time zone, so past runs are reproducible in any environment.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds."""
    return (dt - EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


@dataclass(frozen=True)
class Clock:
    """A run's logical current time and the time zone that defines the library's calendar days."""

    now: datetime
    zone: str = "UTC"

    def __post_init__(self) -> None:
        if self.now.tzinfo is None:
            raise ValueError(
                "a clock needs an instant; use Clock.at for a wall-clock time"
            )

    @classmethod
    def at(cls, iso_string: str, zone: str = "UTC") -> Clock:
        """Create a clock from an ISO date or datetime, interpreted in ``zone`` unless it includes a UTC offset."""
        dt = datetime.fromisoformat(iso_string)
        return cls(dt.replace(tzinfo=dt.tzinfo or ZoneInfo(zone)).astimezone(UTC), zone)

    @property
    def local(self) -> datetime:
        """The run time in the library's time zone."""
        return self.now.astimezone(ZoneInfo(self.zone))

    def day(self, offset: int = 0) -> date:
        """Return the local run date shifted by ``offset`` days."""
        return self.local.date() + timedelta(days=offset)

    def at_hour(self, hour: int, offset: int = 0) -> Clock:
        """Return a clock set to the start of local ``hour``, ``offset`` calendar days from the run date."""
        dt = datetime.combine(self.day(offset), time(hour), ZoneInfo(self.zone))
        return Clock(dt.astimezone(UTC), self.zone)

    def midnight(self, offset: int = 0) -> datetime:
        """Return the start of the local day ``offset`` calendar days from the run date, as a UTC datetime."""
        return self.at_hour(0, offset).now
