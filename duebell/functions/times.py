"""Date and duration expressions.

All calculations use epoch microseconds, so results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_format,
    date_from_unix_date,
    expr,
    format_string,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

from duebell.clock import Clock, to_micros

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def instant(moment: datetime) -> Column:
    """Return a timestamp literal that supports predicate pushdown."""
    return expr(f"timestamp_micros({to_micros(moment)})")


def day_offset(clock: Clock, days: int = 0) -> Column:
    """Return a date literal ``days`` calendar days from the clock's local date."""
    return expr(f"DATE '{clock.day(days).isoformat()}'")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def _to_local_micros(timestamp: Column | str, zone: str) -> Column:
    return unix_micros(
        timestamp if zone == "UTC" else from_utc_timestamp(timestamp, zone)
    )


def local_date(timestamp: Column | str, zone: str = "UTC") -> Column:
    """Return the date of a timestamp in ``zone``."""
    return date_from_unix_date(
        floor_div(_to_local_micros(timestamp, zone), MICROS_PER_DAY).cast("int")
    )


def local_month(timestamp: Column | str, zone: str = "UTC") -> Column:
    """Return the first day of a timestamp's month in ``zone``."""
    return trunc(local_date(timestamp, zone), "month")


def local_hour(timestamp: Column | str, zone: str = "UTC") -> Column:
    """Return the hour (0-23) of a timestamp in ``zone``."""
    return floor_div(
        pmod(_to_local_micros(timestamp, zone), lit(MICROS_PER_DAY)), MICROS_PER_HOUR
    ).cast("int")


def hour_start(timestamp: Column | str, zone: str = "UTC") -> Column:
    """Truncate a timestamp to the start of its hour in ``zone``."""
    return timestamp_micros(
        unix_micros(timestamp)
        - pmod(_to_local_micros(timestamp, zone), lit(MICROS_PER_HOUR))
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds elapsed from ``start`` to ``end``, rounding down after subtracting."""
    return floor_div(micros_between(start, end), MICROS_PER_SECOND)


def elapsed_hms(seconds: Column) -> Column:
    """Format whole seconds as ``HH:MM:SS`` without wrapping at 24 hours; return null for null or negative input."""
    fields = floor_div(seconds, 3600), floor_div(seconds % 3600, 60), seconds % 60
    return when(seconds >= 0, format_string("%02d:%02d:%02d", *fields))


def mail_date(timestamp: Column | str) -> Column:
    """An instant as a mail ``Date`` header, like ``Fri, 05 Jan 2024 09:07:03 -0000``."""
    second_of_day = floor_div(
        pmod(unix_micros(timestamp), lit(MICROS_PER_DAY)), MICROS_PER_SECOND
    )
    formatted_date = date_format(local_date(timestamp), "EEE, dd MMM yyyy ")
    return concat(formatted_date, elapsed_hms(second_of_day), lit(" -0000"))
