"""Index hourly hold runs (UTC) consecutively across days, so runs in an interval can be counted by subtraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from duebell.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, floor_div

# The hours of the day at which the hold export runs.
HOLD_HOURS = range(8, 21)


def next_run(timestamp: Column | str) -> Column:
    """Return the index of the first run at or after ``timestamp``."""
    epoch_hour = -floor_div(-unix_micros(timestamp), MICROS_PER_HOUR)
    hours_since_first_run = greatest(
        pmod(epoch_hour, lit(24)) - HOLD_HOURS.start, lit(0)
    )
    return floor_div(epoch_hour, 24) * len(HOLD_HOURS) + least(
        hours_since_first_run, lit(len(HOLD_HOURS))
    )


def run_time(index_col: str) -> Column:
    """Return the scheduled timestamp for a run index."""
    hour = pmod(index_col, lit(len(HOLD_HOURS))) + HOLD_HOURS.start
    return timestamp_micros(
        floor_div(col(index_col), len(HOLD_HOURS)) * MICROS_PER_DAY
        + hour * MICROS_PER_HOUR
    )
