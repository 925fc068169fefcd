"""Definitions of the four vendor extracts: file names, layouts, delivery directories and schedules."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import asc, asc_nulls_last

from duebell.clock import Clock
from duebell.functions.hold_runs import HOLD_HOURS
from duebell.sources.delimited import Layout


@dataclass(frozen=True)
class Extract:
    """An extract definition. ``kind`` is used in file names, and ``extract_type`` in the run log and history."""

    kind: str
    extract_type: str
    folder: str
    columns: tuple[str, ...]
    id_column: str
    sort_column: str
    hours: tuple[int, ...]
    archives_kept: int = 1
    stamp: str = "%Y-%m-%d"
    header_space: str = "_"

    def file_name(self, prefix: str, clock: Clock, compress: bool = False) -> str:
        """Return the output file name for a run."""
        return f"{prefix}_{self.kind}_{clock.local:{self.stamp}}.txt{'.gz' if compress else ''}"

    def owns(self, prefix: str, file_name: str) -> bool:
        """Return whether a file name matches this extract type and the site prefix."""
        return bool(
            re.fullmatch(
                rf"{re.escape(prefix)}_{self.kind}_[0-9_-]+\.txt(\.gz)?", file_name
            )
        )

    def layout(
        self, compress: bool = False, truncate_timestamps: bool = True
    ) -> Layout:
        """Return the output file layout."""
        return Layout(self.columns, self.header_space, compress, truncate_timestamps)

    def order(self) -> list[Column]:
        """Return the sort keys. The id breaks ties, so reruns produce byte-identical output."""
        return [asc_nulls_last(self.sort_column), asc(self.id_column)]


# File names, directories and columns must match what the vendor expects.
NOTICE_PREFS = Extract(
    kind="notice_prefs",
    extract_type="notice_prefs",
    folder="text_patrons",
    columns=("patron_phone_number", "patron_barcode", "patron_language"),
    id_column="usr",
    sort_column="patron_barcode",
    hours=(1,),
)
COURTESY = Extract(
    kind="courtesy",
    extract_type="courtesy_notice",
    folder="Renew",
    columns=(
        "patron_barcode",
        "item_barcode",
        "title",
        "duedate",
        "fines_owed",
        "hold_count",
        "times_renewed",
        "max_renewal",
        "renewal_remaining",
    ),
    id_column="circ_id",
    sort_column="duedate",
    hours=(11,),
)
OVERDUE = Extract(
    kind="overdue",
    extract_type="overdue_notice",
    folder="Overdue",
    columns=(
        "patron_barcode",
        "item_barcode",
        "title",
        "overdue_date",
        "times_renewed",
        "max_renewal",
    ),
    id_column="circ_id",
    sort_column="due_date",
    hours=(11,),
)
HOLD = Extract(
    kind="hold",
    extract_type="hold_notice",
    folder="Holds",
    columns=(
        "title",
        "hold_available_date",
        "item_barcode",
        "patron_barcode",
        "pickup_location",
        "hold_pickup_date",
    ),
    id_column="hold_id",
    sort_column="shelf_time",
    hours=tuple(HOLD_HOURS),
    archives_kept=3,
    stamp="%Y-%m-%d_%H%M",
    header_space=" ",
)

EXTRACTS = {
    extract.kind: extract for extract in (NOTICE_PREFS, COURTESY, OVERDUE, HOLD)
}


def get_daily_schedule(clock: Clock) -> list[tuple[Extract, Clock]]:
    """Return the runs scheduled for the clock's date in chronological order."""
    runs = [
        (extract, clock.at_hour(hour))
        for extract in EXTRACTS.values()
        for hour in extract.hours
    ]
    return sorted(runs, key=lambda run: run[1].now)
