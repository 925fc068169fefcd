"""Row-by-row builder for small library test datasets. All names, numbers and addresses are synthetic."""

from __future__ import annotations

from decimal import Decimal
from functools import cache
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duebell import Tables
from duebell.operators.patrons import CHANNEL_SETTING, MOBILE_SETTING
from duebell.sources.schemas import SCHEMAS
from tests.support import at

NOW = at("2024-01-15 11:00")
UNION = 1
NORTH = 2
SYSTEM = 3
BRANCH = 10
WEST = 4
HOLD_HEADER = "TITLE|HOLD AVAILABLE DATE|ITEM BARCODE|PATRON BARCODE|PICKUP LOCATION|HOLD PICKUP DATE\n"

ON_SHELF_FIELDS = {
    "capture_time": at("2024-01-14 09:00"),
    "shelf_time": at("2024-01-14 10:00"),
    "shelf_expire_time": at("2024-01-21 10:00"),
}


@cache
def arrow_schema(table: str) -> pa.Schema:
    """Convert a table's declared schema to Arrow. Requires an active Spark session."""
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))


def marc(title: str, author: str | None = None) -> str:
    """Build a minimal MARC XML catalogue record."""
    fields = {"100": author, "245": title}
    body = "".join(
        f'<field tag="{tag}"><sub code="a">{text}</sub></field>'
        for tag, text in fields.items()
        if text
    )
    return f"<record>{body}</record>"


class Library:
    """Test data builder seeded with a union, two districts (NORTH and WEST), and a system and branch under NORTH.

    Unless noted otherwise, builder methods add a default row, apply keyword overrides and return the row's id.
    """

    def __init__(self) -> None:
        self.rows: dict[str, list[dict]] = {name: [] for name in SCHEMAS}
        self._ids = count(100)
        self.unit(id=UNION, parent_ou=None, shortname="UNION")
        self.unit(id=NORTH, parent_ou=UNION, shortname="North")
        self.unit(id=WEST, parent_ou=UNION, shortname="WEST")
        self.unit(id=SYSTEM, parent_ou=NORTH, shortname="SYS")
        self.unit(id=BRANCH, parent_ou=SYSTEM, shortname="BR", limits=["10.00"])

    def add(self, table: str, **row) -> int:
        """Append a row, generating an id for the table's first column if it is omitted."""
        key = SCHEMAS[table].split()[0]
        self.rows[table].append({key: next(self._ids), **row})
        return self.rows[table][-1][key]

    def unit(self, limits=(), **row) -> int:
        thresholds = [{"penalty": 1, "threshold": Decimal(limit)} for limit in limits]
        defaults = {
            "parent_ou": SYSTEM,
            "shortname": "X",
            "name": "Elm Library",
            "thresholds": thresholds,
        }
        return self.add("org_unit", **defaults | row)

    def patron(self, mobile="(203) 555-0100", channels="email:sms", **row) -> int:
        defaults = {
            "barcode": f"0{next(self._ids)}",
            "home_ou": BRANCH,
            "locale": "en-US",
            "deleted": False,
        }
        usr = self.add("patron", **defaults | row)
        self.add("usr_setting", usr=usr, name=MOBILE_SETTING, value=mobile)
        self.add("usr_setting", usr=usr, name=CHANNEL_SETTING, value=channels)
        return usr

    def call_number(self, title="A Title", **record) -> int:
        record_id = self.add(
            "record_entry",
            **{"marc": marc("A Title"), "simple_record": {"title": title}} | record,
        )
        return self.add(
            "call_number", record=record_id, label="FIC ABC", owning_lib=BRANCH
        )

    def copy(self, title="A Title", **row) -> int:
        defaults = {"barcode": f"I{next(self._ids)}", "location": "Stacks"}
        return self.add(
            "item_copy",
            **defaults
            | {"call_number": row.get("call_number") or self.call_number(title)}
            | row,
        )

    def loan(self, renew=(True,), **row) -> int:
        """Add an open loan due the day after ``NOW``, with ``renew`` as its renewal policy results."""
        foreign_keys = {
            "usr": row.get("usr") or self.patron(),
            "target_copy": row.get("target_copy") or self.copy(),
        }
        timestamps = {
            "xact_start": at("2024-01-02 12:00"),
            "due_date": at("2024-01-16 12:00"),
        }
        row = (
            foreign_keys
            | timestamps
            | {"circ_lib": BRANCH, "renewal_remaining": 2}
            | row
        )
        self.answers("renew", row["target_copy"], row["usr"], row["circ_lib"], renew)
        return self.add("circulation", **row)

    def debt(self, usr: int, amount: str) -> int:
        """Add a returned loan with an outstanding balance."""
        return self.loan(
            usr=usr, checkin_time=at("2024-01-10 12:00"), balance_owed=Decimal(amount)
        )

    def hold(self, mapped_to=(), permit=(True,), **row) -> int:
        """Add a pending hold, with ``permit`` policy results for its current copy and each copy in ``mapped_to``."""
        usr = row.get("usr") or self.patron()
        libraries = {"request_lib": BRANCH, "pickup_lib": BRANCH}
        row = (
            {"usr": usr, "requestor": usr, "request_time": at("2024-01-03 12:00")}
            | libraries
            | row
        )
        hold_id = self.add("hold_request", **row)
        for copy_id in mapped_to:
            self.add("hold_copy_map", hold=hold_id, target_copy=copy_id)
        for copy_id in {*mapped_to, row.get("current_copy")} - {None}:
            self.answers("permit", copy_id, usr, row["pickup_lib"], permit)
        return hold_id

    def ready_hold(self, title="A Title", **row) -> int:
        return self.hold(**{"current_copy": self.copy(title)} | ON_SHELF_FIELDS | row)

    def answers(
        self, test_name: str, copy_id: int, usr: int, lib: int, results
    ) -> None:
        for seq, success in enumerate(results, start=1):
            self.add(
                "policy_result",
                copy_id=copy_id,
                usr=usr,
                lib=lib,
                test_name=test_name,
                seq=seq,
                success=success,
            )

    def event(self, kind: str, timestamp: str, **row) -> dict:
        """Add a queued event and return the full row so it can be used as streaming input."""
        self.add(
            "trigger_event",
            **{"kind": kind, "event_time": at(timestamp), "received_at": at(timestamp)}
            | row,
        )
        return self.rows["trigger_event"][-1]

    def run(self, timestamp: str, **row) -> dict:
        """Add a run log entry for a successful hold export and return the full row."""
        site = {
            "prefix": "site",
            "extract_type": "hold_notice",
            "librarynames": "NORTH",
            "include_descendants": True,
        }
        run_times = {"started_at": at(timestamp), "finished_at": at(timestamp)}
        self.add(
            "run_log",
            **site
            | run_times
            | {"dry_run": False, "row_count": 10, "file_name": timestamp}
            | row,
        )
        return self.rows["run_log"][-1]

    def write(self, folder: Path) -> str:
        """Write the tables as a Parquet snapshot and return its path."""
        folder.mkdir(exist_ok=True)
        for name, rows in self.rows.items():
            write_rows(folder / f"{name}.parquet", name, rows)
        return str(folder)

    def tables(self, spark: SparkSession) -> Tables:
        """Return a ``Tables`` instance backed by in-memory data."""
        arrow_tables = {
            name: pa.Table.from_pylist(rows, arrow_schema(name))
            for name, rows in self.rows.items()
        }
        return Tables(
            spark, lambda name: spark.createDataFrame(arrow_tables[name], SCHEMAS[name])
        )


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the table's schema."""
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema(table)), path)
