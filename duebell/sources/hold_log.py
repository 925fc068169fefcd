"""Full version history of holds, partitioned so that an hourly run scans only the last few days."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, posexplode, unix_micros, when

from duebell.clock import from_micros, to_micros
from duebell.functions.times import instant, local_date
from duebell.operators.holds import is_awaiting_pickup, is_ready, latest_versions
from duebell.operators.joins import (
    distinct_keys,
    bloom_semi_join,
    lookup_join,
    with_match_flag,
)
from duebell.sources.stored import StoredTable

VERSION_SCHEMA = """
    hold_id bigint, event_time timestamp, event_id bigint, usr bigint, pickup_lib bigint, current_copy bigint,
    capture_time timestamp, shelf_time timestamp, shelf_expire_time timestamp, fulfillment_time timestamp,
    cancel_time timestamp"""
SCHEMA = f"{VERSION_SCHEMA}, last_day date"
# Longer than a typical pickup period, so that only outlier holds trigger a checkpoint (see carry_forward).
LOOK_BACK = timedelta(days=21)
# Spark lists up to this many directories on the driver without launching a job.
FOLDER_COUNT_THRESHOLD = 32


class HoldLog(StoredTable):
    """Hold versions partitioned by ``last_day``: the UTC event date or, if later, the end of an open pickup period.

    A version that is ready at a given time is therefore in that day's partition or a later one, as is every version
    after that time. A run scans back to the oldest ready version to check whether it has been superseded. No history is
    deleted, so point-in-time queries for earlier times still work.

    A single pickup period ending years ahead would widen the scan for every run. To avoid this, ``carry_forward``
    checkpoints the latest version of each shelved hold at a *horizon*, and rows appended afterwards go to that day's
    partition or a later one. Runs from the horizon onwards never need older partitions for those holds.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark, path, SCHEMA, partition_by=["last_day"], sort_by=["event_time"]
        )
        self.carried = StoredTable(spark, f"{path}/_carried", VERSION_SCHEMA)

    def horizon(self) -> datetime | None:
        """Return the timestamp of the latest checkpoint, or None if there is none."""
        live_versions = self.carried.folder.live()
        return from_micros(int(live_versions[-1].label)) if live_versions else None

    def append(self, rows: DataFrame, label: str = "rows") -> None:
        """Append hold versions, which may be out of order or contain duplicates."""
        partition_time = greatest(
            "event_time", when(is_awaiting_pickup(), col("shelf_expire_time"))
        )
        if horizon := self.horizon():
            partition_time = greatest(partition_time, instant(horizon))
        super().append(rows.withColumn("last_day", local_date(partition_time)), label)

    def _from_day_of(self, start: datetime) -> DataFrame:
        """Read partitions from the day of ``start``. Paths are prefiltered, as Spark lists all files before pruning."""
        start_date = f"{start.astimezone(UTC).date()}"
        scan_paths = []
        for version in self.folder.live():
            partitions = self.folder.files.glob(f"{version.path}/last_day=*")
            # Years after 9999 are written with a leading sign, which sorts before the digits.
            matching = [
                path
                for path in partitions
                if not "0" <= path.rsplit("=", 1)[1] < start_date
            ]
            scan_paths += (
                [version.path]
                if matching and len(partitions) <= FOLDER_COUNT_THRESHOLD
                else matching
            )
        return (
            self._scan(scan_paths)
            .select(*self._columns)
            .where(f"last_day >= DATE '{start_date}'")
        )

    def shelved(self, start: datetime, end: datetime) -> DataFrame:
        """Return the versions that, unless superseded, are ready at some time between ``start`` and ``end``."""
        versions = self._from_day_of(start).where(col("event_time") <= instant(end))
        return versions.where(is_ready(instant(start), until=instant(end)))

    def _horizon_by(self, as_of: datetime) -> datetime | None:
        horizon = self.horizon()
        return horizon if horizon and horizon <= as_of else None

    def _needed_since(self, shelved: DataFrame, as_of: datetime) -> datetime | None:
        """Return how far back a run at ``as_of`` must scan for versions superseding ``shelved``; None if empty."""
        scan_start = col("event_time")
        if horizon := self._horizon_by(as_of):
            shelved = with_match_flag(
                shelved, self.carried.read(), "hold_id", "carried"
            )
            scan_start = greatest(scan_start, when(col("carried"), instant(horizon)))
        earliest_micros = shelved.agg(F.min(unix_micros(scan_start))).first()[0]
        return None if earliest_micros is None else from_micros(earliest_micros)

    def deciding(self, start: datetime, end: datetime) -> DataFrame:
        """Return a superset of the ``shelved`` versions and those superseding them between ``start`` and ``end``."""
        shelved = self.shelved(start, end)
        if (scan_start := self._needed_since(shelved, start)) is None:
            return shelved
        recent = self._from_day_of(scan_start).where(col("event_time") <= instant(end))
        if self._horizon_by(start):
            recent = recent.unionByName(self.carried.read(), allowMissingColumns=True)
        else:
            recent = recent.where(col("event_time") >= instant(scan_start))
        return bloom_semi_join(recent, shelved, "hold_id")

    def carry_forward(self, as_of: datetime, look_back: timedelta = LOOK_BACK) -> None:
        """Checkpoint shelved holds at ``as_of`` if a run at that time would scan back further than ``look_back``.

        Query results are unaffected. The horizon and its versions are committed in a single write, which must not run
        concurrently with an append.
        """
        if (self.horizon() or as_of) > as_of:
            return
        shelved = self.shelved(as_of, as_of)
        if (self._needed_since(shelved, as_of) or as_of) < as_of - look_back:
            versions = lookup_join(
                self.deciding(as_of, as_of),
                distinct_keys(shelved, "hold_id"),
                "hold_id",
                "left_semi",
            )
            self.carried.replace(latest_versions(versions), str(to_micros(as_of)))

    def states_at(self, run_times: Sequence[datetime]) -> DataFrame:
        """Return the latest version of each ready hold as of ``now``, per ``run`` (an index into ``run_times``).

        Holds that were ready at an earlier run time are included too. The result may contain a few extra rows, which
        are never ready and may be stale.
        """
        runs = posexplode(array(*map(instant, run_times))).alias("run", "now")
        versions = (
            self.deciding(min(run_times), max(run_times))
            .select("*", runs)
            .where("event_time <= now")
        )
        return latest_versions(versions, per=("run", "now"))

    def ready_at(self, run_times: Sequence[datetime]) -> DataFrame:
        """Return the holds whose latest version is ready as of each ``run`` (an index into ``run_times``)."""
        return self.states_at(run_times).where(is_ready(col("now")))

    def drop(self) -> None:
        """Retire every version of the log and its checkpoint."""
        self.carried.drop()
        super().drop()
