"""Streaming jobs that build hold notices from hold versions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, lit

from duebell.clock import Clock
from duebell.defaults import FILE_PREFIX, SNAPSHOT_CLOCK
from duebell.extractor import sort_for_export
from duebell.extracts import HOLD
from duebell.functions.times import local_date
from duebell.operators.holds import (
    VERSION_STATE,
    hold_versions,
    is_ready,
    version_struct,
    not_ready_reason,
)
from duebell.operators.patrons import join_subscribers, with_stored_subscribers
from duebell.plans.notices import build_hold_notices
from duebell.session import materialize, run_concurrently
from duebell.sources.archive import SnapshotStore
from duebell.sources.hold_log import HoldLog
from duebell.sources.stored import VERSIONS_BEFORE_COMPACTION, StoredTable
from duebell.sources.tables import Source, Tables, open_tables
from duebell.streaming.runner import TableReplay, StreamJob

VERSION_COLUMNS = ("event_id", "kind", "event_time", "hold_id", *VERSION_STATE)
DAILY_SNAPSHOT_TIMES = tuple(SNAPSHOT_CLOCK.at_hour(hour) for hour in HOLD.hours)
EVENING_SNAPSHOT_TIMES = DAILY_SNAPSHOT_TIMES[-3:]


class HoldSnapshotPublisher:
    """Publishes the full hold snapshot from a stream of events.

    A hold can expire without an event, so notices cannot be derived row by row. The stream only appends
    versions to a ``HoldLog``; each run then computes the snapshot as of its own clock, even an earlier one.
    """

    def __init__(
        self, events: DataFrame, tables: Tables, folder: str, prefix: str = FILE_PREFIX
    ) -> None:
        versions = hold_versions(events)
        self.tables = tables
        self.prefix = prefix
        self.versions = HoldLog(tables.spark, f"{folder}/versions")
        self.deliveries = SnapshotStore(tables.spark, f"{folder}/{HOLD.folder}")
        self.job = StreamJob(versions, "append", folder, self.versions, self._store)

    def _store(self, versions: DataFrame, batch_label: str) -> None:
        self.versions.append(versions, batch_label)
        self.versions.compact(VERSIONS_BEFORE_COMPACTION)

    def run(self, *clocks: Clock) -> DataFrame:
        """Process any available events, publish a snapshot per clock and return the last snapshot's rows.

        The clocks must share a time zone. Their notices are joined and sorted together.
        """
        (time_zone,) = {clock.zone for clock in clocks}
        self.job.catch_up()
        run_times = [clock.now for clock in clocks]
        self.versions.carry_forward(min(run_times))
        ready_holds = self.versions.ready_at(run_times)
        notices = sort_for_export(
            HOLD, build_hold_notices(ready_holds, self.tables, time_zone, "run")
        )
        files = {
            HOLD.file_name(self.prefix, clock): notices.where(f"run = {run}")
            for run, clock in enumerate(clocks)
        }
        publish_tasks = (
            partial(self.deliveries.publish, name, df, HOLD.layout())
            for name, df in files.items()
        )
        for future in run_concurrently(self.tables.spark, publish_tasks):
            future.result()
        return files[HOLD.file_name(self.prefix, clocks[-1])].select(
            HOLD.id_column, *HOLD.columns
        )

    def withdrawals(self, *clocks: Clock) -> DataFrame:
        """Return notices present in one run but missing from the next, based on the events ingested so far.

        Each row has the notice's last barcodes and pickup library, the time of the run that omits it, and a
        ``reason``: the result of ``not_ready_reason``, or ``unreachable`` if the hold now references a patron, copy or
        library that is ineligible for notices. Like ``run``, this does not scan the log's older days.
        """
        states = materialize(
            self.versions.states_at(sorted({clock.now for clock in clocks})),
            "hold-states",
        )
        notices = build_hold_notices(
            states.where(is_ready(col("now"))), self.tables, clocks[0].zone, "run"
        )
        columns = "hold_id", "patron_barcode", "item_barcode", "pickup_location"
        # A hold has at most one row per run here.
        next_notice = lead("run").over(Window.partitionBy("hold_id").orderBy("run"))
        withdrawn = notices.select(
            *columns,
            (col("run") + 1).alias("next_run"),
            next_notice.alias("next_notice"),
        )
        withdrawn = withdrawn.where("NOT next_notice <=> next_run").withColumnRenamed(
            "next_run", "run"
        )
        reason = coalesce(not_ready_reason(col("now")), lit("unreachable")).alias(
            "reason"
        )
        return withdrawn.join(states, ["hold_id", "run"]).select(
            *columns, col("now").alias("withdrawn_at"), reason
        )


def hold_notice_feed(
    spark: SparkSession,
    source: Source,
    *,
    runs: Sequence[Clock] = EVENING_SNAPSHOT_TIMES,
    folder: str | None = None,
) -> DataFrame:
    """Replay the event queue through a ``HoldSnapshotPublisher``, publish each run's snapshot and return the last."""
    tables = open_tables(spark, source)
    replay = TableReplay(tables, "trigger_event", VERSION_COLUMNS, folder)
    return HoldSnapshotPublisher(replay.stream, tables, replay.folder).run(*runs)


def hold_notice_withdrawals(
    spark: SparkSession,
    source: Source,
    *,
    runs: Sequence[Clock] = DAILY_SNAPSHOT_TIMES,
    folder: str | None = None,
) -> DataFrame:
    """Return hold notices withdrawn between consecutive runs, with the reason. Snapshots simply omit them."""
    tables = open_tables(spark, source)
    replay = TableReplay(tables, "trigger_event", VERSION_COLUMNS, folder)
    publisher = HoldSnapshotPublisher(replay.stream, tables, replay.folder)
    publisher.job.catch_up()
    return publisher.withdrawals(*runs)


def _aggregate_hold_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy("hold_id").agg(
        F.min("first_ready").alias("first_ready"), F.max("last").alias("last")
    )


def first_ready_job(
    events: DataFrame, tables: Tables, folder: str, time_zone: str = "UTC"
) -> StreamJob:
    """Track each hold's first version that was ready for a subscriber, and its latest version.

    Both are min/max aggregates, so the table's upsert can merge them in any order and the stream is stateless.
    The subscriber join runs inside each micro-batch, where rows for a skewed patron key can be split.
    """
    tables = with_stored_subscribers(tables)

    def aggregate_batch(versions: DataFrame) -> DataFrame:
        ready_struct = version_struct(
            "usr", local_date("shelf_expire_time", time_zone).alias("pickup_by")
        )
        is_closed = expr(
            "fulfillment_time IS NOT NULL OR cancel_time IS NOT NULL AS closed"
        )
        ready_versions = join_subscribers(
            versions.where(is_ready(col("event_time"))), tables
        )
        first_candidates = ready_versions.select(
            "hold_id", ready_struct.alias("first_ready")
        )
        last_candidates = versions.select(
            "hold_id", version_struct(is_closed).alias("last")
        )
        return _aggregate_hold_versions(
            first_candidates.unionByName(last_candidates, allowMissingColumns=True)
        )

    schema = """
        hold_id bigint, first_ready struct<event_time: timestamp, event_id: bigint, usr: bigint, pickup_by: date>,
        last struct<event_time: timestamp, event_id: bigint, closed: boolean>"""
    table = StoredTable(
        tables.spark, f"{folder}/table", schema, _aggregate_hold_versions
    )

    def write_batch(versions: DataFrame, batch_label: str) -> None:
        table.append(aggregate_batch(versions), batch_label)
        table.compact(VERSIONS_BEFORE_COMPACTION)

    return StreamJob(hold_versions(events), "append", folder, table, write_batch)


def first_ready_notices(holds: DataFrame) -> DataFrame:
    """Return one notice, with its close time, per hold in the ``first_ready_job`` table that was ever ready."""
    return holds.where("first_ready IS NOT NULL").selectExpr(
        "hold_id",
        "first_ready.event_id",
        "first_ready.usr",
        "first_ready.event_time AS ready_at",
        "first_ready.pickup_by",
        "if(last.closed, last.event_time, NULL) AS closed_at",
    )


def first_ready_notice_stream(
    spark: SparkSession, source: Source, *, folder: str | None = None
) -> DataFrame:
    """Replay the event queue and return one notice per hold, as of when it first became ready."""
    tables = open_tables(spark, source)
    replay = TableReplay(tables, "trigger_event", VERSION_COLUMNS, folder)
    job = first_ready_job(replay.stream, tables, replay.folder)
    return first_ready_notices(replay.through(job))
