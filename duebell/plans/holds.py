"""Hold jobs: table upserts, incremental exports and historical run analysis."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    sequence,
    struct,
    when,
)

from duebell.clock import Clock
from duebell.defaults import SNAPSHOT_CLOCK
from duebell.extracts import HOLD
from duebell.functions.hold_runs import next_run, run_time
from duebell.functions.times import (
    MICROS_PER_HOUR,
    instant,
    micros_between,
    seconds_between,
)
from duebell.operators import bitsets
from duebell.operators.holds import (
    VERSION_STATE,
    hold_versions,
    is_ready,
    latest_versions,
    ready_holds,
    version_struct,
)
from duebell.operators.ordering import exact_median
from duebell.operators.patrons import (
    join_subscribers,
    with_stored_subscribers,
    with_subscriber_flag,
)
from duebell.session import fresh_folder, materialize
from duebell.sources.archive import SnapshotStore
from duebell.sources.run_state import RunHistory
from duebell.sources.stored import StoredTable
from duebell.sources.tables import Source, Tables, open_tables

LAST_RUN_OF_DAY = SNAPSHOT_CLOCK.at_hour(HOLD.hours[-1])
INCREMENTAL_RUNS = (
    SNAPSHOT_CLOCK.at_hour(11, -1),
    SNAPSHOT_CLOCK.at_hour(20, -1),
    SNAPSHOT_CLOCK,
)
NEW_HOLDS_KEY = ("new_hold_notice", "all")
NEW_HOLDS_SCHEMA = """
    hold_id bigint, run_time timestamp, since_time timestamp, shelf_time timestamp, patron_barcode string"""
MERGED_HOLDS_SCHEMA = """
    hold_id bigint, usr bigint, pickup_lib bigint, current_copy bigint, request_time timestamp,
    capture_time timestamp, shelf_time timestamp, shelf_expire_time timestamp, fulfillment_time timestamp,
    cancel_time timestamp, merge_action string, last_change struct<event_time: timestamp, event_id: bigint>"""


def apply_hold_changes(target_df: DataFrame, versions: DataFrame) -> DataFrame:
    """Upsert each hold's latest version, unless the target row's ``last_change`` is the same or newer."""
    changes = latest_versions(versions).select(
        "hold_id",
        version_struct().alias("stamp"),
        struct(*VERSION_STATE).alias("state"),
    )
    return (
        target_df.join(changes, "hold_id", "full")
        .selectExpr("*", "coalesce(stamp > last_change, stamp IS NOT NULL) AS applies")
        .selectExpr(
            "hold_id",
            "request_time",
            *(f"if(applies, state.{name}, {name}) AS {name}" for name in VERSION_STATE),
            """CASE WHEN merge_action IS NULL THEN 'inserted'
                    WHEN merge_action = 'unchanged' AND applies THEN 'updated'
                    ELSE merge_action END AS merge_action""",
            "if(applies, stamp, last_change) AS last_change",
        )
    )


def hold_snapshot_merge(
    spark: SparkSession,
    source: Source,
    *,
    snapshot_time: datetime = SNAPSHOT_CLOCK.now,
    table_dir: str | None = None,
) -> DataFrame:
    """Upsert the hold changes queued after ``snapshot_time`` into a stored hold table, and return that table.

    The table is initialized from ``hold_request``, and ``merge_action`` records how each hold has changed since.
    The merge is idempotent, and the previous table version stays readable until the new one is fully written.
    """
    tables = open_tables(spark, source)
    table = StoredTable(
        spark, table_dir or fresh_folder(spark, "holds"), MERGED_HOLDS_SCHEMA
    )
    target_df = table.read()
    if not table.exists():
        initial_df = tables.holds.selectExpr(
            "hold_id", "request_time", *VERSION_STATE, "'unchanged' AS merge_action"
        )
        target_df = target_df.unionByName(initial_df, allowMissingColumns=True)
    changes = hold_versions(tables.trigger_event).where(
        col("event_time") > instant(snapshot_time)
    )
    table.replace(apply_hold_changes(target_df, changes))
    return table.read().drop("last_change")


def export_new_holds(
    tables: Tables, history: RunHistory, store: SnapshotStore, clock: Clock
) -> None:
    """Write a snapshot of the ready holds shelved since the last run, and only then advance the watermark.

    A run at or before the watermark is a no-op. Retrying an interrupted run rewrites its snapshot.
    """
    watermark = history.last_run(*NEW_HOLDS_KEY)
    if watermark >= clock.now:
        return
    new_holds = ready_holds(tables.holds, clock).where(
        col("shelf_time") > instant(watermark)
    )
    time_cols = instant(clock.now).alias("run_time"), instant(watermark).alias(
        "since_time"
    )
    export_df = join_subscribers(new_holds, tables, "patron_barcode").select(
        "hold_id", *time_cols, "shelf_time", "patron_barcode"
    )
    # Name the snapshot after its starting watermark, so a later retry overwrites it instead of duplicating holds.
    with store.folder(f"holds_since_{watermark:%Y-%m-%d_%H%M%S_%f}").publish() as path:
        export_df.write.parquet(path)
    history.record(*NEW_HOLDS_KEY, clock.now)


def incremental_hold_notices(
    spark: SparkSession,
    source: Source,
    *,
    runs: Sequence[Clock] = INCREMENTAL_RUNS,
    out_dir: str | None = None,
) -> DataFrame:
    """For each of ``runs``, export only the holds shelved since the previous run. Return all exported rows."""
    tables = with_stored_subscribers(open_tables(spark, source))
    out_dir = out_dir or fresh_folder(spark, "new-holds")
    history = RunHistory(spark, f"{out_dir}/history")
    store = SnapshotStore(spark, f"{out_dir}/snapshots")
    for clock in runs:
        export_new_holds(tables, history, store, clock)
    return spark.read.schema(NEW_HOLDS_SCHEMA).parquet(*store.snapshots().values())


def hold_notice_delta(
    spark: SparkSession,
    source: Source,
    *,
    clock: Clock = LAST_RUN_OF_DAY,
    gap: timedelta = timedelta(days=1),
) -> DataFrame:
    """Return hold notices added, withdrawn or changed between the current snapshot and the one ``gap`` earlier.

    Both snapshots are computed in one pass over the versions, and only holds that differ are joined to subscribers.
    """
    tables = open_tables(spark, source)
    versions = hold_versions(tables.trigger_event).where(
        col("event_time") <= instant(clock.now)
    )
    notice = struct("usr", "pickup_lib", "current_copy", "shelf_expire_time")

    def get_notice_as_of(timestamp: Column) -> Column:
        version = version_struct(when(is_ready(timestamp), notice).alias("notice"))
        return F.max(when(col("event_time") <= timestamp, version))["notice"]

    changed_holds = (
        versions.groupBy("hold_id")
        .agg(
            get_notice_as_of(instant(clock.now - gap)).alias("old"),
            get_notice_as_of(instant(clock.now)).alias("new"),
        )
        .where("NOT old <=> new")
        .selectExpr("hold_id", "posexplode(array(old, new)) AS (side, notice)")
        .selectExpr("*", "notice.usr")
    )
    return (
        join_subscribers(changed_holds, tables)
        .groupBy("hold_id")
        .agg(
            expr("max(if(side = 0, notice, NULL)) AS old"),
            expr("max(if(side = 1, notice, NULL)) AS new"),
        )
        .selectExpr(
            "hold_id",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'withdrawn' ELSE 'changed' END AS change_type",
            "coalesce(new, old).usr AS usr",
            "old.shelf_expire_time AS old_expiry",
            "new.shelf_expire_time AS new_expiry",
        )
    )


def _hold_run_ranges(
    tables: Tables, start: datetime | None, end: datetime
) -> DataFrame:
    """Return subscribers' holds with the ``first_run`` and ``last_run`` in ``[start, end)`` that included them."""
    holds = tables.holds.where(
        "capture_time IS NOT NULL AND shelf_time < shelf_expire_time"
    )
    range_start = greatest("shelf_time", instant(start)) if start else col("shelf_time")
    range_end = least(
        "shelf_expire_time", "fulfillment_time", "cancel_time", instant(end)
    )
    run_ranges = holds.withColumns(
        {"first_run": next_run(range_start), "last_run": next_run(range_end) - 1}
    )
    return join_subscribers(run_ranges.where("first_run <= last_run"), tables)


def hold_notice_repeats(
    spark: SparkSession, source: Source, *, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Count how many full hourly snapshots included each hold, using its first and last run numbers."""
    holds = _hold_run_ranges(
        open_tables(spark, source), None, clock.now + timedelta(microseconds=1)
    )
    first_sent = run_time("first_run")
    return holds.select(
        "hold_id",
        expr("last_run - first_run + 1 AS times_sent"),
        first_sent.alias("first_sent"),
        run_time("last_run").alias("last_sent"),
        seconds_between("shelf_time", first_sent).alias("first_delay_seconds"),
    )


def hourly_hold_replay(
    spark: SparkSession,
    source: Source,
    *,
    clock: Clock = SNAPSHOT_CLOCK,
    days: int = 14,
) -> DataFrame:
    """Count notices and distinct patrons per library for each hourly run in the past ``days`` days.

    A hold appears in dozens of runs, so its runs are packed into bitmasks to avoid shuffling one row per run.
    The masks are combined per patron with a bitwise OR and unpacked just before the final aggregation.
    """
    holds = _hold_run_ranges(
        open_tables(spark, source), clock.midnight(-days), clock.midnight()
    )
    word_indexes = explode(
        sequence(bitsets.word_index("first_run"), bitsets.word_index("last_run"))
    )
    run_masks = holds.withColumn("word", word_indexes).withColumn(
        "bits", bitsets.range_mask("word", "first_run", "last_run")
    )
    notices = run_masks.groupBy("pickup_lib", "word", "bits").agg(
        count("*").alias("notices"), F.min("shelf_time").alias("shelf_time")
    )
    patrons = run_masks.groupBy("pickup_lib", "word", "usr").agg(
        bit_or("bits").alias("bits")
    )
    return (
        bitsets.unpack(notices.unionByName(patrons, allowMissingColumns=True), "run")
        .groupBy("run", "pickup_lib")
        .agg(
            F.sum("notices").alias("notices"),
            count("usr").alias("patrons"),
            F.min("shelf_time").alias("oldest_shelf_time"),
        )
        .select(
            run_time("run").alias("run_time"),
            "pickup_lib",
            "notices",
            "patrons",
            "oldest_shelf_time",
        )
    )


def hold_pickup_outcomes(
    spark: SparkSession, source: Source, *, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Summarize shelved hold outcomes and time to pickup, by library and text notice subscription status."""
    tables = open_tables(spark, source)
    now = instant(clock.now)
    group_cols = ["pickup_lib", "subscriber"]
    is_expired = (col("shelf_expire_time") <= now) & expr(
        "(cancel_time < shelf_expire_time) IS NOT TRUE"
    )
    outcome = (
        when(isnotnull("fulfillment_time"), "picked_up")
        .when(is_expired, "expired")
        .when(isnotnull("cancel_time"), "cancelled")
        .otherwise("waiting")
    )
    wait_micros = micros_between("shelf_time", "fulfillment_time")
    shelved = tables.holds.where(col("shelf_time") <= now).select(
        "usr",
        "pickup_lib",
        outcome.alias("outcome"),
        when(wait_micros >= 0, wait_micros / MICROS_PER_HOUR).alias("hours"),
    )
    shelved = materialize(
        with_subscriber_flag(shelved, tables).drop("usr"), "shelved-holds"
    )
    counts = [
        expr(f"count_if(outcome = '{n}') AS {n}")
        for n in ("picked_up", "expired", "cancelled", "waiting")
    ]
    totals = shelved.groupBy(*group_cols).agg(
        count("*").alias("shelved"), *counts, avg("hours").alias("mean_hours")
    )
    return totals.join(
        exact_median(shelved, group_cols, "hours", "median_hours"), group_cols, "left"
    )
