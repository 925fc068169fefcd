"""Export monitoring across sites, based on their shared run log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
)

from duebell.clock import Clock
from duebell.defaults import SENDER_ADDRESS, SNAPSHOT_CLOCK
from duebell.extracts import EXTRACTS, get_daily_schedule
from duebell.functions.times import hour_start, instant
from duebell.operators.joins import lookup_join
from duebell.operators.ordering import with_preceding, with_running_total
from duebell.operators.orgs import resolve_scopes
from duebell.operators.runs import (
    RUN_ORDER,
    SERIES_KEY,
    alerting_runs,
    history_entries,
    latest_runs,
    non_dry_runs,
    retention_plan,
    run_elapsed,
    run_outcome,
    status_mails,
    succeeded,
    with_last_run,
)
from duebell.session import checkpoint, fresh_folder, create_small_dataframe
from duebell.sources.outbox import Outbox
from duebell.sources.run_state import RunHistory
from duebell.sources.tables import Source, open_tables

HISTORY_BATCH_STARTS = (SNAPSHOT_CLOCK.midnight(-4), SNAPSHOT_CLOCK.midnight(-2))


def run_history_upsert(
    spark: SparkSession,
    source: Source,
    *,
    batch_starts: Sequence[datetime] = HISTORY_BATCH_STARTS,
    history_dir: str | None = None,
    reset: bool = False,
) -> DataFrame:
    """Upsert the run log into the history table and return the latest run per extract type and library set.

    The whole log is processed in batches, split on start time at ``batch_starts``, so an interrupted backfill
    keeps its progress. Each upsert is idempotent. ``reset`` drops the history first.
    """
    tables = open_tables(spark, source)
    history = RunHistory(spark, history_dir or fresh_folder(spark, "history"))
    if reset:
        history.reset()
    scopes = checkpoint(resolve_scopes(tables.run_log, tables.org_unit))
    for start, end in pairwise([None, *sorted(batch_starts), None]):
        batch = (
            tables.run_log.where(col("started_at") >= instant(start))
            if start
            else tables.run_log
        )
        batch = batch.where(col("started_at") < instant(end)) if end else batch
        history.upsert(history_entries(batch, scopes))
    return history.read()


def last_run_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Return the last run time of each extract for every library set configured at any site."""
    tables = open_tables(spark, source)
    scopes = checkpoint(resolve_scopes(tables.run_log, tables.org_unit))
    extract_types = array(*(lit(extract.extract_type) for extract in EXTRACTS.values()))
    lookup_keys = (
        scopes.select("org_units")
        .dropna()
        .distinct()
        .withColumn("extract_type", explode(extract_types))
    )
    return with_last_run(
        lookup_keys, latest_runs(history_entries(tables.run_log, scopes))
    )


def archive_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the archived files in the run log from newest to oldest and flag those that have expired."""
    run_log = open_tables(spark, source).run_log
    return retention_plan(
        run_log.where("file_name IS NOT NULL")
        .select(*SERIES_KEY, "file_name")
        .distinct()
    )


def alert_outbox(spark: SparkSession, folder: str) -> Outbox:
    """Return the outbox that ``run_alerts`` writes to."""
    return Outbox(
        spark, folder, "run_id bigint, status string, recipients string", ["run_id"]
    )


def run_alerts(
    spark: SparkSession,
    source: Source,
    *,
    zone: str = "UTC",
    outbox_dir: str | None = None,
) -> DataFrame:
    """Return the runs that trigger a status email, with recipients. Each alert is enqueued once; nothing is sent."""
    alerts = alerting_runs(open_tables(spark, source).run_log, zone).select(
        "run_id", "status", "recipients"
    )
    return alert_outbox(spark, outbox_dir or fresh_folder(spark, "alerts")).offer(
        alerts.distinct()
    )


def run_status_mails(
    spark: SparkSession,
    source: Source,
    *,
    zone: str = "UTC",
    sender: str = SENDER_ADDRESS,
) -> DataFrame:
    """Render the status email (addresses, subject and HTML body) for each run that triggers an alert."""
    alerts = alerting_runs(open_tables(spark, source).run_log, zone)
    columns = [
        *SERIES_KEY,
        *RUN_ORDER,
        "finished_at",
        "row_count",
        "file_name",
        "error",
        "status",
        "recipients",
    ]
    return status_mails(alerts.select(*columns).distinct(), sender)


def run_status_reports(spark: SparkSession, source: Source) -> DataFrame:
    """Return each run's outcome, row count, start time, end time and elapsed time."""
    runs = open_tables(spark, source).run_log.select(
        "run_id",
        "extract_type",
        run_outcome().alias("outcome"),
        "row_count",
        "started_at",
        "finished_at",
    )
    return runs.distinct().withColumn("elapsed", run_elapsed())


def missed_export_runs(
    spark: SparkSession, source: Source, *, clock: Clock = SNAPSHOT_CLOCK, days: int = 7
) -> DataFrame:
    """Return the scheduled slots since ``days`` days ago that have no successful run.

    Slots before a site's first run of an extract type are ignored.
    """
    slots_by_type: dict[str, list[datetime]] = {
        extract.extract_type: [] for extract in EXTRACTS.values()
    }
    for offset in range(-days, 1):
        for extract, run_clock in get_daily_schedule(clock.at_hour(0, offset)):
            if run_clock.now < clock.now:
                slots_by_type[extract.extract_type].append(run_clock.now)
    schedule = create_small_dataframe(
        spark, slots_by_type.items(), "extract_type string, slots array<timestamp>"
    )

    run_log = open_tables(spark, source).run_log.withColumn(
        "slot", hour_start("started_at", clock.zone)
    )
    first_slots = (
        run_log.where("NOT dry_run")
        .groupBy(*SERIES_KEY)
        .agg(F.min("slot").alias("first_slot"))
    )
    expected_slots = lookup_join(
        first_slots, schedule, "extract_type", "inner"
    ).withColumn("slot", explode("slots"))
    recent_runs = run_log.where(col("started_at") >= instant(clock.midnight(-days)))
    attempts = non_dry_runs(
        recent_runs, "slot", succeeded().alias("succeeded")
    ).groupBy(*SERIES_KEY, "slot")
    attempts = attempts.agg(
        count("*").alias("attempts"), bool_or("succeeded").alias("covered")
    )
    return (
        expected_slots.where("slot >= first_slot")
        .join(attempts, [*SERIES_KEY, "slot"], "left")
        .where("covered IS NOT TRUE")
        .selectExpr(*SERIES_KEY, "slot", "coalesce(attempts, 0) AS attempts")
    )


def export_outages(spark: SparkSession, source: Source) -> DataFrame:
    """Return each streak of consecutive unsuccessful runs per site and extract type, with its recovery time.

    Uses gaps-and-islands grouping: a streak and the success that ends it share the same count of prior successes.
    """
    runs = non_dry_runs(
        open_tables(spark, source).run_log,
        "finished_at",
        succeeded().alias("succeeded"),
    )
    runs_with_totals = with_running_total(
        runs, SERIES_KEY, RUN_ORDER, expr("int(succeeded)"), "successes"
    )
    return (
        runs_with_totals.groupBy(*SERIES_KEY, expr("successes - int(succeeded)"))
        .agg(
            F.min(struct(*RUN_ORDER)).alias("first"),
            expr("count_if(NOT succeeded) AS bad_runs"),
            expr("max(finished_at) FILTER (WHERE succeeded) AS recovered_at"),
        )
        .where("bad_runs > 0")
        .selectExpr(
            "first.run_id AS first_run_id",
            *SERIES_KEY,
            "first.started_at AS began_at",
            "bad_runs",
            "recovered_at",
        )
    )


def export_volume_anomalies(
    spark: SparkSession, source: Source, *, lookback: int = 5, factor: int = 3
) -> DataFrame:
    """Return successful runs whose row count is more than ``factor`` times higher or lower than the rolling median.

    The median covers the preceding ``lookback`` successful runs. ``lookback`` must be a positive odd number.
    """
    if lookback < 1 or lookback % 2 == 0:
        raise ValueError("lookback must be a positive odd number")
    successful_runs = open_tables(spark, source).run_log.where(
        succeeded() & isnotnull("row_count")
    )
    runs = with_preceding(
        non_dry_runs(successful_runs, "row_count"),
        SERIES_KEY,
        RUN_ORDER,
        "row_count",
        lookback,
        "earlier",
    )
    # Cast to decimal to avoid overflow when multiplying very large counts.
    direction_expr = f"""CASE WHEN row_count > {factor:d} * CAST(usual_count AS decimal(20)) THEN 'high'
                         WHEN usual_count > {factor:d} * CAST(row_count AS decimal(20)) THEN 'low' END"""
    return (
        runs.where(f"size(earlier) = {lookback}")
        .selectExpr(
            "run_id",
            *SERIES_KEY,
            "row_count",
            f"get(sort_array(earlier), {lookback // 2}) AS usual_count",
        )
        .withColumn("direction", expr(direction_expr))
        .where("direction IS NOT NULL")
    )
