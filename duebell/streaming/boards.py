"""Streaming aggregations: hourly event counts, export health per site, and patron fines.

Each ``*_job`` function builds a job on a live stream; the ``*_stream`` function after it replays a stored table
through that job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, lit, struct

from duebell.functions.times import hour_start, seconds_between
from duebell.operators.fines import TOTAL_DECIMAL_TYPE, unpaid_loans
from duebell.operators.runs import RUN_ORDER, SERIES_KEY, run_outcome
from duebell.sources.tables import Source, open_tables
from duebell.streaming.runner import TableReplay, StreamJob, upsert_job

LATE_SECONDS = 3600


def event_counts_job(events: DataFrame, folder: str) -> StreamJob:
    """Count deduplicated events by event-time hour and kind, and how many arrived too late for an hourly export."""
    delay = greatest(seconds_between("event_time", "received_at"), lit(0))
    counts = (
        events.select(
            "event_id",
            "kind",
            hour_start("event_time").alias("hour_start"),
            delay.alias("delay"),
        )
        .dropDuplicates(["event_id"])
        .groupBy("hour_start", "kind")
        .agg(
            expr("count(*) AS event_count"),
            expr(f"count_if(delay > {LATE_SECONDS}) AS late_events"),
            expr("max(delay) AS max_delay_seconds"),
        )
    )
    return upsert_job(counts, ["hour_start", "kind"], folder)


def hourly_event_counts_stream(
    spark: SparkSession, source: Source, *, folder: str | None = None
) -> DataFrame:
    """Replay the event queue and return event volume and delay per hour and kind."""
    columns = ["event_id", "kind", "event_time", "received_at"]
    replay = TableReplay(open_tables(spark, source), "trigger_event", columns, folder)
    return replay.through(event_counts_job(replay.stream, replay.folder))


def export_health_job(run_log: DataFrame, folder: str) -> StreamJob:
    """Maintain a status row per site and extract type. Late records are counted but never overwrite a newer run."""
    latest_run = F.max(struct(*RUN_ORDER, "outcome"))
    export_health = (
        run_log.where("NOT dry_run")
        .select(*SERIES_KEY, *RUN_ORDER, "finished_at", run_outcome().alias("outcome"))
        .dropDuplicates(["run_id"])
        .groupBy(*SERIES_KEY)
        .agg(
            expr("count(*) AS runs"),
            expr("count_if(outcome = 'failed') AS failures"),
            expr("max(if(outcome = 'success', finished_at, NULL)) AS last_success"),
            latest_run["run_id"].alias("latest_run_id"),
            latest_run["outcome"].alias("latest_outcome"),
        )
    )
    return upsert_job(export_health, SERIES_KEY, folder)


def export_health_stream(
    spark: SparkSession, source: Source, *, folder: str | None = None
) -> DataFrame:
    """Replay the run log and return the export status per site and extract type."""
    columns = [*SERIES_KEY, *RUN_ORDER, "dry_run", "finished_at", "error"]
    replay = TableReplay(open_tables(spark, source), "run_log", columns, folder)
    return replay.through(export_health_job(replay.stream, replay.folder))


def patron_fines_job(circulation: DataFrame, folder: str) -> StreamJob:
    """Maintain each patron's unpaid total. Assumes each loan appears in the stream exactly once."""
    totals = (
        unpaid_loans(circulation)
        .groupBy("usr")
        .agg(
            F.sum("balance_owed").cast(TOTAL_DECIMAL_TYPE).alias("owed"),
            count("*").alias("unpaid_loans"),
            F.max("balance_owed").alias("largest_balance"),
            F.min("xact_start").alias("oldest_start"),
        )
    )
    return upsert_job(totals, ["usr"], folder)


def patron_fines_stream(
    spark: SparkSession, source: Source, *, folder: str | None = None
) -> DataFrame:
    """Return each patron's unpaid total, so the fine check can avoid rescanning all loans."""
    replay = TableReplay(
        open_tables(spark, source),
        "circulation",
        ["usr", "xact_start", "balance_owed"],
        folder,
    )
    return replay.through(patron_fines_job(replay.stream, replay.folder))
