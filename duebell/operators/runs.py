"""Derive outcomes, history, alerts and retention for logged export runs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    when,
)

from duebell.extracts import EXTRACTS, HOLD
from duebell.functions.contacts import recipient_list
from duebell.functions.text import escape_html
from duebell.functions.times import (
    elapsed_hms,
    instant,
    local_hour,
    mail_date,
    seconds_between,
)
from duebell.operators.ordering import with_row_number
from duebell.operators.orgs import SCOPE_SETTINGS

SERIES_KEY = ["prefix", "extract_type"]
RUN_ORDER = ["started_at", "run_id"]
HISTORY_KEY = ["extract_type", "org_units"]

# Sentinel last-run timestamp for an export that has never run.
NEVER_RUN_TIMESTAMP = datetime(1900, 1, 1, tzinfo=UTC)
# Row count threshold and summary hour for hold export emails, used when the site has not configured them.
DEFAULT_EMAIL_THRESHOLD = 10
DEFAULT_SUMMARY_HOUR = 20


def succeeded() -> Column:
    """Return whether the run finished without an error; an empty error string still counts as an error."""
    return expr("finished_at IS NOT NULL AND error IS NULL")


def run_outcome() -> Column:
    """Classify a run as ``failed``, ``unfinished``, ``dry_run`` or ``success``."""
    return expr(
        """CASE WHEN error IS NOT NULL THEN 'failed' WHEN finished_at IS NULL THEN 'unfinished'
                WHEN dry_run THEN 'dry_run' ELSE 'success' END"""
    )


def run_elapsed() -> Column:
    """Format a run's duration as ``HH:MM:SS``."""
    return elapsed_hms(seconds_between("started_at", "finished_at"))


def non_dry_runs(run_log: DataFrame, *columns: Column | str) -> DataFrame:
    """Exclude dry runs, select the series key, start time, run id and given columns, and deduplicate."""
    return (
        run_log.where("NOT dry_run")
        .select(*SERIES_KEY, *RUN_ORDER, *columns)
        .distinct()
    )


def latest_runs(entries: DataFrame) -> DataFrame:
    """Return the latest ``last_run`` for each history key."""
    return entries.groupBy(*HISTORY_KEY).agg(F.max("last_run").alias("last_run"))


def history_entries(run_log: DataFrame, scopes: DataFrame) -> DataFrame:
    """Build history entries from runs that finished and wrote a file, excluding dry runs.

    ``scopes`` comes from ``resolve_scopes``. Runs are pre-aggregated by their raw scope settings before the join.
    """
    completed_runs = run_log.where(
        "NOT dry_run AND finished_at IS NOT NULL AND file_name IS NOT NULL"
    )
    latest_by_settings = completed_runs.groupBy(*SCOPE_SETTINGS, "extract_type").agg(
        F.max("finished_at").alias("last_run")
    )
    return latest_by_settings.join(
        scopes.where("org_units IS NOT NULL"), SCOPE_SETTINGS
    ).select(*HISTORY_KEY, "last_run")


def with_last_run(keys: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``last_run`` and ``never_run`` to history keys; ``last_run`` defaults to ``NEVER_RUN_TIMESTAMP``."""
    last_run = coalesce("last_run", instant(NEVER_RUN_TIMESTAMP)).alias("last_run")
    return keys.join(history, HISTORY_KEY, "left").select(
        *keys.columns, last_run, isnull("last_run").alias("never_run")
    )


def retention_plan(archived_files: DataFrame) -> DataFrame:
    """Rank archived files per site and type by descending file name, and flag those beyond the retention limit."""
    retention_cases = " ".join(
        f"WHEN '{extract.extract_type}' THEN {extract.archives_kept}"
        for extract in EXTRACTS.values()
    )
    return with_row_number(
        archived_files, SERIES_KEY, [desc("file_name")], "place"
    ).selectExpr(
        *archived_files.columns,
        "int(place) AS newest_rank",
        f"place > CASE extract_type {retention_cases} ELSE 1 END AS expired",
    )


def alerting_runs(run_log: DataFrame, zone: str = "UTC") -> DataFrame:
    """Return the runs that trigger a status email, with its ``status`` and ``recipients``.

    Dry runs are excluded. All failures and all successful daily exports trigger an alert. Successful hold
    exports follow their ``email_strategy``, where a threshold or hour of 0 is treated as unset.
    """
    should_send_hold_email = expr(f"""CASE email_strategy
              WHEN 'always' THEN true
              WHEN 'threshold' THEN row_count >= coalesce(nullif(email_threshold, 0), {DEFAULT_EMAIL_THRESHOLD})
              WHEN 'daily_summary' THEN end_hour = coalesce(nullif(summary_hour, 0), {DEFAULT_SUMMARY_HOUR})
            END""")
    failed = isnotnull("error")
    addresses = when(failed, col("error_emails")).otherwise(col("success_emails"))
    return (
        run_log.where("NOT dry_run")
        .withColumn("end_hour", local_hour("finished_at", zone))
        .where(
            failed
            | (
                succeeded()
                & ((col("extract_type") != HOLD.extract_type) | should_send_hold_email)
            )
        )
        .withColumn("status", when(failed, "error").otherwise("success"))
        .withColumn("recipients", array_join(recipient_list(addresses), ","))
        .drop("end_hour")
    )


def status_mails(alerts: DataFrame, sender: str) -> DataFrame:
    """Build a status email for each row of ``alerting_runs``, omitting null fields from the HTML body."""
    export_name = concat_ws(" ", "prefix", "extract_type", lit("export"))
    fields = {
        "Started": mail_date("started_at"),
        "Ended": mail_date("finished_at"),
        "Elapsed": run_elapsed(),
        "Rows": col("row_count").cast("string"),
        "File": escape_html("file_name"),
        "Error": escape_html("error"),
    }
    list_items = [
        concat(lit(f"<li>{label}: "), value, lit("</li>"))
        for label, value in fields.items()
    ]
    subject = when(
        col("status") == "error", format_string("ERROR: %s failed", export_name)
    ).otherwise(format_string("SUCCESS: %s completed", export_name))
    heading = format_string("<h2>%s</h2>", escape_html(export_name))
    return alerts.select(
        "run_id",
        "status",
        lit(sender).alias("from_address"),
        "recipients",
        subject.alias("subject"),
        concat_ws("\n", heading, lit("<ul>"), *list_items, lit("</ul>")).alias("body"),
    )
