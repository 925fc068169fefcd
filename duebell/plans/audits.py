"""Data quality audits for notices that are silently dropped, undeliverable or incorrect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, isnull, struct, when

from duebell.clock import Clock
from duebell.defaults import LIBRARY_NAMES, SNAPSHOT_CLOCK
from duebell.extracts import HOLD
from duebell.functions.text import DELIMITER, sanitize_field
from duebell.functions.times import day_offset, instant, local_date
from duebell.operators.catalog import (
    filter_existing_records,
    select_titles,
    with_call_number,
    with_item,
)
from duebell.operators.holds import hold_versions, latest_versions, ready_holds
from duebell.operators.joins import bloom_semi_join, lookup_join, with_match_flag
from duebell.operators.loans import (
    due_soon,
    has_notifiable_reason,
    is_overdue,
    is_too_old,
    open_loans,
    overdue_window,
)
from duebell.operators.orgs import resolve_scope, with_org_unit
from duebell.operators.patrons import opted_in_patrons, with_subscriber_flag
from duebell.plans.notices import (
    build_hold_notices,
    with_courtesy_details,
    with_overdue_details,
)
from duebell.session import materialize
from duebell.sources.tables import Source, Tables, open_tables


def _candidate_notices(tables: Tables, clock: Clock) -> DataFrame:
    """Return ready holds and due-soon loans of opted-in patrons, with an exclusion ``reason`` (null if exported)."""
    holds = ready_holds(tables.holds, clock).selectExpr(
        "'hold' AS kind",
        "hold_id AS source_id",
        "usr",
        "current_copy AS copy_id",
        "pickup_lib AS library",
    )
    loans = due_soon(tables.loans, clock).selectExpr(
        "'courtesy'", "circ_id", "usr", "copy_id", "circ_lib"
    )
    patrons = opted_in_patrons(tables).select("usr", "patron_barcode", "home_ou")
    candidates = with_item(
        lookup_join(holds.union(loans), patrons, "usr", "inner"), tables, "left"
    )
    candidates = with_match_flag(
        candidates, select_titles(tables.record_entry), "record_id", "has_title_row"
    )
    return with_org_unit(candidates, "library", tables.org_unit).selectExpr(
        "kind",
        "source_id",
        "usr",
        "home_ou",
        "library",
        """CASE WHEN patron_barcode IS NULL THEN 'no_card'
                WHEN item_barcode IS NULL THEN 'no_copy'
                WHEN record_id IS NULL THEN 'no_call_number'
                WHEN kind = 'hold' AND NOT has_title_row THEN 'no_title_row'
                WHEN kind = 'hold' AND shortname IS NULL THEN 'no_pickup_library' END AS reason""",
    )


def dropped_notice_audit(
    spark: SparkSession, source: Source, *, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return opted-in patrons' hold and courtesy notices dropped due to a missing card, item, title or library."""
    candidates = _candidate_notices(open_tables(spark, source), clock)
    return candidates.where("reason IS NOT NULL").select(
        "kind", "source_id", "usr", "reason"
    )


def out_of_scope_notices(
    spark: SparkSession,
    source: Source,
    *,
    clock: Clock = SNAPSHOT_CLOCK,
    library_names: str = LIBRARY_NAMES,
) -> DataFrame:
    """Return exported hold and courtesy notices for which the vendor has no phone number.

    The hold and courtesy files cover all libraries, while the preferences file covers only the configured ones.
    """
    tables = open_tables(spark, source)
    scope = resolve_scope(tables.org_unit, library_names)
    exported = _candidate_notices(tables, clock).where("reason IS NULL").drop("reason")
    return exported.where(~scope.contains("home_ou")).withColumn(
        "library_in_scope", scope.contains("library")
    )


def overdue_exclusion_audit(
    spark: SparkSession,
    source: Source,
    *,
    clock: Clock = SNAPSHOT_CLOCK,
    library_names: str = LIBRARY_NAMES,
) -> DataFrame:
    """Label each overdue loan with ``notified`` or its first matching exclusion reason.

    ``null_stop_reason`` is checked last, so it identifies loans excluded for that reason alone.
    """
    tables = open_tables(spark, source)
    scope = resolve_scope(tables.org_unit, library_names)
    loans = with_item(
        with_subscriber_flag(open_loans(tables.loans).where(is_overdue(clock)), tables),
        tables,
        "left",
    )
    loans = with_match_flag(
        loans,
        select_titles(filter_existing_records(tables.record_entry)),
        "record_id",
        "catalogued",
    )
    outcome = (
        when(expr("NOT subscriber"), "not_subscriber")
        .when(~scope.contains("circ_lib"), "out_of_scope")
        .when(is_too_old(clock), "too_old")
        .when(~has_notifiable_reason(keep_null=True), "lost_or_claimed")
        .when(expr("NOT catalogued"), "missing_item")
        .when(isnull("stop_fines"), "null_stop_reason")
        .otherwise("notified")
    )
    days_overdue = datediff(day_offset(clock), local_date("due_date", clock.zone))
    return loans.select(
        "circ_id", days_overdue.alias("days_overdue"), outcome.alias("outcome")
    )


def superseded_loan_notices(
    spark: SparkSession, source: Source, *, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return loans that trigger a courtesy or overdue notice even though their copy has been checked out again.

    These loans were never closed, so their notices refer to an item that the patron has renewed
    (``same_patron``) or no longer has. ``latest_loan`` is the copy's most recent loan.
    """
    tables = open_tables(spark, source)
    courtesy_loans = with_courtesy_details(due_soon(tables.loans, clock), tables)
    overdue_loans = with_overdue_details(
        overdue_window(tables.loans, clock).where(has_notifiable_reason()), tables
    )
    columns = "circ_id", "usr", "copy_id", "xact_start", "due_date"
    notified_loans = materialize(
        courtesy_loans.select(*columns).union(overdue_loans.select(*columns)),
        "noticed-loans",
    )
    loan_history = bloom_semi_join(
        tables.loans.where(col("xact_start") <= instant(clock.now)),
        notified_loans,
        "copy_id",
    )
    latest_loans = loan_history.groupBy("copy_id").agg(
        F.max(struct("xact_start", "circ_id", "usr")).alias("latest")
    )
    return (
        lookup_join(notified_loans, latest_loans, "copy_id", "inner")
        .where("latest.xact_start > xact_start")
        .withColumn("overdue", is_overdue(clock))
        .selectExpr(
            "circ_id",
            "usr",
            "copy_id",
            "overdue",
            "latest.circ_id AS latest_loan",
            "latest.xact_start AS lent_again_at",
            "latest.usr = usr AS same_patron",
        )
    )


def hold_feed_drift(
    spark: SparkSession, source: Source, *, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return holds whose notices differ between the event queue and the hold table, as of the snapshot time.

    This detects lost hold versions: ``missing_from_feed`` has a notice only in the table, ``stale_in_feed`` only
    in the queue, and ``details_differ`` in both, but with different values in the exported fields.
    """
    tables = open_tables(spark, source)
    latest_holds = materialize(
        latest_versions(hold_versions(tables.trigger_event), clock), "latest-versions"
    )
    state_columns = (
        "hold_id",
        "usr",
        "pickup_lib",
        "current_copy",
        "shelf_time",
        "shelf_expire_time",
    )
    ready = ready_holds(tables.holds, clock).selectExpr(
        *state_columns, "true AS by_table"
    )
    ready = ready.union(
        ready_holds(latest_holds, clock).selectExpr(*state_columns, "false")
    )
    notice = struct("usr", struct(*HOLD.columns).alias("line"))
    is_from_table = col("by_table")
    return (
        build_hold_notices(ready, tables, clock.zone, "usr", "by_table")
        .groupBy("hold_id")
        .agg(
            F.max(when(is_from_table, notice)).alias("in_table"),
            F.max(when(~is_from_table, notice)).alias("in_feed"),
        )
        .where("NOT in_table.line <=> in_feed.line")
        .join(latest_holds.select("hold_id", "event_time"), "hold_id", "left")
        .selectExpr(
            "hold_id",
            """CASE WHEN in_feed IS NULL THEN 'missing_from_feed' WHEN in_table IS NULL THEN 'stale_in_feed'
                    ELSE 'details_differ' END AS drift""",
            "coalesce(in_table, in_feed).usr AS usr",
            "event_time AS last_version_at",
        )
    )


def altered_title_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return titles altered by sanitizing for the vendor's format, with the exported text and copy count.

    ``change`` is the most severe alteration: ``cut_to_date`` (truncated to a leading date), ``pipe`` (escaped
    with a backslash) or ``line_break`` (replaced with a space).
    """
    tables = open_tables(spark, source)
    exported_title = sanitize_field("title")
    change_type = (
        when(exported_title != sanitize_field("title", cut_dates=False), "cut_to_date")
        .when(col("title").contains(DELIMITER), "pipe")
        .otherwise("line_break")
    )
    altered_titles = select_titles(tables.record_entry).where(
        exported_title != col("title")
    )
    copy_counts = tables.item_copy.groupBy("call_number").count()
    copies_by_record = with_call_number(copy_counts, tables.call_number).groupBy(
        "record_id"
    )
    return altered_titles.join(
        copies_by_record.agg(F.sum("count").alias("copies")), "record_id", "left"
    ).select(
        "record_id",
        "title",
        exported_title.alias("exported_title"),
        change_type.alias("change"),
        expr("coalesce(copies, 0) AS copies"),
    )
