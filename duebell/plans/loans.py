"""Loan reports: overdue aging, late return rates, and historical due-soon lists."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, expr

from duebell.clock import Clock, to_micros
from duebell.defaults import SNAPSHOT_CLOCK
from duebell.extracts import COURTESY
from duebell.functions.times import day_offset, instant, local_date, local_month
from duebell.operators.fines import TOTAL_DECIMAL_TYPE
from duebell.operators.loans import (
    COURTESY_DAYS,
    is_due_soon,
    is_overdue,
    open_loans,
    was_open_at,
)
from duebell.operators.patrons import join_subscribers, with_subscriber_flag
from duebell.session import fresh_folder
from duebell.sources.daily import DailyTable
from duebell.sources.tables import Source, open_tables

AGE_BANDS = {"1-7": 7, "8-30": 30, "31-90": 90, "91-179": 179}
OLDEST_BAND = "180+"

BACKFILL_DAYS = 46
BACKFILL_SCHEMA = (
    "run_day date, circ_id bigint, patron_barcode string, duedate date, days_left int"
)

# A run whose four-day window spans the end of daylight saving time.
AUTUMN_CLOCK = Clock.at("2023-11-03 11:00", "America/New_York")


def overdue_aging(
    spark: SparkSession, source: Source, *, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Aggregate overdue loans by library and age band: loan, patron and subscriber loan counts, and fines owed."""
    tables = open_tables(spark, source)
    days_overdue = datediff(day_offset(clock), local_date("due_date", clock.zone))
    when_clauses = " ".join(
        f"WHEN age <= {max_days} THEN '{band}'" for band, max_days in AGE_BANDS.items()
    )
    patron_totals = (
        open_loans(tables.loans)
        .where(is_overdue(clock))
        .withColumn("age", days_overdue)
        .groupBy(
            "usr",
            "circ_lib",
            expr(f"CASE {when_clauses} ELSE '{OLDEST_BAND}' END AS age_band"),
        )
        .agg(expr("count(*) AS loans"), expr("sum(greatest(balance_owed, 0)) AS owed"))
    )
    return (
        with_subscriber_flag(patron_totals, tables)
        .groupBy("circ_lib", "age_band")
        .agg(
            expr("sum(loans) AS loans"),
            expr("count(*) AS patrons"),
            expr("sum(if(subscriber, loans, 0)) AS subscriber_loans"),
            expr(f"CAST(sum(owed) AS {TOTAL_DECIMAL_TYPE}) AS owed"),
        )
    )


def return_timeliness(
    spark: SparkSession, source: Source, *, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Compute the share of late or unreturned loans by library, due month and SMS subscription status."""
    tables = open_tables(spark, source)
    due_month = local_month("due_date", clock.zone).alias("due_month")
    is_late = expr("checkin_time > due_date AS late")
    return (
        with_subscriber_flag(
            tables.loans.where(is_overdue(clock)).select(
                "usr", "circ_lib", due_month, is_late
            ),
            tables,
        )
        .groupBy("circ_lib", "due_month", "subscriber")
        .agg(
            expr("count(*) AS loans"),
            expr("count_if(late) AS returned_late"),
            expr("count_if(late IS NULL) AS unreturned"),
        )
        .selectExpr("*", "(returned_late + unreturned) / loans AS late_share")
    )


def local_zone_courtesy(
    spark: SparkSession, source: Source, *, clock: Clock = AUTUMN_CLOCK
) -> DataFrame:
    """Return subscriber loans that were open and due soon as of a past run, using dates in the clock's time zone."""
    tables = open_tables(spark, source)
    loans = tables.loans.where(was_open_at(instant(clock.now)) & is_due_soon(clock))
    local_due_date = local_date("due_date", clock.zone)
    return join_subscribers(loans, tables).select(
        "circ_id",
        local_due_date.alias("duedate"),
        datediff(local_due_date, day_offset(clock)).alias("days_left"),
        local_date("due_date").alias("utc_duedate"),
    )


def courtesy_backfill(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date | None = None,
    last_day: date = SNAPSHOT_CLOCK.day(),
    zone: str = "UTC",
    table_dir: str | None = None,
) -> DataFrame:
    """Backfill the due-soon lists for a date range into a table partitioned by day, and return the whole table.

    Only partitions in the range are overwritten. Loans are scanned once for the whole range, and each is
    evaluated only for the run days in its courtesy window.
    """
    tables = open_tables(spark, source)
    first_day = first_day or last_day - timedelta(days=BACKFILL_DAYS - 1)
    start_clock = Clock.at(str(first_day), zone)
    max_offset = (last_day - first_day).days
    loans = tables.loans.where(is_due_soon(start_clock, max_offset + COURTESY_DAYS))
    run_times = ", ".join(
        str(to_micros(start_clock.at_hour(COURTESY.hours[0], n).now))
        for n in range(max_offset + 1)
    )
    # Null for run days outside the range, so the was_open_at filter drops those rows.
    run_time = expr(
        f"timestamp_micros(get(array({run_times}), datediff(run_day, DATE '{first_day}')))"
    )
    backfill_rows = (
        join_subscribers(loans, tables, "patron_barcode")
        .withColumn("duedate", local_date("due_date", zone))
        .selectExpr("*", f"explode(sequence(0, {COURTESY_DAYS})) AS days_left")
        .selectExpr("*", "date_sub(duedate, days_left) AS run_day")
        .where(was_open_at(run_time))
    )
    table = DailyTable(
        spark,
        table_dir or fresh_folder(spark, "courtesy-lists"),
        BACKFILL_SCHEMA,
        "run_day",
    )
    table.replace_days(backfill_rows, first_day, last_day)
    return table.read()
