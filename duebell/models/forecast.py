"""Forecast the number of loans that become overdue per library and day."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    datediff,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from duebell.clock import Clock
from duebell.functions.times import day_offset, instant, local_date
from duebell.sources.tables import Source, open_tables

FORECAST_START = Clock.at("2024-01-01")
COUNT_COLUMNS = (
    "forecast_row",
    "out_now",
    "out_then",
    "late_of_out",
    "late_of_new",
    "actual",
)


def _filter_loans_due_within(
    loans: DataFrame, start: Clock, start_day: int, end_day: int
) -> DataFrame:
    """Return loans due ``[start_day, end_day)`` days after ``start``, adding the ``day`` offset and a ``late`` flag."""
    due = col("due_date")
    day = datediff(local_date(due, start.zone), day_offset(start))
    return loans.where(
        (due >= instant(start.midnight(start_day)))
        & (due < instant(start.midnight(end_day)))
    ).withColumns({"day": day, "late": expr("(checkin_time <= due_date) IS NOT TRUE")})


def overdue_volume_forecast(
    spark: SparkSession,
    source: Source,
    *,
    start: Clock = FORECAST_START,
    days: int = 14,
    history_weeks: int = 4,
) -> DataFrame:
    """Forecast late loans per library and day, using data as of the midnight that begins ``start``'s day.

    Each forecast is a fraction of the outstanding loans due that day, plus late loans not yet checked out.
    Both components depend on the forecast horizon, and are estimated from forecast origins on the same weekday
    of ``history_weeks`` earlier weeks with known outcomes. Loans not yet checked out are allocated to libraries
    in proportion to their late loans in those weeks. ``actual`` is the observed count, for evaluation.
    """
    loans = open_tables(spark, source).loans
    cutoff = instant(start.midnight())
    loans_at_cutoff = loans.where(col("xact_start") < cutoff).withColumn(
        "checkin_time", when(col("checkin_time") < cutoff, col("checkin_time"))
    )
    origins = [0, *(-7 * (math.ceil(days / 7) + week) for week in range(history_weeks))]
    origin_structs = array(
        *(struct(lit(day), instant(start.midnight(day))) for day in origins)
    )
    loan_flags = (
        _filter_loans_due_within(loans_at_cutoff, start, origins[-1], days)
        .select("*", inline(origin_structs).alias("origin", "origin_time"))
        .where(f"day - origin BETWEEN 0 AND {days - 1}")
        .selectExpr(
            "*",
            "xact_start < origin_time AND (checkin_time < origin_time) IS NOT TRUE AS out",
        )
        .selectExpr(
            "circ_lib",
            "day - origin AS ahead",
            "origin = 0 AND out AS out_now",
            "origin < 0 AND out AS out_then",
            "origin < 0 AND out AND late AS late_of_out",
            "origin < 0 AND NOT out AND late AS late_of_new",
        )
    )
    grid = loans_at_cutoff.select("circ_lib").distinct()
    grid = grid.selectExpr(
        "circ_lib", f"explode(sequence(0, {days - 1})) AS ahead", "true AS forecast_row"
    )
    actuals = _filter_loans_due_within(loans, start, 0, days).selectExpr(
        "circ_lib", "day AS ahead", "late AS actual"
    )
    counts = (
        loan_flags.unionByName(grid, allowMissingColumns=True)
        .unionByName(actuals, allowMissingColumns=True)
        .groupBy("circ_lib", "ahead")
        .agg(*(count_if(name).alias(name) for name in COUNT_COLUMNS))
        .where("forecast_row > 0")
    )

    # From here on there is one row per library and day.
    day_window = Window.partitionBy("ahead")
    library_window = Window.partitionBy("circ_lib")
    past_late = expr("late_of_out + late_of_new")
    rates = counts.withColumns(
        {
            "late_rate": (F.sum("late_of_out").over(day_window) + 0.5)
            / (F.sum("out_then").over(day_window) + 1),
            "new_late": F.sum("late_of_new").over(day_window) / history_weeks,
            "all_late": F.sum(past_late).over(day_window),
        }
    )
    library_share = F.sum(past_late).over(library_window) / greatest(
        F.sum("all_late").over(library_window), lit(1)
    )
    return rates.select(
        "circ_lib",
        date_add(day_offset(start), "ahead").alias("due_day"),
        (expr("out_now * late_rate") + col("new_late") * library_share).alias(
            "forecast"
        ),
        "actual",
    )
