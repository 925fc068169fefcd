"""Filter loans by status and due date, and resolve renewal chains.

Day boundaries are converted to timestamps before they reach Spark, so every date filter is a range predicate
that the scan can use to skip files.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, expr, least

from duebell.clock import Clock
from duebell.functions.times import instant
from duebell.operators.joins import lookup_join, prefilter_by_keys
from duebell.session import materialize

# Lookahead window for courtesy notices and lookback window for overdue notices, in days.
COURTESY_DAYS = 3
OVERDUE_DAYS = 180
# Values of stop_fines that suppress overdue notices.
NO_NOTICE_REASONS = ("LOST", "CLAIMSRETURNED")

HOPS_PER_PASS = 3


def is_open() -> Column:
    """True if the item has not been checked in and the transaction is not closed."""
    return expr("checkin_time IS NULL AND xact_finish IS NULL")


def was_open_at(timestamp: Column) -> Column:
    """True if the loan had started and was still open at ``timestamp``."""
    end_time = least("checkin_time", "xact_finish")
    return (col("xact_start") <= timestamp) & (
        end_time.isNull() | (end_time > timestamp)
    )


def is_due_soon(clock: Clock, days: int = COURTESY_DAYS) -> Column:
    """True if the loan is due today or within the next ``days`` days."""
    due_date = col("due_date")
    return (due_date >= instant(clock.midnight())) & (
        due_date < instant(clock.midnight(days + 1))
    )


def is_overdue(clock: Clock) -> Column:
    """True if the loan was due before today."""
    return col("due_date") < instant(clock.midnight())


def is_too_old(clock: Clock, max_days: int = OVERDUE_DAYS) -> Column:
    """True if the loan was due at or before midnight ``max_days`` days ago."""
    return col("due_date") <= instant(clock.midnight(-max_days))


def has_notifiable_reason(
    excluded_reasons: Sequence[str] = NO_NOTICE_REASONS, keep_null: bool = False
) -> Column:
    """True if ``stop_fines`` is not an excluded reason. Nulls (fines still accruing) pass only with ``keep_null``."""
    reason = col("stop_fines")
    is_notifiable = reason.isNotNull() & ~reason.isin(list(excluded_reasons))
    return is_notifiable | reason.isNull() if keep_null else is_notifiable


def open_loans(loans: DataFrame) -> DataFrame:
    """Return the open loans."""
    return loans.where(is_open())


def due_soon(loans: DataFrame, clock: Clock, days: int = COURTESY_DAYS) -> DataFrame:
    """Return the open loans that qualify for a courtesy notice."""
    return loans.where(is_open() & is_due_soon(clock, days))


def overdue_window(
    loans: DataFrame, clock: Clock, max_days: int = OVERDUE_DAYS
) -> DataFrame:
    """Return the open loans that are overdue by less than ``max_days`` days."""
    return loans.where(is_open() & is_overdue(clock) & ~is_too_old(clock, max_days))


def open_loan_counts(loans: DataFrame, *keys: str) -> DataFrame:
    """Count the open loans per key as ``open_loans``."""
    return open_loans(loans).groupBy(*keys).agg(count("*").alias("open_loans"))


def with_times_renewed(
    df: DataFrame,
    all_loans: DataFrame,
    output_col: str = "times_renewed",
    few: DataFrame | None = None,
) -> DataFrame:
    """Add each loan's direct renewal count from ``all_loans``, optionally prefiltered by a small superset ``few``."""
    renewals = all_loans.where("parent_circ IS NOT NULL").selectExpr(
        "parent_circ AS circ_id"
    )
    if few is not None:
        renewals = prefilter_by_keys(renewals, few, "circ_id")
    joined = df.join(
        renewals.groupBy("circ_id").agg(count("*").alias(output_col)), "circ_id", "left"
    )
    return joined.withColumn(output_col, expr(f"int(coalesce({output_col}, 0))"))


def resolve_renewal_chains(loans: DataFrame) -> DataFrame:
    """Trace every renewal of a known loan back to the original checkout.

    Returns ``(circ_id, root_id, first_checkout, steps, rooted)``. The values are valid only where ``rooted``
    is true; it is false for chains that lead into a cycle. Uses pointer jumping: each hop moves to the current
    ancestor's farthest known ancestor, so the number of passes is logarithmic in the longest chain. Resolved
    loans are skipped in later passes. Each pass resolves at least the pending loan nearest to a root, so a
    pass that resolves none means only cycles remain.
    """
    parents = loans.selectExpr("circ_id AS root_id", "xact_start AS first_checkout")
    edges = loans.selectExpr(
        "circ_id", "parent_circ AS root_id", "1L AS steps", "false AS rooted"
    )
    pending = materialize(
        lookup_join(edges, parents, "root_id", "inner"), "renewal-links"
    )
    resolved: list[DataFrame] = []
    while True:
        ancestors = reduce(DataFrame.unionByName, resolved, pending).selectExpr(
            "circ_id AS root_id",
            "struct(root_id, first_checkout, steps, rooted) AS above",
        )
        for _ in range(HOPS_PER_PASS):
            pending = lookup_join(pending, ancestors, "root_id").selectExpr(
                "circ_id",
                "coalesce(above.root_id, root_id) AS root_id",
                "coalesce(above.first_checkout, first_checkout) AS first_checkout",
                "steps + coalesce(above.steps, 0) AS steps",
                "coalesce(above.rooted, true) AS rooted",
            )
        observation = Observation()
        counts = count("*").alias("loans"), count_if("rooted").alias("rooted")
        chains = materialize(pending.observe(observation, *counts), "renewal-chains")
        if observation.get["rooted"] in (0, observation.get["loans"]):
            return reduce(DataFrame.unionByName, resolved, chains)
        resolved.append(chains.where("rooted"))
        pending = chains.where("NOT rooted")
