"""The five checks that determine whether a loan can be renewed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from duebell.clock import Clock
from duebell.operators.fines import excess_fines, get_fine_limits, unpaid_loans
from duebell.operators.holds import active_holds, candidate_holds
from duebell.operators.joins import distinct_keys, lookup_join, prefilter_by_keys
from duebell.operators.patrons import penalized_patrons
from duebell.operators.policy import (
    LendingPolicy,
    with_permit_verdict,
    with_renew_verdict,
)
from duebell.sources.tables import Tables

# The SQL condition under which each check blocks a renewal, in reporting order.
RENEWAL_BLOCK_CONDITIONS = {
    "policy": "NOT policy_ok",
    "fines": "excess_fines > 0",
    "holds": "permitted_holds > 0",
    "penalty": "penalized",
    "exhausted": "coalesce(renewal_remaining <= 0, false)",
}


def patron_standing(
    tables: Tables, clock: Clock, policy: LendingPolicy, few: DataFrame | None = None
) -> DataFrame:
    """Return ``(usr, owed, penalized)`` for patrons with debt or a blocking penalty. ``few`` prefilters by ``usr``."""
    debts = unpaid_loans(tables.loans).selectExpr(
        "usr", "balance_owed", "false AS penalized"
    )
    penalties = penalized_patrons(tables.patron, clock, policy.blocking_penalties)
    combined = debts.unionByName(
        penalties.selectExpr("usr", "true AS penalized"), allowMissingColumns=True
    )
    if few is not None:
        combined = prefilter_by_keys(combined, few, "usr")
    return combined.groupBy("usr").agg(
        expr("sum(balance_owed) AS owed"), expr("bool_or(penalized) AS penalized")
    )


def with_renewal_facts(
    loans: DataFrame,
    tables: Tables,
    clock: Clock,
    policy: LendingPolicy,
    few: DataFrame | None = None,
) -> DataFrame:
    """Add non-null ``policy_ok``, ``excess_fines`` and ``penalized`` columns, preserving all loans.

    Pass a small, cheap-to-compute superset of the loans as ``few`` to filter out most unrelated fines, penalties
    and rule results before they are shuffled.
    """
    loans = lookup_join(
        with_renew_verdict(loans, policy.renew, few),
        patron_standing(tables, clock, policy, few),
        "usr",
    )
    loans = loans.join(get_fine_limits(tables.org_unit), "circ_lib", "left")
    derived_cols = {
        "excess_fines": excess_fines(),
        "penalized": expr("penalized IS TRUE"),
    }
    return loans.withColumns(derived_cols).drop("owed", "fine_limit")


def renewable_copies(loans: DataFrame) -> DataFrame:
    """Return the distinct ``copy_id`` of loans that only a hold could block. Expects ``with_renewal_facts`` output."""
    eligible = loans.where(
        "policy_ok AND excess_fines = 0 AND NOT penalized AND renewal_remaining > 0"
    )
    return distinct_keys(eligible, "copy_id")


def permitted_holds(
    tables: Tables,
    clock: Clock,
    policy: LendingPolicy,
    copies: DataFrame | None = None,
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct (active hold, copy) pairs that the policy permits, optionally restricted to ``copies``.

    Pass ``candidates`` to evaluate precomputed pairs.
    """
    if candidates is None:
        candidates = candidate_holds(
            active_holds(tables.holds, clock), tables.hold_copy_map, copies
        )
    return with_permit_verdict(candidates, policy.permit, copies).where("permitted")


def with_hold_counts(loans: DataFrame, permitted: DataFrame) -> DataFrame:
    """Add the number of ``permitted_holds`` on each loan's copy. Holds are aggregated before the join."""
    counts = permitted.groupBy("copy_id").agg(expr("int(count(*)) AS permitted_holds"))
    return lookup_join(loans, counts, "copy_id").fillna({"permitted_holds": 0})


def first_blocking_check() -> Column:
    """Return the name of the first check that blocks a renewal, or null if none does."""
    return expr(
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{check}'"
            for check, condition in RENEWAL_BLOCK_CONDITIONS.items()
        )
        + " END"
    )


def usable_renewals() -> Column:
    """Return the number of usable renewals: 0 if any check blocks, else ``renewal_remaining``, which may be null."""
    return when(first_blocking_check().isNotNull(), 0).otherwise(
        col("renewal_remaining")
    )
