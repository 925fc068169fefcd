"""Reports over the library org unit hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from duebell.clock import Clock
from duebell.defaults import SNAPSHOT_CLOCK
from duebell.operators.fines import (
    excess_fines,
    sum_fines_by_patron,
    resolve_penalty_thresholds,
)
from duebell.operators.holds import ready_holds
from duebell.operators.joins import lookup_join
from duebell.operators.loans import is_due_soon, is_overdue, open_loans
from duebell.operators.orgs import descendants, resolve_scopes
from duebell.operators.patrons import join_subscribers
from duebell.session import materialize
from duebell.sources.tables import Source, open_tables

ROLLUP_MEASURES = ("subscribers", "ready_holds", "due_soon_loans", "overdue_loans")


def org_descendants(spark: SparkSession, source: Source) -> DataFrame:
    """Pair each org unit with itself and its descendants at any depth, even if the hierarchy contains cycles."""
    return descendants(open_tables(spark, source).org_unit)


def org_scope_resolution(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each list of library names in the run log to its org units, history key and unmatched name count."""
    tables = open_tables(spark, source)
    return resolve_scopes(tables.run_log, tables.org_unit)


def org_notice_rollup(
    spark: SparkSession, source: Source, *, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Count subscribers and their pending notices per org unit, including its descendants.

    Rows are pre-aggregated by org unit, so only one row per unit is joined to the hierarchy.
    """
    tables = open_tables(spark, source)
    loan_measure = when(is_overdue(clock), "overdue_loans").otherwise("due_soon_loans")
    loans = open_loans(tables.loans).where(is_overdue(clock) | is_due_soon(clock))
    facts = (
        tables.patron.selectExpr(
            "id AS usr", "home_ou AS id", "'subscribers' AS measure"
        )
        .union(
            ready_holds(tables.holds, clock).selectExpr(
                "usr", "pickup_lib", "'ready_holds'"
            )
        )
        .union(loans.select("usr", "circ_lib", loan_measure))
    )
    unit_counts = join_subscribers(facts, tables).groupBy("id")
    unit_counts = unit_counts.agg(
        *(expr(f"count_if(measure = '{name}') AS {name}") for name in ROLLUP_MEASURES)
    )
    totals = (
        descendants(tables.org_unit)
        .join(unit_counts, "id")
        .groupBy(col("root").alias("org_id"))
    )
    totals = totals.agg(*(F.sum(name).alias(name) for name in ROLLUP_MEASURES))
    units = tables.org_unit.selectExpr("id AS org_id", "shortname")
    return units.join(totals, "org_id", "left").fillna(0, list(ROLLUP_MEASURES))


def inherited_fine_limits(spark: SparkSession, source: Source) -> DataFrame:
    """Return open loans that pass the fine check only because their library sets no limit, though an ancestor does."""
    tables = open_tables(spark, source)
    inherited = resolve_penalty_thresholds(tables.org_unit).where("limit_org != org_id")
    limits = materialize(
        inherited.selectExpr(
            "org_id AS circ_lib", "limit_org", "threshold AS fine_limit"
        ),
        "limits",
    )
    loans = lookup_join(
        lookup_join(open_loans(tables.loans), limits, "circ_lib", "inner"),
        sum_fines_by_patron(tables.loans),
        "usr",
    )
    return (
        loans.selectExpr(
            "circ_id",
            "circ_lib",
            "limit_org",
            "fine_limit",
            "coalesce(owed, 0) AS owed",
        )
        .where("owed > fine_limit")
        .withColumn("excess", excess_fines())
    )
