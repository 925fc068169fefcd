"""Unpaid fines and the limits that libraries set on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    expr,
    greatest,
    lit,
    min_by,
)

from duebell.operators.joins import lookup_join
from duebell.operators.orgs import descendants

# Code of the penalty whose threshold defines the fine limit.
FINE_PENALTY = 1
TOTAL_DECIMAL_TYPE = "decimal(18,2)"


def unpaid_loans(loans: DataFrame) -> DataFrame:
    """Return open or closed loans with a positive balance. Credits never offset these balances."""
    return loans.where("balance_owed > 0")


def sum_fines_by_patron(loans: DataFrame) -> DataFrame:
    """Return ``(usr, owed)`` totals for patrons with unpaid fines."""
    return (
        unpaid_loans(loans)
        .groupBy("usr")
        .agg(F.sum("balance_owed").cast(TOTAL_DECIMAL_TYPE).alias("owed"))
    )


def own_threshold(penalty: int = FINE_PENALTY) -> Column:
    """Return the highest threshold set directly on an org unit for ``penalty``, or null if there is none."""
    return expr(
        f"array_max(filter(thresholds, entry -> entry.penalty = {penalty:d}).threshold)"
    )


def get_fine_limits(org_unit: DataFrame, key_col: str = "circ_lib") -> DataFrame:
    """Return ``(key_col, fine_limit)`` for the org units that set their own fine limit."""
    return org_unit.select(
        col("id").alias(key_col), own_threshold().alias("fine_limit")
    ).where("fine_limit IS NOT NULL")


def resolve_penalty_thresholds(
    org_unit: DataFrame, penalties: Sequence[int] = (FINE_PENALTY,)
) -> DataFrame:
    """Return ``(org_id, penalty, limit_org, threshold)``, inheriting unset thresholds from the nearest ancestor."""
    threshold_map = create_map(
        *(column for code in penalties for column in (lit(code), own_threshold(code)))
    )
    limits = org_unit.select(
        col("id").alias("root"), explode(threshold_map).alias("penalty", "threshold")
    )
    return (
        descendants(org_unit)
        .join(limits.where("threshold IS NOT NULL"), "root")
        .groupBy(col("id").alias("org_id"), "penalty")
        .agg(
            min_by("root", "distance").alias("limit_org"),
            min_by("threshold", "distance").alias("threshold"),
        )
    )


def excess_fines(owed_col: str = "owed", limit_col: str = "fine_limit") -> Column:
    """Return the amount owed above the limit, or 0 if within the limit or there is none. A null amount counts as 0."""
    return greatest(coalesce(owed_col, lit(0)) - col(limit_col), lit(0)).cast(
        TOTAL_DECIMAL_TYPE
    )


def with_fines(df: DataFrame, all_loans: DataFrame, org_unit: DataFrame) -> DataFrame:
    """Add the total ``owed`` by each row's ``usr`` across all loans, and its ``circ_lib``'s own ``fine_limit``."""
    with_owed = lookup_join(df, sum_fines_by_patron(all_loans), "usr").withColumn(
        "owed", expr("coalesce(owed, 0)")
    )
    return lookup_join(with_owed, get_fine_limits(org_unit), "circ_lib")
