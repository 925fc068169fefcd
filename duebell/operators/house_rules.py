"""A simple built-in lending policy for experimentation. The library system's rules are in ``rule_matrix``.

It checks the patron's standing, the copy, and each library's penalty thresholds. Thresholds that a library does not
set are inherited from its nearest ancestor. Patron groups and item types are not supported.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, isnotnull, size

from duebell.clock import Clock
from duebell.operators.catalog import with_copy
from duebell.operators.fines import resolve_penalty_thresholds
from duebell.operators.joins import distinct_keys, lookup_join, with_match_flag
from duebell.operators.loans import is_open, is_overdue, open_loans
from duebell.operators.patrons import (
    BLOCKING_PENALTIES,
    non_deleted_patrons,
    standing_penalties,
)
from duebell.operators.policy import PERMIT_ARGUMENTS, RENEW_ARGUMENTS, LendingPolicy
from duebell.session import materialize
from duebell.sources.tables import Tables

# Maps each penalty code that has a threshold to the patron metric it limits.
LIMITED_MEASURES = {1: "fines", 2: "overdue_items", 3: "items_out", 5: "lost_items"}

# Refusal reasons and the SQL conditions that trigger them, in reporting order.
COMMON_CHECKS = {
    "patron_unknown_or_deleted": "has_card IS NULL",
    "no_card": "NOT has_card",
    "standing_penalty": "penalized",
    "copy_unknown": "item_barcode IS NULL",
    **{
        f"over_limit_{metric}": f"{metric} > max_{metric}"
        for metric in LIMITED_MEASURES.values()
    },
}
RENEW_CHECKS = {**COMMON_CHECKS, "location_not_renewable": "closed_location"}
PERMIT_CHECKS = {
    **COMMON_CHECKS,
    "location_not_holdable": "closed_location",
    "copy_lost": "copy_lost",
    "requestor_unknown_or_deleted": "NOT requestor_live",
}


class HouseRules:
    """Renewal and hold permit rules evaluated as of ``clock``, with optional blocked locations for each."""

    def __init__(
        self,
        tables: Tables,
        clock: Clock,
        blocking_penalties: Sequence[int] = BLOCKING_PENALTIES,
        not_renewable: Sequence[str] = (),
        not_holdable: Sequence[str] = (),
    ) -> None:
        self.tables = tables
        self.clock = clock
        self.blocking_penalties = blocking_penalties
        self.not_renewable = not_renewable
        self.not_holdable = not_holdable

    @cached_property
    def _patrons(self) -> DataFrame:
        """Card status, penalty status and loan metrics for each non-deleted patron."""
        metrics = self.tables.loans.where(is_open() | expr("balance_owed > 0")).groupBy(
            "usr"
        )
        metrics = metrics.agg(
            expr("sum(greatest(balance_owed, 0)) AS fines"),
            count_if(is_open() & is_overdue(self.clock)).alias("overdue_items"),
            count_if(is_open()).alias("items_out"),
            count_if(is_open() & expr("stop_fines = 'LOST'")).alias("lost_items"),
        )
        patrons = non_deleted_patrons(self.tables.patron).select(
            "usr",
            isnotnull("patron_barcode").alias("has_card"),
            (size(standing_penalties(self.clock, self.blocking_penalties)) > 0).alias(
                "penalized"
            ),
        )
        return materialize(
            patrons.join(metrics, "usr", "left").fillna(0), "patron-measures"
        )

    @cached_property
    def _limits(self) -> DataFrame:
        """Penalty thresholds for each org unit, pivoted to one column per metric."""
        thresholds = resolve_penalty_thresholds(
            self.tables.org_unit, list(LIMITED_MEASURES)
        )
        agg_exprs = [
            expr(f"max(threshold) FILTER (WHERE penalty = {code}) AS max_{metric}")
            for code, metric in LIMITED_MEASURES.items()
        ]
        return materialize(
            thresholds.groupBy("org_id").agg(*agg_exprs), "library-limits"
        )

    def _with_refusals(
        self,
        df: DataFrame,
        org_col: str,
        blocked_locations: Sequence[str],
        checks: Mapping[str, str],
    ):
        enriched = with_copy(
            lookup_join(df, self._patrons, "usr"), self.tables.item_copy, "left"
        )
        enriched = lookup_join(
            enriched, self._limits.withColumnRenamed("org_id", org_col), org_col
        )
        reasons_sql = ", ".join(
            f"if({condition}, '{reason}', NULL)" for reason, condition in checks.items()
        )
        return enriched.withColumn(
            "closed_location", col("location").isin(list(blocked_locations))
        ).selectExpr(*df.columns, f"array_compact(array({reasons_sql})) AS refusals")

    def with_renew_refusals(self, loans: DataFrame) -> DataFrame:
        """Add ``refusals``, the renewal checks each loan fails, using the lending library's limits."""
        return self._with_refusals(loans, "circ_lib", self.not_renewable, RENEW_CHECKS)

    def with_permit_refusals(self, candidates: DataFrame) -> DataFrame:
        """Add ``refusals``, the permit checks each hold/copy pair fails, using the pickup library's limits."""
        lost_copies = distinct_keys(
            open_loans(self.tables.loans).where("stop_fines = 'LOST'"), "copy_id"
        )
        flagged = with_match_flag(candidates, lost_copies, "copy_id", "copy_lost")
        flagged = with_match_flag(
            flagged,
            self._patrons.selectExpr("usr AS requestor"),
            "requestor",
            "requestor_live",
        )
        checked = self._with_refusals(
            flagged, "pickup_lib", self.not_holdable, PERMIT_CHECKS
        )
        return checked.drop("copy_lost", "requestor_live")

    def policy(self) -> LendingPolicy:
        """Build a ``LendingPolicy`` for notices that returns one false result per refusal, or a single true result."""

        def to_results(checked: DataFrame, arg_cols: Sequence[str]) -> DataFrame:
            exploded = checked.selectExpr(
                *arg_cols, "posexplode_outer(refusals) AS (position, refusal)"
            )
            return exploded.selectExpr(
                *arg_cols,
                "coalesce(position, 0) + 1 AS seq",
                "refusal IS NULL AS success",
            )

        return LendingPolicy(
            lambda inputs: to_results(
                self.with_renew_refusals(inputs), RENEW_ARGUMENTS
            ),
            lambda inputs: to_results(
                self.with_permit_refusals(inputs), PERMIT_ARGUMENTS
            ),
            self.blocking_penalties,
        )
