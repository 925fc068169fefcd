"""Evaluate the library system's renewal and hold policies from its rule matrices.

A rule applies to its library and all descendants, to its patron group and all descendants (any patron if null), and
to its item type (any copy if null). The most specific rule matching a request wins, ranked by nearest library, then
nearest group, then non-null item type, then lowest id. Rules with a null ``allowed`` are ignored, and an unknown
library or group has no ancestors.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from duebell.clock import Clock
from duebell.operators.fines import unpaid_loans
from duebell.operators.holds import active_holds
from duebell.operators.joins import distinct_keys, lookup_join, prefilter_by_keys
from duebell.operators.loans import open_loans
from duebell.operators.orgs import ancestor_paths, descendants
from duebell.operators.patrons import BLOCKING_PENALTIES
from duebell.operators.policy import LendingPolicy, Rule
from duebell.session import materialize
from duebell.sources.tables import Tables

# Maps each policy test to the library column used to look up its rules.
DECIDING_LIBRARY = {"renew": "circ_lib", "permit": "pickup_lib"}
REASON = """CASE WHEN NOT known THEN 'missing'
                 WHEN rule IS NULL THEN 'no_rule'
                 WHEN NOT rule.allowed THEN 'refused'
                 WHEN if(test_name = 'renew', open_loans, active_holds) > rule.max_items THEN 'items'
                 WHEN coalesce(owed, 0) > rule.max_owed THEN 'owed'
                 ELSE 'ok' END"""


class RuleMatrix:
    """Evaluates the rules in ``policy_rule`` against loans, holds and balances as of the given clock."""

    def __init__(self, tables: Tables, clock: Clock) -> None:
        self.tables = tables
        self.clock = clock

    @cached_property
    def _rules_by_library(self) -> DataFrame:
        """One row per rule and applicable library ``lib``, with the ``distance`` to the library that defines it."""
        descendant_libs = descendants(self.tables.org_unit).selectExpr(
            "root AS org_unit", "id AS lib", "distance"
        )
        return self.tables.policy_rule.where("allowed IS NOT NULL").join(
            descendant_libs, "org_unit"
        )

    @cached_property
    def _group_paths(self) -> DataFrame:
        return ancestor_paths(
            self.tables.patron_group.selectExpr("id", "parent AS parent_ou")
        ).toDF("own_grp", "path")

    def _deciding_rules(self, contexts: DataFrame) -> DataFrame:
        """Return the most specific ``rule`` per ``context`` (test, library, group, item type), shared by requests."""
        contexts = contexts.selectExpr(
            "context", "context.test_name", "context.lib", "context.grp AS own_grp"
        )
        return (
            contexts.join(self._group_paths, "own_grp", "left")
            .join(self._rules_by_library, ["lib", "test_name"])
            .withColumn("group_steps", expr("array_position(path, grp)"))
            .where(
                "(grp IS NULL OR group_steps > 0) AND (item_type IS NULL OR item_type = context.item_type)"
            )
            .withColumn(
                "generality",
                expr(
                    "struct(distance, isnull(grp), group_steps, isnull(item_type), id)"
                ),
            )
            .groupBy("context")
            .agg(
                expr(
                    "min_by(struct(id, allowed, max_items, max_owed), generality) AS rule"
                )
            )
        )

    def _measures(self, requests: DataFrame) -> DataFrame:
        """Return ``(usr, open_loans, active_holds, owed)`` per requester; ``owed`` sums only positive balances."""
        tables = self.tables
        metrics = open_loans(tables.loans).selectExpr(
            "usr", "1 AS open_loans", "0 AS active_holds", "0 AS owed"
        )
        metrics = metrics.union(
            active_holds(tables.holds, self.clock).selectExpr("usr", "0", "1", "0")
        )
        metrics = metrics.union(
            unpaid_loans(tables.loans).selectExpr("usr", "0", "0", "balance_owed")
        )
        return (
            prefilter_by_keys(metrics, requests, "usr")
            .groupBy("usr")
            .agg(*(F.sum(name).alias(name) for name in metrics.columns[1:]))
        )

    def with_verdict(self, requests: DataFrame) -> DataFrame:
        """Add the matched ``rule_id``, ``reason`` and ``success`` to requests ``(test_name, copy_id, usr, lib)``.

        A patron with no group or a copy with no type matches only wildcard rules. ``reason`` is the first failed
        check: ``missing`` (unknown patron or copy), ``no_rule``, ``refused``, ``items`` (over the rule's item limit)
        or ``owed`` (over its balance limit). It is ``ok`` if all checks pass.
        """
        tables = self.tables
        patrons = tables.patron.selectExpr("id AS usr", "true AS has_patron").join(
            tables.patron_profile, "usr", "full"
        )
        copies = tables.item_copy.selectExpr("id AS copy_id", "true AS has_copy")
        enriched = lookup_join(
            lookup_join(requests, patrons, "usr"),
            copies.join(tables.copy_profile, "copy_id", "full"),
            "copy_id",
        )
        context_exprs = (
            "struct(test_name, lib, grp, item_type) AS context",
            "(has_patron AND has_copy) IS TRUE AS known",
        )
        enriched = materialize(
            enriched.selectExpr(*requests.columns, *context_exprs), "policy-calls"
        )
        with_rules = lookup_join(
            enriched,
            self._deciding_rules(distinct_keys(enriched, "context")),
            "context",
        )
        with_metrics = lookup_join(with_rules, self._measures(enriched), "usr")
        results = with_metrics.selectExpr(
            *requests.columns, "rule.id AS rule_id", f"{REASON} AS reason"
        )
        return results.withColumn("success", col("reason") == "ok")

    def _rule(self, test_name: str) -> Rule:
        def evaluate(requests: DataFrame) -> DataFrame:
            test_requests = requests.selectExpr(
                "*",
                f"'{test_name}' AS test_name",
                f"{DECIDING_LIBRARY[test_name]} AS lib",
            )
            return self.with_verdict(test_requests).selectExpr(
                *requests.columns, "1 AS seq", "success"
            )

        return evaluate

    def policy(
        self, blocking_penalties: Sequence[int] = BLOCKING_PENALTIES
    ) -> LendingPolicy:
        """Wrap these rules in a ``LendingPolicy`` for the notice jobs, with one result per request."""
        return LendingPolicy(
            self._rule("renew"), self._rule("permit"), blocking_penalties
        )
