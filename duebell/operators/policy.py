"""Lending policy, defined by caller-supplied rules.

A *rule* takes a DataFrame of distinct inputs and returns zero or more result rows for each, with the input columns
and a nullable ``success``. A permit rule also numbers its results with ``seq``. Results may omit
argument columns they do not depend on, and results that match no input are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from duebell.operators.joins import distinct_keys, lookup_join, prefilter_by_keys
from duebell.operators.patrons import BLOCKING_PENALTIES

Rule = Callable[[DataFrame], DataFrame]

RENEW_ARGUMENTS = ("copy_id", "usr", "circ_lib")
PERMIT_ARGUMENTS = ("copy_id", "usr", "pickup_lib", "request_lib", "requestor")


def table_rule(results: DataFrame) -> Rule:
    """Build a rule that returns precomputed results."""
    return lambda inputs: results


def table_function_rule(function_name: str, arg_cols: Sequence[str]) -> Rule:
    """Build a rule that calls a registered SQL table function or Python UDTF once per distinct input."""
    args_sql = ", ".join(f"calls.{name}" for name in arg_cols)
    query = f"SELECT calls.*, answers.* FROM {{calls}} AS calls JOIN LATERAL {function_name}({args_sql}) AS answers"
    return lambda inputs: inputs.sparkSession.sql(
        query, calls=distinct_keys(inputs, *arg_cols)
    )


def stored_rule(policy_result: DataFrame, test_name: str, org_col: str) -> Rule:
    """Build a rule from the results that the library system recorded for the given policy test."""
    results = policy_result.where(col("test_name") == test_name)
    return table_rule(
        results.selectExpr("copy_id", "usr", f"lib AS {org_col}", "seq", "success")
    )


@dataclass(frozen=True)
class LendingPolicy:
    """A renewal rule, a hold permit rule and the penalty codes that block renewals."""

    renew: Rule
    permit: Rule
    blocking_penalties: Sequence[int] = BLOCKING_PENALTIES

    @classmethod
    def stored(
        cls,
        policy_result: DataFrame,
        blocking_penalties: Sequence[int] = BLOCKING_PENALTIES,
    ) -> LendingPolicy:
        """Build a policy from the library system's recorded results."""
        renew_rule = stored_rule(policy_result, "renew", "circ_lib")
        return cls(
            renew_rule,
            stored_rule(policy_result, "permit", "pickup_lib"),
            blocking_penalties,
        )


def _evaluate_rule(
    rule: Rule, df: DataFrame, arg_cols: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    results = rule(distinct_keys(df, *arg_cols))
    join_keys = [name for name in arg_cols if name in results.columns]
    if not join_keys:
        raise ValueError(
            f"a rule's answers need at least one of the columns {', '.join(arg_cols)}"
        )
    return results, join_keys


def with_renew_verdict(
    loans: DataFrame, rule: Rule, few: DataFrame | None = None
) -> DataFrame:
    """Add ``answers``, ``refusals`` and ``policy_ok``, which requires at least one true result and no false ones.

    Pass a small superset of the loans as ``few`` to avoid shuffling the results for other copies.
    """
    results, join_keys = _evaluate_rule(rule, loans, RENEW_ARGUMENTS)
    if few is not None and "copy_id" in join_keys:
        results = prefilter_by_keys(results, few, "copy_id")
    verdicts = results.groupBy(*join_keys).agg(
        expr("int(count(*)) AS answers"),
        expr("int(count_if(NOT success)) AS refusals"),
        expr("bool_and(success) AS policy_ok"),
    )
    return lookup_join(loans, verdicts, join_keys).fillna(
        {"answers": 0, "refusals": 0, "policy_ok": False}
    )


def with_permit_verdict(
    candidates: DataFrame, rule: Rule, copies: DataFrame | None = None
) -> DataFrame:
    """Add ``permitted``, which is true if the first result by ``seq`` is true. Later results are ignored.

    If the candidates cover only a few copies, pass them as ``copies`` to avoid shuffling the results for the rest.
    """
    results, join_keys = _evaluate_rule(rule, candidates, PERMIT_ARGUMENTS)
    if copies is not None and "copy_id" in join_keys:
        results = prefilter_by_keys(results, copies, "copy_id")
    permitted = (
        results.groupBy(*join_keys)
        .agg(expr("min_by(success, seq) AS permitted"))
        .where("permitted")
    )
    return lookup_join(candidates, permitted, join_keys).withColumn(
        "permitted", isnotnull("permitted")
    )
