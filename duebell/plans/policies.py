"""What-if analysis of alternative lending rules, fine limits and penalty lists on current loans and holds."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
)

from duebell.clock import Clock
from duebell.defaults import SNAPSHOT_CLOCK
from duebell.functions.times import local_date
from duebell.operators.catalog import with_copy
from duebell.operators.fines import with_fines
from duebell.operators.holds import active_holds, candidate_holds
from duebell.operators.house_rules import HouseRules
from duebell.operators.joins import distinct_keys, bloom_semi_join, lookup_join
from duebell.operators.loans import open_loan_counts, open_loans
from duebell.operators.patrons import BLOCKING_PENALTIES, standing_penalties
from duebell.operators.policy import (
    PERMIT_ARGUMENTS,
    RENEW_ARGUMENTS,
    LendingPolicy,
    Rule,
    with_permit_verdict,
    with_renew_verdict,
)
from duebell.operators.rule_matrix import RuleMatrix
from duebell.plans.notices import CourtesyFacts, courtesy_loans
from duebell.session import fresh_folder, materialize
from duebell.settings import NoticeRules
from duebell.sources.stored import StoredTable
from duebell.sources.tables import Source, Tables, open_tables

CALL_COLUMNS = ("copy_id", "usr")
TRIAL_FINE_LIMITS = ("0.00", "5.00", "10.00", "25.00", "50.00", "100.00")


def new_books_rule(tables: Tables) -> Rule:
    """Build an example renewal rule that rejects new books, and deleted patrons outside their home library."""

    def rule(calls: DataFrame) -> DataFrame:
        patrons = tables.patron.selectExpr("id AS usr", "home_ou", "deleted")
        enriched_calls = lookup_join(with_copy(calls, tables.item_copy), patrons, "usr")
        answers_expr = "concat(array(location != 'New Books'), if(home_ou != circ_lib, array(NOT deleted), array()))"
        return enriched_calls.selectExpr(
            *RENEW_ARGUMENTS, f"explode({answers_expr}) AS success"
        )

    return rule


def local_pickup_rule(tables: Tables) -> Rule:
    """Build an example permit rule that requires pickup at the request library unless another user placed the hold."""

    def rule(calls: DataFrame) -> DataFrame:
        answers_expr = "array(pickup_lib = request_lib OR requestor != usr, true)"
        enriched_calls = with_copy(calls, tables.item_copy)
        return enriched_calls.selectExpr(
            *PERMIT_ARGUMENTS, f"posexplode({answers_expr}) AS (seq, success)"
        )

    return rule


def custom_renewal_policy(
    spark: SparkSession, source: Source, *, rule: Rule | None = None
) -> DataFrame:
    """Evaluate a custom renewal ``rule`` (default: ``new_books_rule``) against every open loan."""
    tables = open_tables(spark, source)
    loans = with_renew_verdict(open_loans(tables.loans), rule or new_books_rule(tables))
    return loans.select("circ_id", "answers", "policy_ok")


def custom_hold_permit_rule(
    spark: SparkSession,
    source: Source,
    *,
    clock: Clock = SNAPSHOT_CLOCK,
    rule: Rule | None = None,
) -> DataFrame:
    """Count each copy's candidate holds and those permitted by a custom ``rule`` (default: ``local_pickup_rule``)."""
    tables = open_tables(spark, source)
    candidates = candidate_holds(
        active_holds(tables.holds, clock), tables.hold_copy_map
    )
    return (
        with_permit_verdict(candidates, rule or local_pickup_rule(tables))
        .groupBy("copy_id")
        .agg(
            count("*").alias("candidate_holds"),
            count_if("permitted").alias("permitted_holds"),
        )
    )


def _all_policy_calls(tables: Tables, clock: Clock) -> tuple[DataFrame, DataFrame]:
    """Return renew calls for all open loans, and permit calls for each active hold and candidate copy."""
    holds = candidate_holds(active_holds(tables.holds, clock), tables.hold_copy_map)
    return open_loans(tables.loans).select("circ_id", *RENEW_ARGUMENTS), holds.select(
        "hold_id", *PERMIT_ARGUMENTS
    )


def _union_policy_verdicts(
    loans: DataFrame, holds: DataFrame, *verdict_exprs: str
) -> DataFrame:
    loans = loans.selectExpr(
        "'renew' AS test_name",
        "circ_id AS source_id",
        "circ_lib AS lib",
        *CALL_COLUMNS,
        *verdict_exprs,
    )
    return loans.union(
        holds.selectExpr(
            "'permit'", "hold_id", "pickup_lib", *CALL_COLUMNS, *verdict_exprs
        )
    )


def native_policy_evaluation(
    spark: SparkSession, source: Source, *, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Evaluate the library system's rule matrices for each open loan and each active hold's candidate copies.

    ``source_id`` is the loan or hold ID, and ``rule_id`` identifies the most specific matching rule.
    See ``RuleMatrix.with_verdict`` for the possible ``reason`` values.
    """
    tables = open_tables(spark, source)
    verdicts = RuleMatrix(tables, clock).with_verdict(
        _union_policy_verdicts(*_all_policy_calls(tables, clock))
    )
    return verdicts.select(
        "test_name", "source_id", "copy_id", "rule_id", "reason", "success"
    )


def house_rules_what_if(
    spark: SparkSession,
    source: Source,
    *,
    clock: Clock = SNAPSHOT_CLOCK,
    not_renewable: Sequence[str] = (),
    not_holdable: Sequence[str] = (),
) -> DataFrame:
    """Compare the simplified ``HouseRules`` verdict with the recorded one for every open loan and active hold.

    ``source_id`` is the loan or hold ID, and ``refusals`` lists all rejection reasons. ``recorded_success``
    is the verdict that notices currently use, derived from the library system's answers.
    """
    tables = open_tables(spark, source)
    rules = HouseRules(
        tables, clock, not_renewable=not_renewable, not_holdable=not_holdable
    )
    stored_policy, (loans, holds) = LendingPolicy.stored(
        tables.policy_result
    ), _all_policy_calls(tables, clock)
    loans = with_renew_verdict(loans, stored_policy.renew).selectExpr(
        *loans.columns, "policy_ok AS permitted"
    )
    return _union_policy_verdicts(
        rules.with_renew_refusals(loans),
        rules.with_permit_refusals(with_permit_verdict(holds, stored_policy.permit)),
        "size(refusals) = 0 AS success",
        "array_join(refusals, ',') AS refusals",
        "permitted AS recorded_success",
    )


def unanswered_policy_calls(
    spark: SparkSession,
    source: Source,
    *,
    clock: Clock = SNAPSHOT_CLOCK,
    rules: NoticeRules = NoticeRules(),
    work_list_dir: str | None = None,
    facts: CourtesyFacts | None = None,
) -> DataFrame:
    """Return the policy calls the courtesy export requires, flagging those the library system has ``answered``.

    A missing answer would make a notice report no remaining renewals. Each courtesy loan requires a renew call.
    Loans not blocked by an answer or another check also require a permit call for each candidate hold on their copy.
    ``loans`` is the number of loans that require a call, and ``first_due`` is their earliest due date.
    Unanswered calls are written to a work list, overwriting the previous one. Pass ``facts`` built with the same
    clock and rules to avoid recomputing the loans and holds.
    """
    tables = open_tables(spark, source)
    policy = LendingPolicy.stored(tables.policy_result, rules.blocking_penalties)
    loans = (
        facts.loans(policy)
        if facts
        else courtesy_loans(tables, clock, policy, rules.courtesy_days)
    )
    loan_aggs = count("*").alias("loans"), F.min(
        local_date("due_date", clock.zone)
    ).alias("first_due")
    renewals = loans.groupBy(*CALL_COLUMNS, col("circ_lib").alias("lib")).agg(
        *loan_aggs, expr("max(answers) > 0 AS answered")
    )

    renewal_candidates = loans.where(
        "(policy_ok OR answers = 0) AND excess_fines = 0 AND NOT penalized AND renewal_remaining > 0"
    )
    copy_ids = distinct_keys(renewal_candidates, "copy_id")
    if facts:
        holds = facts.candidates(copy_ids)
    else:
        holds = candidate_holds(
            active_holds(tables.holds, clock), tables.hold_copy_map, copy_ids
        )
    permits = distinct_keys(holds, *PERMIT_ARGUMENTS).withColumnRenamed(
        "pickup_lib", "lib"
    )
    answers = bloom_semi_join(
        tables.policy_result.where("test_name = 'permit'"), copy_ids, "copy_id"
    )
    answers = distinct_keys(answers, *CALL_COLUMNS, "lib").withColumn(
        "answered", lit(True)
    )
    permits = lookup_join(
        lookup_join(
            permits, renewal_candidates.groupBy("copy_id").agg(*loan_aggs), "copy_id"
        ),
        answers,
        [*CALL_COLUMNS, "lib"],
    )

    calls = permits.fillna({"answered": False}).selectExpr("'permit' AS test_name", "*")
    calls = calls.unionByName(
        renewals.selectExpr("'renew' AS test_name", "*"), allowMissingColumns=True
    )
    calls = materialize(calls, "needed-calls")
    unanswered = calls.where("NOT answered").drop("answered")
    StoredTable(
        spark, work_list_dir or fresh_folder(spark, "work-list"), unanswered.schema
    ).replace(unanswered)
    return calls


def fine_limit_what_if(
    spark: SparkSession,
    source: Source,
    *,
    limits: Sequence[str | int | Decimal] = TRIAL_FINE_LIMITS,
) -> DataFrame:
    """Count blocked open loans and borrowers per library and trial fine limit, with changes from the current limit."""
    tables = open_tables(spark, source)
    borrowers = with_fines(
        open_loan_counts(tables.loans, "usr", "circ_lib"), tables.loans, tables.org_unit
    )
    trial_limits = array(
        *(lit(limit) for limit in sorted(set(map(Decimal, limits))))
    ).cast("array<decimal(12,2)>")
    return (
        borrowers.withColumn("trial_limit", explode(trial_limits))
        .selectExpr(
            "*",
            "owed > trial_limit AS blocked",
            "(owed > fine_limit) IS TRUE AS blocked_today",
        )
        .groupBy("circ_lib", "trial_limit")
        .agg(
            expr("sum(if(blocked, open_loans, 0)) AS blocked_loans"),
            expr("count_if(blocked) AS blocked_patrons"),
            expr(
                "sum(if(blocked AND NOT blocked_today, open_loans, 0)) AS newly_blocked"
            ),
            expr(
                "sum(if(blocked_today AND NOT blocked, open_loans, 0)) AS newly_freed"
            ),
        )
    )


def penalty_code_what_if(
    spark: SparkSession,
    source: Source,
    *,
    clock: Clock = SNAPSHOT_CLOCK,
    codes: Sequence[int] = BLOCKING_PENALTIES,
) -> DataFrame:
    """For each standing penalty code, count loans blocked or unblocked by adding it to or removing it from ``codes``."""
    tables = open_tables(spark, source)
    penalty_codes = array_distinct(standing_penalties(clock)["standing_penalty"])
    patrons = tables.patron.select(
        col("id").alias("usr"), penalty_codes.alias("codes")
    ).where("size(codes) > 0")
    return (
        patrons.join(open_loan_counts(tables.loans, "usr"), "usr", "left")
        .withColumn("listed", F.filter("codes", lambda code: code.isin(list(codes))))
        .selectExpr(
            "explode(codes) AS code", "listed", "coalesce(open_loans, 0) AS loans"
        )
        .groupBy("code", expr("array_contains(listed, code) AS on_list"))
        .agg(
            expr("count(*) AS patrons"),
            expr("sum(loans) AS open_loans"),
            expr(
                "sum(if(size(array_remove(listed, code)) = 0, loans, 0)) AS deciding_loans"
            ),
        )
    )
