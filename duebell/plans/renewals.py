"""Loan renewal eligibility reports, broken down by check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    desc,
    expr,
    row_number,
)

from duebell.clock import Clock
from duebell.defaults import SNAPSHOT_CLOCK
from duebell.operators import bitsets
from duebell.operators.catalog import with_item, with_title
from duebell.operators.fines import excess_fines, with_fines
from duebell.operators.holds import active_holds, candidate_holds
from duebell.operators.joins import distinct_keys, lookup_join
from duebell.operators.loans import (
    open_loan_counts,
    open_loans,
    resolve_renewal_chains,
    with_times_renewed,
)
from duebell.operators.patrons import BLOCKING_PENALTIES, penalized_patrons
from duebell.operators.policy import (
    LendingPolicy,
    with_permit_verdict,
    with_renew_verdict,
)
from duebell.operators.renewals import (
    RENEWAL_BLOCK_CONDITIONS,
    first_blocking_check,
    permitted_holds,
    renewable_copies,
    with_hold_counts,
    with_renewal_facts,
)
from duebell.plans.notices import courtesy_loans
from duebell.session import materialize
from duebell.sources.tables import Source, Tables, open_tables


def renewal_policy_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the library system's recorded renewal answers into one verdict per open loan."""
    tables = open_tables(spark, source)
    loans = with_renew_verdict(
        open_loans(tables.loans),
        LendingPolicy.stored(tables.policy_result.distinct()).renew,
    )
    return loans.select("circ_id", "answers", "refusals", "policy_ok")


def patron_excess_fines(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each borrower's unpaid fines above the limit of each library where they have open loans."""
    tables = open_tables(spark, source)
    borrowers = with_fines(
        open_loan_counts(tables.loans, "usr", "circ_lib"), tables.loans, tables.org_unit
    )
    return borrowers.withColumn("excess", excess_fines())


def blocking_penalties(
    spark: SparkSession,
    source: Source,
    *,
    clock: Clock = SNAPSHOT_CLOCK,
    codes: Sequence[int] = BLOCKING_PENALTIES,
) -> DataFrame:
    """Return patrons with renewal-blocking penalties, the block's expiry (null if indefinite) and open loan counts."""
    tables = open_tables(spark, source)
    blocked_patrons = penalized_patrons(tables.patron, clock, codes).selectExpr(
        "usr",
        "array_join(sort_array(array_distinct(blocking.standing_penalty)), ',') AS codes",
        "if(exists(blocking.stop_date, stop -> stop IS NULL), NULL, array_max(blocking.stop_date)) AS blocked_until",
    )
    return blocked_patrons.join(
        open_loan_counts(tables.loans, "usr"), "usr", "left"
    ).fillna({"open_loans": 0})


def hold_candidates(
    spark: SparkSession, source: Source, *, clock: Clock = SNAPSHOT_CLOCK
) -> DataFrame:
    """Return one row per active hold and candidate copy, with the match source and permit verdict."""
    tables = open_tables(spark, source)
    candidates = candidate_holds(
        active_holds(tables.holds, clock), tables.hold_copy_map
    )
    candidates = with_permit_verdict(
        candidates, LendingPolicy.stored(tables.policy_result).permit
    )
    return candidates.select(
        "hold_id", "copy_id", "by_current_copy", "by_copy_map", "permitted"
    )


def _loans_with_renewal_checks(
    tables: Tables, clock: Clock, policy: LendingPolicy | None
) -> DataFrame:
    """Return all open loans with the input columns for the five renewal checks."""
    policy = policy or LendingPolicy.stored(tables.policy_result)
    loans = with_renewal_facts(open_loans(tables.loans), tables, clock, policy)
    return with_hold_counts(loans, permitted_holds(tables, clock, policy))


def renewal_block_reasons(
    spark: SparkSession,
    source: Source,
    *,
    clock: Clock = SNAPSHOT_CLOCK,
    policy: LendingPolicy | None = None,
) -> DataFrame:
    """Return each open loan with its renewal check inputs and the first check that blocks it."""
    default_reason = expr("if(renewal_remaining IS NULL, 'unknown', 'renewable')")
    return _loans_with_renewal_checks(open_tables(spark, source), clock, policy).select(
        "circ_id",
        "policy_ok",
        "excess_fines",
        "permitted_holds",
        "penalized",
        coalesce(first_blocking_check(), default_reason).alias("reason"),
    )


def renewal_gate_summary(
    spark: SparkSession,
    source: Source,
    *,
    clock: Clock = SNAPSHOT_CLOCK,
    policy: LendingPolicy | None = None,
) -> DataFrame:
    """Count blocked open loans per library and renewal check, and how many fail only that check."""
    loans = _loans_with_renewal_checks(open_tables(spark, source), clock, policy)
    loans = loans.withColumn(
        "blocks",
        expr(
            " + ".join(
                f"int({condition})" for condition in RENEWAL_BLOCK_CONDITIONS.values()
            )
        ),
    )
    check_counts = [
        expr(
            f"struct('{check_name}', count(*), count_if({condition}), count_if(({condition}) AND blocks = 1))"
        )
        for check_name, condition in RENEWAL_BLOCK_CONDITIONS.items()
    ]
    return (
        loans.groupBy("circ_lib")
        .agg(array(*check_counts).alias("tallies"))
        .selectExpr(
            "circ_lib", "inline(tallies) AS (gate, open_loans, blocked, blocked_alone)"
        )
    )


def hidden_blocking_holds(
    spark: SparkSession,
    source: Source,
    *,
    clock: Clock = SNAPSHOT_CLOCK,
    policy: LendingPolicy | None = None,
) -> DataFrame:
    """Find courtesy notices that report no holds although pending holds would block renewal even with fines paid.

    This happens because the export skips the hold lookup for copies whose loans are blocked by another check.
    """
    tables = open_tables(spark, source)
    policy = policy or LendingPolicy.stored(tables.policy_result)
    loans = courtesy_loans(tables, clock, policy)
    skipped_copies = distinct_keys(loans, "copy_id").join(
        renewable_copies(loans), "copy_id", "left_anti"
    )
    grouped_holds = permitted_holds(tables, clock, policy, skipped_copies).groupBy(
        "copy_id", "usr"
    )
    holds_by_patron = materialize(
        grouped_holds.agg(
            count("*").alias("holds"), F.min("request_time").alias("since")
        ),
        "waiting",
    )
    holds_by_copy = holds_by_patron.groupBy("copy_id").agg(
        F.sum("holds").alias("waiting"), F.min("since").alias("oldest_request")
    )
    return lookup_join(
        lookup_join(loans, holds_by_copy, "copy_id", "inner"),
        holds_by_patron,
        ["copy_id", "usr"],
    ).selectExpr(
        "circ_id",
        "usr",
        "copy_id",
        "int(waiting) AS waiting_holds",
        "int(coalesce(holds, 0)) AS own_holds",
        "oldest_request",
    )


def top_renewal_blocking_titles(
    spark: SparkSession,
    source: Source,
    *,
    clock: Clock = SNAPSHOT_CLOCK,
    policy: LendingPolicy | None = None,
    places: int = 10,
) -> DataFrame:
    """Return each library's top titles, ranked by the number of renewals blocked by pending holds.

    A popular copy can have many loans and many holds, so joining them directly would fan out. Instead, each
    hold is joined to a bitset of the libraries that have lent the copy, and counted once per library in the
    union of these bitsets across the title's copies.
    """
    tables = open_tables(spark, source)
    policy = policy or LendingPolicy.stored(tables.policy_result)
    loaned_copies = with_item(
        open_loan_counts(tables.loans, "copy_id", "circ_lib"), tables
    )
    loaned_copies = materialize(
        loaned_copies.select("copy_id", "record_id", "circ_lib", "open_loans"),
        "lent-copies",
    )
    holds = permitted_holds(
        tables, clock, policy, distinct_keys(loaned_copies, "copy_id")
    )
    holds = materialize(holds.select("copy_id", "hold_id"), "blocking-holds")

    blocked_copies = loaned_copies.join(
        distinct_keys(holds, "copy_id"), "copy_id", "left_semi"
    )
    library_bitsets = loaned_copies.groupBy(
        "copy_id", "record_id", bitsets.word_index("circ_lib").alias("word")
    )
    library_bitsets = library_bitsets.agg(
        bit_or(bitsets.bit_mask("circ_lib")).alias("bits")
    )
    blocking_holds = lookup_join(holds, library_bitsets, "copy_id", "inner").groupBy(
        "record_id", "hold_id", "word"
    )
    blocking_holds = bitsets.unpack(
        blocking_holds.agg(bit_or("bits").alias("bits")), "circ_lib"
    )
    rank_window = Window.partitionBy("circ_lib").orderBy(
        desc("blocked_loans"), desc("blocking_holds"), "record_id"
    )
    top_titles = (
        blocked_copies.unionByName(blocking_holds, allowMissingColumns=True)
        .groupBy("circ_lib", "record_id")
        .agg(
            F.sum("open_loans").alias("blocked_loans"),
            count("hold_id").alias("blocking_holds"),
        )
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= places)
    )
    return with_title(top_titles, tables.record_entry).select(
        "circ_lib", "place", "record_id", "title", "blocked_loans", "blocking_holds"
    )


def renewal_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Return each loan's original checkout and total prior renewals, or nulls if its renewal chain has a cycle."""
    loans = open_tables(spark, source).loans
    loan_chains = loans.select("circ_id", "xact_start").join(
        resolve_renewal_chains(loans), "circ_id", "left"
    )
    return with_times_renewed(loan_chains, loans, "direct_renewals").selectExpr(
        "circ_id",
        "CASE WHEN rooted THEN root_id WHEN rooted IS NULL THEN circ_id END AS root_id",
        "CASE WHEN rooted THEN first_checkout WHEN rooted IS NULL THEN xact_start END AS first_checkout",
        "CASE WHEN rooted THEN int(steps) WHEN rooted IS NULL THEN 0 END AS renewals_before",
        "direct_renewals",
    )
