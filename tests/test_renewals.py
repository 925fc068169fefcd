"""Tests for renewal reports, using a small shared dataset with hand-computed expected rows."""

from decimal import Decimal

import pytest

from duebell.plans import hierarchy, policies, renewals
from tests.library import BRANCH, NOW, Library
from tests.support import at, to_sorted_tuples

FREE, REFUSED, OWING, HELD, PENALIZED, USED_UP, UNKNOWN, AT_OUTLET = range(1, 9)
OUTLET = 11
DEBTOR = 20
OWING_COPY = 30
HELD_COPY = 31


@pytest.fixture(scope="module")
def tables(spark):
    """Build tables for a branch with a 10.00 fine limit, an outlet with no limit, and one loan per block reason."""
    library = Library()
    library.unit(id=OUTLET, parent_ou=BRANCH)
    library.patron(id=DEBTOR)
    for amount in ("12.50", "-9.00"):
        library.debt(DEBTOR, amount)
    penalties = [
        {"standing_penalty": 2},
        {"standing_penalty": 20},
        {"standing_penalty": 3, "stop_date": NOW},
    ]
    library.loan(id=FREE, renew=(True, None), balance_owed=Decimal("10.00"))
    library.loan(id=REFUSED, renew=(True, False), renewal_remaining=0)
    library.loan(id=OWING, usr=DEBTOR, target_copy=library.copy("Owed", id=OWING_COPY))
    library.loan(id=HELD, target_copy=library.copy("Held", id=HELD_COPY))
    library.loan(id=PENALIZED, usr=library.patron(penalties=penalties))
    library.loan(id=USED_UP, renewal_remaining=-1)
    library.loan(id=UNKNOWN, renewal_remaining=None)
    library.loan(id=AT_OUTLET, usr=DEBTOR, circ_lib=OUTLET)
    library.hold(id=1, mapped_to=[OWING_COPY], usr=DEBTOR)
    library.hold(id=2, mapped_to=[HELD_COPY, HELD_COPY], current_copy=HELD_COPY)
    library.hold(id=3, current_copy=HELD_COPY, thaw_date=NOW)
    library.hold(id=4, mapped_to=[HELD_COPY], permit=(None, True))
    library.hold(id=5, mapped_to=[HELD_COPY], expire_time=NOW)
    return library.tables(spark)


def test_reports_first_block_reason_per_loan(spark, tables):
    assert to_sorted_tuples(renewals.renewal_block_reasons(spark, tables)) == [
        (FREE, True, 0, 0, False, "renewable"),
        (REFUSED, False, 0, 0, False, "policy"),
        (OWING, True, Decimal("2.50"), 1, False, "fines"),
        (HELD, True, 0, 2, False, "holds"),
        (PENALIZED, True, 0, 0, True, "penalty"),
        (USED_UP, True, 0, 0, False, "exhausted"),
        (UNKNOWN, True, 0, 0, False, "unknown"),
        (AT_OUTLET, True, 0, 0, False, "renewable"),
    ]


def test_gate_summary_counts_total_and_exclusive_blocks(spark, tables):
    assert [
        row[1:]
        for row in to_sorted_tuples(renewals.renewal_gate_summary(spark, tables))
        if row[0] == BRANCH
    ] == [
        ("exhausted", 7, 2, 1),
        ("fines", 7, 1, 0),
        ("holds", 7, 2, 1),
        ("penalty", 7, 1, 1),
        ("policy", 7, 1, 0),
    ]


def test_policy_results_are_aggregated_into_verdicts(spark, tables):
    assert to_sorted_tuples(renewals.renewal_policy_verdicts(spark, tables))[:2] == [
        (FREE, 2, 0, True),
        (REFUSED, 2, 1, False),
    ]
    assert to_sorted_tuples(renewals.hold_candidates(spark, tables)) == [
        (1, OWING_COPY, False, True, True),
        (2, HELD_COPY, True, True, True),
        (3, HELD_COPY, True, False, True),
        (4, HELD_COPY, False, True, False),
    ]


def test_hidden_blocking_holds_and_top_blocking_titles(spark, tables):
    hidden_holds_df = renewals.hidden_blocking_holds(spark, tables)
    assert to_sorted_tuples(hidden_holds_df) == [
        (OWING, DEBTOR, OWING_COPY, 1, 1, at("2024-01-03 12:00"))
    ]
    titles_df = renewals.top_renewal_blocking_titles(spark, tables).drop("record_id")
    assert to_sorted_tuples(titles_df) == [
        (BRANCH, 1, "Held", 1, 2),
        (BRANCH, 2, "Owed", 1, 1),
    ]


def test_fine_limit_is_not_inherited_and_affected_loans_are_reported(spark, tables):
    owed, excess = Decimal("12.50"), Decimal("2.50")
    debtor_rows = [
        row[1:]
        for row in to_sorted_tuples(renewals.patron_excess_fines(spark, tables))
        if row[0] == DEBTOR
    ]
    assert debtor_rows == [(BRANCH, 1, owed, 10, excess), (OUTLET, 1, owed, None, 0)]
    assert to_sorted_tuples(hierarchy.inherited_fine_limits(spark, tables)) == [
        (AT_OUTLET, OUTLET, BRANCH, 10, owed, excess)
    ]


def test_fine_limit_and_penalty_code_what_if_reports(spark, tables):
    assert to_sorted_tuples(
        policies.fine_limit_what_if(spark, tables, limits=["9.99", "12.50"])
    ) == [
        (BRANCH, Decimal("9.99"), 2, 2, 1, 0),
        (BRANCH, Decimal("12.50"), 0, 0, 0, 1),
        (OUTLET, Decimal("9.99"), 1, 1, 1, 0),
        (OUTLET, Decimal("12.50"), 0, 0, 0, 0),
    ]
    assert to_sorted_tuples(policies.penalty_code_what_if(spark, tables)) == [
        (2, True, 1, 1, 1),
        (20, False, 1, 1, 0),
    ]


def test_renewal_chains_handle_missing_parents_forks_and_cycles(spark):
    library = Library()
    for loan_id, parent_id in {1: 99, 2: 1, 3: 1, 4: 3, 5: 6, 6: 5, 7: 6}.items():
        library.loan(id=loan_id, parent_circ=parent_id)
    assert to_sorted_tuples(
        renewals.renewal_chains(spark, library.tables(spark)).drop("first_checkout")
    ) == [
        (1, 1, 0, 2),
        (2, 1, 1, 0),
        (3, 1, 1, 1),
        (4, 1, 2, 0),
        (5, None, None, 1),
        (6, None, None, 2),
        (7, None, None, 0),
    ]
