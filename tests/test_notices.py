"""Test boundary conditions and null handling in the four notice extracts against hand-computed cases."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from duebell import Clock, Tables
from duebell.operators.orgs import resolve_scope
from duebell.plans.notices import (
    courtesy_notices,
    hold_notices,
    notice_prefs,
    overdue_notices,
)
from tests.library import NOW, SYSTEM, WEST, Library
from tests.support import at, data_dir, to_sorted_tuples

# Each case pairs overrides with the expected (fines_owed, hold_count, renewal_remaining).
# The baseline is a renewable loan with two renewals left at a library with a fine limit of 10.00.
RENEWAL_CASES = {
    "nothing in the way": ({}, ("0", 0, 2)),
    "no policy answer": ({"renew": []}, ("0", 0, 0)),
    "only a null answer": ({"renew": [None]}, ("0", 0, 0)),
    "a refusal beside a yes": ({"renew": [True, False]}, ("0", 0, 0)),
    "a null beside a yes": ({"renew": [True, None]}, ("0", 0, 2)),
    "fines exactly at the limit": ({"debts": ["6.00", "4.00"]}, ("0", 0, 2)),
    "a credit offsets nothing": ({"debts": ["12.50", "-5.00"]}, ("2.50", 0, 0)),
    "the highest limit counts": (
        {"debts": ["12.50"], "limits": ["10.00", "15.00"]},
        ("0", 0, 2),
    ),
    "a parent's limit is not inherited": (
        {"debts": ["500.00"], "limits": []},
        ("0", 0, 2),
    ),
    "a lasting penalty": ({"penalty": (35, None)}, ("0", 0, 0)),
    "a penalty that ends now": ({"penalty": (2, NOW)}, ("0", 0, 2)),
    "a penalty of another code": ({"penalty": (1, None)}, ("0", 0, 2)),
    "a hold found by both routes": ({"hold": {}}, ("0", 1, 0)),
    "a hold that thaws now": ({"hold": {"thaw_date": NOW}}, ("0", 1, 0)),
    "a frozen hold": ({"hold": {"frozen": True}}, ("0", 0, 2)),
    "a hold that lapses now": ({"hold": {"expire_time": NOW}}, ("0", 0, 2)),
    "a hold without an answer": ({"hold": {"permit": []}}, ("0", 0, 2)),
    "a hold refused at first": ({"hold": {"permit": [False, True]}}, ("0", 0, 2)),
    "a hold with a null first answer": (
        {"hold": {"permit": [None, True]}},
        ("0", 0, 2),
    ),
    "a hold hidden by fines": ({"hold": {}, "debts": ["12.50"]}, ("2.50", 0, 0)),
    "a hold shown by another loan": (
        {"hold": {}, "debts": ["12.50"], "second_loan": True},
        ("2.50", 1, 0),
    ),
    "no renewals left": ({"remaining": 0}, ("0", 0, 0)),
    "a negative number left": ({"remaining": -1}, ("0", 0, 0)),
    "an unknown number left": ({"remaining": None}, ("0", 0, None)),
}


def add_renewal_case(
    library,
    renew=(True,),
    debts=(),
    limits=("10.00",),
    penalty=None,
    hold=None,
    second_loan=False,
    remaining=2,
):
    circ_lib_id = library.unit(
        limits, parent_ou=library.unit(["1.00"], parent_ou=SYSTEM)
    )
    patron_id = library.patron(
        penalties=penalty and [dict(zip(("standing_penalty", "stop_date"), penalty))]
    )
    copy_id = library.copy()
    for amount in debts:
        library.debt(patron_id, amount)
    if hold is not None:
        library.hold(current_copy=copy_id, mapped_to=[copy_id, copy_id], **hold)
    if second_loan:
        library.loan(target_copy=copy_id)
    return library.loan(
        renew,
        usr=patron_id,
        target_copy=copy_id,
        circ_lib=circ_lib_id,
        renewal_remaining=remaining,
    )


@pytest.fixture(scope="module")
def decisions(spark):
    library = Library()
    loan_ids = {
        name: add_renewal_case(library, **overrides)
        for name, (overrides, _) in RENEWAL_CASES.items()
    }
    rows_by_loan_id = {
        row.circ_id: row
        for row in courtesy_notices(spark, library.tables(spark)).collect()
    }
    return {name: rows_by_loan_id[loan_id] for name, loan_id in loan_ids.items()}


@pytest.mark.parametrize("case", RENEWAL_CASES)
def test_renewal_decision(decisions, case):
    fines, hold_count, remaining = RENEWAL_CASES[case][1]
    row = decisions[case]
    assert (row.fines_owed, row.hold_count, row.renewal_remaining) == (
        Decimal(fines),
        hold_count,
        remaining,
    )


def ids(df):
    return [row[0] for row in to_sorted_tuples(df)]


def test_courtesy_and_overdue_windows_share_midnight_boundary(spark):
    library = Library()
    due_times = (
        "2023-07-19 00:00:00",
        "2023-07-19 00:00:01",
        "2024-01-14 23:59:59",
        "2024-01-15 00:00:00",
        "2024-01-18 23:59:59",
        "2024-01-19 00:00:00",
    )
    loan_ids = [
        library.loan(due_date=at(due_time), stop_fines="MAXFINES")
        for due_time in due_times
    ]
    tables = library.tables(spark)
    assert ids(overdue_notices(spark, tables)) == loan_ids[1:3]
    assert ids(courtesy_notices(spark, tables)) == loan_ids[3:5]
    assert (
        ids(courtesy_notices(spark, tables, clock=Clock(NOW, "America/New_York")))
        == loan_ids[4:]
    )


def test_overdue_notices_filter_by_stop_reason(spark):
    library = Library()
    reasons = ("lost", None, "LOST", "CLAIMSRETURNED")
    loan_ids = [
        library.loan(due_date=at("2024-01-10 12:00"), stop_fines=reason)
        for reason in reasons
    ]
    for _ in range(2):
        library.loan(parent_circ=loan_ids[0], checkin_time=NOW)
    tables = library.tables(spark)
    counts_df = overdue_notices(spark, tables).select(
        "circ_id", "times_renewed", "max_renewal"
    )
    assert to_sorted_tuples(counts_df) == [(loan_ids[0], 2, 2)]
    assert ids(overdue_notices(spark, tables, keep_null_reason=True)) == loan_ids[:2]


def test_hold_ready_window_includes_shelf_time_and_excludes_expiry(spark):
    library = Library()
    ready_hold_id = library.ready_hold(shelf_time=NOW, title=None)
    for column in ("shelf_expire_time", "fulfillment_time", "cancel_time"):
        library.ready_hold(**{column: NOW})
    for column in ("shelf_expire_time", "shelf_time", "capture_time", "current_copy"):
        library.ready_hold(**{column: None})
    notices_df = hold_notices(spark, library.tables(spark))
    assert to_sorted_tuples(
        notices_df.select(
            "hold_id",
            "title",
            "hold_available_date",
            "pickup_location",
            "hold_pickup_date",
        )
    ) == [(ready_hold_id, None, date(2024, 1, 15), "BR", date(2024, 1, 21))]


def test_missing_title_row_drops_hold_and_overdue_but_not_courtesy_notices(spark):
    library = Library()
    copy_id = library.copy(call_number=library.call_number(simple_record=None))
    due_soon_loan_id = library.loan(target_copy=copy_id)
    library.loan(
        target_copy=copy_id, due_date=at("2024-01-10 12:00"), stop_fines="MAXFINES"
    )
    library.ready_hold(current_copy=copy_id)
    tables = library.tables(spark)
    assert to_sorted_tuples(
        courtesy_notices(spark, tables).select("circ_id", "title")
    ) == [(due_soon_loan_id, None)]
    assert ids(hold_notices(spark, tables)) == ids(overdue_notices(spark, tables)) == []


def test_notice_prefs_include_only_eligible_sms_subscribers(spark):
    library = Library()
    patron_id = library.patron(barcode="007")
    no_mobile_patron_id = library.patron(mobile=None, barcode="", locale=None)
    for overrides in (
        {"deleted": True},
        {"deleted": None},
        {"barcode": None},
        {"channels": "email"},
        {"channels": None},
    ):
        library.patron(**overrides)
    assert to_sorted_tuples(notice_prefs(spark, library.tables(spark))) == [
        (patron_id, "2035550100", "007", "en"),
        (no_mobile_patron_id, None, "", None),
    ]


def test_scope_filters_by_pickup_or_lending_library(spark):
    library = Library()
    visitor_id = library.patron(home_ou=WEST)
    hold_id = library.ready_hold(usr=visitor_id)
    loan_id = library.loan(usr=visitor_id)
    library.ready_hold(pickup_lib=WEST)
    library.loan(circ_lib=WEST)
    tables = library.tables(spark)
    scope = resolve_scope(tables.org_unit, "north")
    assert ids(hold_notices(spark, tables, scope=scope)) == [hold_id]
    assert ids(courtesy_notices(spark, tables, scope=scope)) == [loan_id]
    assert visitor_id not in ids(notice_prefs(spark, tables, scope=scope))


def test_courtesy_and_overdue_are_disjoint_and_higher_fines_never_add_renewals(spark):
    tables, higher_fine_tables = (
        Tables.from_folder(spark, data_dir("sf0.01")) for _ in range(2)
    )
    higher_fine_tables.circulation = tables.circulation.withColumn(
        "balance_owed", coalesce(F.abs("balance_owed"), lit(1))
    )
    baseline, with_higher_fines = (
        dict(
            to_sorted_tuples(
                courtesy_notices(spark, source)
                .select("circ_id", "renewal_remaining")
                .fillna(0)
            )
        )
        for source in (tables, higher_fine_tables)
    )
    assert baseline.keys() == with_higher_fines.keys() and baseline.keys().isdisjoint(
        ids(overdue_notices(spark, tables))
    )
    assert baseline != with_higher_fines and all(
        with_higher_fines[loan_id] <= baseline[loan_id] for loan_id in baseline
    )
