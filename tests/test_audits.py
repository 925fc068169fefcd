"""Tests for the audit jobs against hand-computed expected rows. All numbers and titles are synthetic."""

import pytest

from duebell.defaults import SNAPSHOT_CLOCK
from duebell.plans import audits, notices
from duebell.streaming.holds import hold_notice_feed
from tests.library import BRANCH, NOW, ON_SHELF_FIELDS, WEST, Library
from tests.support import at, to_sorted_tuples

OVERDUE_LOAN_FIELDS = {"due_date": at("2024-01-05 12:00")}
MAX_FINES_LOAN_FIELDS = OVERDUE_LOAN_FIELDS | {"stop_fines": "MAXFINES"}
MISSING = 1


def ids(df):
    return {row[0] for row in df.collect()}


def test_superseded_audit_includes_only_loans_with_notices(spark):
    library = Library()

    def add_loan_pair(second_start="2024-01-10 12:00", **fields):
        fields = {"target_copy": library.copy()} | fields
        return library.loan(**fields), library.loan(
            target_copy=fields["target_copy"],
            xact_start=at(second_start),
            due_date=None,
        )

    expected = [
        (*add_loan_pair(), False),
        (*add_loan_pair(**MAX_FINES_LOAN_FIELDS), True),
        (*add_loan_pair(stop_fines="LOST"), False),
    ]
    for reason in ("LOST", "CLAIMSRETURNED", None):
        add_loan_pair(**OVERDUE_LOAN_FIELDS, stop_fines=reason)
    add_loan_pair(target_copy=MISSING)
    add_loan_pair(
        **MAX_FINES_LOAN_FIELDS,
        target_copy=library.copy(call_number=library.call_number(marc=None))
    )
    add_loan_pair(usr=library.patron(channels="email"))
    add_loan_pair(second_start="2024-01-15 11:01")
    superseded_df = audits.superseded_loan_notices(spark, library.tables(spark))
    assert (
        to_sorted_tuples(superseded_df.select("circ_id", "latest_loan", "overdue"))
        == expected
    )


def test_drift_audit_includes_only_holds_with_notices(spark):
    library = Library()

    def add_hold(event_overrides, **table_overrides):
        base_fields = ON_SHELF_FIELDS | {
            "usr": library.patron(),
            "pickup_lib": BRANCH,
            "current_copy": library.copy(),
        }
        hold_id = library.hold(**base_fields | table_overrides)
        if event_overrides is not None:
            library.event(
                "hold",
                "2024-01-15 08:00",
                hold_id=hold_id,
                **base_fields | event_overrides
            )
        return hold_id

    expected = [
        (add_hold(None), "missing_from_feed"),
        (add_hold({"current_copy": MISSING}), "missing_from_feed"),
        (add_hold({}, fulfillment_time=NOW), "stale_in_feed"),
        (add_hold({"shelf_expire_time": at("2024-01-22 10:00")}), "details_differ"),
    ]
    add_hold({})
    add_hold({"shelf_expire_time": at("2024-01-21 23:00")})
    add_hold(None, usr=library.patron(channels="email"))
    add_hold(None, current_copy=MISSING)
    add_hold({"usr": library.patron(deleted=True)}, cancel_time=NOW)
    assert (
        to_sorted_tuples(
            audits.hold_feed_drift(spark, library.tables(spark)).select(
                "hold_id", "drift"
            )
        )
        == expected
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_superseded_and_drift_audits_report_only_ids_with_notices(
    spark, folders, tables
):
    folder = folders[tables]
    loan_ids = ids(notices.courtesy_notices(spark, folder)) | ids(
        notices.overdue_notices(spark, folder)
    )
    assert ids(audits.superseded_loan_notices(spark, folder)) <= loan_ids
    table_hold_ids = ids(notices.hold_notices(spark, folder))
    feed_hold_ids = ids(hold_notice_feed(spark, folder, runs=[SNAPSHOT_CLOCK]))
    assert (
        table_hold_ids ^ feed_hold_ids
        <= ids(audits.hold_feed_drift(spark, folder))
        <= table_hold_ids | feed_hold_ids
    )


def test_overdue_audit_reports_exclusion_reasons(spark):
    library = Library()
    expected = [
        (library.loan(**MAX_FINES_LOAN_FIELDS), 10, "notified"),
        (
            library.loan(
                **MAX_FINES_LOAN_FIELDS, usr=library.patron(barcode=None), circ_lib=WEST
            ),
            10,
            "not_subscriber",
        ),
        (library.loan(**OVERDUE_LOAN_FIELDS, circ_lib=WEST), 10, "out_of_scope"),
        (
            library.loan(due_date=at("2023-07-19 00:00"), stop_fines="LOST"),
            180,
            "too_old",
        ),
        (
            library.loan(**OVERDUE_LOAN_FIELDS, stop_fines="LOST", target_copy=MISSING),
            10,
            "lost_or_claimed",
        ),
        (library.loan(**OVERDUE_LOAN_FIELDS, target_copy=MISSING), 10, "missing_item"),
        (library.loan(due_date=at("2024-01-14 23:59")), 1, "null_stop_reason"),
    ]
    library.loan(due_date=at("2024-01-15 00:00"))
    assert (
        to_sorted_tuples(audits.overdue_exclusion_audit(spark, library.tables(spark)))
        == expected
    )


def test_audits_report_dropped_and_out_of_scope_notices(spark):
    library = Library()
    untitled_copy = library.copy(call_number=library.call_number(simple_record=None))
    expected_dropped = [
        (
            "courtesy",
            library.loan(usr=library.patron(barcode=None), target_copy=MISSING),
            "no_card",
        ),
        (
            "courtesy",
            library.loan(target_copy=library.copy(call_number=MISSING)),
            "no_call_number",
        ),
        ("hold", library.ready_hold(current_copy=None), "no_copy"),
        ("hold", library.ready_hold(current_copy=untitled_copy), "no_title_row"),
        ("hold", library.ready_hold(pickup_lib=99), "no_pickup_library"),
    ]
    out_of_scope_loan = library.loan(
        target_copy=untitled_copy, usr=library.patron(home_ou=WEST)
    )
    tables = library.tables(spark)
    assert (
        to_sorted_tuples(audits.dropped_notice_audit(spark, tables).drop("usr"))
        == expected_dropped
    )
    out_of_scope_df = audits.out_of_scope_notices(spark, tables)
    assert to_sorted_tuples(out_of_scope_df.drop("usr")) == [
        ("courtesy", out_of_scope_loan, WEST, BRANCH, True)
    ]


def test_title_audit_reports_titles_altered_by_file_format(spark):
    library = Library()
    for title in ("Plain", "1999-12-31 a|b", "a|b\nc", "a\r\nb", None):
        library.copy(title)
    assert [
        row[2:]
        for row in to_sorted_tuples(
            audits.altered_title_audit(spark, library.tables(spark))
        )
    ] == [
        ("1999-12-31", "cut_to_date", 1),
        ("a\\|b c", "pipe", 1),
        ("a b", "line_break", 1),
    ]
