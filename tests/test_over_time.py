"""Tests for time-based loan and hold reports, with hand-computed expected rows."""

from datetime import date
from decimal import Decimal

from duebell.plans import holds, loans
from tests.library import BRANCH, NOW, ON_SHELF_FIELDS, Library
from tests.support import at, to_sorted_tuples


def test_overdue_aging_bucket_bounds_are_inclusive(spark):
    library = Library()
    usr = library.patron()
    library.loan(usr=usr, due_date=at("2024-01-15 00:00"))
    library.loan(
        usr=usr, due_date=at("2024-01-14 23:59"), balance_owed=Decimal("-1.00")
    )
    library.loan(usr=usr, due_date=at("2024-01-08 00:00"), balance_owed=Decimal("2.00"))
    for due_date in ("2024-01-07 23:59", "2023-07-20 00:00", "2023-07-19 23:59"):
        library.loan(usr=1, due_date=at(due_date))
    assert [
        row[1:]
        for row in to_sorted_tuples(loans.overdue_aging(spark, library.tables(spark)))
    ] == [
        ("1-7", 2, 1, 2, 2),
        ("180+", 1, 1, 0, 0),
        ("8-30", 1, 1, 0, 0),
        ("91-179", 1, 1, 0, 0),
    ]


def test_return_at_due_time_is_not_late(spark):
    library = Library()
    due_date = at("2023-12-31 23:59")
    for checkin_time in (due_date, due_date, at("2024-01-01 00:00"), None):
        library.loan(due_date=due_date, checkin_time=checkin_time, xact_finish=NOW)
    timeliness_df = loans.return_timeliness(spark, library.tables(spark))
    assert to_sorted_tuples(timeliness_df) == [
        (BRANCH, date(2023, 12, 1), True, 4, 1, 1, 0.5)
    ]


def test_four_day_courtesy_window_spans_97_hours_at_dst_end(spark):
    library = Library()
    for due_date in (
        "2023-11-03 03:59",
        "2023-11-03 04:00",
        "2023-11-07 04:59",
        "2023-11-07 05:00",
    ):
        library.loan(
            xact_start=at("2023-10-20 12:00"), due_date=at(due_date), checkin_time=NOW
        )
    assert [
        row[1:]
        for row in to_sorted_tuples(
            loans.local_zone_courtesy(spark, library.tables(spark))
        )
    ] == [
        (date(2023, 11, 3), 0, date(2023, 11, 3)),
        (date(2023, 11, 6), 3, date(2023, 11, 7)),
    ]


def test_hourly_runs_include_only_holds_on_shelf_at_run_time(spark):
    library = Library()
    shelf_time = at("2024-01-10 19:30")
    overnight_hold = library.ready_hold(
        shelf_time=shelf_time, fulfillment_time=at("2024-01-11 09:00")
    )
    library.ready_hold(
        shelf_time=at("2024-01-10 20:01"), cancel_time=at("2024-01-11 08:00")
    )
    tables = library.tables(spark)
    run_times = (at("2024-01-10 20:00"), at("2024-01-11 08:00"))
    assert to_sorted_tuples(holds.hold_notice_repeats(spark, tables)) == [
        (overnight_hold, 2, *run_times, 1800)
    ]
    assert to_sorted_tuples(holds.hourly_hold_replay(spark, tables)) == [
        (run_time, BRANCH, 1, 1, shelf_time) for run_time in run_times
    ]


def test_pickup_outcomes_summarize_shelved_holds(spark):
    library = Library()
    for hour in (9, 11, 12, 14, 19):
        library.ready_hold(fulfillment_time=at(f"2024-01-14 {hour:02}:00"))
    library.ready_hold(shelf_expire_time=NOW, cancel_time=NOW)
    library.ready_hold(shelf_expire_time=NOW, cancel_time=at("2024-01-15 10:59"))
    library.ready_hold(shelf_expire_time=None)
    library.ready_hold(shelf_time=at("2024-01-15 11:01"))
    assert to_sorted_tuples(
        holds.hold_pickup_outcomes(spark, library.tables(spark))
    ) == [(BRANCH, True, 8, 5, 1, 1, 1, 4.0, 3.0)]


def test_daily_delta_detects_added_withdrawn_and_changed_notices(spark):
    library = Library()
    base_state = ON_SHELF_FIELDS | {"usr": library.patron()}
    for hold_id in (2, 3, 4):
        library.event("hold", "2024-01-14 20:00", hold_id=hold_id, **base_state)
    for hold_id, overrides in {
        1: {},
        2: {"cancel_time": NOW},
        3: {"current_copy": 7},
        4: {"capture_time": NOW},
    }.items():
        library.event(
            "hold", "2024-01-15 20:00", hold_id=hold_id, **base_state | overrides
        )
    delta_df = holds.hold_notice_delta(spark, library.tables(spark))
    assert [row[:2] for row in to_sorted_tuples(delta_df)] == [
        (1, "added"),
        (2, "withdrawn"),
        (3, "changed"),
    ]
