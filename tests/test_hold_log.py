"""Test that hold log carry-forward avoids reading old date partitions without changing query results."""

import random
from datetime import timedelta
from pathlib import Path

from duebell.defaults import SNAPSHOT_CLOCK as CLOCK
from duebell.session import create_small_dataframe
from duebell.sources.hold_log import VERSION_SCHEMA, HoldLog
from duebell.streaming.holds import HoldSnapshotPublisher
from duebell.streaming.runner import read_parquet_stream
from tests.library import BRANCH, NOW, Library, write_rows
from tests.support import to_sorted_tuples

YEARS = 5000


def day(offset):
    return NOW + timedelta(offset)


def stored(spark, versions):
    """Build a DataFrame from ``(hold_id, day offset, event_id, shelf days)`` tuples; 0 days means picked up."""
    rows = [
        (
            hold_id,
            day(offset),
            event_id,
            1,
            1,
            1,
            day(offset),
            day(offset),
            day(offset + (days or 0)),
            None if days else day(offset),
            None,
        )
        for hold_id, offset, event_id, days in versions
    ]
    return create_small_dataframe(spark, rows, VERSION_SCHEMA)


def get_ready_holds(log, *offsets):
    return to_sorted_tuples(
        log.ready_at([*map(day, offsets)]).select("run", "hold_id", "event_id")
    )


def compute_expected_ready_holds(versions, *offsets):
    expected = []
    for run, as_of in enumerate(offsets):
        latest = {
            version[0]: version
            for version in sorted(versions, key=lambda v: v[:3])
            if version[1] <= as_of
        }
        expected += [
            (run, hold_id, event_id)
            for hold_id, offset, event_id, days in latest.values()
            if days and offset + days > as_of
        ]
    return expected


def test_out_of_order_events_yield_latest_ready_versions_before_and_after_horizon(
    spark, tmp_path
):
    rng = random.Random(1)
    log = HoldLog(spark, tmp_path)
    offsets = [-120, -90, -60.25, -60, -59.75, -30.25, -30, -29.75, 0]
    versions = [
        (rng.randrange(80), rng.choice(offsets), n, rng.choice([0, 7, YEARS]))
        for n in range(300)
    ]
    for batch_end, horizon in ((100, -60), (200, -30), (300, 0)):
        log.append(stored(spark, versions[max(batch_end - 110, 0) : batch_end]))
        assert get_ready_holds(
            log, horizon - 5, horizon
        ) == compute_expected_ready_holds(versions[:batch_end], horizon - 5, horizon)
        log.carry_forward(day(horizon))
        assert log.horizon() == day(horizon)
        assert get_ready_holds(
            log, horizon, horizon + 9
        ) == compute_expected_ready_holds(versions[:batch_end], horizon, horizon + 9)
    log.compact()
    log.carry_forward(day(-45))
    assert log.horizon() == day(0) and get_ready_holds(
        log, -45, 3
    ) == compute_expected_ready_holds(versions, -45, 3)


def test_late_arriving_version_does_not_reactivate_hold_picked_up_before_horizon(
    spark, tmp_path
):
    log = HoldLog(spark, tmp_path)
    log.append(stored(spark, [(1, -90, 10, YEARS), (2, -70, 21, 0)]))
    log.carry_forward(day(0))
    log.append(stored(spark, [(2, -80, 20, YEARS)]))
    assert get_ready_holds(log, 1) == [(0, 1, 10)]
    log.carry_forward(day(1))
    assert to_sorted_tuples(log.carried.read().select("event_id")) == [
        (10,),
        (21,),
    ] and get_ready_holds(log, 2) == [(0, 1, 10)]
    log.drop()
    assert log.horizon() is None and get_ready_holds(log, 2) == []


def test_carry_forward_is_noop_for_empty_log_and_typical_pickup_periods(
    spark, tmp_path
):
    log = HoldLog(spark, tmp_path)
    log.carry_forward(day(0))
    log.append(stored(spark, [(1, -90, 10, 14), (2, -13, 20, 14)]))
    log.carry_forward(day(0))
    assert log.horizon() is None


def test_old_partitions_are_pruned_from_file_listing(spark, tmp_path):
    log = HoldLog(spark, tmp_path)
    log.append(stored(spark, [(n, -n, n, 2) for n in range(40)]))
    log.append(stored(spark, [(50, -50, 50, 2)]))
    assert len(log.shelved(day(0), day(0)).inputFiles()) == 3 and get_ready_holds(
        log, 0
    ) == [(0, 0, 0), (0, 1, 1)]


def test_multi_year_pickup_period_scans_old_partitions_only_on_first_run(
    spark, tmp_path
):
    library, input_dir = Library(), tmp_path / "inbox"
    hold_fields = {
        "usr": library.patron(),
        "pickup_lib": BRANCH,
        "current_copy": library.copy(),
    }
    timestamps = {
        "capture_time": day(-90),
        "shelf_time": day(-90),
        "shelf_expire_time": day(YEARS),
    }
    for hold_id in (1, 2, 3):
        library.event(
            "hold", f"{day(-90):%F %T}", hold_id=hold_id, **hold_fields | timestamps
        )
    for hold_id in (2, 3):
        library.event(
            "hold",
            f"{day(-60):%F %T}",
            hold_id=hold_id,
            **hold_fields | timestamps,
            cancel_time=day(-60),
        )
    *events, late_cancellation = library.rows["trigger_event"]
    tables = library.tables(spark)
    input_dir.mkdir()

    def run_publisher(hour, new_events):
        write_rows(input_dir / f"{hour}.parquet", "trigger_event", new_events)
        publisher = HoldSnapshotPublisher(
            read_parquet_stream(spark, input_dir, "trigger_event"),
            tables,
            f"{tmp_path}/feed",
        )
        return to_sorted_tuples(publisher.run(CLOCK.at_hour(hour)).select("hold_id"))

    assert run_publisher(11, events) == [(1,), (3,)]
    (old_partition_file,) = Path(tmp_path, "feed").rglob("last_day=2023*/*.parquet")
    old_partition_file.write_text("made unreadable for the test")
    assert run_publisher(12, [late_cancellation]) == [(1,)]
