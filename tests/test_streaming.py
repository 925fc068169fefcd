"""Streams under late and repeated deliveries, restarts, and stops in mid-batch. All numbers are made up."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from decimal import Decimal
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from duebell import Tables
from duebell.defaults import SNAPSHOT_CLOCK as CLOCK
from duebell.sources.stored import StoredTable
from duebell.streaming import (
    boards,
    boards_sql,
    holds,
    holds_sql,
    requests,
    requests_sql,
    runner,
)
from duebell.streaming.runner import read_parquet_stream
from tests.awkward import generate_edge_case_library
from tests.library import BRANCH, HOLD_HEADER, NOW, ON_SHELF_FIELDS, Library, write_rows
from tests.support import (
    assert_results_equal,
    at,
    read_published_bytes,
    run_sql,
    to_sorted_tuples,
)


class Inbox:
    """A folder to which a test delivers rows of one table."""

    def __init__(self, spark, root, table):
        self.folder = root / "inbox"
        self.table = table
        self.numbers = count()
        self.folder.mkdir()
        self.stream = read_parquet_stream(spark, self.folder, table)

    def deliver(self, *rows):
        write_rows(
            self.folder / f"{next(self.numbers)}.parquet", self.table, list(rows)
        )


def interrupt_after_first_write(run, monkeypatch):
    """Run a job, and break its batch off once one table has been written."""
    append = StoredTable.append

    def append_and_stop(*arguments):
        append(*arguments)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(StoredTable, "append", append_and_stop)
        run()


def test_the_feed_withdraws_notices_on_late_news_and_by_time_alone(spark, tmp_path):
    library = Library()
    inbox = Inbox(spark, tmp_path, "trigger_event")
    state = ON_SHELF_FIELDS | {
        "usr": library.patron(),
        "pickup_lib": BRANCH,
        "current_copy": library.copy(),
    }
    tables = library.tables(spark)

    def run(hour):
        feed = holds.HoldSnapshotPublisher(inbox.stream, tables, f"{tmp_path}/feed")
        published = [row[0] for row in to_sorted_tuples(feed.run(CLOCK.at_hour(hour)))]
        feed.versions.compact()
        return published, len(feed.deliveries.snapshots())

    ready = library.event("hold", "2024-01-15 08:00", hold_id=1, **state)
    inbox.deliver(
        ready,
        library.event(
            "hold", "2024-01-15 10:30", hold_id=1, **state, fulfillment_time=NOW
        ),
        library.event("hold", "2024-01-15 08:30", hold_id=2, **state, cancel_time=NOW),
        library.event(
            "hold",
            "2024-01-15 08:00",
            hold_id=3,
            **state | {"shelf_expire_time": at("2024-01-15 12:00")},
        ),
    )
    assert run(10) == ([1, 3], 1)
    inbox.deliver(ready, library.event("hold", "2024-01-15 08:00", hold_id=2, **state))
    assert run(11) == ([3], 2)
    assert run(12) == ([], 3)


def test_every_withdrawal_has_the_run_and_the_reason_worked_out_by_hand(
    spark, tmp_path
):
    library = Library()
    inbox = Inbox(spark, tmp_path, "trigger_event")
    state = ON_SHELF_FIELDS | {
        "usr": library.patron(barcode="P"),
        "pickup_lib": BRANCH,
        "current_copy": library.copy(),
    }
    changes = [
        *((hold, "08:00", {}) for hold in range(1, 7)),
        (1, "11:00", {"fulfillment_time": NOW, "cancel_time": NOW}),
        (2, "11:01", {"cancel_time": NOW}),
        (3, "09:00", {"shelf_expire_time": at("2024-01-15 12:00")}),
        (4, "10:30", {"shelf_time": None}),
        (4, "11:30", {}),
        (4, "12:30", {"fulfillment_time": NOW}),
        (5, "10:30", {"usr": library.patron(channels="email")}),
        (6, "10:10", {"cancel_time": NOW}),
        (6, "10:50", {}),
        (7, "10:10", {}),
        (7, "10:50", {"fulfillment_time": NOW}),
    ]
    events = [
        library.event("hold", f"2024-01-15 {time}", hold_id=hold, **state | new)
        for hold, time, new in changes
    ]
    inbox.deliver(*reversed(events), *events)
    feed = holds.HoldSnapshotPublisher(
        inbox.stream, library.tables(spark), f"{tmp_path}/feed"
    )
    feed.job.catch_up()
    withdrawals = feed.withdrawals(*map(CLOCK.at_hour, (13, 10, 11, 12, 11)))
    assert [
        (hold, card, time.hour, reason)
        for hold, card, _, _, time, reason in to_sorted_tuples(withdrawals)
    ] == [
        (1, "P", 11, "picked_up"),
        (2, "P", 12, "cancelled"),
        (3, "P", 12, "expired"),
        (4, "P", 11, "unshelved"),
        (4, "P", 13, "picked_up"),
        (5, "P", 11, "unreachable"),
    ]


def test_a_late_version_corrects_the_first_ready_notice(spark, tmp_path):
    library = Library()
    inbox = Inbox(spark, tmp_path, "trigger_event")
    state = ON_SHELF_FIELDS | {"usr": library.patron(), "hold_id": 1}
    job = holds.first_ready_job(inbox.stream, library.tables(spark), f"{tmp_path}/job")
    steps = [
        ("2024-01-15 09:00", {}, ("2024-01-15 09:00", None)),
        (
            "2024-01-15 10:00",
            {"cancel_time": NOW},
            ("2024-01-15 09:00", "2024-01-15 10:00"),
        ),
        ("2024-01-14 12:00", {}, ("2024-01-14 12:00", "2024-01-15 10:00")),
    ]
    for time, change, (ready_at, closed_at) in steps:
        inbox.deliver(library.event("hold", time, **state | change))
        job.catch_up()
        notices = holds.first_ready_notices(job.table.read())
        assert to_sorted_tuples(notices.select("ready_at", "closed_at")) == [
            (at(ready_at), closed_at and at(closed_at))
        ]


def test_a_stop_between_outbox_and_quarantine_doubles_no_message(
    spark, tmp_path, monkeypatch
):
    library = Library()
    inbox = Inbox(spark, tmp_path, "trigger_event")
    known, unknown = (
        library.event("test_sms", "2024-01-15 09:00", usr=usr)
        for usr in (library.patron(), 1)
    )
    tables = library.tables(spark)
    inbox.deliver(known, unknown)
    interrupt_after_first_write(
        requests.MessageOutbox(inbox.stream, tables, f"{tmp_path}/job").job.catch_up,
        monkeypatch,
    )
    inbox.deliver(known, unknown)
    outbox = requests.MessageOutbox(inbox.stream, tables, f"{tmp_path}/job")
    with outbox.outbox.take() as sent:
        assert to_sorted_tuples(sent.select("event_id")) == [(known["event_id"],)]
    outbox.job.catch_up()
    assert outbox.outbox.waiting().isEmpty()
    statuses = to_sorted_tuples(outbox.statuses().select("event_id", "status"))
    assert statuses == [
        (known["event_id"], "queued"),
        (unknown["event_id"], "rejected"),
    ]


def test_a_batch_of_requests_reads_none_of_the_librarys_tables(spark, tmp_path):
    library = Library()
    inbox = Inbox(spark, tmp_path, "trigger_event")
    request = library.event(
        "call_number", "2024-01-15 09:00", call_number=library.call_number()
    )
    tables = Tables.from_folder(spark, library.write(tmp_path / "tables"))
    outbox = requests.MessageOutbox(inbox.stream, tables, f"{tmp_path}/job")
    for table in (tmp_path / "tables").iterdir():
        table.write_text("made unreadable for the test")
    inbox.deliver(request)
    outbox.job.catch_up()
    assert to_sorted_tuples(outbox.statuses())[0][-1].endswith("Title: A Title")


def collect_bursts(job):
    return to_sorted_tuples(requests.explode_request_bursts(job.table.read()))


def test_a_late_request_joins_two_bursts(spark, tmp_path, monkeypatch):
    library = Library()
    inbox = Inbox(spark, tmp_path, "trigger_event")
    monkeypatch.setattr(requests, "VERSIONS_BEFORE_COMPACTION", 2)

    def request(time, call_number, phone="555-0100"):
        return library.event(
            "call_number",
            f"2024-01-15 {time}",
            call_number=call_number,
            sms_notify=phone,
        )

    job = requests.request_bursts_job(inbox.stream, f"{tmp_path}/job")
    first = request("09:00", 1)
    inbox.deliver(
        first,
        request("09:20", 2),
        request("09:30:00.000001", None),
        request("09:00", 1, "7"),
    )
    job.catch_up()
    assert [row[3:] for row in collect_bursts(job)] == [(1, 1), (1, 1), (1, 0), (1, 1)]
    inbox.deliver(request("09:10", 1))
    interrupt_after_first_write(job.catch_up, monkeypatch)
    inbox.deliver(first)
    job.catch_up()
    assert collect_bursts(job)[0] == (
        "5550100",
        at("2024-01-15 09:00"),
        at("2024-01-15 09:20"),
        3,
        2,
    )
    assert len(collect_bursts(job)) == 3


def test_bursts_join_across_days_and_distant_days_are_not_read(spark, tmp_path):
    library = Library()
    inbox = Inbox(spark, tmp_path, "trigger_event")
    start = at("2023-03-01 23:55")
    flood = [
        library.event(
            "call_number",
            f"{start + timedelta(minutes=10 * n):%F %T}",
            call_number=n % 7,
            sms_notify="7",
        )
        for n in range(300)
    ]
    job = requests.request_bursts_job(inbox.stream, f"{tmp_path}/job")
    inbox.deliver(
        flood[0],
        *flood[2:],
        library.event("call_number", "2024-01-15 11:00", sms_notify="7"),
    )
    job.catch_up()
    assert [row[3] for row in collect_bursts(job)] == [1, 298, 1]
    (distant,) = max(tmp_path.glob("job/slots/_versions/*/period=*")).glob("part-*")
    distant.write_text("made unreadable for the test")
    inbox.deliver(flood[1])
    job.catch_up()
    assert collect_bursts(job) == [
        ("7", start, flood[-1]["event_time"], 300, 7),
        ("7", NOW, NOW, 1, 0),
    ]


def test_a_batch_replayed_after_a_stop_is_not_added_twice(spark, tmp_path, monkeypatch):
    inbox = Inbox(spark, tmp_path, "circulation")
    monkeypatch.setattr(runner, "VERSIONS_BEFORE_COMPACTION", 1)
    job = boards.patron_fines_job(inbox.stream, f"{tmp_path}/job")
    loans = [
        {"usr": 1, "xact_start": NOW, "balance_owed": Decimal(owed)}
        for owed in ("2.50", "-9.00", "0.01")
    ]
    inbox.deliver(*loans[:2])
    interrupt_after_first_write(job.catch_up, monkeypatch)
    inbox.deliver(loans[2])
    job.catch_up()
    assert to_sorted_tuples(job.table.read()) == [
        (1, Decimal("2.51"), 2, Decimal("2.50"), NOW)
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_a_late_run_counts_once_but_is_not_the_latest(spark, tmp_path):
    library = Library()
    inbox = Inbox(spark, tmp_path, "run_log")
    job = boards.export_health_job(inbox.stream, f"{tmp_path}/job")
    newer = library.run("2024-01-15 11:00", error="")
    older = library.run("2024-01-08 08:00")
    for delivery in ([newer], [newer, older]):
        inbox.deliver(*delivery)
        job.catch_up()
    assert to_sorted_tuples(job.table.read()) == [
        ("site", "hold_notice", 2, 1, older["finished_at"], newer["run_id"], "failed")
    ]


def test_a_running_stream_counts_an_event_once_however_late(spark, tmp_path):
    library = Library()
    inbox = Inbox(spark, tmp_path, "trigger_event")
    job = boards.event_counts_job(inbox.stream, f"{tmp_path}/job")
    fresh = library.event("hold", "2024-01-15 11:30")
    old = library.event("hold", "2023-01-15 11:00", received_at=NOW)
    for delivery in ([fresh], [old, fresh]):
        inbox.deliver(*delivery)
        query = job.start(processingTime="0 seconds")
        query.processAllAvailable()
        query.stop()
    assert to_sorted_tuples(job.table.read()) == [
        (old["event_time"], "hold", 1, 1, 365 * 86400),
        (NOW, "hold", 1, 0, 0),
    ]


@pytest.mark.parametrize("files", [1, 6])
def test_a_replay_comes_in_several_batches_and_resumes_after_a_stop(
    spark, folders, tmp_path, monkeypatch, files
):
    loans = Tables.from_folder(spark, folders["sample"]).circulation
    loans.repartition(files).write.parquet(f"{tmp_path}/circulation.parquet")
    replay = partial(
        boards.patron_fines_stream, spark, tmp_path, folder=tmp_path / "job"
    )
    interrupt_after_first_write(replay, monkeypatch)
    assert_results_equal(
        replay(), run_sql(folders["sample"], boards_sql.PATRON_FINES_SQL)
    )
    assert len(list(tmp_path.glob("job/table/_versions/*"))) == 3


def test_every_stream_equals_its_batch_answer_as_its_table_grows_from_one_file_to_four(
    spark, tmp_path
):
    library = generate_edge_case_library(seed=2)
    growing = {
        name: library.rows.pop(name)
        for name in ("trigger_event", "run_log", "circulation")
    }
    folder = library.write(tmp_path / "tables")
    statements = {
        requests.request_bursts_stream: requests_sql.REQUEST_BURSTS_SQL,
        requests.message_outbox_stream: requests_sql.REQUEST_STATUSES_SQL,
        holds.hold_notice_feed: holds_sql.HOLD_NOTICE_FEED_SQL,
        holds.first_ready_notice_stream: holds_sql.FIRST_READY_NOTICES_SQL,
        boards.hourly_event_counts_stream: boards_sql.HOURLY_EVENT_COUNTS_SQL,
        boards.export_health_stream: boards_sql.EXPORT_HEALTH_SQL,
        boards.patron_fines_stream: boards_sql.PATRON_FINES_SQL,
    }

    def compare(job):
        expected = run_sql(folder, statements[job])
        assert_results_equal(
            job(spark.newSession(), folder, folder=tmp_path / job.__name__)[
                expected.column_names
            ],
            expected,
        )

    for number in range(4):
        for name, rows in growing.items():
            (table := tmp_path / "tables" / f"{name}.parquet").mkdir(exist_ok=True)
            write_rows(table / f"{number}.parquet", name, rows[number::4])
        with ThreadPoolExecutor(4) as pool:
            list(pool.map(compare, statements))


@pytest.mark.parametrize("files", [1, 6])
def test_every_file_that_the_feed_delivers_is_complete(spark, tmp_path, files):
    library = Library()
    state = ON_SHELF_FIELDS | {"usr": library.patron(barcode="P"), "pickup_lib": BRANCH}
    copies = {hold: library.copy(f"Title {hold}", barcode="I") for hold in range(1, 7)}
    changes = [
        *((hold, "08:00", {}) for hold in (1, 2, 3)),
        (2, "18:30", {"fulfillment_time": NOW}),
        (3, "20:00", {"cancel_time": NOW}),
        (4, "19:00", {}),
        (5, "20:01", {}),
        (6, "07:00", {}),
    ]
    for hold, time, change in changes:
        library.event(
            "hold",
            f"2024-01-15 {time}",
            hold_id=hold,
            current_copy=copies[hold],
            **state | change,
        )
    events = library.rows.pop("trigger_event")
    folder = library.write(tmp_path)
    (tmp_path / "trigger_event.parquet").mkdir()
    for number in range(files):
        write_rows(
            tmp_path / "trigger_event.parquet" / f"{number}.parquet",
            "trigger_event",
            events[number::files],
        )
    holds.hold_notice_feed(spark, folder, folder=tmp_path / "feed")
    assert {
        path.name: read_published_bytes(path).decode()
        for path in tmp_path.glob("feed/Holds/*")
    } == {
        f"consortium_hold_2024-01-15_{hour}00.txt": HOLD_HEADER
        + "".join(f"Title {hold}|2024-01-14|I|P|BR|2024-01-21\n" for hold in ready)
        for hour, ready in {18: [1, 2, 3, 6], 19: [1, 3, 4, 6], 20: [1, 4, 6]}.items()
    }


def test_an_earlier_clock_is_still_right_after_25_batches_have_been_compacted(
    spark, tmp_path
):
    library = Library()
    inbox = Inbox(spark, tmp_path, "trigger_event")
    state = ON_SHELF_FIELDS | {"usr": library.patron(barcode="P"), "pickup_lib": BRANCH}
    state["current_copy"] = library.copy(barcode="I")
    for hold in range(25):
        ready = library.event("hold", "2024-01-15 08:00", hold_id=hold, **state)
        inbox.deliver(
            ready,
            library.event(
                "hold", "2024-01-15 19:00", hold_id=hold, **state, cancel_time=NOW
            ),
        )
    events = read_parquet_stream(
        spark, inbox.folder, "trigger_event", files_per_batch=1
    )
    feed = holds.HoldSnapshotPublisher(
        events, library.tables(spark), f"{tmp_path}/feed"
    )
    for hour in (20, 18):
        feed.run(CLOCK.at_hour(hour))
    assert len(feed.versions.folder.live()) == 1 and feed.versions.read().count() == 50
    delivered = [
        read_published_bytes(path).decode()
        for path in sorted(tmp_path.glob("feed/Holds/*"))
    ]
    assert delivered == [
        HOLD_HEADER + "A Title|2024-01-14|I|P|BR|2024-01-21\n" * 25,
        HOLD_HEADER,
    ]
