"""Tests for outbox state across job runs and handoffs. All phone numbers and addresses are fictitious."""

import os
from contextlib import contextmanager

import pytest

from duebell.plans import messages, monitoring
from duebell.sources.folders import VersionedFolder
from duebell.sources.outbox import HandoffError, Outbox
from duebell.sources.senders import per_message_transport
from tests.library import Library
from tests.support import at, data_dir, to_sorted_tuples


def ask_for_confirmation(library, time="2024-01-15 09:00", **row):
    return library.event("test_sms", time, usr=library.patron(), **row)["event_id"]


def ask_for_call_number(library, time="2024-01-15 09:00", **row):
    return library.event("call_number", time, call_number=library.call_number(), **row)[
        "event_id"
    ]


def fail_a_run(library, time="2024-01-15 09:00", **row):
    return library.run(time, error="broken", error_emails="it@x.example", **row)[
        "run_id"
    ]


@pytest.mark.parametrize(
    "job, open_outbox, cause",
    [
        (messages.confirmation_messages, messages.gateway_outbox, ask_for_confirmation),
        (messages.call_number_messages, messages.gateway_outbox, ask_for_call_number),
        (monitoring.run_alerts, monitoring.alert_outbox, fail_a_run),
    ],
)
def test_rerun_is_idempotent_and_preserves_pending_messages(
    spark, tmp_path, job, open_outbox, cause
):
    library = Library()
    first_id = cause(library)
    job(spark, library.tables(spark), outbox_dir=tmp_path)
    with open_outbox(spark, tmp_path).take() as sent_df:
        assert [row[0] for row in to_sorted_tuples(sent_df)] == [first_id]
    second_id = cause(library)
    for source, expected_ids in (
        (library, [first_id, second_id]),
        (Library(), []),
        (library, [first_id, second_id]),
    ):
        assert [
            row[0]
            for row in to_sorted_tuples(
                job(spark, source.tables(spark), outbox_dir=tmp_path)
            )
        ] == expected_ids
        assert [
            row[0] for row in to_sorted_tuples(open_outbox(spark, tmp_path).waiting())
        ] == [second_id]


def test_handoff_survives_cleanup_failure_and_concurrent_compaction(
    spark, tmp_path, monkeypatch
):
    consumer, producer = (
        Outbox(spark, tmp_path, "id bigint", ["id"]) for _ in range(2)
    )
    producer.offer(spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(
        ZeroDivisionError
    ), consumer.take():
        patch.setattr(VersionedFolder, "retire", lambda *args: 1 / 0)
    producer.offer(spark.range(2))
    with consumer.take():
        producer.offer(spark.range(3))
        producer.queue.compact()
    assert to_sorted_tuples(producer.history()) == [(0, 1, 1), (1, 2, 2), (2, 3, None)]


def test_outbox_handoff_records_queue_and_handoff_history(spark):
    library, batch_sizes = Library(), []
    ask_for_confirmation(library, "2024-01-09 23:59", event_id=1)
    fail_a_run(library, "2024-01-09 08:00", run_id=1, finished_at=None)
    ask_for_call_number(
        library, "2024-01-09 08:00", event_id=2, received_at=at("2024-01-10 00:00")
    )
    fail_a_run(
        library, "2024-01-12 23:00", run_id=2, finished_at=at("2024-01-13 00:00")
    )
    for table_name in ("trigger_event", "run_log"):
        library.rows[table_name] *= 2
    history_df = messages.outbox_handoff(
        spark,
        library.tables(spark),
        transport=lambda df: batch_sizes.append(df.count()),
    )
    assert batch_sizes == [2, 1, 1]
    assert to_sorted_tuples(
        history_df.select("kind", "source_id", "to_address", "queued_run", "taken_by")
    ) == [
        ("call_number", 2, "gateway@sms.example", 2, 3),
        ("status", 1, "it@x.example", 1, 1),
        ("status", 2, "it@x.example", 4, None),
        ("test_sms", 1, "gateway@sms.example", 1, 1),
    ]


def test_concurrent_runs_do_not_queue_duplicates(spark, tmp_path, monkeypatch):
    outbox, concurrent_outbox = (
        Outbox(spark, tmp_path, "id bigint", ["id"]) for _ in range(2)
    )
    original_append = outbox.queue.append
    monkeypatch.setattr(
        outbox.queue,
        "append",
        lambda df: (concurrent_outbox.offer(spark.range(2)), original_append(df)),
    )
    outbox.offer(spark.range(1, 3))
    assert to_sorted_tuples(outbox.waiting().select("id")) == [(0,), (1,), (2,)]


def test_jobs_sharing_an_outbox_return_only_their_own_messages(spark, tmp_path):
    jobs = messages.confirmation_messages, messages.call_number_messages
    shared_results = [
        to_sorted_tuples(job(spark, data_dir("sf0.01"), outbox_dir=tmp_path))
        for job in jobs
    ]
    assert shared_results == [
        to_sorted_tuples(job(spark, data_dir("sf0.01"))) for job in jobs
    ]
    assert messages.gateway_outbox(spark, tmp_path).waiting().count() == sum(
        map(len, shared_results)
    )


def test_only_unacknowledged_messages_are_retried(spark, tmp_path, caplog):
    offered_batches = []

    def open_outbox():
        return Outbox(spark, tmp_path, "id bigint", ["id"])

    def make_transport(*ack_batches, error=None):
        def transport(pending_df):
            offered_batches.append([row[0] for row in to_sorted_tuples(pending_df)])
            yield from (
                spark.range(1).selectExpr(f"explode(array{ids}) AS id")
                for ids in ack_batches
            )
            if error:
                raise error

        return transport

    open_outbox().offer(spark.range(5))
    with pytest.raises(HandoffError, match="after 3 messages: line down"):
        open_outbox().hand_off(
            make_transport((0, 1, 1), (1, 2, 99), error=OSError("line down"))
        )
    open_outbox().offer(spark.range(6))
    assert [
        open_outbox().hand_off(make_transport((0, 4))),
        open_outbox().hand_off(make_transport((4, 5))),
    ] == [1, 1]
    assert offered_batches == [[0, 1, 2, 3, 4], [3, 4, 5], [3, 5]]
    assert to_sorted_tuples(open_outbox().receipts()) == [
        (0, 1, 1),
        (1, 1, 1),
        (2, 1, 1),
        (3, None, 3),
        (4, 2, 2),
        (5, 3, 2),
    ]
    assert to_sorted_tuples(open_outbox().log.read()) == [
        (1, 3, "OSError: line down"),
        (2, 1, None),
        (3, 1, None),
    ]
    assert (
        open_outbox().queue.read().count() == 1
        and "hand-off 1 broke off" in caplog.text
    )


def test_retry_after_partial_send_failure_sends_no_duplicates(spark, tmp_path):
    sent_log = tmp_path / "sent"
    recovery_marker = tmp_path / "mended"

    @contextmanager
    def connect():
        def send(message):
            if message["id"] == 30 and not recovery_marker.exists():
                raise TimeoutError("no answer")
            if accepted := message["id"] != 7:
                with sent_log.open("a") as file:
                    file.write(f"{message['body']}\n")
            return accepted

        yield send

    outbox = Outbox(spark, tmp_path / "outbox", "id bigint, body string", ["id"])
    outbox.offer(spark.range(60).selectExpr("id", "string(id) AS body"))
    transport = per_message_transport(
        connect, outbox.key, connections=2, per_connection=20
    )
    with pytest.raises(HandoffError, match="TimeoutError: no answer"):
        outbox.hand_off(transport)
    assert 0 < len(sent_log.read_text().split()) == 60 - outbox.waiting().count() < 59
    recovery_marker.touch()
    outbox.hand_off(transport)
    assert sorted(map(int, sent_log.read_text().split())) == [
        n for n in range(60) if n != 7
    ]
    assert to_sorted_tuples(outbox.waiting().select("id")) == [(7,)]


def make_crashing_sender(folder, crash_offsets):
    """Return a connection factory whose sender logs messages and kills its process once before each send in ``crash_offsets``."""
    (sent_log := folder / "sent").touch()

    def send(message):
        offset = len(sent_log.read_text().split())
        if (
            offset in crash_offsets
            and not (crash_marker := folder / f"died-{offset}").exists()
        ):
            crash_marker.touch()
            os._exit(1)
        with sent_log.open("a") as file:
            file.write(f"{message['kind']}{message['id']}\n")
        return True

    @contextmanager
    def connect():
        yield send

    return connect


@pytest.fixture
def twelve_waiting(spark, tmp_path):
    outbox = Outbox(
        spark, tmp_path / "outbox", "kind string, id bigint", ["kind", "id"]
    )
    outbox.offer(spark.range(6).selectExpr("explode(array('a', 'b')) AS kind", "id"))
    return outbox


def assert_each_sent_once(outbox, folder):
    assert sorted((folder / "sent").read_text().split()) == [
        f"{kind}{n}" for kind in "ab" for n in range(6)
    ]
    assert outbox.waiting().isEmpty() and outbox.taken.read().count() == 12


def test_task_retry_resumes_after_last_sent_message(twelve_waiting, tmp_path):
    assert (
        twelve_waiting.hand_off(
            per_message_transport(
                make_crashing_sender(tmp_path, {5}), twelve_waiting.key, connections=1
            )
        )
        == 12
    )
    assert (tmp_path / "died-5").exists()
    assert_each_sent_once(twelve_waiting, tmp_path)


def test_handoff_recovers_receipts_from_journal_after_job_failure(
    twelve_waiting, tmp_path
):
    journal_dir = tmp_path / "send journal"
    transport = per_message_transport(
        make_crashing_sender(tmp_path, {3, 7}),
        twelve_waiting.key,
        connections=1,
        journal_dir=journal_dir,
    )
    with pytest.raises(HandoffError, match="after 0 messages"):
        twelve_waiting.hand_off(transport)
    (batch_dir,) = journal_dir.iterdir()
    (batch_dir / "0" / ".cut-off.parquet").write_bytes(b"PAR1")
    assert twelve_waiting.hand_off(transport) == 12
    assert_each_sent_once(twelve_waiting, tmp_path)
    assert (
        list(journal_dir.iterdir()) == [batch_dir] and (batch_dir / "_RETIRED").exists()
    )


def test_empty_outbox_handoff_opens_no_connection(spark, tmp_path):
    assert (
        Outbox(spark, tmp_path, "id bigint", ["id"]).hand_off(
            per_message_transport(lambda: 1 / 0, ["id"])
        )
        == 0
    )
