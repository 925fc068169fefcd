"""Gateway messages for all queued requests. They are written to an outbox; nothing is sent."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from duebell.defaults import SNAPSHOT_CLOCK
from duebell.functions.times import instant
from duebell.operators.messages import (
    MESSAGE_SCHEMA,
    confirmation_texts,
    mail_text,
    message_requests,
    render_call_numbers,
    render_confirmations,
    shelf_directions,
)
from duebell.plans.monitoring import run_status_mails
from duebell.session import fresh_folder, materialize
from duebell.settings import Gateway
from duebell.sources.catalog_texts import CatalogTexts
from duebell.sources.outbox import Outbox
from duebell.sources.tables import Source, Tables, open_tables

MAIL_SCHEMA = "kind string, source_id bigint, to_address string, subject string, body string, due_at timestamp"
MAIL_KEY = ("source_id", "kind")
SIMULATION_CUTOFFS = (SNAPSHOT_CLOCK.midnight(-5), SNAPSHOT_CLOCK.midnight(-2))


def gateway_outbox(spark: SparkSession, folder: str) -> Outbox:
    """Return the outbox used by the message jobs, which stores each message's full email text in ``mail``."""
    return Outbox(spark, folder, f"{MESSAGE_SCHEMA}, mail string", ["event_id"])


def mail_outbox(spark: SparkSession, folder: str) -> Outbox:
    """Return an outbox for ``all_mail``, keyed by ``source_id`` and ``kind`` since ids can repeat across kinds."""
    return Outbox(spark, folder, MAIL_SCHEMA, MAIL_KEY)


def _enqueue_messages(messages: DataFrame, outbox_dir: str | None) -> DataFrame:
    """Enqueue messages not queued by an earlier run. Return all the given messages, excluding other outbox rows."""
    outbox = gateway_outbox(
        messages.sparkSession,
        outbox_dir or fresh_folder(messages.sparkSession, "outbox"),
    )
    return outbox.offer(messages.withColumn("mail", mail_text())).drop("mail")


def _confirmation_messages(tables: Tables, gateway: Gateway) -> DataFrame:
    return render_confirmations(
        message_requests(tables.trigger_event, "test_sms"),
        confirmation_texts(tables),
        gateway,
    )


def _call_number_messages(
    tables: Tables, gateway: Gateway, titles: DataFrame | None = None
) -> DataFrame:
    shelf_locations = shelf_directions(
        tables, tables.trigger_event.where("kind = 'call_number'"), titles
    )
    return render_call_numbers(
        message_requests(tables.trigger_event, "call_number"), shelf_locations, gateway
    )


def confirmation_messages(
    spark: SparkSession,
    source: Source,
    *,
    gateway: Gateway = Gateway(),
    outbox_dir: str | None = None,
) -> DataFrame:
    """Enqueue and return a mobile number confirmation message for each test SMS request."""
    return _enqueue_messages(
        _confirmation_messages(open_tables(spark, source), gateway), outbox_dir
    )


def call_number_messages(
    spark: SparkSession,
    source: Source,
    *,
    gateway: Gateway = Gateway(),
    outbox_dir: str | None = None,
    texts_dir: str | None = None,
) -> DataFrame:
    """Enqueue and return a message with the item's shelf location, title and author for each call number request.

    If ``texts_dir`` is set, titles and authors are read from the ``CatalogTexts`` stored there instead of from XML.
    """
    catalog = texts_dir and CatalogTexts(spark, texts_dir)
    if catalog and not catalog.last_run():
        raise FileNotFoundError(f"no catalogue texts are stored in {texts_dir}")
    return _enqueue_messages(
        _call_number_messages(
            open_tables(spark, source), gateway, catalog.read() if catalog else None
        ),
        outbox_dir,
    )


def all_mail(tables: Tables, gateway: Gateway = Gateway()) -> DataFrame:
    """Union gateway messages and status emails; ``due_at`` is the time each becomes available to a run."""
    events = tables.trigger_event.where("kind IN ('test_sms', 'call_number')")
    events = events.selectExpr("event_id", "kind", "received_at AS due_at").distinct()
    runs = tables.run_log.selectExpr(
        "run_id", "coalesce(finished_at, started_at) AS due_at"
    ).distinct()
    sms_messages = (
        _confirmation_messages(tables, gateway)
        .union(_call_number_messages(tables, gateway))
        .join(events, "event_id")
    )
    status_emails = run_status_mails(tables.spark, tables).join(runs, "run_id")
    return sms_messages.selectExpr(
        "kind", "event_id AS source_id", "to_address", "subject", "body", "due_at"
    ).union(
        status_emails.selectExpr(
            "'status'", "run_id", "recipients", "subject", "body", "due_at"
        )
    )


def _write_to_noop_sink(messages: DataFrame) -> None:
    messages.write.format("noop").mode("append").save()


class _SimulatedHandoffError(Exception):
    """Raised to simulate a handoff that fails before it is acknowledged."""


def outbox_handoff(
    spark: SparkSession,
    source: Source,
    *,
    transport: Callable[[DataFrame], None] = _write_to_noop_sink,
    cutoffs: tuple[datetime, datetime] = SIMULATION_CUTOFFS,
    gateway: Gateway = Gateway(),
    outbox_dir: str | None = None,
) -> DataFrame:
    """Simulate four runs and three handoffs on one outbox to exercise idempotent enqueues and at-least-once delivery.

    The first two runs enqueue the messages and status emails due before their respective ``cutoffs``, the third
    enqueues nothing, and the fourth everything. After each of the first three, ``transport`` receives the pending
    messages; the second handoff fails before it is acknowledged. Returns every message with the run that queued it
    and the handoff that consumed it.
    """
    messages = materialize(all_mail(open_tables(spark, source), gateway), "mail")
    open_outbox = partial(
        mail_outbox, spark, outbox_dir or fresh_folder(spark, "outbox")
    )
    before_first_cutoff, before_second_cutoff = (
        col("due_at") < instant(cutoff) for cutoff in cutoffs
    )
    for batch_filter, should_ack in (
        (before_first_cutoff, True),
        (before_second_cutoff, False),
        (lit(False), True),
    ):
        open_outbox().offer(messages.where(batch_filter))
        with suppress(_SimulatedHandoffError), open_outbox().take() as pending:
            transport(pending)
            if not should_ack:
                raise _SimulatedHandoffError
    open_outbox().offer(messages)
    return (
        open_outbox()
        .history()
        .select(
            "kind",
            "source_id",
            "to_address",
            "subject",
            "body",
            "queued_run",
            "taken_by",
        )
    )
