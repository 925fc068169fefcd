"""Streaming jobs that render patron requests as gateway messages and detect request bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_distinct,
    lag,
    struct,
    unix_micros,
    when,
)

from duebell.functions.contacts import normalize_phone
from duebell.functions.times import MICROS_PER_SECOND, floor_div, micros_between
from duebell.operators.joins import distinct_keys, lookup_join
from duebell.operators.messages import REQUEST_COLUMNS, message_requests
from duebell.session import materialize, scratch_tables
from duebell.settings import Gateway
from duebell.sources.message_texts import RENDERED_SCHEMA, MessageTexts
from duebell.sources.outbox import Outbox
from duebell.sources.stored import (
    VERSIONS_BEFORE_COMPACTION,
    StoredTable,
    keep_latest_by_key,
)
from duebell.sources.tables import Source, Tables, open_tables
from duebell.streaming.runner import TableReplay, StreamJob, append_idempotent

BURST_GAP_SECONDS = 600
# With the default gap, a period is one day.
SLOTS_PER_PERIOD = 144
PERIOD_KEY = ["period", "phone"]
SLOT_KEY = [*PERIOD_KEY, "slot", "call_number"]
SLOT_SCHEMA = """
    phone string, slot bigint, call_number bigint, first_at timestamp, last_at timestamp, requests bigint,
    period bigint"""
BURST_SCHEMA = """
    period bigint, phone string,
    bursts array<struct<first_at: timestamp, last_at: timestamp, requests: bigint, call_numbers: bigint>>"""


class MessageOutbox:
    """Writes each test or call number request exactly once to ``outbox``, or to ``quarantine`` if it has no target.

    Message texts are precomputed for the given tables, so each micro-batch only looks up the ones it needs, and a
    restart on the same files reuses them. To pick up newer snapshots, use ``signups.SnapshotMessageResponder``.
    """

    def __init__(
        self,
        events: DataFrame,
        tables: Tables,
        folder: str,
        gateway: Gateway = Gateway(),
    ) -> None:
        requests = message_requests(events, "test_sms", "call_number")
        self.gateway = gateway
        self.texts = MessageTexts(tables.spark, f"{folder}/texts")
        self.texts.update(tables)
        self.outbox = Outbox(
            tables.spark, f"{folder}/outbox", RENDERED_SCHEMA, ["event_id"]
        )
        self.quarantine = StoredTable(
            tables.spark, f"{folder}/quarantine", requests.schema
        )
        self.job = StreamJob(requests, "append", folder, self.quarantine, self._store)

    @scratch_tables()
    def _store(self, requests: DataFrame, batch_label: str) -> None:
        requests = materialize(requests, "requests")
        messages = materialize(self.texts.render(requests, self.gateway), "messages")
        # The stream already deduplicates requests, so there is no need to check the outbox for duplicates.
        self.outbox.add(messages)
        self.quarantine.append(
            requests.join(messages, "event_id", "left_anti"), batch_label
        )
        self.quarantine.compact(VERSIONS_BEFORE_COMPACTION)

    def statuses(self) -> DataFrame:
        """Return each request's status: ``queued`` with its subject and body (even if dequeued), or ``rejected``."""
        queued = self.outbox.history().selectExpr(
            "event_id", "kind", "'queued' AS status", "subject", "body"
        )
        rejected = self.quarantine.read().selectExpr(
            "event_id", "kind", "'rejected' AS status"
        )
        return queued.unionByName(rejected, allowMissingColumns=True)


def message_outbox_stream(
    spark: SparkSession,
    source: Source,
    *,
    gateway: Gateway = Gateway(),
    folder: str | None = None,
) -> DataFrame:
    """Replay the event queue through a ``MessageOutbox`` and return the status of every request."""
    tables = open_tables(spark, source)
    replay = TableReplay(tables, "trigger_event", REQUEST_COLUMNS, folder)
    outbox = MessageOutbox(replay.stream, tables, replay.folder, gateway)
    replay.through(outbox.job)
    return outbox.statuses()


def _aggregate_requests(rows: DataFrame, *key: str, **extra_aggs) -> DataFrame:
    return rows.groupBy(*key).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("requests").alias("requests"),
        *(column.alias(name) for name, column in extra_aggs.items()),
    )


def _sessionize_slots(slots: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessionize each phone's time slots into bursts.

    The slot length equals the gap, so all requests in a slot belong to the same burst. The window therefore
    processes one row per slot (144 a day by default), regardless of a phone's request volume.
    """
    phone_window = Window.partitionBy("phone").orderBy("slot")
    within_gap = (
        micros_between(lag("last_at").over(phone_window), "first_at")
        <= gap_seconds * MICROS_PER_SECOND
    )
    burst_ids = (
        _aggregate_requests(slots, "phone", "slot")
        .withColumn("opening_slot", when(within_gap, None).otherwise(col("slot")))
        .select(
            "slot", "phone", F.max("opening_slot").over(phone_window).alias("burst")
        )
    )
    sessionized = lookup_join(slots, burst_ids, ["slot", "phone"], "inner")
    return _aggregate_requests(
        sessionized, "phone", "burst", call_numbers=count_distinct("call_number")
    )


def _select_neighbouring_slots(
    slot_table: StoredTable, periods: DataFrame
) -> DataFrame:
    """Return the slots for the given (period, phone) keys, expanding to any adjacent periods their bursts may span."""
    selected_slots = None
    while True:
        observation = Observation()
        periods = materialize(
            periods.observe(observation, collect_set("period").alias("periods")),
            "burst-periods",
        )
        if selected_slots is not None and not observation.get["periods"]:
            return selected_slots
        matched_slots = slot_table.read().where(
            col("period").isin(list(observation.get["periods"]))
        )
        matched_slots = materialize(
            lookup_join(matched_slots, periods, PERIOD_KEY, "left_semi"), "burst-slots"
        )
        selected_slots = (
            matched_slots
            if selected_slots is None
            else selected_slots.unionByName(matched_slots)
        )
        period_offset = f"CASE pmod(slot, {SLOTS_PER_PERIOD}) WHEN 0 THEN -1 WHEN {SLOTS_PER_PERIOD - 1} THEN 1 END"
        adjacent_periods = (
            matched_slots.selectExpr(f"period + {period_offset} AS period", "phone")
            .dropna()
            .distinct()
        )
        periods = adjacent_periods.join(
            distinct_keys(selected_slots, *PERIOD_KEY), PERIOD_KEY, "left_anti"
        )


def request_bursts_job(
    events: DataFrame, folder: str, gap_seconds: int = BURST_GAP_SECONDS
) -> StreamJob:
    """Sessionize call number requests per phone into bursts with gaps of at most ``gap_seconds``.

    Requests are aggregated per time slot and partitioned by period. Each micro-batch recomputes only the periods
    where a phone has new requests, plus any that their bursts span, so a late request can merge two bursts of any age.
    The output table has one row per phone and period, listing the bursts that start in that period.
    """
    requests = (
        events.where("kind = 'call_number'")
        .select(
            "event_id",
            "event_time",
            "call_number",
            normalize_phone("sms_notify").alias("phone"),
        )
        .where("phone != ''")
        .dropDuplicates(["event_id"])
        .withColumn(
            "slot",
            floor_div(unix_micros("event_time"), gap_seconds * MICROS_PER_SECOND),
        )
        .withColumn("period", floor_div(col("slot"), SLOTS_PER_PERIOD))
        .selectExpr(
            *SLOT_KEY,
            "event_time AS first_at",
            "event_time AS last_at",
            "1L AS requests",
        )
    )
    spark = events.sparkSession
    slot_table = StoredTable(
        spark, f"{folder}/slots", SLOT_SCHEMA, partition_by=["period"]
    )
    burst_table = StoredTable(
        spark, f"{folder}/table", BURST_SCHEMA, keep_latest_by_key(*PERIOD_KEY)
    )

    @scratch_tables()
    def write_batch(rows: DataFrame, batch_label: str) -> None:
        if slot_table.last_label() != batch_label:
            for table in (slot_table, burst_table):
                table.compact(VERSIONS_BEFORE_COMPACTION)
        append_idempotent(slot_table, _aggregate_requests(rows, *SLOT_KEY), batch_label)
        slots = _select_neighbouring_slots(
            slot_table, distinct_keys(slot_table.read_last(), *PERIOD_KEY)
        )
        period = floor_div(
            unix_micros("first_at"), SLOTS_PER_PERIOD * gap_seconds * MICROS_PER_SECOND
        )
        burst = struct("first_at", "last_at", "requests", "call_numbers")
        bursts = _sessionize_slots(slots, gap_seconds).select(
            period.alias("period"), "phone", burst.alias("burst")
        )
        # Write an empty list for a period whose only burst was merged into an earlier one.
        bursts = bursts.unionByName(
            distinct_keys(slots, *PERIOD_KEY), allowMissingColumns=True
        )
        burst_table.append(
            bursts.groupBy(*PERIOD_KEY).agg(collect_list("burst").alias("bursts")),
            batch_label,
        )

    return StreamJob(requests, "append", folder, burst_table, write_batch)


def explode_request_bursts(bursts_by_period: DataFrame) -> DataFrame:
    """Explode the ``request_bursts_job`` table into one row per burst."""
    return bursts_by_period.selectExpr("phone", "inline(bursts)")


def request_bursts_stream(
    spark: SparkSession, source: Source, *, folder: str | None = None
) -> DataFrame:
    """Replay the event queue and return all bursts of call number requests, including single-request bursts."""
    replay = TableReplay(
        open_tables(spark, source), "trigger_event", REQUEST_COLUMNS, folder
    )
    return explode_request_bursts(
        replay.through(request_bursts_job(replay.stream, replay.folder))
    )
