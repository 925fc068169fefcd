"""Handle requests that may be newer than the snapshot, such as a test message for a newly registered patron."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from duebell.operators.joins import prefilter_by_keys
from duebell.operators.messages import REQUEST_COLUMNS
from duebell.session import materialize, scratch_tables
from duebell.settings import Gateway
from duebell.sources.message_texts import RENDERED_SCHEMA, TARGETS, MessageTexts
from duebell.sources.outbox import Outbox
from duebell.sources.snapshots import numbered_snapshot
from duebell.sources.stored import VERSIONS_BEFORE_COMPACTION, StoredTable
from duebell.sources.tables import Tables
from duebell.streaming.runner import StreamJob


class SnapshotMessageResponder:
    """Responds to each request once, when the latest snapshot in ``snapshot_dir`` contains its patron or call number.

    Requests with a null target go to ``quarantine``. All others stay in ``waiting``, with no expiry, until their
    message is in ``outbox``, and are attempted once per snapshot. Incoming requests are deduplicated against
    those three tables, so the stream itself is stateless.
    """

    def __init__(
        self,
        events: DataFrame,
        snapshot_dir: str,
        folder: str,
        kinds: Sequence[str] = tuple(TARGETS),
        gateway: Gateway = Gateway(),
    ) -> None:
        self.spark = events.sparkSession
        self.snapshot_dir = snapshot_dir
        self.gateway = gateway
        requests = events.where(col("kind").isin(*kinds)).select(*REQUEST_COLUMNS)
        request_schema = requests.withColumn("arrival_snapshot", lit(0)).schema
        self.texts = MessageTexts(self.spark, f"{folder}/texts", kinds)
        snapshot_fields = "arrival_snapshot int, queued_snapshot int"
        self.outbox = Outbox(
            self.spark,
            f"{folder}/outbox",
            f"{RENDERED_SCHEMA}, {snapshot_fields}",
            ["event_id"],
        )
        self.waiting = StoredTable(self.spark, f"{folder}/waiting", request_schema)
        self.quarantine = StoredTable(
            self.spark, f"{folder}/quarantine", request_schema
        )
        self.job = StreamJob(requests, "append", folder, self.quarantine, self._store)

    def run(self) -> None:
        """Process available events, then retry pending requests against the latest snapshot even with no new events."""
        self.job.catch_up()
        self._settle(*numbered_snapshot(self.spark, self.snapshot_dir))

    @scratch_tables()
    def _store(self, requests: DataFrame, batch_label: str) -> None:
        """Persist all new requests in a micro-batch before responding to any, so responding is safe to retry."""
        snapshot_number, tables = numbered_snapshot(self.spark, self.snapshot_dir)
        stored_ids = prefilter_by_keys(
            self.waiting.read().union(self.quarantine.read()).select("event_id"),
            requests,
            "event_id",
        )
        new_requests = self.outbox.never_queued(requests.distinct()).join(
            stored_ids, "event_id", "left_anti"
        )
        tagged_requests = materialize(
            new_requests.withColumn("arrival_snapshot", lit(snapshot_number)),
            "requests",
        )
        has_target = " OR ".join(
            f"kind = '{kind}' AND {target} IS NOT NULL"
            for kind, target in TARGETS.items()
        )
        self.waiting.append(tagged_requests.where(has_target), batch_label)
        self.quarantine.append(
            tagged_requests.where(f"NOT ({has_target})"), batch_label
        )
        self.quarantine.compact(VERSIONS_BEFORE_COMPACTION)
        self._settle(snapshot_number, tables)

    @scratch_tables()
    def _settle(self, snapshot_number: int, tables: Tables) -> None:
        """Process pending requests not yet attempted against this snapshot, marking unmatched ones as attempted."""
        snapshot_label = f"snapshot{snapshot_number}"
        if pending_versions := [
            version
            for version in self.waiting.folder.live()
            if version.label != snapshot_label
        ]:
            self.texts.update(tables)
            requests = self.waiting.read(pending_versions)
            metadata = requests.select(
                "event_id",
                "arrival_snapshot",
                lit(snapshot_number).alias("queued_snapshot"),
            )
            self.outbox.offer(
                self.texts.render(requests, self.gateway).join(metadata, "event_id")
            )
            self.waiting.replace(
                self.outbox.never_queued(requests), snapshot_label, pending_versions
            )
            self.waiting.compact(VERSIONS_BEFORE_COMPACTION)

    def statuses(self) -> DataFrame:
        """Return each request's status (``queued``, ``waiting`` or ``rejected``) and its snapshot numbers."""

        def tag_status(status: str, df: DataFrame, *extra_columns: str) -> DataFrame:
            return df.select(
                "event_id",
                lit(status).alias("status"),
                "arrival_snapshot",
                *extra_columns,
            )

        queued = tag_status(
            "queued", self.outbox.history(), "queued_snapshot", "subject", "body"
        )
        waiting = tag_status("waiting", self.outbox.never_queued(self.waiting.read()))
        return queued.unionByName(
            waiting.union(tag_status("rejected", self.quarantine.read())),
            allowMissingColumns=True,
        )
