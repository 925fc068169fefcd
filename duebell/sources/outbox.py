"""An outbox that queues messages for a transport and stores a receipt for each accepted message."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import StructType

from duebell.operators.joins import bloom_semi_join
from duebell.session import materialize
from duebell.sources.folders import StateLog
from duebell.sources.stored import (
    VERSIONS_BEFORE_COMPACTION,
    StoredTable,
    keep_latest_by_key,
)

logger = logging.getLogger(__name__)

# Sends full message rows and yields the keys of the accepted ones, in any number of batches.
Transport = Callable[[DataFrame], Iterable[DataFrame]]


class HandoffError(RuntimeError):
    """A transport failed during a hand-off. Accepted messages have receipts, and the rest remain pending."""


class Outbox:
    """A message queue, deduplicated by ``key``, that retries each message on every hand-off until it has a receipt.

    Run and hand-off numbers start at 1 and are persisted in the outbox directory, so separate processes can share it.
    Runs may be concurrent with each other and with a hand-off, but only one hand-off may be active at a time.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str]
    ) -> None:
        self.key = list(key)
        self._columns = StructType.fromDDL(schema).names
        queue_schema = f"{schema}, queued_run int, earlier_hand_offs int"
        self.queue = StoredTable(
            spark, f"{path}/queue", queue_schema, keep_latest_by_key(*key)
        )
        self.taken = StoredTable(
            spark, f"{path}/taken", f"{queue_schema}, taken_by int"
        )
        self.log = StoredTable(
            spark, f"{path}/log", "hand_off int, receipts bigint, error string"
        )
        self._runs = StateLog(self.queue.folder.files, f"{path}/_runs")
        self._hand_offs = StateLog(self.queue.folder.files, f"{path}/_hand_offs")

    def _not_in(self, table: StoredTable, messages: DataFrame) -> DataFrame:
        """Anti-join ``messages`` against ``table``, reading only its keys and shuffling only likely matches."""
        if not table.exists():
            return messages
        return messages.join(
            bloom_semi_join(table.read().select(self.key), messages, *self.key),
            self.key,
            "left_anti",
        )

    def never_queued(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key matches no pending or accepted message."""
        # Check the queue first: a concurrent hand-off stores its receipts before it dequeues the messages.
        return self._not_in(self.taken, self._not_in(self.queue, df))

    def offer(self, messages: DataFrame) -> DataFrame:
        """Enqueue the messages that were never queued, and return all of ``messages``. Keys must be unique."""
        offered = materialize(messages.select(self._columns), "offered")
        self.add(self.never_queued(offered))
        return offered

    def add(self, messages: DataFrame) -> None:
        """Enqueue messages assumed to be new, skipping the duplicate check. A duplicate is still sent only once."""
        counters = {
            "queued_run": lit(self._runs.update()),
            "earlier_hand_offs": lit(self._hand_offs.read()[0]),
        }
        self.queue.append(messages.withColumns(counters))
        self.queue.compact(VERSIONS_BEFORE_COMPACTION)

    def waiting(self) -> DataFrame:
        """Return the pending messages, meaning those without a receipt."""
        return self._not_in(self.taken, self.queue.read()).drop("earlier_hand_offs")

    @contextmanager
    def take(self) -> Iterator[DataFrame]:
        """Yield all pending messages. Store receipts for all of them if the block succeeds, and none if it raises."""
        handoff_id = self._hand_offs.update()
        versions = self.queue.folder.live()
        pending = self._not_in(self.taken, self.queue.read(versions))
        yield pending.drop("earlier_hand_offs")
        self._store_receipts(pending, handoff_id)
        self.queue.folder.retire(versions)
        self.taken.compact(VERSIONS_BEFORE_COMPACTION)

    def hand_off(self, transport: Transport) -> int:
        """Pass exactly the messages without a receipt to ``transport``, and return how many it accepted.

        Each batch of keys is persisted before the transport resumes, so a failure loses no receipts. Rejected or
        unattempted messages stay queued for the next hand-off. Duplicate keys and keys never offered are ignored.
        """
        handoff_id = self._hand_offs.update()
        versions = self.queue.folder.live()
        pending = self._not_in(self.taken, self.queue.read(versions))
        total = 0
        error = None
        try:
            for keys in transport(pending.drop("earlier_hand_offs")):
                # Materialize the keys first, because evaluating them may be what sends the messages.
                accepted = pending.join(
                    materialize(keys.select(self.key), "accepted"),
                    self.key,
                    "left_semi",
                )
                total += self._store_receipts(
                    self._not_in(self.taken, accepted) if total else accepted,
                    handoff_id,
                )
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
            logger.error(
                "hand-off %d broke off after %d messages: %s", handoff_id, total, error
            )
            raise HandoffError(
                f"hand-off {handoff_id} broke off after {total} messages: {exc}"
            ) from exc
        finally:
            self.log.put([(handoff_id, total, error)], f"hand_off{handoff_id}")
        if versions:
            self.queue.replace(
                self._not_in(self.taken, self.queue.read(versions)), "unsent", versions
            )
        for table in (self.taken, self.log):
            table.compact(VERSIONS_BEFORE_COMPACTION)
        return total

    def _store_receipts(self, messages: DataFrame, handoff_id: int) -> int:
        metrics = Observation()
        self.taken.append(
            messages.withColumn("taken_by", lit(handoff_id)).observe(
                metrics, count("*").alias("rows")
            )
        )
        return metrics.get["rows"]

    def _all(self) -> DataFrame:
        pending = self._not_in(self.taken, self.queue.read()).withColumn(
            "taken_by", lit(None).cast("int")
        )
        return (
            pending.unionByName(self.taken.read()) if self.taken.exists() else pending
        )

    def history(self) -> DataFrame:
        """Return every message ever queued, with its ``queued_run`` and ``taken_by`` hand-off (null if pending)."""
        return self._all().drop("earlier_hand_offs")

    def receipts(self) -> DataFrame:
        """Return every message with its ``sent_in`` hand-off (null if pending) and attempt count (``offers``)."""
        attempts = coalesce("taken_by", lit(self._hand_offs.read()[0])) - coalesce(
            "earlier_hand_offs", lit(0)
        )
        return self._all().select(
            *self._columns, col("taken_by").alias("sent_in"), attempts.alias("offers")
        )
