"""An incrementally refreshed cache of catalog titles and authors.

Parsing MARC XML is by far the most expensive part of building a message, and few records change between runs. Each
record's parsed fields are therefore stored with a digest of the source XML for change detection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, count, lit

from duebell.functions.marc import marc_fields
from duebell.operators.joins import prefilter_by_keys
from duebell.sources.stored import StoredTable

TEXT_SCHEMA = "record_id bigint, digest binary, status string, title string, author string, parsed_run int"
CHANGE_SCHEMA = "record_id bigint, action string"
# Broadcast up to this many changed IDs, so the XML can be parsed without shuffling it.
MAX_BROADCAST_IDS = 1 << 22

_DIGEST = "coalesce(unhex(sha2(marc, 256)), X'') AS digest"


def _label(run_id: int) -> str:
    return f"run{run_id}"


class CatalogTexts:
    """A persisted table of each record's ``status``, ``title`` and ``author``, with a change log.

    Refreshes have sequential run IDs starting at 1 and share state only through the storage directory. Concurrent
    refreshes are not supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._texts = StoredTable(
            spark, f"{path}/texts", TEXT_SCHEMA, sort_by=["record_id"]
        )
        self._changes = StoredTable(spark, f"{path}/changes", CHANGE_SCHEMA)

    def read(self) -> DataFrame:
        """Return ``(record_id, status, title, author, parsed_run)`` as of the last completed refresh."""
        return self._texts.read().drop("digest")

    def last_run(self) -> int:
        """Return the run ID of the last completed refresh, or 0 if there is none."""
        return int((self._texts.last_label() or _label(0)).removeprefix("run"))

    def changes(self, run_id: int) -> DataFrame:
        """Return ``(record_id, action)`` for the records that a refresh ``inserted``, ``updated`` or ``removed``."""
        return self._changes.read(
            [v for v in self._changes.folder.live() if v.label == _label(run_id)]
        )

    def refresh(self, record_entry: DataFrame) -> int:
        """Parse only new and changed records, drop deleted ones, and return the run ID.

        Missing or malformed XML counts as parsed. Change detection shuffles only IDs and digests. An interrupted
        refresh leaves the existing table unchanged, and the next refresh reuses its run ID.
        """
        run_id = self.last_run() + 1
        records = record_entry.selectExpr("id AS record_id", "marc", _DIGEST)
        if not (change_count := self._record_changes(records, run_id)):
            self._texts.put([], _label(run_id), self._texts.folder.live()[1:])
            return run_id
        changed_ids = self.changes(run_id).select("record_id")
        unchanged = self._texts.read()
        if self._texts.exists():
            if change_count <= MAX_BROADCAST_IDS:
                changed_ids = broadcast(changed_ids)
            else:
                records = prefilter_by_keys(records, changed_ids, "record_id")
            records = records.join(changed_ids, "record_id", "left_semi")
            unchanged = unchanged.join(changed_ids, "record_id", "left_anti")
        parsed = records.select(
            "record_id", "digest", marc_fields("marc").alias("parsed")
        )
        parsed = parsed.select(
            "record_id", "digest", "parsed.*", lit(run_id).alias("parsed_run")
        )
        self._texts.folder.sweep()
        self._texts.replace(unchanged.unionByName(parsed), _label(run_id))
        return run_id

    def _record_changes(self, records: DataFrame, run_id: int) -> int:
        """Write the run's change log, replacing any left by an interrupted attempt, and return the change count."""
        stored_digests = self._texts.read().selectExpr("record_id", "digest AS stored")
        changed_records = records.join(stored_digests, "record_id", "full").where(
            "NOT digest <=> stored"
        )
        action = "CASE WHEN stored IS NULL THEN 'inserted' WHEN digest IS NULL THEN 'removed' ELSE 'updated' END"
        metrics = Observation()
        changes = changed_records.selectExpr(
            "record_id", f"{action} AS action"
        ).observe(metrics, count("*").alias("rows"))
        stale_versions = [
            v for v in self._changes.folder.live() if v.label == _label(run_id)
        ]
        self._changes.replace(changes, _label(run_id), stale_versions)
        return metrics.get["rows"]
