"""Export state persisted between runs: the last run times and the log of all runs."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from duebell.clock import from_micros
from duebell.operators.runs import NEVER_RUN_TIMESTAMP, latest_runs
from duebell.sources.folders import Files
from duebell.sources.schemas import SCHEMAS
from duebell.sources.stored import StoredTable

HISTORY_SCHEMA = "extract_type string, org_units string, last_run timestamp"


class RunHistory:
    """A table of last run times, with one row per extract type and library set.

    Exports may run concurrently. Each write replaces only the versions it has read, so two concurrent writes leave
    two versions, and readers take the later timestamp. This prevents lost updates without locking.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path, HISTORY_SCHEMA, latest_runs)

    def exists(self) -> bool:
        """Return whether the table exists."""
        return self._table.exists()

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._table.put([], "empty")

    def reset(self) -> None:
        """Drop the table."""
        self._table.drop()

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later upserts."""
        return self._table.read()

    def upsert(self, entries: DataFrame) -> None:
        """Insert new keys and update existing ones only if the run time is later. Create the table if needed."""
        versions = self._table.folder.live()
        self._table.replace(
            latest_runs(self._table.read(versions).unionByName(entries)),
            versions=versions,
        )

    def record(self, extract_type: str, scope_key: str, run_time: datetime) -> None:
        """Upsert one run, replacing only the row written by that key's previous run. Create the table if needed."""
        key_hash = hashlib.sha256(
            json.dumps([extract_type, scope_key]).encode()
        ).hexdigest()[:24]
        label = f"{key_hash}_{run_time.astimezone(UTC):%Y%m%d_%H%M%S_%f}"
        previous_versions = [
            version
            for version in self._table.folder.live()
            if version.label.startswith(key_hash)
        ]
        if all(version.label < label for version in previous_versions):
            self._table.put(
                [(extract_type, scope_key, run_time)], label, previous_versions
            )

    def entry(self, extract_type: str, scope_key: str | None) -> DataFrame:
        """Return the current row for a key, if any."""
        return self.read().where(
            (col("extract_type") == extract_type) & (col("org_units") == scope_key)
        )

    def last_run(self, extract_type: str, scope_key: str) -> datetime:
        """Return the last run time for a key, or ``NEVER_RUN_TIMESTAMP`` if there is none."""
        row = (
            self.entry(extract_type, scope_key)
            .select(unix_micros("last_run"))
            .dropna()
            .first()
        )
        return from_micros(row[0]) if row else NEVER_RUN_TIMESTAMP


class RunLog:
    """One JSON file per run, with the columns of the ``run_log`` table that the monitoring jobs read."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._files = Files(spark, path)

    def append(self, entry: Mapping[str, object]) -> str:
        """Log a run and return its file path. No Spark job is launched, so this works even when jobs are failing."""
        name = f"run-{entry['run_id']}.json"
        self._files.write(
            f"{self.path}/_{name}",
            json.dumps(entry, default=datetime.isoformat).encode() + b"\n",
        )
        self._files.move(f"{self.path}/_{name}", f"{self.path}/{name}")
        return f"{self.path}/{name}"

    def read(self, file_path: str | None = None) -> DataFrame:
        """Read all logged runs, or only the one in ``file_path``."""
        return self.spark.read.json(
            file_path or self.path, SCHEMAS["run_log"], mode="FAILFAST"
        )

    def deliveries(self, run_ids: Sequence[int]) -> DataFrame:
        """Return each given run's delivery verification result as ``(run_id, extract_type, attempt, outcome)``."""
        paths = [f"{self.path}/run-{run_id}.json" for run_id in run_ids]
        runs = self.spark.read.json(
            paths, "run_id bigint, extract_type string, attempt int, finding string"
        )
        return runs.withColumnRenamed("finding", "outcome")
