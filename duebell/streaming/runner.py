"""Utilities for running checkpointed streaming jobs and replaying stored tables through them.

The jobs set no watermark because late records must always be counted. Their state therefore grows
with the number of distinct keys, and is kept in RocksDB rather than on the heap.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from duebell.session import fresh_folder, is_single_machine
from duebell.sources.schemas import SCHEMAS
from duebell.sources.stored import (
    VERSIONS_BEFORE_COMPACTION,
    StoredTable,
    keep_latest_by_key,
)
from duebell.sources.tables import Tables

# Applied to each streaming query unless already set on the session.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
REPLAY_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder`` recursively, using the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(str(folder))


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults. A query copies the session config at startup, so this suffices."""
    settings = dict(STATE_STORE_DEFAULTS)
    if is_single_machine(spark):
        # State partitions are never coalesced, so a single machine would otherwise commit 200 per micro-batch.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _execute_batch(rows: DataFrame) -> None:
    """Run an already written micro-batch against the noop sink, since its state is only committed if it executes."""
    rows.write.format("noop").mode("append").save()


def append_idempotent(table: StoredTable, rows: DataFrame, batch_label: str) -> None:
    """Append a micro-batch to a table, skipping the write if it was already committed before a restart."""
    if table.last_label() == batch_label:
        _execute_batch(rows)
    else:
        table.append(rows, batch_label)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the stored ``table`` it maintains.

    ``store`` receives each micro-batch's rows and label, and must write ``table`` last, under that label.
    """

    changes: DataFrame
    output_mode: str
    folder: str
    table: StoredTable
    store: Callable[[DataFrame, str], None]

    def start(self, **trigger) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint, with a trigger such as ``processingTime="1 minute"``."""

        def process_batch(rows: DataFrame, batch_id: int) -> None:
            batch_label = f"batch{batch_id}"
            if self.table.last_label() == batch_label:
                _execute_batch(rows)
            else:
                self.store(rows, batch_label)

        writer = self.changes.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )
        with _use_state_store_defaults(self.changes.sparkSession):
            return (
                writer.option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()


def upsert_job(changes: DataFrame, key: Sequence[str], folder: str) -> StreamJob:
    """Build a job that upserts a streaming aggregation's updated rows into ``<folder>/table`` on each micro-batch."""
    table = StoredTable(
        changes.sparkSession,
        f"{folder}/table",
        changes.schema,
        keep_latest_by_key(*key),
    )

    def write_batch(rows: DataFrame, batch_label: str) -> None:
        table.append(rows, batch_label)
        table.compact(VERSIONS_BEFORE_COMPACTION)

    return StreamJob(changes, "update", folder, table, write_batch)


def _read_table_stream(tables: Tables, table: str) -> DataFrame:
    """Read a stored table as a file stream, whether it consists of one file or many."""
    if tables.database:
        return tables.spark.readStream.table(f"{tables.database}.{table}")
    if not tables.path(table):
        raise ValueError(
            "only tables in a folder or in the catalog can be read as a stream"
        )
    return read_parquet_stream(tables.spark, tables.path(table), table)


class TableReplay:
    """Replays a stored table as a ``stream`` of micro-batches to build or update a job's state in ``folder``.

    Spark never splits a file across micro-batches, so a staging stream first rewrites the ``columns`` the job
    reads into smaller files in ``<folder>/inbox``. Its checkpoint ensures each source file is ingested exactly
    once, so replaying into the same folder only adds new files.
    """

    def __init__(
        self,
        tables: Tables,
        table: str,
        columns: Sequence[str],
        folder: str | None,
        num_batches: int = REPLAY_BATCHES,
    ) -> None:
        spark = tables.spark
        self.folder = str(folder or fresh_folder(spark, f"{table}-replay"))
        staging_dir = f"{self.folder}/inbox"
        rows_per_file = math.ceil(getattr(tables, table).count() / num_batches)
        writer = (
            _read_table_stream(tables, table)
            .select(*columns)
            .writeStream.trigger(availableNow=True)
        )
        writer = writer.options(
            checkpointLocation=f"{self.folder}/intake", maxRecordsPerFile=rows_per_file
        )
        writer.start(staging_dir, "parquet").awaitTermination()
        num_files = len(
            spark.read.schema(SCHEMAS[table]).parquet(staging_dir).inputFiles()
        )
        self.stream = read_parquet_stream(
            spark, staging_dir, table, max(1, num_files // num_batches)
        )

    def through(self, job: StreamJob) -> DataFrame:
        """Run ``job`` on all available data and return the contents of its output table."""
        job.catch_up()
        return job.table.read()
