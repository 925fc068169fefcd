"""A journal in which sender tasks record each accepted message until the outbox has stored its receipt.

Sending is irreversible, and Spark retries a lost executor's task from the beginning. Each task therefore writes its
progress directly to shared storage after every send, and the next attempt reads that first.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duebell.sources.folders import RETIRED, Files


class JournalCallbacks(NamedTuple):
    """Task-side callbacks: ``recall`` reads the keys sent for a connection ID, and ``note`` records another."""

    recall: Callable[[int], list[dict]]
    note: Callable[[int, dict], None]


def _make_journal_callbacks(uri: str, schema: pa.Schema) -> JournalCallbacks:
    """Build callbacks that store each entry atomically as a Parquet file. They are nested to be pickled by value."""
    fs, root = FileSystem.from_uri(uri)

    def read_entries(connection_id: int) -> list[dict]:
        fs.create_dir(f"{root}/{connection_id}")
        file_infos = fs.get_file_info(FileSelector(f"{root}/{connection_id}"))
        committed_paths = [
            file.path for file in file_infos if not file.base_name.startswith(".")
        ]
        return (
            pq.read_table(committed_paths, filesystem=fs, schema=schema).to_pylist()
            if committed_paths
            else []
        )

    def write_entry(connection_id: int, message: dict) -> None:
        name = f"{uuid.uuid4().hex}.parquet"
        pq.write_table(
            pa.Table.from_pylist([message], schema),
            f"{root}/{connection_id}/.{name}",
            filesystem=fs,
        )
        fs.move(f"{root}/{connection_id}/.{name}", f"{root}/{connection_id}/{name}")

    return JournalCallbacks(read_entries, write_entry)


class SendJournal:
    """Keys of accepted messages, with one directory under ``path`` per in-progress or interrupted batch."""

    def __init__(self, spark: SparkSession, path: str, key: StructType) -> None:
        self._spark = spark
        self._path = str(path).rstrip("/")
        self._key = key
        self._files = Files(spark, self._path)

    def left_over(self) -> Iterator[DataFrame]:
        """Yield the keys from any batches left by an interrupted job, then mark those batches as retired."""
        batch_paths = self._files.glob(f"{self._path}/portion-*")
        if pending_paths := [
            path for path in batch_paths if not self._files.exists(f"{path}/{RETIRED}")
        ]:
            yield self._spark.read.schema(self._key).option(
                "recursiveFileLookup", True
            ).parquet(*pending_paths)
            for path in pending_paths:
                self._files.write(f"{path}/{RETIRED}")

    @contextmanager
    def portion(self) -> Iterator[JournalCallbacks]:
        """Yield callbacks for a new batch. The block must store its receipts; entries are kept only if it fails."""
        path = f"{self._path}/portion-{uuid.uuid4().hex}"
        yield _make_journal_callbacks(self._files.uri(path), to_arrow_schema(self._key))
        self._files.remove_own(path, with_content=True)
