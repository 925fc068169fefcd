"""Versioned Parquet tables that persist job state between runs."""

from __future__ import annotations

import io
from collections.abc import Callable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from duebell.session import arrow_table, create_small_dataframe, write_parquet
from duebell.sources.folders import VERSIONS, Version, VersionedFolder

VERSIONS_BEFORE_COMPACTION = 24

Merge = Callable[[DataFrame], DataFrame]


def keep_latest_by_key(*key: str) -> Merge:
    """Return a merge function with upsert semantics, keeping the most recently written row per key."""

    def merge(rows: DataFrame) -> DataFrame:
        value_cols = [name for name in rows.columns if name not in key]
        return (
            rows.groupBy(*key)
            .agg(max_by(struct(*value_cols), "version").alias("row"))
            .select(*key, "row.*")
        )

    return merge


class StoredTable:
    """A merge-on-read table in a versioned directory: reads apply ``merge`` to the rows of its live versions.

    An upsert therefore writes only the changed rows. ``merge`` receives an extra ``version`` column that sorts in
    write order. Without ``merge``, the table is the union of all appended rows. Concurrent appends are safe, but only
    one job at a time may overwrite the whole table. Each file is sorted by ``sort_by``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        merge: Merge | None = None,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self._partition_by = partition_by
        self._sort_by = sort_by
        self.folder = VersionedFolder(spark, path)
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._columns = schema.names
        self._ddl = ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in schema
        )
        self._merge = merge or (lambda rows: rows)

    def exists(self) -> bool:
        """Return whether the table has a live version, even an empty one."""
        return bool(self.folder.live())

    def read(self, versions: Sequence[Version] | None = None) -> DataFrame:
        """Read the table, or only the given versions. Return an empty DataFrame if the table does not exist."""
        versions = self.folder.live() if versions is None else versions
        rows = self._scan([version.path for version in versions])
        return (self._merge(rows) if len(versions) > 1 else rows).select(*self._columns)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_small_dataframe(self.spark, [], self._ddl)
        reader = self.spark.read.schema(f"{self._ddl}, version string")
        return reader.option("basePath", f"{self.folder.path}/{VERSIONS}").parquet(
            *paths
        )

    def replace(
        self,
        rows: DataFrame,
        label: str = "full",
        versions: Sequence[Version] | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given versions, with ``rows``."""
        rows = rows.select(*self._columns)
        if self._partition_by:
            rows = rows.hint("rebalance", *self._partition_by)
        if self._sort_by:
            rows = rows.sortWithinPartitions(*self._partition_by, *self._sort_by)
        with self.folder.publish(label, versions) as path:
            write_parquet(rows, path, self._partition_by)

    def append(self, rows: DataFrame, label: str = "rows") -> None:
        """Append ``rows`` as a new version. The batch itself must already be merged."""
        self.replace(rows, label, versions=[])

    def put(
        self, rows: Sequence[tuple], label: str, versions: Sequence[Version] = ()
    ) -> None:
        """Write a few Python tuples from the driver, replacing the given versions, without launching a Spark job."""
        buffer = io.BytesIO()
        pq.write_table(arrow_table(rows, self._ddl), buffer)
        with self.folder.publish(label, versions) as path:
            self.folder.files.write(f"{path}/part-00000.parquet", buffer.getvalue())

    def last_label(self) -> str | None:
        """Return the label of the latest write, if any."""
        last_version = self.folder.last_written()
        return last_version and last_version.label

    def read_last(self) -> DataFrame:
        """Read the rows of the latest write."""
        return self.read([self.folder.last_written()])

    def compact(self, threshold: int = 1) -> None:
        """Compact the newest versions into one if the table has more than ``threshold`` live versions.

        An older version is included only once it has been followed by as many writes as it contains, so each row is
        rewritten a logarithmic number of times. Versions retired by the previous compaction are cleaned up first,
        which gives readers one compaction interval to finish.
        """
        versions = self.folder.live()
        if len(versions) > threshold:
            last_skipped = 0
            while (
                len(versions) > 2
                and versions[0].number - last_skipped
                > versions[-1].number - versions[0].number
            ):
                last_skipped = versions.pop(0).number
            self.folder.sweep()
            self.replace(self.read(versions), self.last_label(), versions)

    def drop(self) -> None:
        """Drop the table by retiring all live versions."""
        self.folder.retire(self.folder.live())
