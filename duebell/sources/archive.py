"""Snapshot stores for named vendor files, used for the archive and delivery directories."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duebell.extracts import Extract
from duebell.session import create_small_dataframe
from duebell.sources.delimited import Layout, write_delimited
from duebell.sources.folders import Files, StateLog, VersionedFolder
from duebell.sources.parcels import FileTransport, FileBundle

CONCURRENT_COMMITS = 16


class SnapshotStore:
    """Snapshots keyed by file name. Republishing a name atomically replaces its snapshot."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._files = Files(spark, self.path)
        self._folders: dict[str, VersionedFolder] = {}

    def folder(self, name: str) -> VersionedFolder:
        """Return the versioned directory for a snapshot."""
        if name not in self._folders:
            self._folders[name] = VersionedFolder(self.spark, f"{self.path}/{name}")
        return self._folders[name]

    def _names(self) -> list[str]:
        return [
            path.rsplit("/", 1)[1] for path in self._files.glob(f"{self.path}/[!_]*")
        ]

    def snapshots(self) -> dict[str, str]:
        """Map each snapshot name to its current data path, sorted by name."""
        return {
            name: versions[-1].path
            for name in self._names()
            if (versions := self.folder(name).live())
        }

    def parts(self, name: str) -> list[str]:
        """Return a snapshot's part files. Concatenating them in order reproduces it byte for byte."""
        folder = self.folder(name)
        return [f"{folder.path}/{part}" for part in folder.manifest().get("parts", [])]

    def parcel(self, name: str) -> FileBundle:
        """Return a snapshot's file bundle, with the sizes and checksums recorded at publish time."""
        folder = self.folder(name)
        if "sha256" not in (manifest := folder.manifest()):
            raise FileNotFoundError(f"no checked files are published in {folder.path}")
        part_names = [part.rsplit("/", 1)[1] for part in manifest["parts"]]
        sizes, checksums = (
            dict(zip(part_names, manifest[key], strict=True))
            for key in ("sizes", "sha256")
        )
        return FileBundle(
            self.spark,
            f"{folder.path}/{manifest['last']}",
            sizes,
            checksums,
            manifest["lines"],
        )

    def _publish(self, name: str, write_fn: Callable[[str], FileBundle]) -> FileBundle:
        """Call ``write_fn`` with a new version path, then publish its files and record them in the manifest."""
        folder, metadata = self.folder(name), {}
        with folder.publish(facts=metadata) as path:
            bundle = write_fn(path)
            metadata["parts"] = [
                f"{path}/{part}".removeprefix(f"{folder.path}/")
                for part in bundle.sizes
            ]
            metadata |= {
                "sizes": [*bundle.sizes.values()],
                "sha256": [*bundle.checksums.values()],
                "lines": bundle.lines,
            }
        folder.sweep()
        return bundle

    def publish(self, name: str, df: DataFrame, layout: Layout) -> FileBundle:
        """Publish ``df`` as the named snapshot, preserving row order."""
        return self._publish(
            name,
            lambda path: FileBundle.measure(
                self.spark, path, write_delimited(df, layout, path)
            ),
        )

    def receive(
        self,
        name: str,
        bundle: FileBundle,
        transport: FileTransport = FileBundle.copy_to,
    ) -> None:
        """Copy another store's snapshot using ``transport``, and publish it only if it passes the integrity check."""
        staging_dir = f"{self.path}/_incoming-{uuid.uuid4().hex}"

        def move_staged_files(path: str) -> FileBundle:
            self._files.move(staging_dir, path)
            return bundle

        try:
            transport(bundle, staging_dir)
            bundle.check_copy(staging_dir)
            self._publish(name, move_staged_files)
        finally:
            self._files.remove_own(staging_dir, with_content=True)

    def publish_split(
        self, df: DataFrame, layout: Layout, required_names: Iterable[str] = ()
    ) -> None:
        """Publish one snapshot per ``file_name`` value, using a single partitioned write.

        ``df`` must be sorted by ``file_name`` first. Snapshots in ``required_names`` are published even if empty.
        """
        staging_dir = f"{self.path}/_staging-{uuid.uuid4().hex}"
        layout.writer(df.select("file_name", layout.line(df))).partitionBy(
            "file_name"
        ).save(staging_dir)
        partitions = {
            path.rsplit("/file_name=", 1)[1]: path
            for path in self._files.glob(f"{staging_dir}/file_name=*")
        }

        def move_partition(name: str, path: str) -> FileBundle:
            if name in partitions:
                self._files.move(partitions[name], path)
            layout.write_header(self._files, path)
            return FileBundle.measure(self.spark, path)

        with ThreadPoolExecutor(CONCURRENT_COMMITS) as pool:
            list(
                pool.map(
                    lambda name: self._publish(name, partial(move_partition, name)),
                    {*partitions, *required_names},
                )
            )
        self._files.remove_own(staging_dir, with_content=True)


class Archive(SnapshotStore):
    """A snapshot store with a retention policy. Retained snapshots are indexed, so expired ones are never rescanned."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._kept = StateLog(self._files, f"{self.path}/_kept")

    def _names(self) -> list[str]:
        return sorted(self._kept.read()[1])

    def publish(self, name: str, df: DataFrame, layout: Layout) -> FileBundle:
        """Publish a snapshot. It is indexed first, so a crash cannot leave an orphan that never expires."""
        self._kept.update(lambda index: index | {name: True})
        return super().publish(name, df, layout)

    def prune(self, extract: Extract, prefix: str) -> list[str]:
        """Retire the snapshots beyond the retention limit for one site and extract, and return their names.

        Their files are deleted only if this instance wrote them.
        """
        matching_names = [
            name
            for name in self._names()
            if extract.owns(prefix, name) and self.folder(name).live()
        ]
        expired = matching_names[: -extract.archives_kept]
        for folder in map(self.folder, expired):
            folder.retire(folder.live())
            folder.sweep()
        if expired:
            self._kept.update(
                lambda index: {name: True for name in index if name not in expired}
            )
        return expired


def count_lines(*stores: SnapshotStore) -> DataFrame:
    """Count each snapshot's data lines as ``(place, name, row_count)``. ``place`` is the store's directory name."""
    spark = stores[0].spark
    entries = [
        (store.path.rsplit("/", 1)[-1], *snapshot)
        for store in stores
        for snapshot in store.snapshots().items()
    ]
    names = create_small_dataframe(
        spark,
        [(i, *row[:2]) for i, row in enumerate(entries)],
        "number int, place string, name string",
    )
    lines = create_small_dataframe(spark, [], "number int")
    for snapshot_id, (*_, path) in enumerate(entries):
        lines = lines.union(
            spark.read.text(path, lineSep="\n").selectExpr(f"{snapshot_id}")
        )
    return names.join(lines.groupBy("number").count(), "number").selectExpr(
        "place", "name", "count - 1 AS row_count"
    )
