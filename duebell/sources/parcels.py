"""Compute sizes and checksums for a snapshot's files, copy the files, and verify the copy.

I/O runs in Spark tasks, one file each, on any file system that Spark supports. Snapshots with a total size below
``spark.duebell.smallParcelBytes`` are instead handled on the driver, like a manifest, to avoid launching a job.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from duebell.sources.folders import Files

SMALL_BUNDLE_SETTING = "spark.duebell.smallParcelBytes"
SMALL_BUNDLE_BYTES = 1 << 20
VERIFIED = "verified"


class DeliveryVerificationError(OSError):
    """A copy differs from its source. ``finding`` is ``missing``, ``wrong_size`` or ``wrong_content``."""

    def __init__(self, finding: str, names: Iterable[str]) -> None:
        names = sorted(names)
        super().__init__(
            f"{finding}: {names[0]}"
            + (f" and {len(names) - 1} more" if names[1:] else "")
        )
        self.finding = finding


def _file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size of each non-hidden file in ``folder``, keyed by name in natural sort order."""
    sizes = {
        path.rsplit("/", 1)[1]: size
        for path, (size, _) in Files(spark, folder).below(folder).items()
    }
    names = sorted(
        sizes,
        key=lambda name: re.sub(r"[0-9]+", lambda match: match[0].zfill(12), name),
    )
    return {name: sizes[name] for name in names if name[0] not in "._"}


def _is_small(spark: SparkSession, sizes: Mapping[str, int]) -> bool:
    return sum(sizes.values()) < int(
        spark.conf.get(SMALL_BUNDLE_SETTING, str(SMALL_BUNDLE_BYTES))
    )


def _read_file_contents(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> DataFrame:
    """Read the named files as ``(name, content)`` rows. Empty files produce no row."""
    files = spark.read.format("binaryFile").load([f"{folder}/{name}" for name in names])
    return files.selectExpr("_metadata.file_name AS name", "content")


def _checksums(
    spark: SparkSession, folder: str, sizes: Mapping[str, int]
) -> dict[str, str]:
    if _is_small(spark, sizes):
        files = Files(spark, folder)
        return {
            name: hashlib.sha256(files.read(f"{folder}/{name}")).hexdigest()
            for name in sizes
        }
    checksums = dict(
        _read_file_contents(spark, folder, sizes)
        .selectExpr("name", "sha2(content, 256)")
        .collect()
    )
    return {name: checksums.get(name, hashlib.sha256().hexdigest()) for name in sizes}


@dataclass(frozen=True)
class FileBundle:
    """The ordered files in ``folder`` with sizes and SHA-256 checksums. ``lines`` is their total data line count."""

    spark: SparkSession
    folder: str
    sizes: Mapping[str, int]
    checksums: Mapping[str, str]
    lines: int | None

    @classmethod
    def measure(
        cls, spark: SparkSession, folder: str, line_count: int | None = None
    ) -> FileBundle:
        """Build a bundle from the files currently in ``folder``."""
        sizes = _file_sizes(spark, folder)
        return cls(spark, folder, sizes, _checksums(spark, folder, sizes), line_count)

    @cached_property
    def _files(self) -> Files:
        return Files(self.spark, self.folder)

    def copy_to(self, target: str) -> None:
        """Copy the files byte for byte into a new directory."""
        target_fs = Files(self.spark, target)
        is_small = _is_small(self.spark, self.sizes)
        names_by_last_byte = defaultdict(list)
        for name, size in self.sizes.items():
            if is_small or not size:
                target_fs.write(
                    f"{target}/{name}", self._files.read(f"{self.folder}/{name}")
                )
            else:
                names_by_last_byte[
                    self._files.read(f"{self.folder}/{name}", start=size - 1)
                ].append(name)
        # Spark's text writer appends a separator to every row, so write each file as a single row with its last byte
        # as the separator. That byte is an ASCII character in both text and gzip files.
        for last_byte, names in names_by_last_byte.items():
            staging_dir = f"{target}/_staging-{uuid.uuid4().hex}"
            df = _read_file_contents(self.spark, self.folder, names)
            df = df.selectExpr(
                "name", "string(substring(content, 1, length(content) - 1))"
            )
            df.write.partitionBy("name").text(
                staging_dir, compression="none", lineSep=last_byte.decode("ascii")
            )
            for path in target_fs.glob(f"{staging_dir}/name=*/part-*"):
                target_fs.move(
                    path, f"{target}/{path.split('/')[-2].removeprefix('name=')}"
                )
            target_fs.remove_own(staging_dir, with_content=True)

    def check_copy(self, target: str) -> None:
        """Verify that ``target`` contains exactly these files, byte for byte, raising on the first failed check."""
        sizes = _file_sizes(self.spark, target)
        if missing := self.sizes.keys() - sizes.keys():
            raise DeliveryVerificationError("missing", missing)
        if size_mismatches := sizes.items() - self.sizes.items():
            raise DeliveryVerificationError("wrong_size", dict(size_mismatches))
        try:
            checksums = _checksums(self.spark, target, sizes)
        except Exception as error:
            # Some file systems verify their own checksums and raise when reading a corrupt file.
            if "ChecksumException" not in str(error):
                raise
            raise DeliveryVerificationError("wrong_content", [target]) from error
        if checksum_mismatches := checksums.items() - self.checksums.items():
            raise DeliveryVerificationError("wrong_content", dict(checksum_mismatches))


# Transfers a bundle's files to a new directory. Success depends only on the bytes delivered, not on what it reports.
FileTransport = Callable[[FileBundle, str], None]
