"""Versioned output directories with atomic commits.

Spark's ``overwrite`` mode deletes the old output before writing the new one, so a crash in between loses both.
Instead, each write here goes to a new directory under ``_versions``, which ordinary readers ignore, and is
committed atomically by adding the next numbered manifest. The latest manifest lists the live versions.

An instance only deletes retired versions that it wrote itself. Retired versions from earlier runs get a
``_RETIRED`` marker so that storage-side cleanup can find them.
"""

from __future__ import annotations

import errno
import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

MANIFESTS = "_manifests"
VERSIONS = "_versions"
RETIRED = "_RETIRED"
# Error codes from mounts that do not support hard links, such as object stores and SMB shares.
NO_HARD_LINKS = {errno.EPERM, errno.ENOSYS, errno.ENOTSUP, errno.EOPNOTSUPP}


class Files:
    """Directory listing and small-file I/O, such as for manifests, on the file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._is_local = self._system.getUri().getScheme() == "file"

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, including scheme and host, so the path resolves the same on every node."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, sorted by name."""
        matches = self._system.globStatus(self._path(pattern)) or []
        return sorted(match.getPath().toString() for match in matches)

    def below(self, path: str) -> dict[str, tuple[int, int]]:
        """Recursively list files with their size and modification time. The result is empty if ``path`` is missing."""
        listing = {}
        for status in (
            self._system.listStatus(self._path(path)) if self.exists(path) else ()
        ):
            entry_path = status.getPath().toString()
            if status.isDirectory():
                listing |= self.below(entry_path)
            else:
                listing[entry_path] = status.getLen(), status.getModificationTime()
        return listing

    def _local(self, path: str) -> Path:
        return Path(
            path
            if path.startswith("/")
            else self._system.makeQualified(self._path(path)).toUri().getPath()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return (
            self._local(path).exists()
            if self._is_local
            else self._system.exists(self._path(path))
        )

    def read(self, path: str, start: int = 0) -> bytes:
        """Read a small file in full, or the tail of any file from byte offset ``start``."""
        if self._is_local and not start:
            return self._local(path).read_bytes()
        stream = self._system.open(self._path(path))
        try:
            stream.seek(start)
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, path: str, content: bytes = b"") -> None:
        """Write a small file, creating parent directories as needed."""
        if self._is_local:
            # Bypass Hadoop, which spawns two processes per local file just to set its permissions.
            file = self._local(path)
            file.parent.mkdir(parents=True, exist_ok=True)
            file.write_bytes(content)
            return
        stream = self._system.create(self._path(path))
        try:
            stream.write(content)
        finally:
            stream.close()

    def _link(self, source: str, target: str) -> bool:
        """Create a hard link to a local file. Return False if the mount does not support hard links."""
        try:
            self._local(target).hardlink_to(self._local(source))
        except OSError as error:
            if error.errno not in NO_HARD_LINKS:
                raise
            return False
        return True

    def claim(self, path: str, content: bytes) -> bool:
        """Atomically create a small file if the path does not exist yet, and return whether it was created."""
        folder, name = path.rsplit("/", 1)
        temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
        self.write(temp_path, content)
        try:
            # Prefer a hard link: a local rename would silently overwrite a file created after the existence check.
            if self._is_local and self._link(temp_path, path):
                return True
            return not self.exists(path) and self._system.rename(
                self._path(temp_path), self._path(path)
            )
        except FileExistsError:
            return False
        finally:
            self.remove_own(temp_path, with_content=False)

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to ``target``, which must not already exist."""
        destination = self._path(target)
        self._system.mkdirs(destination.getParent())
        if self._system.exists(destination) or not self._system.rename(
            self._path(source), destination
        ):
            raise OSError(f"cannot move {source} to {target}")

    def remove_own(self, path: str, with_content: bool) -> None:
        """Delete a file or directory. Use only on paths that the caller created during this run."""
        self._system.delete(self._path(path), with_content)


class StateLog:
    """An append-only log of small JSON state. Each commit writes the full state to a new file, numbered from 1.

    The latest commit is found by binary search to avoid listing the history. Updates use optimistic concurrency:
    if two writers race for the same commit ID, one retries on top of the other's state.
    """

    def __init__(self, files: Files, folder: str) -> None:
        self._files, self._folder = files, folder

    def _path(self, commit_id: int) -> str:
        return f"{self._folder}/{commit_id:08d}.json"

    def read(self) -> tuple[int, dict]:
        """Return the latest commit ID and its state, or ``(0, {})`` if the log is empty."""

        def is_missing(commit_id: int) -> bool:
            return not self._files.exists(self._path(commit_id))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_id = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        return latest_id, (
            json.loads(self._files.read(self._path(latest_id))) if latest_id else {}
        )

    def update(self, update_fn: Callable[[dict], dict] = dict) -> int:
        """Apply ``update_fn`` to the current state, commit the result, and return the new commit ID."""
        while True:
            latest_id, state = self.read()
            if self._files.claim(
                self._path(latest_id + 1),
                json.dumps(update_fn(state), indent=1).encode(),
            ):
                return latest_id + 1
            if not self._files.exists(self._path(latest_id + 1)):
                raise OSError(f"cannot write {self._path(latest_id + 1)}")


@dataclass(frozen=True, order=True)
class Version:
    """The output of one write. Versions sort oldest first; ``token`` distinguishes concurrent writers and retries."""

    number: int
    token: str
    label: str
    folder: str = field(compare=False)

    @property
    def name(self) -> str:
        """The version's path relative to ``folder``, which identifies it in manifests."""
        return f"{VERSIONS}/version={self.number:08d}-{self.token}-{self.label}"

    @property
    def path(self) -> str:
        """The full path of the version's data directory."""
        return f"{self.folder}/{self.name}"


class VersionedFolder:
    """A directory whose contents are the live versions listed in its latest manifest."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self.files = Files(spark, self.path)
        self._manifests = StateLog(self.files, f"{self.path}/{MANIFESTS}")
        self._written: set[Version] = set()
        self._retired: set[Version] = set()
        self._made_folder = False
        self._commits = 0

    def _version(self, name: str) -> Version:
        number, token, label = name.split("=", 1)[1].split("-", 2)
        return Version(int(number), token, label, self.path)

    def live(self) -> list[Version]:
        """Return the live versions, oldest first."""
        return sorted(map(self._version, self._manifests.read()[1].get("live", [])))

    def last_written(self) -> Version | None:
        """Return the most recently published version, even if it has been retired."""
        name = self._manifests.read()[1].get("last")
        return name and self._version(name)

    def newest(self) -> Version:
        """Return the latest live version."""
        live = self.live()
        if not live:
            raise FileNotFoundError(f"nothing is published in {self.path}")
        return live[-1]

    def current(self) -> str:
        """Return the path of the latest live version."""
        return self.newest().path

    def manifest(self) -> dict:
        """Return the latest manifest."""
        return self._manifests.read()[1]

    @contextmanager
    def publish(
        self,
        label: str = "full",
        replacing: Sequence[Version] | None = None,
        facts: dict | None = None,
    ) -> Iterator[str]:
        """Yield a new version path to write to, and commit it if the block exits without an exception.

        The commit retires the versions in ``replacing``, or all live versions by default. ``facts`` is extra manifest
        metadata. It is read at commit time, so the caller can populate it inside the block.
        """
        commit_count = self._manifests.read()[0]
        self._made_folder |= not commit_count and not self.files.exists(self.path)
        version = Version(commit_count + 1, uuid.uuid4().hex[:12], label, self.path)
        yield version.path
        self._commit([version], replacing, {"last": version.name, **(facts or {})})
        self._written.add(version)

    def retire(self, versions: Sequence[Version]) -> None:
        """Remove versions from the manifest without deleting their files, so in-flight reads can finish."""
        if versions:
            self._commit([], versions, {})

    def _commit(
        self, to_add: list[Version], to_retire: Sequence[Version] | None, facts: dict
    ) -> None:
        retired: list[Version] = []

        def build_manifest(state: dict) -> dict:
            live = list(map(self._version, state.get("live", [])))
            retired[:] = [
                version for version in live if to_retire is None or version in to_retire
            ]
            return {
                "last": state.get("last"),
                "live": [v.name for v in live + to_add if v not in retired],
                **facts,
            }

        self._manifests.update(build_manifest)
        self._commits += 1
        for version in retired:
            self.files.write(f"{version.path}/{RETIRED}")
        self._retired.update(retired)

    def sweep(self) -> None:
        """Delete retired versions written by this instance.

        Also delete the directory if it holds no data and this instance created it and made all of its commits.
        """
        for version in self._written & self._retired:
            self.files.remove_own(version.path, with_content=True)
        self._written -= self._retired
        self._retired.clear()
        if (
            self._made_folder
            and not self._written
            and self._manifests.read()[0] == self._commits
        ):
            if len(self.files.glob(f"{self.path}/*")) == 2 and not self.files.glob(
                f"{self.path}/{VERSIONS}/*"
            ):
                self.files.remove_own(f"{self.path}/{MANIFESTS}", with_content=True)
                self.files.remove_own(f"{self.path}/{VERSIONS}", with_content=False)
                self.files.remove_own(self.path, with_content=False)
                self._made_folder, self._commits = False, 0
