"""Spark session setup and the shared directory where jobs store intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duebell.sources.folders import Files

TIMESTAMP_TYPE = "spark.sql.parquet.outputTimestampType"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# These settings only affect performance, logging and cleanup, never results.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    TIMESTAMP_TYPE: "TIMESTAMP_MICROS",
}
SHARED_MOUNT = "spark.duebell.sharedMount"
# Not a valid table name, so it cannot collide with a table directory in the warehouse.
WAREHOUSE_SCRATCH = "duebell-scratch"

_scratch: ContextVar[list[tuple[Files, str]] | None] = ContextVar(
    "scratch", default=None
)
_verified_shared_folders: set[tuple[str, str]] = set()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("duebell").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def _require_shared(spark: SparkSession, folder: str) -> None:
    """Raise if ``folder`` is on node-local disk, where rows written by executors would be silently lost.

    A ``file:`` path can be either a local disk or a shared mount. To tell them apart, a probe job runs once per
    application with one task per core. Each task writes a file, and the driver must be able to see all of them.
    """
    sc = spark.sparkContext
    if (sc.applicationId, folder) in _verified_shared_folders:
        return
    files = Files(spark, folder)
    if files.uri(folder).startswith("file:"):
        probe_path = f"{folder}/duebell/trial-{uuid.uuid4().hex}"
        num_tasks = sc.defaultParallelism
        try:
            write_parquet(spark.range(num_tasks, numPartitions=num_tasks), probe_path)
            num_visible_files = sum(
                name.endswith(".parquet") for name in files.below(probe_path)
            )
        finally:
            files.remove_own(probe_path, with_content=True)
        if num_visible_files < num_tasks:
            raise ValueError(
                f"{folder} is local to each machine; set spark.checkpoint.dir to a folder that all share"
            )
    _verified_shared_folders.add((sc.applicationId, folder))


def _default_folder(spark: SparkSession) -> str:
    """Return a temp directory in local mode, or a path in the warehouse, which executors can write to, on a cluster."""
    if is_single_machine(spark):
        return tempfile.mkdtemp(prefix="duebell-")
    if not (warehouse_dir := spark.conf.get("spark.sql.warehouse.dir", None)):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{warehouse_dir.rstrip('/')}/{WAREHOUSE_SCRATCH}"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach and outlive.

    If that is unset, a single machine gets a temporary folder and a cluster one in its warehouse. A cluster of several
    machines may use a ``file:`` path if all of them mount it, which is tried out unless ``spark.duebell.sharedMount``
    vouches for it.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    folder = configured_dir or _default_folder(spark)
    is_declared_shared = (
        configured_dir and spark.conf.get(SHARED_MOUNT, "false") == "true"
    )
    if not sc.master.startswith("local") and not is_declared_shared:
        _require_shared(spark, folder)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """Return a new unique path in the shared directory."""
    return f"{shared_folder(spark)}/duebell/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, preserving partitioning and order."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_parquet(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``rows`` to a new path, with timestamp statistics so readers can skip files, row groups and pages."""
    with microsecond_timestamps(rows.sparkSession):
        rows.write.parquet(path, partitionBy=list(partition_by) or None)


@contextmanager
def _temporary_conf(spark: SparkSession, setting: str, wanted: str) -> Iterator[None]:
    original_value = spark.conf.get(setting)
    if original_value == wanted:
        yield
        return
    spark.conf.set(setting, wanted)
    try:
        yield
    finally:
        spark.conf.set(setting, original_value)


def microsecond_timestamps(spark: SparkSession) -> AbstractContextManager[None]:
    """Write Parquet timestamps as ``TIMESTAMP_MICROS`` within this context.

    Spark's default timestamp type has no statistics, and there is no write option to override it.
    """
    return _temporary_conf(spark, TIMESTAMP_TYPE, SESSION_DEFAULTS[TIMESTAMP_TYPE])


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, delete shuffle files as each query finishes instead of waiting for garbage collection."""
    return _temporary_conf(spark, SHUFFLE_CLEANUP, "true")


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a Parquet table in the shared directory and read it back.

    Unlike a checkpoint, the table is columnar and has accurate size statistics, so later scans are pruned and Spark
    can choose a broadcast join before shuffling the other side.
    """
    path = fresh_folder(rows.sparkSession, label)
    write_parquet(rows, path)
    if (temp_tables := _scratch.get()) is not None:
        temp_tables.append((Files(rows.sparkSession, path), path))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables() -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` created in this context. Consume them before it exits."""
    temp_tables: list[tuple[Files, str]] = []
    token = _scratch.set(temp_tables)
    try:
        yield
    finally:
        _scratch.reset(token)
        for files, path in temp_tables:
            files.remove_own(path, with_content=True)


def run_concurrently[T](
    spark: SparkSession, steps: Iterable[Callable[[], T]], at_once: int = 4
) -> list[Future[T]]:
    """Run independent steps concurrently, so straggler tasks do not leave executors idle, and wait for all of them.

    Each step inherits the caller's job group and ``scratch_tables`` context. Its future holds its result or exception.
    """
    with ThreadPoolExecutor(at_once) as pool:
        return [
            pool.submit(inheritable_thread_target(spark)(copy_context().run), step)
            for step in steps
        ]


def arrow_table(rows: Iterable[Sequence], ddl: str) -> pa.Table:
    """Convert a small collection of tuples to an Arrow table using a Spark DDL schema."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few tuples, such as run metadata, without starting Python workers."""
    return spark.createDataFrame(arrow_table(rows, ddl), ddl)
