"""Test helpers for comparing results with DuckDB and building small test tables."""

from __future__ import annotations

import json
import math
import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from duebell.session import shared_folder
from duebell.sources.schemas import SCHEMAS

# Spark settings that distribute even small datasets across many tasks.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def data_dir(scale_factor: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


def at(timestamp: str) -> datetime:
    """Parse an ISO timestamp as a UTC datetime."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def read_stored_bytes(folder: str | Path) -> bytes:
    """Read a stored vendor file by concatenating the folder's non-hidden files in name order."""
    paths = sorted(Path(str(folder).removeprefix("file:")).glob("[!._]*"))
    return b"".join(path.read_bytes() for path in paths)


def read_published_bytes(snapshot_dir: Path) -> bytes:
    """Read a published vendor file as an external consumer would, concatenating the parts in the latest manifest."""
    manifest = json.loads(max(snapshot_dir.glob("_manifests/[0-9]*.json")).read_text())
    return b"".join((snapshot_dir / part).read_bytes() for part in manifest["parts"])


def run_sql(folder: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps normalized to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, "timestamp" if pa.types.is_timestamp(f.type) else str(f.type))
        for f in table.schema
    ]


def assert_results_equal(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding differences."""
    actual = actual_df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(to_sorted_tuples(actual), to_sorted_tuples(expected)):
        matches = (
            a == b or isinstance(a, float) and b is not None and math.isclose(a, b)
            for a, b in zip(row, expected_row)
        )
        assert all(matches), f"{row} != {expected_row}"


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def as_cluster(spark: SparkSession, mount: Path) -> Iterator[None]:
    """Temporarily patch the session to simulate a multi-node cluster with a shared mount."""
    # Spark's checkpoint directory is set only once, so initialize it first to keep it out of a per-test directory.
    shared_folder(spark)
    with (
        configured(
            spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
        ),
        configured(spark, {"spark.checkpoint.dir": mount.as_uri()}),
        patch.object(spark.sparkContext, "master", "yarn"),
    ):
        yield


@contextmanager
def as_plain_cluster(spark: SparkSession, warehouse: Path) -> Iterator[None]:
    """Temporarily patch the session to simulate a cluster with a warehouse but no checkpoint directory."""
    shared_folder(spark)
    get_conf = spark.conf.get
    settings = {
        "spark.sql.warehouse.dir": warehouse.as_uri(),
        "spark.checkpoint.dir": None,
    }
    checkpoint_stubs = {
        "getCheckpointDir": lambda: None,
        "setCheckpointDir": lambda folder: None,
    }
    with (
        patch.object(
            spark.conf,
            "get",
            lambda key, *default: (
                settings[key] if key in settings else get_conf(key, *default)
            ),
        ),
        patch.multiple(spark.sparkContext, master="yarn", **checkpoint_stubs),
    ):
        yield


def _iter_plan_nodes(node) -> Iterator:
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
        yield from _iter_plan_nodes(
            node.executedPlan() if node_type == "AdaptiveSparkPlanExec" else node.plan()
        )
        return
    yield node
    for child_index in range(node.children().size()):
        yield from _iter_plan_nodes(node.children().apply(child_index))


def collect_plan_metrics(df: DataFrame, column: str) -> Counter:
    """Execute a DataFrame and count ``files``, ``scanned`` rows and ``shuffled`` rows in plan nodes with a column."""
    df.toArrow()
    metrics_by_node_type = {
        "FileSourceScanExec": {"files": "numFiles", "scanned": "numOutputRows"},
        "ShuffleExchangeExec": {"shuffled": "shuffleRecordsWritten"},
    }
    totals = Counter()
    for node in _iter_plan_nodes(df._jdf.queryExecution().executedPlan()):
        if column in list(node.schema().fieldNames()):
            for name, metric in metrics_by_node_type.get(
                node.getClass().getSimpleName(), {}
            ).items():
                totals[name] += node.metrics().apply(metric).value()
    return totals


@contextmanager
def rows_read(spark: SparkSession) -> Iterator[Counter]:
    """Count the ``rows`` read from storage by all jobs in the block. The counter is populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()

    def get_job_count() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.dagScheduler().numTotalJobs()

    first_job_id = get_job_count()
    yield metrics
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, get_job_count()),
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    metrics["rows"] = sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )
