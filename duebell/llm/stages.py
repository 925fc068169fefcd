"""Checkpoint each stage of a corpus pipeline so that an interrupted job can resume."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from duebell.session import scratch_tables
from duebell.sources.folders import VersionedFolder

logger = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]
# Each row group is read by one task. Small row groups keep the next stage parallel even if few tasks wrote its input.
ROW_GROUP_BYTES = 2 << 20


def fingerprint_files(*tables: DataFrame) -> str:
    """Return a fingerprint that changes when a non-empty data file of these tables is added, removed or rewritten.

    Only file paths, sizes and modification times are hashed, so no data columns are read.
    """
    hash_expr = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS mark"
    file_hashes = reduce(
        DataFrame.union, (table.selectExpr(hash_expr) for table in tables)
    ).distinct()
    return file_hashes.selectExpr("hex(coalesce(bit_xor(mark), 0))").first()[0]


def run_stages(
    stages: Sequence[Stage],
    docs: DataFrame,
    folder: str,
    work_dir: str,
    input_version: str,
) -> DataFrame:
    """Run the stages on ``docs``, passing each the previous stage's checkpoint, and return the final output.

    Output is published to ``<work_dir>/<name>`` only once complete, labelled with the version of its input:
    ``input_version`` for the first stage and the upstream checkpoint's version for the rest. A stage is skipped if
    its label still matches. Each stage's intermediate tables are deleted as soon as it finishes.
    """
    spark = docs.sparkSession
    for name, stage in stages:
        checkpoint = VersionedFolder(spark, f"{work_dir}/{name}")
        if [version.label for version in checkpoint.live()] != [input_version]:
            metrics = Observation()
            with scratch_tables(), checkpoint.publish(input_version) as path:
                output = stage(spark, docs, folder).observe(
                    metrics, count("*").alias("rows")
                )
                output.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
            logger.info("%s gave %d rows", name, metrics.get["rows"])
        (version,) = checkpoint.live()
        logger.info("%s is stored in %s", name, version.path)
        docs = spark.read.parquet(version.path)
        input_version = version.token
    return docs
