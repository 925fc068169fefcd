"""Storage for the library system's timestamped answers to policy calls."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from duebell.functions.times import instant
from duebell.operators.joins import bloom_semi_join, bloom_anti_join
from duebell.session import materialize, scratch_tables
from duebell.sources.folders import Files
from duebell.sources.schemas import SCHEMAS, SchemaMismatchError
from duebell.sources.stored import StoredTable

CALL_KEY = ("test_name", "copy_id", "usr", "lib")
REPLY_SCHEMA = f"{SCHEMAS['policy_result']}, answered_at timestamp"
REPLY_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "timeZone": "UTC",
}


def _latest_answers(answers: DataFrame) -> DataFrame:
    """Return the latest answers per call, deduplicated by ``seq``. On conflict, ``success = false`` takes priority."""
    deduplicated = answers.groupBy(*CALL_KEY, "answered_at", "seq").agg(
        F.min("success").alias("success")
    )
    max_answered_at = F.max("answered_at").over(Window.partitionBy(*CALL_KEY))
    return (
        deduplicated.withColumn("latest", max_answered_at)
        .where("answered_at = latest")
        .drop("latest")
    )


class AnswerStore:
    """Stores the latest reply to each policy call. A reply is the set of answers to a call that share a timestamp."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._table = StoredTable(
            spark, path, REPLY_SCHEMA, sort_by=["test_name", "copy_id"]
        )
        self._last_merged: tuple[str, dict] | None = None

    def read(self) -> DataFrame:
        """Return a snapshot of all stored answers, including expired ones. Later merges do not affect it."""
        return self._table.read()

    def valid(self, now: datetime, ttl: timedelta) -> DataFrame:
        """Return the answers less than ``ttl`` old, using the ``policy_result`` schema."""
        return (
            self.read()
            .where(col("answered_at") > instant(now - ttl))
            .drop("answered_at")
        )

    @scratch_tables()
    def merge(self, replies: DataFrame) -> None:
        """Upsert replies by call key, replacing earlier answers. Rows for other calls are kept and not shuffled.

        The merge is idempotent, and an older reply never overwrites a newer one. Only ``success`` is nullable; a null
        in any other column fails the merge before the table is updated.
        """
        metrics = Observation()
        has_null = " OR ".join(
            f"{name} IS NULL" for name in (*CALL_KEY, "seq", "answered_at")
        )
        count_exprs = expr("count(*) AS answers"), expr(f"count_if({has_null}) AS gaps")
        replies = materialize(
            replies.select(self.read().columns).observe(metrics, *count_exprs),
            "replies",
        )
        row_count = metrics.get["answers"]
        invalid_count = metrics.get["gaps"]
        existing = self.read()
        if invalid_count:
            raise SchemaMismatchError(
                f"{invalid_count} of {row_count} answers lack their call, seq or answered_at"
            )
        if row_count:
            affected = bloom_semi_join(existing, replies, *CALL_KEY).unionByName(
                replies
            )
            self._table.replace(
                bloom_anti_join(existing, replies, *CALL_KEY).unionByName(
                    _latest_answers(affected)
                )
            )

    def merge_files(self, folder: str, file_format: str = "parquet") -> None:
        """Recursively merge the reply files in ``folder``, if it exists: Parquet, JSON Lines, or CSV with a header.

        Skips the read if the format and file listing are unchanged since this instance last merged them.
        """
        listing = Files(self.spark, folder).below(folder)
        if listing and (file_format, listing) != self._last_merged:
            reader = self.spark.read.options(recursiveFileLookup=True, **REPLY_OPTIONS)
            self.merge(reader.load(folder, file_format, REPLY_SCHEMA))
            self._last_merged = file_format, listing
