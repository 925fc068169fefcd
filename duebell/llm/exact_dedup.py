"""Exact deduplication by tree-merging sorted runs of digests, using only built-in expressions.

Each input partition becomes a sorted run of distinct digests, each with its smallest ID and row count. Runs are
then merged along a binomial tree, several levels per exchange, until one remains. Every run is partitioned by
digest, so it never has to fit in a single task. Regardless of how many duplicates a text has, the task handling
its digest receives at most one entry per merged run.

Entries are merged only if their SHA-256, length and an independent 64-bit hash all match. The texts within each
group are then also compared byte for byte.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    isnull,
    length,
    lit,
    sha2,
    shiftright,
    spark_partition_id,
    struct,
    unhex,
)

from duebell.llm.corpus import doc_id, filter_documents, text_bytes, text_hash
from duebell.operators.joins import bloom_semi_join, lookup_join
from duebell.session import materialize

LEVELS_PER_EXCHANGE = 3
DEDUP_KEY_COLUMNS = ("text_hash", "n_bytes", "digest")


class DigestCollision(ValueError):
    """Raised when different texts have the same length and digests."""


def merge_runs(
    entries: DataFrame, max_run_id: int, levels_per_exchange: int = LEVELS_PER_EXCHANGE
) -> DataFrame:
    """Merge runs 0 through ``max_run_id`` into one entry per text, with its minimum ``rank`` and total ``size``.

    Taking the minimum of a struct forces sort-based aggregation, so each step writes and merges sorted runs.
    """
    if levels_per_exchange < 1:
        raise ValueError("an exchange climbs at least one level")
    for _ in range(0, max(max_run_id.bit_length(), 1), levels_per_exchange):
        parent_run = shiftright("run", levels_per_exchange).alias("run")
        entries = entries.groupBy(*DEDUP_KEY_COLUMNS, parent_run).agg(
            F.min("rank").alias("rank"), F.sum("size").alias("size")
        )
    return entries.drop("run")


def check_digest_collisions(texts: DataFrame) -> None:
    """Raise if rows with the same deduplication key differ in ``text``, so no distinct text is ever dropped."""
    if (
        texts.select(*DEDUP_KEY_COLUMNS, "text")
        .distinct()
        .groupBy(*DEDUP_KEY_COLUMNS)
        .count()
        .where("count > 1")
        .count()
    ):
        raise DigestCollision("different texts share their length and digests")


def find_exact_duplicate_groups(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    levels_per_exchange: int = LEVELS_PER_EXCHANGE,
) -> DataFrame:
    """Return ``(doc_id, text_hash, digest, keep_id, group_size, kept)`` per row; ``digest`` is the text's SHA-256.

    Among identical texts, the one with the smallest or largest ID is kept. Null text is treated as empty. A null
    ID is kept only if its group has no other ID. Duplicate rows count towards the group size and get the same result.
    Texts are never truncated, extra columns are ignored, and an empty table returns no rows.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    # Bitwise NOT reverses the ID order, so the merge can always keep the minimum rank.
    sort_key = col("doc_id") if keep == "smallest" else bitwise_not("doc_id")
    rank = struct(
        isnull("doc_id").alias("unnamed"), sort_key.alias("identifier"), "doc_id"
    )

    texts = docs.select(doc_id(), text_bytes().alias("text"), text_hash())
    digest_cols = {"n_bytes": length("text"), "digest": unhex(sha2("text", 256))}
    observation = Observation()
    hashed_docs = texts.withColumns(digest_cols).select(
        "doc_id", *DEDUP_KEY_COLUMNS, spark_partition_id().alias("run")
    )
    hashed_docs = materialize(
        hashed_docs.observe(observation, F.max("run").alias("last_run")), "digests"
    )

    entries = hashed_docs.select(
        *DEDUP_KEY_COLUMNS, "run", rank.alias("rank"), lit(1).alias("size")
    )
    groups = materialize(
        merge_runs(entries, observation.get["last_run"] or 0, levels_per_exchange),
        "digest-groups",
    )
    check_digest_collisions(
        bloom_semi_join(texts, groups.where("size > 1"), "text_hash").withColumns(
            digest_cols
        )
    )
    return lookup_join(hashed_docs, groups, DEDUP_KEY_COLUMNS).selectExpr(
        "doc_id",
        "text_hash",
        "digest",
        "rank.doc_id AS keep_id",
        "size AS group_size",
        "doc_id <=> rank.doc_id AS kept",
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Return exactly one row per distinct text, preserving all columns."""
    return filter_documents(docs, find_exact_duplicate_groups(docs, keep))
