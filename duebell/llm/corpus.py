"""Document, text and word definitions shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from duebell.operators.joins import FILTER_CAPACITY, bloom_semi_join, bloom_anti_join
from duebell.session import materialize

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY_SCHEMA = "doc_id bigint, text_hash bigint"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table stored at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def doc_id() -> Column:
    """Return the document ID as a bigint. IDs may be null or duplicated."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_bytes() -> Column:
    """Return the document text as raw bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def valid_text() -> Column:
    """Return the document text with invalid UTF-8 replaced by U+FFFD, treating null as empty."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def text_hash() -> Column:
    """Return a 64-bit hash of the text, used to distinguish documents with null or duplicate IDs."""
    return xxhash64(text_bytes()).alias("text_hash")


def build_join_key(key_schema: str, *values: Column | str) -> Column:
    """Combine values into a non-null ``key`` struct with the fields declared in ``key_schema``.

    Keys built with the same schema have identical types, so joining on them preserves partitioning for the next step.
    """
    return struct(*values).cast(f"struct<{key_schema}>").alias("key")


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return one ``(key, row)`` per key, nesting the full row in a struct to avoid column name collisions."""
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return (
        docs.select(key, struct("*").alias("row"))
        .withColumn("copy", row_number)
        .where("copy = 1")
        .drop("copy")
    )


def filter_documents(
    docs: DataFrame, keep_flags: DataFrame, max_filter_keys: int = FILTER_CAPACITY
) -> DataFrame:
    """Return one full row of ``docs`` for each document marked as kept.

    ``keep_flags`` has ``(doc_id, text_hash, kept)`` for each input row. Only dropped or duplicated documents need a
    join, and a Bloom filter on their keys lets the rest skip the shuffle. With more than ``max_filter_keys`` such
    keys, all documents are joined instead, which affects only performance.
    """
    affected_keys = (
        keep_flags.groupBy("doc_id", "text_hash", "kept")
        .count()
        .where("NOT kept OR count > 1")
    )
    affected_keys = materialize(affected_keys.drop("count"), "affected-documents")
    dropped_keys = affected_keys.where("NOT kept").select(
        build_join_key(DOCUMENT_KEY_SCHEMA, "doc_id", "text_hash")
    )

    def deduplicate_and_filter(df: DataFrame) -> DataFrame:
        deduplicated = deduplicate_by_key(
            df, build_join_key(DOCUMENT_KEY_SCHEMA, doc_id(), text_hash())
        )
        return deduplicated.join(dropped_keys, "key", "left_anti").select("row.*")

    if affected_keys.count() > max_filter_keys:
        return deduplicate_and_filter(docs)
    keyed_docs = docs.select(doc_id(), text_hash(), struct("*").alias("row"))
    unaffected_docs = bloom_anti_join(
        keyed_docs, affected_keys, "doc_id", "text_hash"
    ).select("row.*")
    return unaffected_docs.union(
        deduplicate_and_filter(
            bloom_semi_join(keyed_docs, affected_keys, "doc_id", "text_hash").select(
                "row.*"
            )
        )
    )
