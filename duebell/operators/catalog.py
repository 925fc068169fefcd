"""Catalogue lookups that join copies to their call numbers, records and titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, xxhash64

from duebell.functions.marc import marc_fields
from duebell.operators.joins import bloom_semi_join
from duebell.sources.schemas import HAS_MARC
from duebell.sources.tables import Tables


def with_copy(
    df: DataFrame, item_copy: DataFrame, how: str = "inner", column: str = "copy_id"
) -> DataFrame:
    """Add the copy's ``item_barcode``, ``call_number`` and ``location``, using ``column`` as the join key."""
    copies = item_copy.selectExpr(
        f"id AS {column}", "barcode AS item_barcode", "call_number", "location"
    )
    return df.join(copies, column, how)


def select_call_numbers(call_number: DataFrame) -> DataFrame:
    """Select ``(call_number, record_id, label, owning_lib)`` from the call number table."""
    return call_number.selectExpr(
        "id AS call_number", "record AS record_id", "label", "owning_lib"
    )


def with_call_number(
    df: DataFrame, call_number: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``record_id``, ``label`` and ``owning_lib`` by joining on ``call_number``."""
    return df.join(select_call_numbers(call_number), "call_number", how)


def with_item(
    df: DataFrame, tables: Tables, how: str = "inner", column: str = "copy_id"
) -> DataFrame:
    """Add the copy and call number columns to each row."""
    return with_call_number(
        with_copy(df, tables.item_copy, how, column), tables.call_number, how
    )


def filter_existing_records(record_entry: DataFrame) -> DataFrame:
    """Return the records that still have MARC data, using the precomputed flag if the table has one."""
    return record_entry.where(
        HAS_MARC if HAS_MARC in record_entry.columns else "marc IS NOT NULL"
    )


def select_titles(record_entry: DataFrame) -> DataFrame:
    """Select ``(record_id, title)`` for records that have a title row; the title itself may still be null."""
    return record_entry.where("simple_record IS NOT NULL").selectExpr(
        "id AS record_id", "simple_record.title"
    )


def with_title(df: DataFrame, record_entry: DataFrame, how: str = "left") -> DataFrame:
    """Add ``title`` by joining on ``record_id``; an inner join drops rows without a title row."""
    return df.join(select_titles(record_entry), "record_id", how)


def parse_catalog_records(record_entry: DataFrame) -> DataFrame:
    """Parse every record's MARC XML into a ``parsed`` struct of status, title and author, keyed by ``record_id``.

    Parsing costs far more than reading, so the input is repartitioned first if it has fewer files than
    there are cores. Otherwise it is parsed without a shuffle.
    """
    records = record_entry.withColumnRenamed("id", "record_id")
    parallelism = records.sparkSession.sparkContext.defaultParallelism
    if len(record_entry.inputFiles()) < parallelism:
        records = records.repartition(parallelism, xxhash64("record_id"))
    return records.withColumn("parsed", marc_fields("marc")).drop("marc")


def parse_candidate_titles(record_entry: DataFrame, record_ids: DataFrame) -> DataFrame:
    """Parse ``(record_id, status, title, author)`` for ``record_ids`` without shuffling the records.

    The result may include a few extra records because of Bloom filter false positives.
    """
    records = bloom_semi_join(
        record_entry.withColumnRenamed("id", "record_id"), record_ids, "record_id"
    )
    return records.select("record_id", marc_fields("marc").alias("parsed")).select(
        "record_id", "parsed.*"
    )


def get_most_common_locations(item_copy: DataFrame) -> DataFrame:
    """Return the ``location`` with the most copies per ``call_number``, breaking ties by ascending code point."""
    return (
        item_copy.groupBy("call_number", "location")
        .agg(count("*").alias("copies"))
        .groupBy("call_number")
        .agg(
            expr("min(struct(-copies, location)).location AS location"),
            F.max("copies").alias("location_copies"),
            F.sum("copies").alias("total_copies"),
        )
    )
