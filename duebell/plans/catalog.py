"""Reports on the catalogue data used in notices and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebell.functions.text import normalize_title
from duebell.operators.catalog import (
    get_most_common_locations,
    filter_existing_records,
    parse_catalog_records,
)
from duebell.sources.tables import Source, open_tables


def marc_title_author(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each record's title and author as used in messages, with a ``status`` that flags malformed XML."""
    return parse_catalog_records(open_tables(spark, source).record_entry).select(
        "record_id", "parsed.*"
    )


def most_populous_location(spark: SparkSession, source: Source) -> DataFrame:
    """Return the shelving location with the most copies for each call number."""
    tables = open_tables(spark, source)
    locations = get_most_common_locations(tables.item_copy).withColumnRenamed(
        "call_number", "call_number_id"
    )
    call_numbers = tables.call_number.selectExpr("id AS call_number_id")
    return call_numbers.join(locations, "call_number_id", "left").fillna(
        0, ["location_copies", "total_copies"]
    )


def title_source_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Return records whose notice title differs from their MARC XML title, ignoring case and punctuation."""
    records_with_title = filter_existing_records(
        open_tables(spark, source).record_entry
    ).where("simple_record.title IS NOT NULL")
    return (
        parse_catalog_records(records_with_title)
        .where("parsed.status = 'ok'")
        .selectExpr(
            "record_id",
            "simple_record.title AS notice_title",
            "parsed.title AS marc_title",
        )
        .where(normalize_title("notice_title") != normalize_title("marc_title"))
    )
