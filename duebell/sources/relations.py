"""Denormalize the library system's relations into the tables that jobs read.

The source database stores cards, penalties, thresholds, balances, titles and locations in separate relations.
Joining them once, when a snapshot is created, avoids repeating those joins in every downstream job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, expr, lit, struct
from pyspark.sql.types import StructType

from duebell.operators.joins import lookup_join
from duebell.sources.schemas import SCHEMAS
from duebell.sources.tables import Tables

# Reads the columns of a DDL schema from the named relation, e.g. ``partial(database.read, spark)``.
Reader = Callable[[str, str], DataFrame]


def _org_unit(read: Reader) -> DataFrame:
    thresholds = (
        read(
            "permission.grp_penalty_threshold",
            "org_unit bigint, penalty int, threshold decimal(12,2)",
        )
        .groupBy(col("org_unit").alias("id"), "penalty")
        .agg(F.max("threshold").alias("threshold"))
        .groupBy("id")
        .agg(collect_list(struct("penalty", "threshold")).alias("thresholds"))
    )
    org_units = read(
        "actor.org_unit", "id bigint, parent_ou bigint, shortname string, name string"
    )
    return org_units.join(thresholds, "id", "left")


def _patron(read: Reader) -> DataFrame:
    """Join patrons to their current card and penalties, keeping only the latest-ending penalty per code."""
    penalties = (
        read(
            "actor.usr_standing_penalty",
            "usr bigint, standing_penalty int, stop_date timestamp",
        )
        .groupBy(col("usr").alias("id"), "standing_penalty")
        .agg(expr("if(count(stop_date) = count(*), max(stop_date), NULL) AS stop_date"))
        .groupBy("id")
        .agg(collect_list(struct("standing_penalty", "stop_date")).alias("penalties"))
    )
    patrons = read(
        "actor.usr",
        "id bigint, card bigint, home_ou bigint, locale string, deleted boolean",
    )
    cards = read("actor.card", "id bigint, barcode string").toDF("card", "barcode")
    return lookup_join(patrons, cards, "card").join(penalties, "id", "left")


def _record_entry(read: Reader) -> DataFrame:
    titles = read("reporter.materialized_simple_record", "id bigint, title string")
    records = read("biblio.record_entry", "id bigint, marc string")
    return records.join(
        titles.selectExpr("id", "struct(title) AS simple_record"), "id", "full"
    )


def _item_copy(read: Reader) -> DataFrame:
    copies = read(
        "asset.copy", "id bigint, barcode string, call_number bigint, location bigint"
    )
    locations = read("asset.copy_location", "id bigint, name string").toDF(
        "location", "name"
    )
    return lookup_join(copies, locations, "location").withColumn(
        "location", coalesce("name", lit(""))
    )


def _circulation(read: Reader) -> DataFrame:
    """Join loans to their balances. An unpaid bill with no loan becomes a closed, itemless row counted as a fine."""
    loans = read(
        "action.circulation",
        SCHEMAS["circulation"].removesuffix(", balance_owed decimal(12,2)"),
    )
    bills = read(
        "money.materialized_billable_xact_summary",
        "id bigint, usr bigint, xact_start timestamp, balance_owed decimal(12,2)",
    )
    joined = loans.join(
        bills.toDF("id", "billed_usr", "billed_at", "balance_owed"), "id", "full"
    )
    return joined.where("usr IS NOT NULL OR balance_owed > 0").withColumns(
        {
            "usr": coalesce("usr", "billed_usr"),
            "xact_start": coalesce("xact_start", "billed_at"),
            "xact_finish": expr("if(usr IS NULL, billed_at, xact_finish)"),
        }
    )


TABLE_BUILDERS: dict[str, Callable[[Reader], DataFrame]] = {
    "org_unit": _org_unit,
    "patron": _patron,
    "usr_setting": lambda read: read("actor.usr_setting", SCHEMAS["usr_setting"]),
    "record_entry": _record_entry,
    "call_number": lambda read: read("asset.call_number", SCHEMAS["call_number"]),
    "item_copy": _item_copy,
    "circulation": _circulation,
    "hold_request": lambda read: read("action.hold_request", SCHEMAS["hold_request"]),
    "hold_copy_map": lambda read: read(
        "action.hold_copy_map", SCHEMAS["hold_copy_map"]
    ),
}


def denormalize_relations(spark: SparkSession, read: Reader) -> Tables:
    """Build the denormalized tables. Any table not in ``TABLE_BUILDERS`` is read from a view of the same name."""

    def load_table(name: str) -> DataFrame:
        df = (
            TABLE_BUILDERS[name](read)
            if name in TABLE_BUILDERS
            else read(name, SCHEMAS[name])
        )
        return df.select(*StructType.fromDDL(SCHEMAS[name]).names)

    return Tables(spark, load_table)
