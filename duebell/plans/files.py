"""Additional extracts: custom SQL queries, the item inventory and the loan archive."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, TimestampNTZType, TimestampType

from duebell.clock import Clock
from duebell.defaults import FILE_PREFIX, LIBRARY_NAMES, SNAPSHOT_CLOCK
from duebell.functions.text import cut_to_date
from duebell.functions.times import local_date
from duebell.operators.catalog import with_call_number, with_item, with_title
from duebell.operators.joins import lookup_join
from duebell.operators.loans import COURTESY_DAYS, open_loans
from duebell.operators.orgs import resolve_scope
from duebell.session import fresh_folder, materialize
from duebell.sources.archive import SnapshotStore
from duebell.sources.delimited import Layout, read_delimited, read_numbered_lines
from duebell.sources.schemas import SCHEMAS
from duebell.sources.tables import Source, open_tables

# Column name substrings that identify date columns.
DATE_COLUMN_WORDS = ("DATE", "TIME", "AVAILABLE", "PICKUP", "DUE")

LOANS_DUE_FROM_LOCATION = """
    -- Open loans from one shelving location that fall due before a given time.
    SELECT loan.id AS circ_id, lender.shortname AS library, item.barcode AS item_barcode,
           loan.xact_start, loan.due_date
    FROM circulation AS loan
    JOIN item_copy AS item ON item.id = loan.target_copy
    JOIN org_unit AS lender ON lender.id = loan.circ_lib
    WHERE loan.checkin_time IS NULL AND loan.xact_finish IS NULL
      AND loan.circ_lib IN (SELECT id FROM library_scope) /* the site's libraries */
      AND loan.due_date < :due_before
      AND item.location = :location
"""
CHILDRENS_ROOM_DUE_SOON = {
    "due_before": SNAPSHOT_CLOCK.midnight(COURTESY_DAYS + 1),
    "location": "Children's Room",
}

LOAN_ARCHIVE_SCHEMA = "circ_id bigint, patron_barcode string, title string, due_day date, balance_owed decimal(12,2)"


def truncate_date_columns(df: DataFrame, zone: str = "UTC") -> DataFrame:
    """Truncate timestamps and timestamp-prefixed strings to ``YYYY-MM-DD`` in columns with date-like names."""
    columns = []
    for position, field in enumerate(df.schema):
        value = col(f"column_{position}")
        if any(word in field.name.upper() for word in DATE_COLUMN_WORDS):
            if isinstance(field.dataType, TimestampType):
                value = local_date(value, zone).cast("string")
            elif isinstance(field.dataType, TimestampNTZType):
                value = value.cast("date").cast("string")
            elif isinstance(field.dataType, StringType):
                value = cut_to_date(value)
        columns.append(value.alias(field.name))
    # Reference columns by position, since user-supplied names may be duplicated or contain dots.
    return df.toDF(*(f"column_{position}" for position in range(len(columns)))).select(
        *columns
    )


@contextmanager
def _temporary_views(
    spark: SparkSession, views: Mapping[str, DataFrame]
) -> Iterator[None]:
    """Register temporary views for the duration of a block, then restore any existing views they shadowed."""
    registered, shadowed = [], {}
    try:
        for name, df in views.items():
            try:
                df.createTempView(name)
            except AnalysisException:
                shadowed[name] = spark.table(name)
                df.createOrReplaceTempView(name)
            registered.append(name)
        yield
    finally:
        for name in registered:
            spark.catalog.dropTempView(name)
            if name in shadowed:
                shadowed[name].createTempView(name)


def scoped_sql_extract(
    spark: SparkSession,
    source: Source,
    *,
    query: str = LOANS_DUE_FROM_LOCATION,
    values: Mapping[str, object] | Sequence[object] = CHILDRENS_ROOM_DUE_SOON,
    library_names: str = LIBRARY_NAMES,
    include_descendants: bool = True,
    zone: str = "UTC",
) -> DataFrame:
    """Run a custom Spark SQL query against the source tables and the ``library_scope(id)`` view.

    ``values`` are bound to ``:name`` or ``?`` parameter markers and library names are resolved to rows, so neither
    allows SQL injection. Columns with date-like names are truncated to dates. Fails if no name matches a library.
    """
    tables = open_tables(spark, source)
    scope = resolve_scope(tables.org_unit, library_names, include_descendants)
    views = {
        name: getattr(tables, name)
        for name in SCHEMAS
        if re.search(name, query, re.IGNORECASE)
    }
    views["library_scope"] = tables.org_unit.where(scope.contains("id")).select("id")
    with _temporary_views(spark, views):
        result_df = spark.sql(
            query, dict(values) if isinstance(values, Mapping) else list(values)
        )
    return truncate_date_columns(result_df, zone)


def delimited_export_lines(
    spark: SparkSession,
    source: Source,
    *,
    clock: Clock = SNAPSHOT_CLOCK,
    prefix: str = FILE_PREFIX,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the inventory of all copies to a vendor file, sorted by barcode, and return the file's lines."""
    tables = open_tables(spark, source)
    copies = with_title(
        with_call_number(tables.item_copy, tables.call_number), tables.record_entry
    )
    # Materialize first: the sort samples its input, which would otherwise run the last join twice.
    copies = materialize(
        copies.select("id", "barcode", "label", "title", "location"), "inventory"
    )
    export_df = copies.orderBy("barcode", "id").selectExpr(
        "barcode AS item_barcode", "label AS call_number", "title", "location"
    )
    store = SnapshotStore(spark, out_dir or fresh_folder(spark, "inventory"))
    file_name = f"{prefix}_items_{clock.day()}.txt"
    store.publish(file_name, export_df, Layout(tuple(export_df.columns)))
    return read_numbered_lines(spark, store.folder(file_name).current())


def compressed_loan_archive(
    spark: SparkSession,
    source: Source,
    *,
    clock: Clock = SNAPSHOT_CLOCK,
    prefix: str = FILE_PREFIX,
    archive_dir: str | None = None,
) -> DataFrame:
    """Archive all open loans to a dated, gzip-compressed vendor file, and return the rows read back from it."""
    tables = open_tables(spark, source)
    loans = lookup_join(
        open_loans(tables.loans),
        tables.patron.selectExpr("id AS usr", "barcode AS patron_barcode"),
        "usr",
    )
    export_df = with_title(
        with_item(loans, tables, "left"), tables.record_entry
    ).select(
        "circ_id",
        "patron_barcode",
        "title",
        local_date("due_date", clock.zone).alias("due_day"),
        "balance_owed",
    )
    archive = SnapshotStore(spark, archive_dir or fresh_folder(spark, "loan-archive"))
    file_name = f"{prefix}_loans_{clock.day()}.txt.gz"
    # Rebalance because open loans are skewed toward the newest files, and gzip part files are not splittable on read.
    archive.publish(
        file_name,
        export_df.hint("rebalance"),
        Layout(tuple(export_df.columns), compress=True),
    )
    return read_delimited(
        spark, archive.folder(file_name).current(), LOAN_ARCHIVE_SCHEMA
    )
