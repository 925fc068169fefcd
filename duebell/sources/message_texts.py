"""Precomputed reply texts for each patron and call number, so that a streaming job only needs a lookup."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from duebell.operators.joins import prefilter_sorted_by_keys
from duebell.operators.messages import (
    MESSAGE_SCHEMA,
    confirmation_texts,
    mail_text,
    render_call_numbers,
    render_confirmations,
    shelf_directions,
)
from duebell.settings import Gateway
from duebell.sources.catalog_texts import CatalogTexts
from duebell.sources.stored import StoredTable
from duebell.sources.tables import Tables

# Per request kind: the lookup key column, the schema of the text columns, and the source tables.
TARGETS = {"test_sms": "usr", "call_number": "call_number"}
TEXT_COLUMNS = {
    "test_sms": "mobile string, confirmation string",
    "call_number": "directions string",
}
SOURCE_TABLES = {
    "test_sms": ("patron", "usr_setting", "org_unit"),
    "call_number": ("call_number", "item_copy", "record_entry", "org_unit"),
}
RENDERED_SCHEMA = f"{MESSAGE_SCHEMA}, kind string, mail string"


class MessageTexts:
    """One lookup table of texts per request kind in ``kinds``, sorted by its lookup key."""

    def __init__(
        self, spark: SparkSession, folder: str, kinds: Sequence[str] = tuple(TARGETS)
    ) -> None:
        self.catalog = CatalogTexts(spark, f"{folder}/catalog")
        self._texts = {
            kind: StoredTable(
                spark,
                f"{folder}/{kind}",
                f"{key_col} bigint, {TEXT_COLUMNS[kind]}",
                sort_by=[key_col],
            )
            for kind, key_col in TARGETS.items()
            if kind in kinds
        }

    def update(self, tables: Tables) -> None:
        """Rebuild the lookup tables whose source files have changed. Only changed XML is parsed again."""
        for kind, lookup_table in self._texts.items():
            if (
                fingerprint := tables.stamp(*SOURCE_TABLES[kind])
            ) != lookup_table.last_label():
                lookup_table.folder.sweep()
                lookup_table.replace(
                    self._made_from(tables, kind).repartitionByRange(TARGETS[kind]),
                    fingerprint,
                )

    def _made_from(self, tables: Tables, kind: str) -> DataFrame:
        if kind == "test_sms":
            return confirmation_texts(tables)
        self.catalog.refresh(tables.record_entry)
        return shelf_directions(tables, titles=self.catalog.read())

    def render(self, requests: DataFrame, gateway: Gateway) -> DataFrame:
        """Render a message, with its ``kind`` and full ``mail`` text, for each request whose lookup key is found."""

        def render_kind(kind: str) -> DataFrame:
            kind_requests = requests.where(col("kind") == kind)
            render_fn = (
                render_confirmations if kind == "test_sms" else render_call_numbers
            )
            texts = prefilter_sorted_by_keys(
                self._texts[kind].read(), kind_requests, TARGETS[kind]
            )
            return render_fn(kind_requests, texts, gateway).withColumn(
                "kind", lit(kind)
            )

        return reduce(DataFrame.union, map(render_kind, self._texts)).withColumn(
            "mail", mail_text()
        )
