"""Pre-export validation of table schemas and referential integrity."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, to_json

from duebell.operators.joins import with_match_flag
from duebell.session import fresh_folder, materialize, create_small_dataframe
from duebell.sources.stored import StoredTable
from duebell.sources.tables import Source, Tables, open_tables


class ForeignKey(NamedTuple):
    """A column that references the ``id`` column of the ``target`` table."""

    table: str
    column: str
    target: str

    @property
    def name(self) -> str:
        """The qualified column name that identifies this foreign key in reports."""
        return f"{self.table}.{self.column}"


FOREIGN_KEYS = (
    ForeignKey("circulation", "usr", "patron"),
    ForeignKey("circulation", "circ_lib", "org_unit"),
    ForeignKey("circulation", "target_copy", "item_copy"),
    ForeignKey("circulation", "parent_circ", "circulation"),
    ForeignKey("hold_request", "usr", "patron"),
    ForeignKey("hold_request", "pickup_lib", "org_unit"),
    ForeignKey("hold_request", "current_copy", "item_copy"),
    ForeignKey("hold_copy_map", "hold", "hold_request"),
    ForeignKey("hold_copy_map", "target_copy", "item_copy"),
    ForeignKey("usr_setting", "usr", "patron"),
    ForeignKey("patron", "home_ou", "org_unit"),
    ForeignKey("item_copy", "call_number", "call_number"),
    ForeignKey("call_number", "record", "record_entry"),
    ForeignKey("call_number", "owning_lib", "org_unit"),
)
QUARANTINE_SCHEMA = "link string, missing_id bigint, source_row string"
JSON_TIMES = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX"}


def _foreign_key_counts(tables: Tables) -> DataFrame:
    """Count references per foreign key and ``missing_id``; valid and null references share one row per key.

    Primary and foreign key values are unioned and aggregated by target table and value. ``place`` is 0 for the
    primary key and a distinct index for each foreign key to that table. This needs one large shuffle and no join,
    and partial aggregation before the shuffle handles skew, such as a patron with a third of all loans.
    """
    fks_by_target = {
        fk.target: [other for other in FOREIGN_KEYS if other.target == fk.target]
        for fk in FOREIGN_KEYS
    }
    key_dfs = [
        getattr(tables, fk.table).selectExpr(
            f"{fk.column} AS id", f"{target_idx} AS target", f"{key_idx} AS place"
        )
        for target_idx, (target, fks) in enumerate(fks_by_target.items())
        for key_idx, fk in enumerate([ForeignKey(target, "id", target), *fks])
    ]
    count_exprs = ", ".join(
        f"count_if(place = {key_idx})"
        for key_idx in range(1 + max(map(len, fks_by_target.values())))
    )
    fk_names = lit([[fk.name for fk in fks] for fks in fks_by_target.values()])
    return (
        reduce(DataFrame.union, key_dfs)
        .groupBy("target", "id")
        .agg(expr(f"array({count_exprs}) AS counts"))
        .selectExpr(
            "*",
            "if(counts[0] = 0, id, NULL) AS missing_id",
            "posexplode(counts) AS (place, mentions)",
        )
        .where("place > 0 AND mentions > 0")
        .groupBy("target", "place", "missing_id")
        .agg(
            expr("sum(mentions) AS mentions"),
            expr("sum(if(id IS NULL, mentions, 0)) AS nulls"),
        )
        .select(
            fk_names[col("target")][col("place") - 1].alias("link"),
            "missing_id",
            "mentions",
            "nulls",
        )
    )


def _orphaned_rows(
    df: DataFrame, foreign_keys: Sequence[ForeignKey], missing_refs: DataFrame
) -> DataFrame:
    """Return each orphaned row as JSON, once per foreign key it violates."""
    flagged = df
    for fk in foreign_keys:
        missing_ids = missing_refs.where(col("link") == fk.name).selectExpr(
            f"missing_id AS {fk.column}"
        )
        flagged = with_match_flag(
            flagged, missing_ids, fk.column, f"broken_{fk.column}"
        )
    stack_args = ", ".join(
        f"'{fk.name}', {fk.column}, broken_{fk.column}" for fk in foreign_keys
    )
    return (
        flagged.where(" OR ".join(f"broken_{fk.column}" for fk in foreign_keys))
        .selectExpr(
            "*",
            f"stack({len(foreign_keys)}, {stack_args}) AS (link, missing_id, broken)",
        )
        .where("broken")
        .select(
            "link",
            "missing_id",
            to_json(struct(*df.columns), JSON_TIMES).alias("source_row"),
        )
    )


def snapshot_link_validation(
    spark: SparkSession, source: Source, *, quarantine_dir: str | None = None
) -> DataFrame:
    """Validate table schemas, count orphaned rows per foreign key, and copy those rows to a quarantine table.

    Only tables with a foreign key violation are read in full.
    """
    tables = open_tables(spark, source)
    tables.check(
        *sorted(
            {table_name for fk in FOREIGN_KEYS for table_name in (fk.table, fk.target)}
        )
    )
    fk_counts = materialize(_foreign_key_counts(tables), "link-findings")

    missing_refs = fk_counts.where("missing_id IS NOT NULL")
    violated_fk_names = {
        row.link for row in missing_refs.select("link").distinct().collect()
    }
    violated_fks = [fk for fk in FOREIGN_KEYS if fk.name in violated_fk_names]
    quarantined = create_small_dataframe(spark, [], QUARANTINE_SCHEMA)
    for table_name in sorted({fk.table for fk in violated_fks}):
        table_fks = [fk for fk in violated_fks if fk.table == table_name]
        quarantined = quarantined.union(
            _orphaned_rows(getattr(tables, table_name), table_fks, missing_refs)
        )
    StoredTable(
        spark, quarantine_dir or fresh_folder(spark, "quarantine"), QUARANTINE_SCHEMA
    ).replace(quarantined)

    zero_counts = create_small_dataframe(
        spark, [(fk.name, None, 0, 0) for fk in FOREIGN_KEYS], fk_counts.schema.toDDL()
    )
    return (
        fk_counts.union(zero_counts)
        .groupBy("link")
        .agg(
            expr("sum(mentions) AS rows_checked"),
            expr("sum(nulls) AS null_refs"),
            expr("sum(if(missing_id IS NULL, 0, mentions)) AS broken_refs"),
            expr("count(missing_id) AS missing_ids"),
        )
    )
