"""Vendor export jobs, run individually or for a full day, plus dry-run and failure-recovery simulations.

If ``settings`` is omitted, a job writes to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit

from duebell.clock import Clock
from duebell.defaults import SNAPSHOT_CLOCK, STAFF_ADDRESS
from duebell.exporter import Exporter, ExportFailed, Snapshot
from duebell.extracts import COURTESY, EXTRACTS, HOLD, NOTICE_PREFS, OVERDUE, Extract
from duebell.operators.holds import ready_holds
from duebell.operators.joins import lookup_join
from duebell.operators.orgs import library_systems
from duebell.plans.notices import build_hold_notices
from duebell.session import fresh_folder, materialize, create_small_dataframe
from duebell.settings import AlertSettings, ExportSettings, NoticeRules
from duebell.sources.archive import SnapshotStore, count_lines
from duebell.sources.snapshots import TABLES_FOR_POLICY, Relations, snapshot_relations
from duebell.sources.tables import Source, open_tables

UNASSIGNED = "unassigned"
MAIN_COLUMNS = (
    "patron_barcode",
    "patron_phone_number",
    "item_barcode",
    "title",
    "pickup_location",
    "fines_owed",
    "hold_count",
    "renewal_remaining",
)
SAMPLE_SITE_LIBRARIES = "SOUTH, WEST"
SAMPLE_SITE_RULES = NoticeRules(
    courtesy_days=7,
    overdue_days=60,
    blocking_penalties=(1, 5, 20),
    no_notice_reasons=("LOST", "CLAIMSRETURNED", "CLAIMSNEVERCHECKEDOUT"),
    keep_null_reason=True,
)


def _build_exporter(
    spark: SparkSession, source: Source, settings: ExportSettings | None, **overrides
) -> Exporter:
    settings = settings or ExportSettings.under(
        fresh_folder(spark, "exports"), **overrides
    )
    return Exporter(open_tables(spark, source), settings)


def notice_prefs_export(
    spark: SparkSession,
    source: Source,
    *,
    clock: Clock = SNAPSHOT_CLOCK,
    settings: ExportSettings | None = None,
) -> DataFrame:
    """Export and return subscribers' phone numbers, barcodes and languages for the configured libraries."""
    return _build_exporter(spark, source, settings).run(NOTICE_PREFS.kind, clock).rows


def hold_notices_export(
    spark: SparkSession,
    source: Source,
    *,
    clock: Clock = SNAPSHOT_CLOCK,
    settings: ExportSettings | None = None,
) -> DataFrame:
    """Export and return subscribers' holds that are ready for pickup at any library."""
    return _build_exporter(spark, source, settings).run(HOLD.kind, clock).rows


def courtesy_notices_export(
    spark: SparkSession,
    source: Source,
    *,
    clock: Clock = SNAPSHOT_CLOCK,
    settings: ExportSettings | None = None,
) -> DataFrame:
    """Export and return subscribers' loans that are due soon at any library, with renewal details."""
    return _build_exporter(spark, source, settings).run(COURTESY.kind, clock).rows


def overdue_notices_export(
    spark: SparkSession,
    source: Source,
    *,
    clock: Clock = SNAPSHOT_CLOCK,
    settings: ExportSettings | None = None,
) -> DataFrame:
    """Export and return subscribers' overdue loans at the configured libraries."""
    return _build_exporter(spark, source, settings).run(OVERDUE.kind, clock).rows


def site_daily_notices(
    spark: SparkSession,
    source: Source,
    *,
    clock: Clock = SNAPSHOT_CLOCK,
    settings: ExportSettings | None = None,
) -> DataFrame:
    """Export courtesy and overdue notices using site-specific rules, and return the union of the exported loans.

    Defaults to a sample site with a 7-day courtesy window, a 60-day overdue window and custom codes and reasons.
    """
    exporter = _build_exporter(
        spark,
        source,
        settings,
        library_names=SAMPLE_SITE_LIBRARIES,
        rules=SAMPLE_SITE_RULES,
    )
    courtesy, overdue = (
        snapshot.rows
        for snapshot in exporter.run_all([(COURTESY, clock), (OVERDUE, clock)])
    )

    def select_columns(
        df: DataFrame, extract: Extract, date_col: str, *extra_cols: str
    ) -> DataFrame:
        type_expr = f"'{extract.extract_type}' AS extract_type"
        return df.selectExpr(
            "circ_id",
            type_expr,
            "patron_barcode",
            "item_barcode",
            "title",
            f"{date_col} AS due_day",
            *extra_cols,
        )

    return select_columns(
        courtesy, COURTESY, "duedate", "fines_owed", "hold_count", "renewal_remaining"
    ).unionByName(
        select_columns(
            overdue, OVERDUE, "overdue_date", "times_renewed", "max_renewal"
        ),
        allowMissingColumns=True,
    )


def export_from_relations(
    spark: SparkSession,
    relations: Relations,
    *,
    clock: Clock = SNAPSHOT_CLOCK,
    settings: ExportSettings | None = None,
    snapshot_dir: str | None = None,
    max_attempts: int | None = None,
) -> DataFrame:
    """Snapshot the library system's normalized relations, run all four exports on it, and return their rows.

    ``relations`` is a database or a directory of stored relations. A schema mismatch in any relation fails the
    job before anything is written. ``source_id`` is the patron, hold or loan ID; columns missing from an export
    are null. The snapshot includes the recorded policy results or the rule tables only if the site's policy needs
    them. If ``max_attempts`` is set, the copy is retried up to that limit until it matches the source.
    """
    table_names = TABLES_FOR_POLICY[settings.policy.source if settings else "recorded"]
    exporter = _build_exporter(
        spark,
        snapshot_relations(spark, relations, snapshot_dir, table_names, max_attempts),
        settings,
    )
    export_dfs = [
        snapshot.rows.select(
            lit(snapshot.extract.extract_type).alias("extract_type"),
            col(snapshot.extract.id_column).alias("source_id"),
            *(
                col(name) if name in snapshot.extract.columns else lit(None).alias(name)
                for name in MAIN_COLUMNS
            ),
        )
        for snapshot in exporter.run_all(
            [(extract, clock) for extract in EXTRACTS.values()]
        )
    ]
    return reduce(DataFrame.union, export_dfs)


def export_day_schedule(
    spark: SparkSession,
    source: Source,
    *,
    clock: Clock = SNAPSHOT_CLOCK,
    settings: ExportSettings | None = None,
) -> DataFrame:
    """Run all exports scheduled for the clock's day, and report the final archive, delivery and history per run."""
    exporter = _build_exporter(spark, source, settings)
    exporter.history.create()
    snapshots = exporter.run_day(clock)
    archived = exporter.archive.snapshots()
    runs = create_small_dataframe(
        spark,
        [
            (s.extract.extract_type, s.clock.now, s.file_name, s.file_name in archived)
            for s in snapshots
        ],
        "extract_type string, run_time timestamp, file_name string, still_archived boolean",
    )
    delivered = count_lines(*map(exporter.deliveries, EXTRACTS.values())).toDF(
        "folder", "file_name", "row_count"
    )
    history = exporter.history.read().where(col("org_units") == exporter.scope.key)
    return (
        runs.join(delivered, "file_name", "left")
        .join(history, "extract_type", "left")
        .select(
            "extract_type",
            "run_time",
            "file_name",
            "folder",
            "row_count",
            "still_archived",
            "last_run",
        )
    )


def export_dry_run(
    spark: SparkSession,
    source: Source,
    *,
    clock: Clock = SNAPSHOT_CLOCK,
    settings: ExportSettings | None = None,
) -> DataFrame:
    """Export yesterday's preferences, dry-run today's export, and list the resulting files and run history.

    The dry run should add its archive file and change nothing else.
    """
    exporter = _build_exporter(
        spark, source, settings, alerts=AlertSettings(STAFF_ADDRESS, STAFF_ADDRESS)
    )
    hour = NOTICE_PREFS.hours[0]
    exporter.run(NOTICE_PREFS.kind, clock.at_hour(hour, -1))
    exporter.run(NOTICE_PREFS.kind, clock.at_hour(hour), dry_run=True)
    history = exporter.history.read().selectExpr(
        "'history' AS place", "extract_type AS name", "last_run"
    )
    files = count_lines(exporter.archive, exporter.deliveries(NOTICE_PREFS))
    return files.unionByName(history, allowMissingColumns=True)


class _SimulatedDeliveryError(Exception):
    """Delivery failure injected by the restart simulation."""


def _simulate_delivery_failure(snapshot: Snapshot) -> None:
    raise _SimulatedDeliveryError(
        f"the drill stopped {snapshot.file_name} before its delivery"
    )


def export_restart_after_failure(
    spark: SparkSession,
    source: Source,
    *,
    clock: Clock = SNAPSHOT_CLOCK,
    settings: ExportSettings | None = None,
) -> DataFrame:
    """Run the day's earlier hold exports, inject a failure into the current one before delivery, and retry it.

    Returns the stored state after each attempt. The failed attempt should leave deliveries and history unchanged.
    """
    exporter = _build_exporter(spark, source, settings)
    earlier_runs = [
        run_clock
        for run_clock in map(clock.at_hour, HOLD.hours)
        if run_clock.now < clock.now
    ]
    deliver = exporter.courier
    attempts = [
        *((run_clock, deliver) for run_clock in earlier_runs),
        (clock, _simulate_delivery_failure),
        (clock, deliver),
    ]
    exporter.expect([(HOLD, run_clock) for run_clock, _ in attempts])
    states = []
    for attempt, (run_clock, delivery_fn) in enumerate(attempts, start=1):
        exporter.courier, outcome = delivery_fn, "success"
        try:
            exporter.run(HOLD.kind, run_clock)
        except ExportFailed as exc:
            if not isinstance(exc.__cause__, _SimulatedDeliveryError):
                raise
            outcome = "failed"
        archived = exporter.archive.snapshots()
        delivered = exporter.deliveries(HOLD).snapshots()
        lines = spark.read.text(
            archived[
                HOLD.file_name(
                    exporter.settings.prefix, run_clock, exporter.settings.compress
                )
            ]
        )
        last_run = exporter.history.last_run(HOLD.extract_type, exporter.scope.key)
        states.append(
            (
                attempt,
                run_clock.now,
                outcome,
                lines.count() - 1,
                len(archived),
                len(delivered),
                last_run,
            )
        )
    return create_small_dataframe(
        spark,
        states,
        """attempt int, run_time timestamp, outcome string, row_count bigint,
           archived int, delivered int, last_run timestamp""",
    )


def scoped_hold_exports(
    spark: SparkSession,
    source: Source,
    *,
    clock: Clock = SNAPSHOT_CLOCK,
    out_dir: str | None = None,
) -> DataFrame:
    """Write each library system's holds to a separate file, and return the file assigned to each hold.

    A single sort and write produces all files, with large systems spread across many tasks. A system without
    notices gets a header-only file; holds outside any system go to the ``unassigned`` file.
    """
    tables = open_tables(spark, source)
    systems = library_systems(tables.org_unit).withColumnRenamed("org_id", "pickup_lib")
    suffix = lit(HOLD.file_name("", clock))
    file_name = concat(
        coalesce(col("system_id").cast("string"), lit(UNASSIGNED)), suffix
    )
    holds = build_hold_notices(
        ready_holds(tables.holds, clock), tables, clock.zone, "pickup_lib"
    )
    routed = materialize(
        lookup_join(holds, systems, "pickup_lib").withColumn("file_name", file_name),
        "routed-holds",
    )

    system_files = [
        name
        for (name,) in systems.where("pickup_lib = system_id")
        .select(file_name)
        .collect()
    ]
    store = SnapshotStore(spark, out_dir or fresh_folder(spark, "system-holds"))
    required_files = [*system_files, HOLD.file_name(UNASSIGNED, clock)]
    store.publish_split(
        routed.orderBy("file_name", *HOLD.order()), HOLD.layout(), required_files
    )
    return routed.select(
        "hold_id", "system_id", "file_name", "pickup_location", "patron_barcode"
    )
