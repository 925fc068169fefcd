"""Tests for export output in the archive, delivery folders, run history, run log and alert outbox."""

import gzip
from pathlib import Path

import pytest

from duebell import Tables
from duebell.defaults import SNAPSHOT_CLOCK as CLOCK
from duebell.exporter import Exporter, ExportFailed
from duebell.extracts import EXTRACTS, HOLD
from duebell.operators.runs import NEVER_RUN_TIMESTAMP
from duebell.plans import exports, monitoring
from duebell.settings import AlertSettings, ExportSettings, NoticeRules
from duebell.sources.archive import SnapshotStore
from tests.library import HOLD_HEADER, NORTH, NOW, SYSTEM, WEST, Library
from tests.support import (
    NO_COALESCE_CONF,
    at,
    configured,
    read_published_bytes,
    read_stored_bytes,
    to_sorted_tuples,
)

UNUSED_FIELD_TEXT = "Field not in use. See RENEWAL_REMAINING."
EXPECTED_FILES = {
    "notice_prefs": (
        "text_patrons/consortium_notice_prefs_2024-01-15.txt",
        "PATRON_PHONE_NUMBER|PATRON_BARCODE|PATRON_LANGUAGE\n|001|\n2035550100|002|en\n",
    ),
    "hold": (
        "Holds/consortium_hold_2024-01-15_1100.txt",
        f'{HOLD_HEADER}"Él ""dijo"" \\| no"|2024-01-13|I2|001|BR|2024-01-21\n|2024-01-14|I1|002|BR|2024-01-21\n',
    ),
    "courtesy": (
        "Renew/consortium_courtesy_2024-01-15.txt",
        "PATRON_BARCODE|ITEM_BARCODE|TITLE|DUEDATE|FINES_OWED|HOLD_COUNT|TIMES_RENEWED|MAX_RENEWAL|RENEWAL_REMAINING\n"
        f"002|I1||2024-01-16|0.00|1|{UNUSED_FIELD_TEXT}|{UNUSED_FIELD_TEXT}|0\n",
    ),
    "overdue": (
        "Overdue/consortium_overdue_2024-01-15.txt",
        "PATRON_BARCODE|ITEM_BARCODE|TITLE|OVERDUE_DATE|TIMES_RENEWED|MAX_RENEWAL\n",
    ),
}


@pytest.fixture(scope="module")
def tables(spark):
    library = Library()
    second_patron = library.patron(barcode="002")
    first_patron = library.patron(barcode="001", mobile=None, locale=None)
    untitled_copy = library.copy(None, barcode="I1")
    library.ready_hold(usr=second_patron, current_copy=untitled_copy)
    quoted_title_copy = library.copy('Él "dijo"\r\n| no', barcode="I2")
    library.ready_hold(
        usr=first_patron,
        current_copy=quoted_title_copy,
        shelf_time=at("2024-01-13 23:59"),
    )
    library.loan(usr=second_patron, target_copy=untitled_copy)
    return library.tables(spark)


@pytest.mark.parametrize("kind", EXTRACTS)
def test_export_archives_and_delivers_expected_bytes(tables, tmp_path, kind):
    exporter = Exporter(tables, ExportSettings.under(tmp_path))
    snapshot = exporter.run(kind, CLOCK)
    relative_path, content = EXPECTED_FILES[kind]
    assert (
        read_stored_bytes(snapshot.path)
        == read_published_bytes(tmp_path / "delivery" / relative_path)
        == content.encode()
    )
    assert to_sorted_tuples(exporter.history.read()) == [
        (EXTRACTS[kind].extract_type, "10,2,3", NOW)
    ]
    log_df = exporter.log.read().select("started_at", "row_count", "error", "file_name")
    assert to_sorted_tuples(log_df) == [
        (NOW, content.count("\n") - 1, None, Path(relative_path).name)
    ]


def test_export_supports_hadoop_file_systems(spark, tables, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.library.link./exports", tmp_path.as_uri()
    )
    exporter = Exporter(tables, ExportSettings.under("viewfs://library/exports"))
    for day_offset in (-1, 0):
        exporter.run("notice_prefs", CLOCK.at_hour(11, day_offset))
    (version_dir,) = tmp_path.glob("archive/*/_versions/*")
    assert read_stored_bytes(version_dir) == EXPECTED_FILES["notice_prefs"][1].encode()
    assert to_sorted_tuples(exporter.history.read()) == [
        ("notice_prefs", "10,2,3", NOW)
    ]


def test_compressed_parts_concatenate_into_valid_gzip(tables, tmp_path):
    snapshot = Exporter(tables, ExportSettings.under(tmp_path, compress=True)).run(
        "hold", CLOCK
    )
    assert snapshot.file_name.endswith(".txt.gz")
    assert (
        gzip.decompress(read_stored_bytes(snapshot.path)).decode()
        == EXPECTED_FILES["hold"][1]
    )


def test_multipart_output_matches_single_part_output(spark, folders, tmp_path):
    tables = Tables.from_folder(spark, folders["awkward"])
    single_part_snapshot = Exporter(tables, ExportSettings.under(tmp_path / "one")).run(
        "hold", CLOCK
    )
    with configured(spark, NO_COALESCE_CONF):
        multipart_snapshot = Exporter(
            tables, ExportSettings.under(tmp_path / "many")
        ).run("hold", CLOCK)
    assert len(list((tmp_path / "many" / "delivery").rglob("part-*"))) > 4
    assert read_stored_bytes(multipart_snapshot.path) == read_stored_bytes(
        single_part_snapshot.path
    )


def test_rerun_by_another_process_does_not_expose_duplicate_lines(
    spark, folders, tables, tmp_path
):
    settings = ExportSettings.under(tmp_path)
    first_run = Exporter(tables, settings).run("hold", CLOCK)
    with configured(spark, NO_COALESCE_CONF):
        rerun = Exporter(Tables.from_folder(spark, folders["awkward"]), settings).run(
            "hold", CLOCK
        )
    delivery_path = tmp_path / "delivery" / "Holds" / rerun.file_name
    assert read_published_bytes(delivery_path) == read_stored_bytes(rerun.path)
    assert read_stored_bytes(first_run.path) == EXPECTED_FILES["hold"][1].encode()
    assert (
        spark.read.text(
            SnapshotStore(spark, delivery_path.parent).parts(rerun.file_name)
        ).count()
        == rerun.row_count + 1
    )
    for recursive in (False, True):
        assert spark.read.text(
            str(delivery_path), recursiveFileLookup=recursive
        ).isEmpty()


def test_daily_notices_apply_site_rules(spark, tmp_path):
    library = Library()
    loan_due_next_week = library.loan(due_date=at("2024-01-22 23:59"))
    blocked_loan, unblocked_loan = (
        library.loan(usr=library.patron(penalties=[{"standing_penalty": code}]))
        for code in (20, 2)
    )
    loan_accruing_fines = library.loan(due_date=at("2023-11-16 00:01"))
    library.loan(due_date=at("2024-01-23 00:00"))
    library.loan(due_date=at("2023-11-16 00:00"))
    library.loan(due_date=at("2024-01-01 00:00"), stop_fines="CLAIMSNEVERCHECKEDOUT")
    library.loan(due_date=at("2024-01-01 00:00"), circ_lib=WEST)
    settings = ExportSettings.under(tmp_path, rules=exports.SAMPLE_SITE_RULES)
    notices_df = exports.site_daily_notices(
        spark, library.tables(spark), settings=settings
    )
    assert to_sorted_tuples(
        notices_df.select("circ_id", "renewal_remaining", "max_renewal")
    ) == [
        (loan_due_next_week, 2, None),
        (blocked_loan, 0, None),
        (unblocked_loan, 2, None),
        (loan_accruing_fines, None, 2),
    ]
    assert [
        read_published_bytes(path).count(b"\n")
        for path in sorted(tmp_path.glob("delivery/*/*"))
    ] == [2, 4]


def test_pruning_deletes_only_files_written_by_same_exporter(tables, tmp_path):
    settings = ExportSettings.under(tmp_path)
    earlier_snapshot = Exporter(tables, settings).run("hold", CLOCK.at_hour(8))
    Exporter(tables, ExportSettings.under(tmp_path, prefix="consortium_hold")).run(
        "notice_prefs", CLOCK
    )
    exporter = Exporter(tables, settings)
    exporter.expect([(HOLD, CLOCK.at_hour(hour)) for hour in (10, 11, 12)])
    for hour in (9, 10, 11, 12, 12):
        exporter.run("hold", CLOCK.at_hour(hour))
    retained_files = [
        f"consortium_hold_2024-01-15_{hour}00.txt" for hour in (10, 11, 12)
    ]
    assert list(exporter.archive.snapshots()) == [
        *retained_files,
        "consortium_hold_notice_prefs_2024-01-15.txt",
    ]
    assert not (tmp_path / "archive" / "consortium_hold_2024-01-15_0900.txt").exists()
    assert (
        len(list((tmp_path / "archive" / retained_files[-1] / "_versions").iterdir()))
        == 1
    )
    assert (
        read_stored_bytes(earlier_snapshot.path) == EXPECTED_FILES["hold"][1].encode()
    )
    assert [
        path.parents[2].name for path in (tmp_path / "archive").rglob("_RETIRED")
    ] == [earlier_snapshot.file_name]
    assert len(exporter.deliveries(HOLD).snapshots()) == 5


def test_archive_retains_all_snapshots_when_cleanup_is_disabled(tables, tmp_path):
    exporter = Exporter(tables, ExportSettings.under(tmp_path, cleanup=False))
    for day_offset in (-1, 0):
        exporter.run("notice_prefs", CLOCK.at_hour(1, day_offset))
    assert len(exporter.archive.snapshots()) == 2


def test_failed_delivery_is_logged_alerted_and_restartable(spark, tables, tmp_path):
    def fail_delivery(snapshot):
        raise OSError("no route to <vendor>")

    # Placeholder email addresses.
    addresses = "desk@x.example", "it@x.example, it@x.example"
    alerts = AlertSettings(*addresses, email_strategy="threshold", email_threshold=2)
    settings = ExportSettings.under(tmp_path, alerts=alerts)
    failing_exporter = Exporter(tables, settings, courier=fail_delivery)
    with pytest.raises(ExportFailed, match="no route"):
        failing_exporter.run("hold", CLOCK)
    assert failing_exporter.deliveries(HOLD).snapshots() == {}
    assert (
        failing_exporter.history.last_run("hold_notice", failing_exporter.scope.key)
        == NEVER_RUN_TIMESTAMP
    )

    restarted_exporter = Exporter(tables, settings)
    restarted_exporter.run("hold", CLOCK)
    assert (
        len(restarted_exporter.archive.snapshots())
        == len(restarted_exporter.deliveries(HOLD).snapshots())
        == 1
    )
    emails = to_sorted_tuples(
        restarted_exporter.alert_outbox.waiting().select("status", "recipients", "body")
    )
    assert [email[:2] for email in emails] == [
        ("error", "it@x.example"),
        ("success", "desk@x.example"),
    ]
    assert "no route to &lt;vendor&gt;" in emails[0][2]
    reports_df = monitoring.run_status_reports(
        spark, Tables(spark, lambda name: restarted_exporter.log.read())
    )
    assert to_sorted_tuples(reports_df.select("outcome", "row_count")) == [
        ("failed", 2),
        ("success", 2),
    ]


def test_dry_run_writes_only_archive_file_and_log_row(tables, tmp_path):
    settings = ExportSettings.under(
        tmp_path, alerts=AlertSettings("desk@x.example", "it@x.example")
    )
    Exporter(tables, settings).run("notice_prefs", CLOCK, dry_run=True)
    written_paths = sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/*")
    )
    assert written_paths == [
        "archive/_kept",
        "archive/consortium_notice_prefs_2024-01-15.txt",
        "state/run_log",
    ]


def test_day_schedule_returns_expected_rows(spark):
    library = Library()
    library.ready_hold(shelf_expire_time=at("2024-01-15 10:00"))
    library.ready_hold(shelf_time=at("2024-01-15 19:00"))
    library.loan()
    time_0100, time_1100, time_2000 = (CLOCK.at_hour(hour).now for hour in (1, 11, 20))
    hold_runs = [
        (
            CLOCK.at_hour(hour).now,
            f"consortium_hold_2024-01-15_{hour:02}00.txt",
            int(not 10 <= hour < 19),
            hour > 17,
        )
        for hour in range(8, 21)
    ]
    assert to_sorted_tuples(
        exports.export_day_schedule(spark, library.tables(spark))
    ) == [
        (
            "courtesy_notice",
            time_1100,
            "consortium_courtesy_2024-01-15.txt",
            "Renew",
            1,
            True,
            time_1100,
        ),
        *(
            ("hold_notice", time, name, "Holds", row_count, retained, time_2000)
            for time, name, row_count, retained in hold_runs
        ),
        (
            "notice_prefs",
            time_0100,
            "consortium_notice_prefs_2024-01-15.txt",
            "text_patrons",
            3,
            True,
            time_0100,
        ),
        (
            "overdue_notice",
            time_1100,
            "consortium_overdue_2024-01-15.txt",
            "Overdue",
            0,
            True,
            time_1100,
        ),
    ]


def test_dry_run_and_restart_jobs_return_expected_rows(spark, tables):
    assert to_sorted_tuples(exports.export_dry_run(spark, tables)) == [
        ("archive", "consortium_notice_prefs_2024-01-14.txt", 2, None),
        ("archive", "consortium_notice_prefs_2024-01-15.txt", 2, None),
        ("history", "notice_prefs", None, at("2024-01-14 01:00")),
        ("text_patrons", "consortium_notice_prefs_2024-01-14.txt", 2, None),
    ]
    time_0800, time_0900, time_1000, time_1100 = (
        CLOCK.at_hour(hour).now for hour in range(8, 12)
    )
    assert to_sorted_tuples(exports.export_restart_after_failure(spark, tables)) == [
        (1, time_0800, "success", 2, 1, 1, time_0800),
        (2, time_0900, "success", 2, 2, 2, time_0900),
        (3, time_1000, "success", 2, 3, 3, time_1000),
        (4, time_1100, "failed", 2, 4, 3, time_1000),
        (5, time_1100, "success", 2, 3, 4, time_1100),
    ]


def test_unknown_library_fails_before_writing_export_files(tables, tmp_path):
    with pytest.raises(ExportFailed, match="no library"):
        Exporter(tables, ExportSettings.under(tmp_path, library_names="nowhere")).run(
            "hold", CLOCK
        )
    assert [path.name for path in tmp_path.glob("*/*")] == ["run_log"]


def test_invalid_settings_are_rejected():
    with pytest.raises(ValueError, match="library_names, archive_dir"):
        ExportSettings(
            library_names=" ", prefix="site", delivery_dir="a", state_dir="b"
        )
    with pytest.raises(ValueError, match="prefix"):
        ExportSettings.under("root", prefix="../site")
    with pytest.raises(ValueError, match="email_strategy"):
        AlertSettings(email_strategy="sometimes")
    with pytest.raises(ValueError, match="negative"):
        NoticeRules(courtesy_days=-1)


def test_scoped_hold_exports_writes_one_sorted_file_per_system(spark, tmp_path):
    library = Library()
    system_without_holds = library.unit(parent_ou=NORTH)
    for day in (12, 9, 13, 10, 11):
        library.ready_hold(title=f"day {day}", shelf_time=at(f"2024-01-{day:02} 10:00"))
    library.ready_hold(title="at a district", pickup_lib=WEST)
    for settings in ({}, NO_COALESCE_CONF):
        with configured(spark, settings):
            exports.scoped_hold_exports(
                spark, library.tables(spark), out_dir=str(tmp_path)
            )
        titles_by_system = {
            name.removesuffix("_hold_2024-01-15_1100.txt"): [
                line.split("|")[0]
                for line in read_stored_bytes(path).decode().splitlines()
            ]
            for name, path in SnapshotStore(spark, tmp_path).snapshots().items()
        }
        assert titles_by_system == {
            str(SYSTEM): ["TITLE", *(f"day {day}" for day in range(9, 14))],
            str(system_without_holds): ["TITLE"],
            "unassigned": ["TITLE", "at a district"],
        }
