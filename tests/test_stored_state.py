"""Tests for persisted tables under reruns, failures and concurrent runs."""

import errno
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import count, count_distinct, expr

from duebell.operators.runs import NEVER_RUN_TIMESTAMP
from duebell.plans import holds, links, loans, monitoring
from duebell.session import create_small_dataframe
from duebell.sources.folders import RETIRED, Files, StateLog
from duebell.sources.run_state import HISTORY_SCHEMA, RunHistory
from duebell.sources.schemas import SchemaMismatchError
from duebell.sources.stored import StoredTable, keep_latest_by_key
from tests.library import NOW, ON_SHELF_FIELDS, WEST, Library
from tests.support import at, to_sorted_tuples

KEY_VALUE_SCHEMA = "key int, value string"


def test_failed_replace_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, tmp_path, "id bigint")
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(100).withColumn(
                "id", expr("if(id = 99, raise_error('stopped'), id)")
            )
        )
    assert to_sorted_tuples(StoredTable(spark, tmp_path, "id bigint").read()) == [
        (0,),
        (1,),
        (2,),
    ]


def test_failure_before_retiring_old_version_does_not_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    table = StoredTable(spark, tmp_path, "id bigint")
    table.replace(spark.range(3))
    original_write = Files.write
    with monkeypatch.context() as mp, pytest.raises(ZeroDivisionError):
        mp.setattr(
            Files,
            "write",
            lambda *args: 1 / 0 if RETIRED in args[1] else original_write(*args),
        )
        table.replace(spark.range(2))
    assert to_sorted_tuples(table.read()) == [(0,), (1,)]
    table.drop()
    table.folder.sweep()
    assert not table.exists() and tmp_path.exists()


def test_compaction_preserves_upserts_and_cleanup_deletes_only_own_versions(
    spark, tmp_path
):
    StoredTable(spark, tmp_path, KEY_VALUE_SCHEMA).append(
        create_small_dataframe(spark, [(1, "old"), (2, "kept")], KEY_VALUE_SCHEMA)
    )
    (other_writer_version,) = tmp_path.glob("_versions/*")
    table = StoredTable(spark, tmp_path, KEY_VALUE_SCHEMA, keep_latest_by_key("key"))
    for value in ("new", None):
        table.append(create_small_dataframe(spark, [(1, value)], KEY_VALUE_SCHEMA))
        before_df = table.read()
        table.compact()
        assert (
            to_sorted_tuples(before_df)
            == to_sorted_tuples(table.read())
            == [(1, value), (2, "kept")]
        )
    table.folder.sweep()
    assert len(list(tmp_path.glob("_versions/*"))) == 2
    assert any(other_writer_version.glob("part-*"))


def test_live_version_lookup_does_not_scan_full_history(spark, tmp_path, monkeypatch):
    table = StoredTable(spark, tmp_path, "id bigint")
    for i in range(100):
        table.put([(i,)], "row", table.folder.live())
    checked_paths, original_exists = [], Files.exists
    monkeypatch.delattr(Files, "glob")
    monkeypatch.setattr(
        Files,
        "exists",
        lambda files, path: checked_paths.append(path) or original_exists(files, path),
    )
    assert to_sorted_tuples(StoredTable(spark, tmp_path, "id bigint").read()) == [(99,)]
    assert len(checked_paths) <= 15


def test_conflicting_update_retries_with_latest_state(spark, tmp_path):
    log, concurrent_log = (
        StateLog(Files(spark, str(tmp_path)), str(tmp_path)) for _ in range(2)
    )

    def update_with_conflict(state):
        if not state:
            concurrent_log.update(lambda _: {"theirs": 1})
        return state | {"ours": 2}

    log.update(update_with_conflict)
    assert concurrent_log.read() == (2, {"theirs": 1, "ours": 2})


@pytest.mark.parametrize("refusal", [errno.EPERM, errno.ENOSYS, errno.ENOTSUP])
def test_writes_succeed_and_first_claim_wins_without_hard_link_support(
    spark, tmp_path, refusal
):
    table = StoredTable(spark, tmp_path / "table", "id bigint")
    files = Files(spark, str(tmp_path))
    with patch.object(
        Path, "hardlink_to", side_effect=OSError(refusal, "no hard links")
    ):
        table.replace(spark.range(3))
        table.replace(spark.range(2))
        assert [
            files.claim(f"{tmp_path}/claims/one", content)
            for content in (b"first", b"second")
        ] == [True, False]
    assert to_sorted_tuples(table.read()) == [(0,), (1,)]
    assert {
        file.name: file.read_bytes() for file in (tmp_path / "claims").iterdir()
    } == {"one": b"first"}


def test_unexpected_hard_link_error_propagates_and_leaves_no_files(spark, tmp_path):
    with patch.object(
        Path, "hardlink_to", side_effect=OSError(errno.EIO, "disk failed")
    ):
        with pytest.raises(OSError, match="disk failed"):
            Files(spark, str(tmp_path)).claim(f"{tmp_path}/one", b"first")
    assert not any(tmp_path.iterdir())


def test_compaction_skips_large_old_version(spark, tmp_path):
    table = StoredTable(spark, tmp_path, "id bigint")
    for i in range(12):
        table.put([(i,)], f"batch{i}")
        if i == 8:
            table.compact()
            (large_version,) = table.folder.live()
    table.compact()
    assert (
        table.folder.live()[:-1] == [large_version] and table.last_label() == "batch11"
    )
    assert to_sorted_tuples(table.read()) == [(i,) for i in range(12)]


def test_run_history_is_monotonic_and_can_be_reset(spark, tmp_path):
    history = RunHistory(spark, tmp_path)
    history.create()
    assert (
        history.exists() and history.last_run("hold_notice", "1") == NEVER_RUN_TIMESTAMP
    )
    for time in ("2024-01-14 11:00", "2024-01-15 11:00", "2024-01-13 11:00"):
        history.record("hold_notice", "1", at(time))
    history.upsert(
        create_small_dataframe(spark, [("hold_notice", "1,2", None)], HISTORY_SCHEMA)
    )
    history.create()
    assert to_sorted_tuples(history.read()) == [
        ("hold_notice", "1", NOW),
        ("hold_notice", "1,2", None),
    ]
    assert (
        history.last_run("hold_notice", "1"),
        history.last_run("hold_notice", "1,2"),
    ) == (NOW, NEVER_RUN_TIMESTAMP)
    history.reset()
    assert not history.exists() and to_sorted_tuples(history.read()) == []


def test_concurrent_runs_do_not_lose_history_updates(spark, tmp_path, monkeypatch):
    history = RunHistory(spark, tmp_path)
    concurrent_history = RunHistory(spark, tmp_path)
    history.record("notice_prefs", "1", at("2024-01-14 01:00"))
    original_replace = StoredTable.replace

    def replace_after_concurrent_writes(table, df, **kwargs):
        for extract_type in ("notice_prefs", "courtesy_notice"):
            concurrent_history.record(extract_type, "1", NOW)
        original_replace(table, df, **kwargs)

    monkeypatch.setattr(StoredTable, "replace", replace_after_concurrent_writes)
    history.upsert(
        create_small_dataframe(spark, [("hold_notice", "1", NOW)], HISTORY_SCHEMA)
    )
    assert to_sorted_tuples(history.read()) == [
        (name, "1", NOW) for name in ("courtesy_notice", "hold_notice", "notice_prefs")
    ]


def test_run_history_upsert_is_idempotent(spark, tmp_path):
    library = Library()
    library.run("2024-01-09 08:00", librarynames="west", error="upload failed")
    expected = [("hold_notice", str(WEST), at("2024-01-09 08:00"))]
    for tables in (
        library.tables(spark),
        library.tables(spark),
        Library().tables(spark),
    ):
        assert (
            to_sorted_tuples(
                monitoring.run_history_upsert(
                    spark, tables, batch_starts=(), history_dir=tmp_path
                )
            )
            == expected
        )
    assert (
        to_sorted_tuples(
            monitoring.run_history_upsert(
                spark, tables, batch_starts=(), history_dir=tmp_path, reset=True
            )
        )
        == []
    )


def test_hold_snapshot_merge_is_idempotent_and_ignores_stale_events(spark, tmp_path):
    library = Library()
    updated_id = library.ready_hold()
    unchanged_id = library.ready_hold()
    library.event(
        "hold",
        "2024-01-15 13:00",
        hold_id=updated_id,
        cancel_time=at("2024-01-15 13:00"),
    )
    library.event("hold", "2024-01-15 11:00", hold_id=unchanged_id)
    library.event("hold", "2024-01-15 12:00", hold_id=1, **ON_SHELF_FIELDS)
    merged = to_sorted_tuples(
        holds.hold_snapshot_merge(spark, library.tables(spark), table_dir=tmp_path)
    )
    assert [(row[0], row[-1]) for row in merged] == [
        (1, "inserted"),
        (updated_id, "updated"),
        (unchanged_id, "unchanged"),
    ]
    assert (
        to_sorted_tuples(
            holds.hold_snapshot_merge(spark, library.tables(spark), table_dir=tmp_path)
        )
        == merged
    )
    library.rows["trigger_event"].clear()
    library.event("hold", "2024-01-15 12:00", hold_id=updated_id, **ON_SHELF_FIELDS)
    assert (
        to_sorted_tuples(
            holds.hold_snapshot_merge(spark, library.tables(spark), table_dir=tmp_path)
        )
        == merged
    )


def test_holds_are_exported_exactly_once_after_failure_or_rerun(
    spark, tmp_path, monkeypatch
):
    library = Library()
    hold_ids = [
        library.ready_hold(shelf_time=at(time))
        for time in ("2024-01-14 11:00", "2024-01-15 09:00")
    ]
    tables = library.tables(spark)
    runs = holds.INCREMENTAL_RUNS
    with monkeypatch.context() as mp, pytest.raises(ZeroDivisionError):
        mp.setattr(RunHistory, "record", lambda *args: 1 / 0)
        holds.incremental_hold_notices(spark, tables, out_dir=tmp_path)
    exported = to_sorted_tuples(
        holds.incremental_hold_notices(spark, tables, runs=runs[1:], out_dir=tmp_path)
    )
    assert [row[:3] for row in exported] == [
        (hold_ids[0], runs[1].now, NEVER_RUN_TIMESTAMP),
        (hold_ids[1], NOW, runs[1].now),
    ]
    assert (
        to_sorted_tuples(
            holds.incremental_hold_notices(spark, tables, out_dir=tmp_path)
        )
        == exported
    )


def test_backfill_overwrites_only_target_day_even_with_empty_input(spark, tmp_path):
    library, other_library = Library(), Library()
    old_loan_id = library.loan(due_date=NOW)
    new_loan_id = other_library.loan(id=1, due_date=NOW)
    loans.courtesy_backfill(spark, library.tables(spark), table_dir=tmp_path)
    for day, source in ((13, other_library), (14, Library())):
        date_range = {"first_day": date(2024, 1, day), "last_day": date(2024, 1, day)}
        result_df = loans.courtesy_backfill(
            spark, source.tables(spark), table_dir=tmp_path, **date_range
        )
    assert [(row[0].day, row[1]) for row in to_sorted_tuples(result_df)] == [
        (12, old_loan_id),
        (13, new_loan_id),
        (15, old_loan_id),
    ]


def test_orphaned_rows_are_quarantined_once_per_foreign_key(spark, folders, tmp_path):
    report_df = links.snapshot_link_validation(
        spark, folders["awkward"], quarantine_dir=tmp_path
    )
    quarantine_df = StoredTable(spark, tmp_path, links.QUARANTINE_SCHEMA).read()
    counts_df = quarantine_df.groupBy("link").agg(
        count("*"), count_distinct("missing_id")
    )
    assert to_sorted_tuples(counts_df) == to_sorted_tuples(
        report_df.where("broken_refs > 0").select("link", "broken_refs", "missing_ids")
    )
    foreign_key_expr = (
        "get_json_object(source_row, concat('$.', split_part(link, '.', 2)))"
    )
    assert quarantine_df.where(
        f"NOT string(missing_id) <=> {foreign_key_expr}"
    ).isEmpty()


def test_link_validation_raises_on_schema_mismatch(spark, tmp_path):
    library = Library()
    del library.rows["hold_copy_map"]
    data_dir = library.write(tmp_path)
    spark.range(1).selectExpr("string(id) AS hold").write.parquet(
        f"{data_dir}/hold_copy_map.parquet"
    )
    with pytest.raises(
        SchemaMismatchError,
        match="hold should be bigint but is string; target_copy .* missing",
    ):
        links.snapshot_link_validation(spark, data_dir)
