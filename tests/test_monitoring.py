"""Test alerts, retention, run history and scopes against hand-computed rows. All email addresses are fictitious."""

from duebell.operators.runs import NEVER_RUN_TIMESTAMP
from duebell.plans import hierarchy, monitoring
from tests.library import Library
from tests.support import at, to_sorted_tuples


def test_run_alert_conditions_and_recipients(spark):
    threshold = {"email_strategy": "threshold"}
    summary = {"email_strategy": "daily_summary"}
    success = ("success", "a@x.example,A@x.example")
    error = ("error", "")
    cases = [
        ("11:00", threshold | {"row_count": 9}, None),
        ("11:00", threshold | {"row_count": 10}, success),
        ("11:00", threshold | {"row_count": 9, "email_threshold": 0}, None),
        ("11:00", threshold | {"row_count": 3, "email_threshold": 3}, success),
        ("11:00", threshold | {"row_count": None, "email_threshold": -1}, None),
        ("19:59", summary, None),
        ("20:30", summary, success),
        ("19:59", summary | {"finished_at": at("2024-01-14 20:00")}, success),
        ("00:30", summary | {"summary_hour": 0}, None),
        ("20:30", summary | {"summary_hour": 0}, success),
        ("08:00", summary | {"summary_hour": 8}, success),
        ("11:00", {"email_strategy": "always"}, success),
        ("11:00", {"email_strategy": "ALWAYS"}, None),
        ("11:00", {}, None),
        (
            "11:00",
            {"extract_type": "courtesy_notice", "email_strategy": "errors_only"},
            success,
        ),
        ("11:00", {"extract_type": "courtesy_notice", "finished_at": None}, None),
        ("11:00", {"error": "", "finished_at": None}, error),
        ("11:00", {"error": "broken", "dry_run": True}, None),
    ]
    library = Library()
    for run_id, (start_time, overrides, _) in enumerate(cases):
        library.run(
            f"2024-01-14 {start_time}",
            run_id=run_id,
            success_emails="a@x.example , A@x.example,a@x.example,",
            **overrides,
        )
    library.rows["run_log"] *= 2
    expected = [(run_id, *alert) for run_id, (_, _, alert) in enumerate(cases) if alert]
    assert (
        to_sorted_tuples(monitoring.run_alerts(spark, library.tables(spark)))
        == expected
    )


def test_retention_keeps_three_hold_files_and_one_of_other_types_per_site_by_file_name(
    spark,
):
    library = Library()
    for hour, file_name in enumerate(["d", "c", "c", "b", "Z", None], start=10):
        library.run(
            f"2024-01-14 {hour}:00", file_name=file_name, dry_run=file_name == "d"
        )
    library.run("2024-01-14 08:00", prefix="other", file_name="A")
    for file_name in ("x", "y"):
        library.run(
            "2024-01-14 01:00",
            extract_type="notice_prefs",
            file_name=file_name,
            error="upload failed",
        )
    assert to_sorted_tuples(
        monitoring.archive_retention(spark, library.tables(spark))
    ) == [
        ("other", "hold_notice", "A", 1, False),
        ("site", "hold_notice", "Z", 4, True),
        ("site", "hold_notice", "b", 3, False),
        ("site", "hold_notice", "c", 2, False),
        ("site", "hold_notice", "d", 1, False),
        ("site", "notice_prefs", "x", 2, True),
        ("site", "notice_prefs", "y", 1, False),
    ]


def test_last_run_lookup_requires_exact_scope_match(spark):
    library = Library()
    library.run("2024-01-14 08:00")
    library.run("2024-01-14 09:00", librarynames="sys, north", error="upload failed")
    library.run("2024-01-14 10:00", dry_run=True)
    library.run("2024-01-14 11:00", file_name=None)
    library.run(
        "2024-01-14 12:00", include_descendants=False, extract_type="notice_prefs"
    )
    library.run("2024-01-14 13:00", librarynames="nowhere")
    assert to_sorted_tuples(
        monitoring.last_run_lookup(spark, library.tables(spark))
    ) == [
        ("10,2,3", "courtesy_notice", NEVER_RUN_TIMESTAMP, True),
        ("10,2,3", "hold_notice", at("2024-01-14 09:00"), False),
        ("10,2,3", "notice_prefs", NEVER_RUN_TIMESTAMP, True),
        ("10,2,3", "overdue_notice", NEVER_RUN_TIMESTAMP, True),
        ("2", "courtesy_notice", NEVER_RUN_TIMESTAMP, True),
        ("2", "hold_notice", NEVER_RUN_TIMESTAMP, True),
        ("2", "notice_prefs", at("2024-01-14 12:00"), False),
        ("2", "overdue_notice", NEVER_RUN_TIMESTAMP, True),
    ]


def test_comma_separated_names_resolve_to_org_units(spark):
    library = Library()
    library.unit(id=5, parent_ou=6, shortname="LOOP")
    library.unit(id=6, parent_ou=5, shortname="A B")
    expected = [
        (" , ", True, 0, None, 0),
        ("A B", True, 0, None, 1),
        ("N O R T H,,north, zip,ZIP", True, 3, "10,2,3", 1),
        ("loop", True, 2, "5,6", 0),
        ("west,UNION", False, 2, "1,4", 0),
        ("west,UNION", True, 5, "1,10,2,3,4", 0),
    ]
    for names, include_descendants, *_ in expected * 2:
        library.run(
            "2024-01-14 08:00",
            librarynames=names,
            include_descendants=include_descendants,
        )
    assert (
        to_sorted_tuples(hierarchy.org_scope_resolution(spark, library.tables(spark)))
        == expected
    )


def test_status_reports_include_outcome_and_elapsed_time(spark):
    library = Library()
    library.run("2024-01-14 08:00", run_id=1, finished_at=at("2024-01-15 09:01:01.900"))
    library.run("2024-01-14 08:00", run_id=2, finished_at=None)
    library.run("2024-01-14 08:00", run_id=3, dry_run=True)
    library.run("2024-01-14 08:00", run_id=4, dry_run=True, error="")
    reports_df = monitoring.run_status_reports(spark, library.tables(spark))
    assert to_sorted_tuples(reports_df.select("run_id", "outcome", "elapsed")) == [
        (1, "success", "25:01:01"),
        (2, "unfinished", None),
        (3, "dry_run", "00:00:00"),
        (4, "failed", "00:00:00"),
    ]


def test_detects_missed_slots_since_first_site_run_and_before_now(spark):
    library = Library()
    library.run("2024-01-14 19:59")
    library.run("2024-01-15 08:00", error="")
    library.run("2024-01-15 08:30", finished_at=None)
    library.run("2024-01-15 09:00", dry_run=True)
    library.run("2024-01-15 10:59", finished_at=at("2024-01-15 11:30"))
    missed_df = monitoring.missed_export_runs(spark, library.tables(spark)).select(
        "slot", "attempts"
    )
    assert to_sorted_tuples(missed_df) == [
        (at("2024-01-14 20:00"), 0),
        (at("2024-01-15 08:00"), 2),
        (at("2024-01-15 09:00"), 0),
    ]


def test_outage_ends_at_next_successful_non_dry_run(spark):
    library = Library()
    for day, overrides in enumerate(
        [{"error": ""}, {"dry_run": True}, {"finished_at": None}, {}, {"error": "x"}],
        start=10,
    ):
        library.run(f"2024-01-{day} 08:00", run_id=day, **overrides)
    outages_df = monitoring.export_outages(spark, library.tables(spark)).select(
        "first_run_id", "bad_runs", "recovered_at"
    )
    assert to_sorted_tuples(outages_df) == [
        (10, 2, at("2024-01-13 08:00")),
        (14, 1, None),
    ]


def test_flags_row_counts_deviating_over_3x_from_median_of_previous_five_runs(spark):
    library = Library()
    for hour, row_count in enumerate([30, 0, 30, 900, 30, 90, 91, 30, 29], start=10):
        library.run(f"2024-01-14 {hour}:00", run_id=hour, row_count=row_count)
    anomalies_df = monitoring.export_volume_anomalies(spark, library.tables(spark))
    assert [row[3:] for row in to_sorted_tuples(anomalies_df)] == [
        (91, 30, "high"),
        (29, 90, "low"),
    ]


def test_status_email_includes_only_non_null_fields(spark):
    library = Library()
    # Fictitious email addresses.
    addresses = {
        "success_emails": "desk@x.example",
        "error_emails": "it@x.example , it@x.example",
    }
    completed_run = {
        "email_strategy": "always",
        "finished_at": at("2024-01-15 09:01:05"),
        "file_name": "a&b.txt",
    }
    library.run("2024-01-15 09:00", run_id=1, **addresses | completed_run)
    library.run(
        "2024-01-15 10:00",
        run_id=2,
        **addresses,
        error="<full>",
        row_count=None,
        file_name=None,
    )
    emails = to_sorted_tuples(
        monitoring.run_status_mails(spark, library.tables(spark), sender="me@x.example")
    )
    assert [email[:-1] for email in emails] == [
        (
            1,
            "success",
            "me@x.example",
            "desk@x.example",
            "SUCCESS: site hold_notice export completed",
        ),
        (
            2,
            "error",
            "me@x.example",
            "it@x.example",
            "ERROR: site hold_notice export failed",
        ),
    ]
    assert emails[0][-1].splitlines() == [
        "<h2>site hold_notice export</h2>",
        "<ul>",
        "<li>Started: Mon, 15 Jan 2024 09:00:00 -0000</li>",
        "<li>Ended: Mon, 15 Jan 2024 09:01:05 -0000</li>",
        "<li>Elapsed: 00:01:05</li>",
        "<li>Rows: 10</li>",
        "<li>File: a&amp;b.txt</li>",
        "</ul>",
    ]
    assert emails[1][-1].splitlines()[4:] == [
        "<li>Elapsed: 00:00:00</li>",
        "<li>Error: &lt;full&gt;</li>",
        "</ul>",
    ]
