"""Compare every job that has a SQL equivalent with DuckDB on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from duebell.plans import (
    audits,
    audits_sql,
    catalog,
    catalog_sql,
    exports,
    exports_sql,
    files,
    files_sql,
    hierarchy,
    hierarchy_sql,
    holds,
    holds_sql,
    links,
    links_sql,
    loans,
    loans_sql,
    messages,
    messages_sql,
    monitoring,
    monitoring_sql,
    notices,
    notices_sql,
    patrons,
    patrons_sql,
    policies,
    policies_sql,
    renewals,
    renewals_sql,
)
from duebell.streaming import boards, boards_sql, requests, requests_sql
from duebell.streaming import holds as hold_streams
from duebell.streaming import holds_sql as hold_streams_sql
from tests.support import assert_results_equal, run_sql

SQL_BY_JOB = {
    notices.notice_prefs: notices_sql.NOTICE_PREFS_SQL,
    notices.hold_notices: notices_sql.HOLD_NOTICES_SQL,
    notices.courtesy_notices: notices_sql.COURTESY_NOTICES_SQL,
    notices.overdue_notices: notices_sql.OVERDUE_NOTICES_SQL,
    exports.notice_prefs_export: exports_sql.NOTICE_PREFS_EXPORT_SQL,
    exports.hold_notices_export: exports_sql.HOLD_NOTICES_EXPORT_SQL,
    exports.courtesy_notices_export: notices_sql.COURTESY_NOTICES_SQL,
    exports.overdue_notices_export: exports_sql.OVERDUE_NOTICES_EXPORT_SQL,
    exports.site_daily_notices: exports_sql.SITE_DAILY_NOTICES_SQL,
    exports.export_day_schedule: exports_sql.EXPORT_DAY_SCHEDULE_SQL,
    exports.export_dry_run: exports_sql.EXPORT_DRY_RUN_SQL,
    exports.export_restart_after_failure: exports_sql.EXPORT_RESTART_AFTER_FAILURE_SQL,
    exports.scoped_hold_exports: exports_sql.SCOPED_HOLD_EXPORTS_SQL,
    messages.confirmation_messages: messages_sql.CONFIRMATION_MESSAGES_SQL,
    files.scoped_sql_extract: files_sql.SCOPED_SQL_EXTRACT_SQL,
    files.delimited_export_lines: files_sql.DELIMITED_EXPORT_LINES_SQL,
    files.compressed_loan_archive: files_sql.COMPRESSED_LOAN_ARCHIVE_SQL,
    monitoring.run_history_upsert: monitoring_sql.RUN_HISTORY_UPSERT_SQL,
    monitoring.last_run_lookup: monitoring_sql.LAST_RUN_LOOKUP_SQL,
    monitoring.archive_retention: monitoring_sql.ARCHIVE_RETENTION_SQL,
    monitoring.run_alerts: monitoring_sql.RUN_ALERTS_SQL,
    monitoring.run_status_mails: monitoring_sql.RUN_STATUS_MAILS_SQL,
    monitoring.run_status_reports: monitoring_sql.RUN_STATUS_REPORTS_SQL,
    monitoring.missed_export_runs: monitoring_sql.MISSED_EXPORT_RUNS_SQL,
    monitoring.export_outages: monitoring_sql.EXPORT_OUTAGES_SQL,
    monitoring.export_volume_anomalies: monitoring_sql.EXPORT_VOLUME_ANOMALIES_SQL,
    hierarchy.org_descendants: hierarchy_sql.ORG_DESCENDANTS_SQL,
    hierarchy.org_scope_resolution: hierarchy_sql.ORG_SCOPE_RESOLUTION_SQL,
    hierarchy.org_notice_rollup: hierarchy_sql.ORG_NOTICE_ROLLUP_SQL,
    hierarchy.inherited_fine_limits: hierarchy_sql.INHERITED_FINE_LIMITS_SQL,
    patrons.patron_sms_status: patrons_sql.PATRON_SMS_STATUS_SQL,
    patrons.phone_number_audit: patrons_sql.PHONE_NUMBER_AUDIT_SQL,
    patrons.shared_phone_numbers: patrons_sql.SHARED_PHONE_NUMBERS_SQL,
    patrons.subscription_coverage: patrons_sql.SUBSCRIPTION_COVERAGE_SQL,
    patrons.patron_contact_groups: patrons_sql.PATRON_CONTACT_GROUPS_SQL,
    patrons.patron_notice_digest: patrons_sql.PATRON_NOTICE_DIGEST_SQL,
    renewals.renewal_policy_verdicts: renewals_sql.RENEWAL_POLICY_VERDICTS_SQL,
    renewals.patron_excess_fines: renewals_sql.PATRON_EXCESS_FINES_SQL,
    renewals.blocking_penalties: renewals_sql.BLOCKING_PENALTIES_SQL,
    renewals.hold_candidates: renewals_sql.HOLD_CANDIDATES_SQL,
    renewals.renewal_block_reasons: renewals_sql.RENEWAL_BLOCK_REASONS_SQL,
    renewals.renewal_gate_summary: renewals_sql.RENEWAL_GATE_SUMMARY_SQL,
    renewals.hidden_blocking_holds: renewals_sql.HIDDEN_BLOCKING_HOLDS_SQL,
    renewals.top_renewal_blocking_titles: renewals_sql.TOP_RENEWAL_BLOCKING_TITLES_SQL,
    renewals.renewal_chains: renewals_sql.RENEWAL_CHAINS_SQL,
    policies.custom_renewal_policy: policies_sql.CUSTOM_RENEWAL_POLICY_SQL,
    policies.custom_hold_permit_rule: policies_sql.CUSTOM_HOLD_PERMIT_RULE_SQL,
    policies.native_policy_evaluation: policies_sql.NATIVE_POLICY_EVALUATION_SQL,
    policies.house_rules_what_if: policies_sql.HOUSE_RULES_WHAT_IF_SQL,
    policies.unanswered_policy_calls: policies_sql.UNANSWERED_POLICY_CALLS_SQL,
    policies.fine_limit_what_if: policies_sql.FINE_LIMIT_WHAT_IF_SQL,
    policies.penalty_code_what_if: policies_sql.PENALTY_CODE_WHAT_IF_SQL,
    links.snapshot_link_validation: links_sql.SNAPSHOT_LINK_VALIDATION_SQL,
    audits.dropped_notice_audit: audits_sql.DROPPED_NOTICE_AUDIT_SQL,
    audits.out_of_scope_notices: audits_sql.OUT_OF_SCOPE_NOTICES_SQL,
    audits.overdue_exclusion_audit: audits_sql.OVERDUE_EXCLUSION_AUDIT_SQL,
    audits.superseded_loan_notices: audits_sql.SUPERSEDED_LOAN_NOTICES_SQL,
    audits.hold_feed_drift: audits_sql.HOLD_FEED_DRIFT_SQL,
    audits.altered_title_audit: audits_sql.ALTERED_TITLE_AUDIT_SQL,
    catalog.most_populous_location: catalog_sql.MOST_POPULOUS_LOCATION_SQL,
    loans.overdue_aging: loans_sql.OVERDUE_AGING_SQL,
    loans.return_timeliness: loans_sql.RETURN_TIMELINESS_SQL,
    loans.local_zone_courtesy: loans_sql.LOCAL_ZONE_COURTESY_SQL,
    loans.courtesy_backfill: loans_sql.COURTESY_BACKFILL_SQL,
    holds.hold_snapshot_merge: holds_sql.HOLD_SNAPSHOT_MERGE_SQL,
    holds.incremental_hold_notices: holds_sql.INCREMENTAL_HOLD_NOTICES_SQL,
    holds.hold_notice_delta: holds_sql.HOLD_NOTICE_DELTA_SQL,
    holds.hold_notice_repeats: holds_sql.HOLD_NOTICE_REPEATS_SQL,
    holds.hourly_hold_replay: holds_sql.HOURLY_HOLD_REPLAY_SQL,
    holds.hold_pickup_outcomes: holds_sql.HOLD_PICKUP_OUTCOMES_SQL,
    hold_streams.hold_notice_feed: hold_streams_sql.HOLD_NOTICE_FEED_SQL,
    hold_streams.hold_notice_withdrawals: hold_streams_sql.HOLD_NOTICE_WITHDRAWALS_SQL,
    hold_streams.first_ready_notice_stream: hold_streams_sql.FIRST_READY_NOTICES_SQL,
    requests.request_bursts_stream: requests_sql.REQUEST_BURSTS_SQL,
    boards.hourly_event_counts_stream: boards_sql.HOURLY_EVENT_COUNTS_SQL,
    boards.export_health_stream: boards_sql.EXPORT_HEALTH_SQL,
    boards.patron_fines_stream: boards_sql.PATRON_FINES_SQL,
}

# Jobs that write, read back, stream or iterate, and so could fail on empty input.
MULTI_STEP_JOBS = [
    exports.courtesy_notices_export,
    exports.export_dry_run,
    exports.scoped_hold_exports,
    files.delimited_export_lines,
    files.compressed_loan_archive,
    monitoring.run_history_upsert,
    monitoring.export_volume_anomalies,
    patrons.patron_contact_groups,
    renewals.renewal_chains,
    policies.unanswered_policy_calls,
    links.snapshot_link_validation,
    loans.courtesy_backfill,
    hold_streams.hold_notice_feed,
    hold_streams.hold_notice_withdrawals,
    requests.request_bursts_stream,
    boards.patron_fines_stream,
]

CASES = [
    *product(SQL_BY_JOB, ["sample", "awkward"]),
    *product(MULTI_STEP_JOBS, ["empty"]),
]


@pytest.fixture(scope="module")
def outcomes(spark, folders, request):
    """Run the selected cases concurrently in separate sessions, since a single case leaves most cores idle."""

    def assert_job_matches_sql(job, dataset):
        expected = run_sql(folders[dataset], SQL_BY_JOB[job])
        assert (
            expected.num_rows or dataset != "awkward"
        ), "the awkward tables should exercise every job"
        assert_results_equal(job(spark.newSession(), folders[dataset]), expected)

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(assert_job_matches_sql, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "case", CASES, ids=lambda case: f"{case[0].__name__}-{case[1]}"
)
def test_job_matches_reference_sql(outcomes, case):
    outcomes[case].result()
