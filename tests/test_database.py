"""Tests for database snapshots. Derby runs embedded in the Spark process, so no port is opened."""

import os
import uuid

import pytest

from duebell import Tables
from duebell.plans import notices, notices_sql
from tests.support import assert_results_equal, at, run_sql


def normalize_tables(tables):
    # Notices use only the balance of a returned loan, so each is modeled as a bill with no circulation row.
    return {
        "actor.org_unit": tables.org_unit,
        "permission.grp_penalty_threshold": tables.org_unit.selectExpr(
            "id AS org_unit", "inline(thresholds)"
        ),
        "actor.usr": tables.patron.selectExpr(
            "*", "if(barcode IS NULL, NULL, -id) AS card"
        ),
        "actor.card": tables.patron.selectExpr(
            "-id AS id", "coalesce(barcode, 'an old card') AS barcode"
        ),
        "actor.usr_standing_penalty": tables.patron.selectExpr(
            "id AS usr", "inline(penalties)"
        ),
        "actor.usr_setting": tables.usr_setting,
        "biblio.record_entry": tables.record_entry.where("marc IS NOT NULL"),
        "reporter.materialized_simple_record": tables.record_entry.where(
            "simple_record IS NOT NULL"
        ).select("id", "simple_record.title"),
        "asset.call_number": tables.call_number,
        "asset.copy": tables.item_copy.selectExpr(
            "id", "barcode", "call_number", "xxhash64(location) AS location"
        ),
        "asset.copy_location": tables.item_copy.selectExpr(
            "xxhash64(location) AS id", "location AS name"
        ).distinct(),
        "action.circulation": tables.circulation.where("checkin_time IS NULL"),
        "money.materialized_billable_xact_summary": tables.circulation,
        "action.hold_request": tables.hold_request,
        "action.hold_copy_map": tables.hold_copy_map,
        "policy_result": tables.policy_result,
    }


def test_loads_tables_from_catalog(spark, folders):
    source_tables = Tables.from_folder(spark, folders["sample"])
    for name in ("patron", "usr_setting"):
        getattr(source_tables, name).createOrReplaceGlobalTempView(name)
    result_df = notices.notice_prefs(spark, Tables.from_catalog(spark, "global_temp"))
    assert_results_equal(
        result_df, run_sql(folders["sample"], notices_sql.NOTICE_PREFS_SQL)
    )
