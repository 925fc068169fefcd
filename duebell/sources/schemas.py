"""Declared schemas of the tables that jobs read."""

from __future__ import annotations

from pyspark.sql.types import StructType

SCHEMAS = {
    "org_unit": """
        id bigint, parent_ou bigint, shortname string, name string,
        thresholds array<struct<penalty: int, threshold: decimal(12,2)>>""",
    "patron": """
        id bigint, barcode string, home_ou bigint, locale string, deleted boolean,
        penalties array<struct<standing_penalty: int, stop_date: timestamp>>""",
    "usr_setting": "usr bigint, name string, value string",
    "record_entry": "id bigint, marc string, simple_record struct<title: string>",
    "call_number": "id bigint, record bigint, label string, owning_lib bigint",
    "item_copy": "id bigint, barcode string, call_number bigint, location string",
    "circulation": """
        id bigint, usr bigint, circ_lib bigint, target_copy bigint, xact_start timestamp,
        due_date timestamp, checkin_time timestamp, xact_finish timestamp, renewal_remaining int,
        stop_fines string, parent_circ bigint, balance_owed decimal(12,2)""",
    "hold_request": """
        id bigint, usr bigint, requestor bigint, request_lib bigint, request_time timestamp,
        frozen boolean, thaw_date timestamp, expire_time timestamp, pickup_lib bigint, current_copy bigint,
        capture_time timestamp, shelf_time timestamp, shelf_expire_time timestamp,
        fulfillment_time timestamp, cancel_time timestamp""",
    "hold_copy_map": "hold bigint, target_copy bigint",
    "policy_result": "copy_id bigint, usr bigint, lib bigint, test_name string, seq int, success boolean",
    "trigger_event": """
        event_id bigint, kind string, event_time timestamp, received_at timestamp, usr bigint,
        call_number bigint, sms_notify string, hold_id bigint, pickup_lib bigint, current_copy bigint,
        capture_time timestamp, shelf_time timestamp, shelf_expire_time timestamp,
        fulfillment_time timestamp, cancel_time timestamp""",
    "run_log": """
        run_id bigint, prefix string, extract_type string, librarynames string, include_descendants boolean,
        dry_run boolean, started_at timestamp, finished_at timestamp, row_count bigint, error string,
        file_name string, email_strategy string, email_threshold int, summary_hour int,
        success_emails string, error_emails string""",
    "patron_group": "id bigint, parent bigint, name string",
    "policy_rule": """
        id bigint, test_name string, org_unit bigint, grp bigint, item_type string, allowed boolean,
        max_items int, max_owed decimal(12,2)""",
    "patron_profile": "usr bigint, grp bigint",
    "copy_profile": "copy_id bigint, item_type string",
}

# Flag that this library's snapshots add to ``record_entry``, so jobs can check for MARC XML without reading it.
HAS_MARC = "has_marc"


class SchemaMismatchError(ValueError):
    """A declared column is missing from a source or has a different type."""


def check_schema(name: str, actual_schema: StructType, expected_ddl: str) -> None:
    """Raise ``SchemaMismatchError`` listing any expected columns that are missing or have a different type."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(expected_ddl)
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")
