"""Render patron-requested confirmation and call number messages for the vendor's email-to-SMS gateway."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    lit,
)

from duebell.functions.contacts import strip_phone
from duebell.functions.times import mail_date
from duebell.operators.catalog import (
    get_most_common_locations,
    parse_candidate_titles,
    select_call_numbers,
)
from duebell.operators.joins import distinct_keys, lookup_join, prefilter_by_keys
from duebell.operators.orgs import with_org_unit
from duebell.operators.patrons import MOBILE_SETTING, setting_values
from duebell.session import materialize
from duebell.settings import Gateway
from duebell.sources.tables import Tables

# The gateway's subject keywords and the confirmation message template.
CONFIRMATION_KEYWORD = "EGTEST"
CALL_NUMBER_KEYWORD = "CALLNO"
CONFIRMATION_TEXT = "This is a test confirming your mobile number for %s is correct."

# Maps email headers to their columns, in the order they are sent.
HEADERS = {
    "To": "to_address",
    "Bcc": "bcc",
    "From": "from_address",
    "Date": "date_header",
    "Subject": "subject",
    "Auto-Submitted": "auto_submitted",
}
REQUEST_COLUMNS = ("event_id", "kind", "event_time", "usr", "call_number", "sms_notify")
MESSAGE_SCHEMA = ", ".join(
    ["event_id bigint", *(f"{name} string" for name in (*HEADERS.values(), "body"))]
)


def message_requests(events: DataFrame, *kinds: str) -> DataFrame:
    """Return the deduplicated queued events of the given kinds, with the columns needed to render messages."""
    requests = events.where(col("kind").isin(*kinds)).select(*REQUEST_COLUMNS)
    # Both give the same result. Deduplicating by id keeps less streaming state; distinct() avoids a sort in batch.
    return (
        requests.dropDuplicates(["event_id"])
        if requests.isStreaming
        else requests.distinct()
    )


def _build_messages(
    requests: DataFrame, gateway: Gateway, keyword: str, phone_col: str, body: Column
) -> DataFrame:
    return requests.select(
        "event_id",
        lit(gateway.recipient).alias("to_address"),
        lit(gateway.bcc or "").alias("bcc"),
        lit(gateway.sender).alias("from_address"),
        mail_date("event_time").alias("date_header"),
        concat_ws("", lit(f"{keyword}+"), strip_phone(phone_col)).alias("subject"),
        lit("auto-generated").alias("auto_submitted"),
        body.alias("body"),
    )


def confirmation_texts(tables: Tables) -> DataFrame:
    """Return ``(usr, mobile, confirmation)`` for every patron, including non-subscribers."""
    mobile_numbers = setting_values(tables.usr_setting, MOBILE_SETTING, "mobile")
    patrons = tables.patron.selectExpr("id AS usr", "home_ou").join(
        mobile_numbers, "usr", "left"
    )
    text = format_string(CONFIRMATION_TEXT, coalesce("library_name", lit("")))
    return with_org_unit(patrons, "home_ou", tables.org_unit).select(
        "usr", "mobile", text.alias("confirmation")
    )


def render_confirmations(
    requests: DataFrame, texts: DataFrame, gateway: Gateway
) -> DataFrame:
    """Render a message for each request whose patron is in ``texts``, the output of ``confirmation_texts``."""
    matched = lookup_join(requests, texts, "usr", "inner")
    return _build_messages(
        matched, gateway, CONFIRMATION_KEYWORD, "mobile", col("confirmation")
    )


def shelf_directions(
    tables: Tables, requests: DataFrame | None = None, titles: DataFrame | None = None
) -> DataFrame:
    """Return ``(call_number, directions)``, the shelf location text for all call numbers or only the requested ones.

    ``titles`` provides the ``title`` and ``author`` per ``record_id``; if omitted, the relevant records are parsed.
    If ``requests`` is given, each table is prefiltered to them before it is shuffled. XML is never shuffled.
    """
    call_nums = select_call_numbers(tables.call_number)
    copies = tables.item_copy
    if requests is not None:
        call_nums = prefilter_by_keys(call_nums, requests, "call_number").join(
            distinct_keys(requests, "call_number"), "call_number"
        )
        call_nums = materialize(call_nums, "requested-call-numbers")
        copies = prefilter_by_keys(copies, call_nums, "call_number")
        titles = (
            titles
            if titles is None
            else prefilter_by_keys(titles, call_nums, "record_id")
        )
    titles = (
        parse_candidate_titles(tables.record_entry, call_nums)
        if titles is None
        else titles
    )
    joined = lookup_join(
        call_nums.join(get_most_common_locations(copies), "call_number", "left"),
        titles,
        "record_id",
    )
    lines = (
        "concat('Call Number: ', label)",
        "concat('Location: ', coalesce(location, ''))",
        "concat('Library: ', coalesce(library_name, ''))",
        "concat('Title: ', nullif(title, ''))",
        "concat('Author: ', nullif(author, ''))",
    )
    directions = concat_ws("\n", *map(expr, lines)).alias("directions")
    return with_org_unit(joined, "owning_lib", tables.org_unit).select(
        "call_number", directions
    )


def render_call_numbers(
    requests: DataFrame, directions: DataFrame, gateway: Gateway
) -> DataFrame:
    """Render a message for each request whose call number is in ``directions``, the output of ``shelf_directions``."""
    matched = lookup_join(requests, directions, "call_number", "inner")
    return _build_messages(
        matched, gateway, CALL_NUMBER_KEYWORD, "sms_notify", col("directions")
    )


def mail_text() -> Column:
    """Format a rendered message for a mail transport: the headers, a blank line and the body."""
    headers = [concat(lit(f"{header}: "), column) for header, column in HEADERS.items()]
    return concat_ws("\n", *headers, lit(""), "body")
