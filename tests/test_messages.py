"""Test queries that read catalogue XML against a row-by-row reference implementation using a different parser."""

import re
from collections import Counter
from email import message_from_string
from email.utils import format_datetime
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest

from duebell.plans import catalog, messages, messages_sql
from duebell.settings import Gateway
from duebell.streaming.requests import message_outbox_stream
from tests.library import Library, marc
from tests.support import run_sql, to_sorted_tuples

parametrize_tables = pytest.mark.parametrize("tables", ["sample", "awkward"])


def text_of(node):
    if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
        return node.data
    return "".join(map(text_of, node.childNodes))


def parse_marc(xml):
    if xml is None:
        return "missing", "", ""
    try:
        elements = minidom.parseString(xml).documentElement.getElementsByTagName("*")
    except ExpatError:
        return "malformed", "", ""
    subfields = [
        (e.parentNode.getAttribute("tag"), e.getAttribute("code"), text_of(e))
        for e in elements
    ]
    title = "".join(
        text for tag, code, text in subfields if tag == "245" and code in ("a", "b")
    )
    return (
        "ok",
        title,
        next(
            (text for tag, code, text in subfields if (tag, code) == ("100", "a")), ""
        ),
    )


def compute_expected_call_number_messages(folder):
    requests = run_sql(
        folder,
        """SELECT DISTINCT e.event_id, timezone('UTC', e.event_time) AS asked_at, e.sms_notify, n.label, o.name, r.marc,
                  (SELECT list(location ORDER BY location) FROM item_copy c WHERE c.call_number = n.id) AS locations
           FROM trigger_event e JOIN call_number n ON n.id = e.call_number LEFT JOIN org_unit o ON o.id = n.owning_lib
           LEFT JOIN record_entry r ON r.id = n.record WHERE e.kind = 'call_number' ORDER BY e.event_id""",
    )
    for request in requests.to_pylist():
        _, title, author = parse_marc(request["marc"])
        ((location, _),) = Counter(request["locations"] or [""]).most_common(1)
        body = f"Call Number: {request['label']}\nLocation: {location}\nLibrary: {request['name'] or ''}"
        body += (title and f"\nTitle: {title}") + (author and f"\nAuthor: {author}")
        phone = "".join(
            char for char in request["sms_notify"] or "" if char not in "-() \t\n\v\f\r"
        )
        yield request["event_id"], format_datetime(
            request["asked_at"]
        ), f"CALLNO+{phone}", body


@parametrize_tables
def test_marc_title_author_matches_reference(spark, folders, tables):
    records = to_sorted_tuples(
        run_sql(folders[tables], "SELECT id, marc FROM record_entry")
    )
    assert to_sorted_tuples(catalog.marc_title_author(spark, folders[tables])) == [
        (key, *parse_marc(xml)) for key, xml in records
    ]


@parametrize_tables
def test_detects_title_source_mismatches(spark, folders, tables):
    def normalize_title(title):
        return [
            c.lower() if c.isascii() else c
            for c in title
            if c.isalnum() or not c.isascii()
        ]

    records = to_sorted_tuples(
        run_sql(
            folders[tables], "SELECT id, simple_record.title, marc FROM record_entry"
        )
    )
    title_rows = [
        (key, title, parse_marc(xml)[1])
        for key, title, xml in records
        if title is not None and parse_marc(xml)[0] == "ok"
    ]
    expected = [
        row for row in title_rows if normalize_title(row[1]) != normalize_title(row[2])
    ]
    assert (
        expected
        and to_sorted_tuples(catalog.title_source_mismatches(spark, folders[tables]))
        == expected
    )


@parametrize_tables
def test_call_number_messages_match_reference(spark, folders, tables):
    messages_df = messages.call_number_messages(spark, folders[tables])
    expected = list(compute_expected_call_number_messages(folders[tables]))
    assert (
        to_sorted_tuples(
            messages_df.select("event_id", "date_header", "subject", "body")
        )
        == expected
    )


@parametrize_tables
def test_outbox_stream_queues_expected_messages_and_rejects_unmatched_requests(
    spark, folders, tables
):
    folder = folders[tables]
    confirmations = run_sql(
        folder,
        f"SELECT event_id, subject, body FROM ({messages_sql.CONFIRMATION_MESSAGES_SQL})",
    )
    queued = {
        row[0]: ("queued", *row[-2:])
        for row in (
            *to_sorted_tuples(confirmations),
            *compute_expected_call_number_messages(folder),
        )
    }
    requests_sql = "SELECT DISTINCT event_id, kind FROM trigger_event WHERE kind IN ('test_sms', 'call_number')"
    rejected = ("rejected", None, None)
    expected = [
        (event_id, kind, *queued.get(event_id, rejected))
        for event_id, kind in to_sorted_tuples(run_sql(folder, requests_sql))
    ]
    assert to_sorted_tuples(message_outbox_stream(spark, folder)) == expected


def test_outbox_email_uses_configured_gateway_addresses(spark, tmp_path):
    library = Library()
    call_number_id = library.call_number(marc=marc("Tea &amp; Biscuits", "Doe, J."))
    for location in ("Stacks", "Annex", "Stacks", "Annex"):
        library.copy(call_number=call_number_id, location=location)
    # Fictitious phone number with a newline that must not cause header injection.
    library.event(
        "call_number",
        "2024-01-05 09:07:03",
        call_number=call_number_id,
        sms_notify="+1 (203)\n555-0100",
    )
    # Fictitious email addresses.
    gateway = Gateway("to@x.example", "from@x.example", "copy@x.example")
    messages.call_number_messages(
        spark, library.tables(spark), gateway=gateway, outbox_dir=tmp_path
    )
    ((raw_message,),) = to_sorted_tuples(
        messages.gateway_outbox(spark, tmp_path).waiting().select("mail")
    )
    message = message_from_string(raw_message)
    assert message.items() == [
        ("To", "to@x.example"),
        ("Bcc", "copy@x.example"),
        ("From", "from@x.example"),
        ("Date", "Fri, 05 Jan 2024 09:07:03 -0000"),
        ("Subject", "CALLNO++12035550100"),
        ("Auto-Submitted", "auto-generated"),
    ]
    assert re.findall("(?m)^(.*): (.*)$", message.get_payload()) == [
        ("Call Number", "FIC ABC"),
        ("Location", "Annex"),
        ("Library", "Elm Library"),
        ("Title", "Tea & Biscuits"),
        ("Author", "Doe, J."),
    ]


def test_confirmation_messages_match_expected_rows(spark):
    library = Library()
    # Fictitious phone numbers.
    patron_ids = library.patron(
        mobile="+1 (203)\t555-01.00", deleted=True
    ), library.patron(mobile=None, home_ou=99)
    for event_id, patron_id in enumerate([*patron_ids, 1, None]):
        library.event(
            "test_sms", "2024-01-05 09:07:03", event_id=event_id, usr=patron_id
        )
    library.rows["trigger_event"] *= 2
    headers = (
        "gateway@sms.example",
        "",
        "notices@library.example",
        "Fri, 05 Jan 2024 09:07:03 -0000",
    )
    body_prefix = "This is a test confirming your mobile number for"
    assert to_sorted_tuples(
        messages.confirmation_messages(spark, library.tables(spark))
    ) == [
        (
            0,
            *headers,
            "EGTEST++120355501.00",
            "auto-generated",
            f"{body_prefix} Elm Library is correct.",
        ),
        (1, *headers, "EGTEST+", "auto-generated", f"{body_prefix}  is correct."),
    ]


def test_xml_parser_blocks_xxe_and_entity_expansion_attacks(spark, tmp_path):
    # Synthetic attack payloads: an external entity (XXE) and a billion laughs expansion.
    (tmp_path / "private.txt").write_text("private")
    xxe_xml = f'<!DOCTYPE record [<!ENTITY e SYSTEM "file://{tmp_path}/private.txt">]>{marc("&e;")}'
    entities = "".join(f'<!ENTITY e{n + 1} "{f"&e{n};" * 10}">' for n in range(10))
    expansion_xml = f'<!DOCTYPE record [<!ENTITY e0 "ha">{entities}]>{marc("&e10;")}'
    library = Library()
    for xml in (xxe_xml, expansion_xml):
        library.add("record_entry", marc=xml)
    parsed_df = catalog.marc_title_author(spark, library.tables(spark))
    assert [row[1:] for row in to_sorted_tuples(parsed_df)] == [
        ("ok", "", ""),
        ("malformed", "", ""),
    ]


def test_xml_parser_accepts_undeclared_namespace_prefix(spark):
    library = Library()
    record_id = library.add(
        "record_entry", marc='<m:r><m:f tag="245"><m:s code="a">Title</m:s></m:f></m:r>'
    )
    assert to_sorted_tuples(
        catalog.marc_title_author(spark, library.tables(spark))
    ) == [(record_id, "ok", "Title", "")]


def test_most_populous_location_handles_ties_and_no_copies(spark):
    library = Library()
    majority_id, tied_id, no_copies_id = (library.call_number() for _ in range(3))
    for call_number_id, locations in {
        majority_id: ["Attic", "Stacks", "Stacks"],
        tied_id: ["attic", "Stacks ", "Stacks"],
    }.items():
        for location in locations:
            library.copy(call_number=call_number_id, location=location)
    locations_df = catalog.most_populous_location(spark, library.tables(spark))
    assert to_sorted_tuples(locations_df) == [
        (majority_id, "Stacks", 2, 3),
        (tied_id, "Stacks", 1, 3),
        (no_copies_id, None, 0, 0),
    ]
