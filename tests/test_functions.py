"""Test column expressions against hand-computed values and plain Python reference implementations."""

import csv
import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from duebell import Clock
from duebell.functions import contacts, text, times
from duebell.session import create_small_dataframe
from tests.support import at

EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*'01a |"\\\r\n\v-Té😀', "2024-01-15"]), max_size=14
).map("".join)


@pytest.fixture(scope="module")
def evaluate(spark):
    def apply(column_fn, values, data_type="string"):
        df = create_small_dataframe(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()

    return apply


def test_normalize_phone_and_strip_phone(evaluate):
    # Fictitious phone numbers.
    cases = {
        "(203) 555-0100": ("2035550100", "2035550100"),
        "1-203-555-0100": ("2035550100", "12035550100"),
        "+1 203.555.0100": ("2035550100", "+1203.555.0100"),
        "1203555010": ("1203555010", "1203555010"),
        "555-0100": ("5550100", "5550100"),
        "+44 207 946 0100": ("442079460100", "+442079460100"),
        "none": ("", "none"),
        None: (None, None),
    }
    cleaned = zip(
        evaluate(contacts.normalize_phone, cases), evaluate(contacts.strip_phone, cases)
    )
    assert dict(zip(cases, cleaned)) == cases


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("0111 -+x", max_size=16), min_size=50, max_size=100))
def test_normalize_phone_is_idempotent(evaluate, numbers):
    normalized = evaluate(contacts.normalize_phone, numbers)
    assert evaluate(contacts.normalize_phone, normalized) == normalized


def test_mentions_channel_matches_substring_ignoring_ascii_case(evaluate):
    cases = {
        "email:SMS": True,
        "nosms": True,
        "s m s": False,
        "ſmſ": False,
        "": False,
        None: None,
    }
    assert evaluate(contacts.mentions_channel, cases) == list(cases.values())


def test_recipient_list_preserves_order_and_case(evaluate):
    cases = {
        "b ,a,\tb,B": ["b", "a", "B"],
        "a,, ,": ["a"],
        ",,a": ["", "a"],
        " a ": [" a "],
        "": [],
        None: [],
    }
    assert evaluate(contacts.recipient_list, cases) == list(cases.values())


def test_delimited_field_matches_vendor_format(evaluate):
    cases = {
        None: "",
        "a\r\n\nb": "a b",
        "a|b": '"a\\|b"',
        'say "hi"': '"say ""hi"""',
        " padded ": " padded ",
        "back\\slash\ttab": "back\\slash\ttab",
        "2024-01-15 11:00:00+00": "2024-01-15",
        "1999-12-31\nparty | book": "1999-12-31",
        "1999-12-31-book": "1999-12-31-book",
    }
    assert evaluate(text.delimited_field, cases) == list(cases.values())
    assert evaluate(
        lambda value: text.delimited_field(value, cut_dates=False), ["1999-12-31 a"]
    ) == ["1999-12-31 a"]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=50, max_size=100))
def test_sanitized_fields_round_trip_through_csv_reader(evaluate, values):
    def sanitize(value):
        line = " ".join(re.split("[\r\n]+", value))
        return (
            line[:10] if re.match(r"\d{4}-\d\d-\d\d[T\s]", line, re.ASCII) else line
        ).replace("|", "\\|")

    (fields,) = csv.reader(
        ["|".join(evaluate(text.delimited_field, values))], delimiter="|"
    )
    assert fields == [sanitize(value) for value in values]


def test_elapsed_hours_do_not_wrap(evaluate):
    cases = {
        0: "00:00:00",
        90061: "25:01:01",
        360000: "100:00:00",
        -1: None,
        None: None,
    }
    assert evaluate(times.elapsed_hms, cases, "bigint") == list(cases.values())


def test_mail_date_is_utc_even_in_session_timezone_dst_gap(evaluate):
    timestamps = [
        at("2024-01-05 09:07:03.9"),
        at("2023-09-24 03:00"),
        at("1969-12-31 23:59:59.5"),
    ]
    assert evaluate(times.mail_date, timestamps, "timestamp") == [
        "Fri, 05 Jan 2024 09:07:03 -0000",
        "Sun, 24 Sep 2023 03:00:00 -0000",
        "Wed, 31 Dec 1969 23:59:59 -0000",
    ]


def test_local_date_and_hour_start_use_given_timezone(evaluate):
    timestamps = [
        at("2023-11-05 03:59:59"),
        at("2023-11-05 04:00"),
        at("2023-11-06 04:59:59"),
    ]
    days = evaluate(
        lambda ts: times.local_date(ts, "America/New_York"), timestamps, "timestamp"
    )
    assert days == [date(2023, 11, 4), date(2023, 11, 5), date(2023, 11, 5)]
    hours = evaluate(
        lambda ts: times.hour_start(ts, "Asia/Kolkata"), timestamps[:1], "timestamp"
    )
    assert hours == [at("2023-11-05 03:30")]


def test_clock_counts_calendar_days_across_dst_transition():
    clock = Clock.at("2023-11-03 11:00", "America/New_York")
    assert clock.now == at("2023-11-03 15:00")
    assert (clock.midnight(4) - clock.midnight()).total_seconds() == 97 * 3600
    with pytest.raises(ValueError):
        Clock(clock.now.replace(tzinfo=None))
