"""Tests for resolving chat event logs and round-tripping the chat template. All chat turns are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, regexp_count, size

from duebell.llm import queries
from duebell.llm.chat import turns_to_event_log, resolve_messages, format_chats
from duebell.llm.corpus import read_table
from duebell.llm.queries_sql import CHAT_DIGESTS_SQL
from tests.llm.corpora import (
    documents,
    fail_first_task_attempt,
    sort_rows,
    generate_text,
    run_sql,
)
from tests.support import assert_results_equal, data_dir, to_sorted_tuples

EVENT_LOG_SCHEMA = (
    "conv_id bigint, turn bigint, seq int, kind string, role string, text string"
)
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    "\\",
    "b",
    "h",
    "e",
    "n",
    "#",
    "##",
    "### ",
    "</turn>",
    "</tu",
    "rn>",
    "\n",
    ":\n",
    "assistant",
    "😀",
    "$1",
]


def test_events_are_applied_in_sequence_regardless_of_row_order(spark):
    events = [
        (0, 1, "message", "user", "Hi"),
        (0, 9, "edit", None, "Hello"),
        (1, 2, "message", "assistant", None),
        (1, 3, "delta", None, "Wrong"),
        (1, 10, "regenerate", None, ""),
        (1, 11, "delta", None, "Go"),
        (1, 12, "delta", None, "od"),
        (1, 13, "typing", None, "ignored"),
        (1, 14, None, None, "ignored"),
        (1, None, "delta", None, "!"),
        (2, 15, "message", "user", "withdrawn"),
        (2, 16, "delete", None, None),
        (2, 17, "delta", None, "still withdrawn"),
        (3, 18, "message", "user", "first try"),
        (3, 19, "delete", None, None),
        (3, 20, "edit", None, "restored"),
        (4, 21, "delta", "assistant", "never opened"),
        (5, 22, "delta", None, " tied"),
        (5, 22, "message", None, "no role,"),
    ]
    event_log = documents(
        spark, [(1, *event) for event in reversed(events)], EVENT_LOG_SCHEMA
    )
    assert to_sorted_tuples(
        resolve_messages(event_log, turns_per_part=2).select("turn", "role", "text")
    ) == [
        (0, "user", "Hello"),
        (1, "assistant", "Good!"),
        (3, "user", "restored"),
        (4, "assistant", "never opened"),
        (5, "", "no role, tied"),
    ]


def generate_message_events(rng, role, text):
    """Generate ``(kind, role, text)`` events that resolve to one message after overwritten or deleted drafts."""
    events = [("message", role, "draft"), ("delta", None, " of another text")]
    events += rng.choices(
        [("delete", None, None), ("edit", None, "not this"), ("delta", None, "!")], k=2
    )
    events.append((rng.choice(["edit", "regenerate"]), None, text[:3]))
    return events + [
        ("delta", None, text[start : start + 40]) for start in range(3, len(text), 40)
    ]


def test_event_log_with_redeliveries_matches_transcript_in_one_shuffle(spark, capsys):
    turns, rng, event_log = (
        read_table(spark, data_dir("sf0.001"), "conversations"),
        random.Random(2),
        [],
    )
    for conv_id, turn, role, text in to_sorted_tuples(turns):
        events = generate_message_events(rng, role, text or "")
        event_log += [
            (conv_id, turn, seq, *event)
            for seq, event in enumerate(events, len(event_log))
        ]
    event_log = documents(
        spark, rng.sample(event_log, len(event_log)) + event_log[::3], EVENT_LOG_SCHEMA
    )
    expected = to_sorted_tuples(format_chats(turns_to_event_log(turns)))
    parts = format_chats(event_log, redelivered=True)
    parts.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert (
        to_sorted_tuples(parts) == expected != to_sorted_tuples(format_chats(event_log))
    )


def test_formats_text_and_computes_loss_spans(spark):
    turns = [
        (1, 0, "user", "é😀"),
        (1, 1, "assistant", r"\### a </turn>"),
        (1, 2, "assistant", None),
    ]
    ((_, _, formatted, spans),) = format_chats(
        turns_to_event_log(documents(spark, turns, TURNS_SCHEMA))
    ).collect()
    assert (
        formatted
        == "### user:\né😀</turn>\n### assistant:\n\\b\\h a \\e</turn>\n### assistant:\n</turn>\n"
    )
    assert [formatted[start : start + length] for start, length in spans] == [
        r"\b\h a \e",
        "",
    ]


def generate_adversarial_turns():
    rng = random.Random(1)

    def random_text():
        return (
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(8)))
            if rng.random() < 0.9
            else None
        )

    def random_role():
        return rng.choice(["user", "assistant", "assistant", random_text()])

    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(-1, 6)]),
            random_role(),
            random_text(),
        )
        for _ in range(900)
    ]
    long_conversation = [
        (-1, turn, random_role(), random_text()) for turn in range(-300, 700)
    ]
    return (
        rows
        + rows[:30]
        + long_conversation
        + [(-2, 0, "assistant", generate_text(1, 100_000))]
    )


@pytest.mark.parametrize("table", ["hostile", "sample", "empty"])
def test_turns_and_loss_text_round_trip(spark, table):
    if table == "sample":
        turns = read_table(spark, data_dir("sf0.01"), "conversations")
    else:
        turns = documents(
            spark,
            generate_adversarial_turns() if table == "hostile" else [],
            TURNS_SCHEMA,
        )
    assert_results_equal(
        queries.build_chat_report(turns).drop("formatted_chars"),
        run_sql(CHAT_DIGESTS_SQL, conversations=turns),
    )


def test_long_conversation_is_split_with_one_shuffle_and_no_python_udfs(spark, capsys):
    turns = spark.range(5000).selectExpr(
        "id % 1 AS conv_id", "id AS turn", "'assistant' AS role", "'ok' AS text"
    )
    parts = format_chats(turns_to_event_log(turns))
    parts.explain()
    assert re.findall("Exchange|Python|Arrow|Pandas", capsys.readouterr().out) == [
        "Exchange"
    ]
    assert to_sorted_tuples(parts.agg(count("*"), F.max(size("loss_spans")))) == [
        (40, 128)
    ]


def compute_expected_report(rows):
    def escape(text):
        return text.replace("\\", r"\b").replace("###", r"\h").replace("</turn>", r"\e")

    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        turns = [turn[2:] for turn in sorted(turns)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        formatted = (
            f"### {escape(role).replace('\n', r'\n')}:\n{escape(text)}</turn>\n"
            for role, text in turns
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1], sum(
            map(len, formatted)
        )


def test_skewed_null_or_tied_turns_produce_bounded_parts_with_task_retries(spark):
    rows = [
        (-3 - n % 2, [None, 5][n % 2], ["user", "assistant"][n % 3 > 0], f"é### {n}")
        for n in range(200_000)
    ]
    turns = documents(spark, rows + generate_adversarial_turns(), TURNS_SCHEMA)
    assert to_sorted_tuples(
        queries.build_chat_report(fail_first_task_attempt(turns))
    ) == sort_rows(compute_expected_report(rows + generate_adversarial_turns()))
    assert to_sorted_tuples(
        format_chats(turns_to_event_log(turns)).agg(
            F.max(regexp_count("formatted", lit("</turn>")))
        )
    ) == [(128,)]
