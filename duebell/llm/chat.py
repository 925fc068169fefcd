"""Reconstruct conversations from chat logs and render them for training, using only built-in expressions.

A log has one row per event: ``(conv_id, turn, seq, kind, role, text)``. Within a turn, events apply in ``seq`` order:

- ``message`` starts a new message;
- ``delta`` appends its text to the latest message;
- ``edit`` and ``regenerate`` overwrite that message's text, which later deltas may extend;
- ``delete`` removes that message, unless a later edit or regeneration restores it.

A message is rendered as ``### role:``, a newline, its text, ``</turn>`` and a newline. Delimiters inside
roles and texts are escaped, so message content cannot inject another turn.

Conversations are processed in *parts* of consecutive turns, so a very long one is distributed across many tasks.
Each part has a bounded number of messages, even if they all have the same turn or a null turn. Such messages are
sorted in a single task, since each event may depend on the previous one, but are never all held in memory at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    floor,
    length,
    lit,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from duebell.operators.joins import lookup_join
from duebell.session import materialize

TURNS_PER_PART = 128
TRAINED_ROLE = "assistant"
EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")

TURN_START, ROLE_END, TURN_END = "### ", ":\n", "</turn>\n"
# (literal, escape sequence) pairs, applied in order. Escaped text contains no delimiters or bare backslashes.
TEXT_ESCAPES = (("\\", r"\b"), ("###", r"\h"), ("</turn>", r"\e"))
ROLE_ESCAPES = (*TEXT_ESCAPES, ("\n", r"\n"))


def escape(text: Column, escapes: tuple = TEXT_ESCAPES) -> Column:
    """Escape chat template delimiters in ``text``."""
    for literal, escaped in escapes:
        text = replace(text, lit(literal), lit(escaped))
    return text


def unescape(text: Column, escapes: tuple = TEXT_ESCAPES) -> Column:
    """Reverse ``escape`` to restore the original text."""
    for literal, escaped in reversed(escapes):
        text = replace(text, lit(escaped), lit(literal))
    return text


def turns_to_event_log(turns: DataFrame) -> DataFrame:
    """Convert a finished transcript ``(conv_id, turn, role, text)`` to an event log with one message per row."""
    return turns.select(
        "conv_id",
        "turn",
        lit(0).alias("seq"),
        lit("message").alias("kind"),
        "role",
        "text",
    )


def _part_number(turns_per_part: int) -> Column:
    """Return the part number for a turn. Null turns form the last part."""
    return expr(f"coalesce(turn DIV {turns_per_part:d}, {(1 << 63) - 1})")


def _collect_ordered(value_col: str, *order_cols: str) -> Column:
    return sort_array(collect_list(struct(*order_cols, value_col)))[value_col]


def resolve_messages(
    event_log: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    redelivered: bool = False,
) -> DataFrame:
    """Replay events into final messages ``(conv_id, part, turn, number, role, text)``, numbered within each turn.

    Null texts and roles become empty strings, and a null ``conv_id`` is treated as a regular conversation. A null
    turn or ``seq`` sorts last. Ties are broken by kind (in ``EVENT_KINDS`` order), role and text. Unknown event kinds
    are ignored, and events before a turn's first ``message`` form a separate message. Duplicate events are applied
    again; set ``redelivered`` to deduplicate logs from a queue with at-least-once delivery.
    """
    events = (
        event_log.where(col("kind").isin(*EVENT_KINDS))
        .select(
            "conv_id",
            _part_number(turns_per_part).alias("part"),
            "turn",
            "seq",
            "kind",
            *(
                coalesce(col(name).cast("string"), lit("")).alias(name)
                for name in ("role", "text")
            ),
        )
        .repartition("conv_id", "part")
    )
    if redelivered:
        events = events.distinct()
    sort_keys = (
        asc_nulls_last("seq"),
        array_position(lit(list(EVENT_KINDS)), col("kind")),
        "role",
        "text",
    )
    window = (
        Window.partitionBy("conv_id", "part", "turn")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered_events = events.withColumns(
        {
            "event": count("*").over(window),
            "number": count_if(col("kind") == "message").over(window),
            "draft": count_if(col("kind") != "delta").over(window),
        }
    )
    message_key = "conv_id", "part", "turn", "number"
    revisions = numbered_events.groupBy(*message_key, "draft").agg(
        array_join(_collect_ordered("text", "event"), "").alias("text"),
        expr("min_by(role, if(role != '', event, NULL)) AS role"),
        expr("bool_or(kind = 'delete') AS deleted"),
    )
    latest_revisions = revisions.groupBy(*message_key).agg(
        expr("coalesce(min_by(role, if(role IS NOT NULL, draft, NULL)), '') AS role"),
        expr("max_by(text, draft) AS text"),
        expr("max_by(deleted, draft) AS deleted"),
    )
    return latest_revisions.where("NOT deleted").drop("deleted")


def render_parts(
    messages: DataFrame, messages_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render resolved messages as ``(conv_id, part, formatted, loss_spans)``.

    ``part`` identifies a range of ``turns`` and, if that range has too many messages, a ``section`` within it.
    Loss spans are zero-based ``(start, length)`` pairs in code points, covering exactly the escaped assistant texts.
    """
    header = concat(lit(TURN_START), escape(col("role"), ROLE_ESCAPES), lit(ROLE_END))
    rendered = messages.withColumns({"header": header, "text": escape(col("text"))})
    rendered = rendered.withColumn("rendered", concat("header", "text", lit(TURN_END)))
    window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("turn", "number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rendered = rendered.withColumns(
        {
            "offset": coalesce(F.sum(length("rendered")).over(window), lit(0)),
            "section": floor(count("*").over(window) / messages_per_part),
        }
    )
    span = expr("struct(offset + length(header) AS start, length(text) AS length)")
    parts = rendered.groupBy("conv_id", "part", "section").agg(
        array_join(_collect_ordered("rendered", "offset"), "").alias("formatted"),
        sort_array(collect_list(when(col("role") == TRAINED_ROLE, span))).alias(
            "spans"
        ),
        F.min("offset").alias("first"),
    )
    spans = "transform(spans, span -> struct(int(span.start - first) AS start, span.length AS length)) AS loss_spans"
    return parts.selectExpr(
        "conv_id", "struct(part AS turns, section) AS part", "formatted", spans
    )


def format_chats(
    event_log: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    redelivered: bool = False,
) -> DataFrame:
    """Render every conversation in an event log with a single shuffle. Parts concatenate in ``part`` order.

    Conversations with no final messages are omitted. See ``resolve_messages`` for nulls, ties and duplicates.
    Texts are never truncated, extra columns are ignored, and an empty log returns no rows.
    """
    return render_parts(
        resolve_messages(event_log, turns_per_part, redelivered), turns_per_part
    )


def read_turns(formatted: Column) -> Column:
    """Parse a rendered part into an array of ``(role, text)`` turns."""

    def parse_turn(turn: Column) -> Column:
        fields = split(substr(turn, lit(len(TURN_START) + 1)), ROLE_END, 2)
        return struct(
            unescape(fields[0], ROLE_ESCAPES).alias("role"),
            unescape(fields[1]).alias("text"),
        )

    return transform(
        F.filter(split(formatted, TURN_END), lambda turn: turn != ""), parse_turn
    )


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape all text covered by a rendered part's loss mask."""
    return array_join(
        transform(
            loss_spans,
            lambda span: unescape(substr(formatted, span.start + 1, span.length)),
        ),
        "",
    )


def format_whole_chats(
    event_log: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return ``(conv_id, parts)`` with each conversation's rendered parts in one ordered array.

    Use this when a conversation must be a single value, which limits it to 2 GB. Only conversations
    that may span multiple parts are shuffled again.
    """
    events = event_log.select(
        struct("conv_id").alias("key"), "conv_id", "turn", "seq", "kind", "role", "text"
    )
    part_number = _part_number(turns_per_part)
    may_be_multipart = (F.min(part_number) < F.max(part_number)) | (
        count("*") > turns_per_part
    )
    multipart_keys = (
        events.groupBy("key").agg(may_be_multipart.alias("several")).where("several")
    )
    multipart_keys = materialize(multipart_keys.select("key"), "long-conversations")
    short_chats = format_chats(
        lookup_join(events, multipart_keys, "key", "left_anti"), turns_per_part
    )
    long_chats = format_chats(
        lookup_join(events, multipart_keys, "key", "left_semi"), turns_per_part
    )
    part = struct("part", "formatted", "loss_spans")
    return short_chats.select("conv_id", array(part).alias("parts")).union(
        long_chats.groupBy("conv_id").agg(sort_array(collect_list(part)))
    )
