"""Select patrons, their settings and penalties, and SMS subscribers."""

from __future__ import annotations

import copy
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit

from duebell.clock import Clock
from duebell.functions.contacts import mentions_channel
from duebell.functions.times import instant
from duebell.operators.joins import lookup_join, with_match_flag
from duebell.session import materialize
from duebell.sources.tables import Tables

# Names of the patron settings that hold the mobile number, the notice channels and the voice number.
MOBILE_SETTING = "opac.default_sms_notify"
CHANNEL_SETTING = "opac.hold_notify"
VOICE_SETTING = "opac.default_phone"

# Standing penalties that block renewals: too many overdue, checked-out, lost and long-overdue items.
BLOCKING_PENALTIES = (2, 3, 5, 35)


def non_deleted_patrons(patron: DataFrame) -> DataFrame:
    """Return patrons with ``deleted = false``, renaming ``id`` to ``usr`` and ``barcode`` to ``patron_barcode``."""
    return patron.where("deleted = false").withColumnsRenamed(
        {"id": "usr", "barcode": "patron_barcode"}
    )


def setting_values(
    usr_setting: DataFrame, setting_name: str, output_col: str
) -> DataFrame:
    """Return ``usr`` and the setting's value as ``output_col`` for the patrons who have the given setting."""
    return usr_setting.where(col("name") == setting_name).selectExpr(
        "usr", f"value AS {output_col}"
    )


def sms_opt_ins(usr_setting: DataFrame) -> DataFrame:
    """Return the ``usr`` of each patron with a mobile setting (of any value) and SMS among their notice channels."""
    is_mobile = col("name") == MOBILE_SETTING
    has_sms_channel = (col("name") == CHANNEL_SETTING) & mentions_channel("value")
    return (
        usr_setting.where(is_mobile | has_sms_channel)
        .groupBy("usr")
        .agg(
            bool_or(is_mobile).alias("has_mobile"),
            bool_or(~is_mobile).alias("chose_sms"),
        )
        .where("has_mobile AND chose_sms")
        .select("usr")
    )


def opted_in_patrons(tables: Tables) -> DataFrame:
    """Return the non-deleted patrons who opted in to SMS notices, with or without a card."""
    return non_deleted_patrons(tables.patron).join(
        sms_opt_ins(tables.usr_setting), "usr", "left_semi"
    )


def subscribers(tables: Tables) -> DataFrame:
    """Return the SMS subscribers: non-deleted, opted-in patrons with a card, which the vendor uses as their id."""
    if tables.stored_subscribers is not None:
        return tables.stored_subscribers
    cardholders = opted_in_patrons(tables).where("patron_barcode IS NOT NULL")
    return cardholders.select("usr", "patron_barcode", "home_ou", "locale")


def with_stored_subscribers(tables: Tables) -> Tables:
    """Return ``tables`` with the subscribers materialized, for reuse across multiple runs in a job.

    Bucketed tables are returned unchanged, since their subscribers can be computed without a shuffle.
    """
    if tables.stored_subscribers is None and not tables.bucketed:
        tables = copy.copy(tables)
        tables.stored_subscribers = materialize(subscribers(tables), "subscribers")
    return tables


def join_subscribers(df: DataFrame, tables: Tables, *columns: str) -> DataFrame:
    """Keep the rows whose ``usr`` is a subscriber and add the given patron columns."""
    return lookup_join(
        df,
        subscribers(tables).select("usr", *columns),
        "usr",
        "inner" if columns else "left_semi",
    )


def with_subscriber_flag(df: DataFrame, tables: Tables) -> DataFrame:
    """Add a ``subscriber`` flag, which is false for an unknown ``usr``."""
    return with_match_flag(df, subscribers(tables), "usr", "subscriber")


def standing_penalties(clock: Clock, codes: Sequence[int] | None = None) -> Column:
    """Filter a patron's ``penalties`` array to the active ones, optionally restricted to ``codes``."""

    def is_active(penalty: Column) -> Column:
        code = penalty["standing_penalty"]
        matches_code = code.isNotNull() if codes is None else code.isin(list(codes))
        return matches_code & coalesce(
            penalty["stop_date"] > instant(clock.now), lit(True)
        )

    return F.filter("penalties", is_active)


def penalized_patrons(
    patron: DataFrame, clock: Clock, codes: Sequence[int] = BLOCKING_PENALTIES
) -> DataFrame:
    """Return ``(usr, blocking)`` for patrons, including deleted ones, with an active penalty that blocks renewals."""
    blocking = standing_penalties(clock, codes).alias("blocking")
    return patron.select(col("id").alias("usr"), blocking).where("size(blocking) > 0")
