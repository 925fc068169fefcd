"""Transformations for holds: pickup status, candidate copies and version history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, struct, when

from duebell.clock import Clock
from duebell.functions.times import instant
from duebell.operators.joins import bloom_semi_join, lookup_join, prefilter_by_keys

# State columns recorded in each version of a hold.
VERSION_STATE = (
    "usr",
    "pickup_lib",
    "current_copy",
    "capture_time",
    "shelf_time",
    "shelf_expire_time",
    "fulfillment_time",
    "cancel_time",
)
REQUEST_DETAILS = ("usr", "requestor", "pickup_lib", "request_lib", "request_time")


def is_on_shelf(as_of: Column, until: Column | None = None) -> Column:
    """Check whether the pickup period includes ``as_of``, or any time from then to ``until`` if given."""
    return (col("shelf_time") <= (as_of if until is None else until)) & (
        col("shelf_expire_time") > as_of
    )


def is_awaiting_pickup() -> Column:
    """Check whether a copy has been captured and the hold is neither fulfilled nor cancelled."""
    return expr(
        "capture_time IS NOT NULL AND fulfillment_time IS NULL AND cancel_time IS NULL"
    )


def is_ready(as_of: Column, until: Column | None = None) -> Column:
    """Check whether the hold is awaiting pickup and its copy is on the shelf."""
    return is_awaiting_pickup() & is_on_shelf(as_of, until)


def not_ready_reason(as_of: Column) -> Column:
    """Return the first matching reason: ``picked_up``, ``cancelled``, ``expired`` or ``unshelved``; null if ready."""
    return (
        when(is_ready(as_of), None)
        .when(isnotnull("fulfillment_time"), "picked_up")
        .when(isnotnull("cancel_time"), "cancelled")
        .when(col("shelf_expire_time") <= as_of, "expired")
        .otherwise("unshelved")
    )


def ready_holds(holds: DataFrame, clock: Clock) -> DataFrame:
    """Return the holds that are ready for pickup at ``clock.now``."""
    return holds.where(is_ready(instant(clock.now)))


def active_holds(holds: DataFrame, clock: Clock) -> DataFrame:
    """Return the holds that still need a copy: not cancelled, fulfilled, frozen, paused or expired."""
    now = instant(clock.now)
    thaw_date = col("thaw_date")
    expire_time = col("expire_time")
    return holds.where(
        "cancel_time IS NULL AND fulfillment_time IS NULL AND frozen IS NOT TRUE"
    ).where(
        (thaw_date.isNull() | (thaw_date <= now))
        & (expire_time.isNull() | (expire_time > now))
    )


def holds_by_current_copy(holds: DataFrame) -> DataFrame:
    """Return ``(hold_id, copy_id)`` for the copy that each hold currently targets."""
    return holds.where("current_copy IS NOT NULL").selectExpr(
        "hold_id", "current_copy AS copy_id"
    )


def holds_by_copy_map(hold_copy_map: DataFrame) -> DataFrame:
    """Return ``(hold_id, copy_id)`` for every copy that could fill a hold."""
    return hold_copy_map.selectExpr("hold AS hold_id", "target_copy AS copy_id")


def candidate_holds(
    holds: DataFrame, hold_copy_map: DataFrame, copies: DataFrame | None = None
) -> DataFrame:
    """Return the distinct (hold, copy) pairs for ``holds``, with match source flags and request details.

    Pairs are filtered by ``copies`` if given, otherwise by ``holds``, and deduplicated on the two ids before
    the details are joined.
    """
    targeted = holds_by_current_copy(holds).selectExpr("*", "false AS mapped")
    pairs = targeted.union(holds_by_copy_map(hold_copy_map).selectExpr("*", "true"))
    if copies is None:
        pairs = bloom_semi_join(pairs, holds, "hold_id")
    else:
        pairs = lookup_join(
            prefilter_by_keys(pairs, copies, "copy_id"), copies, "copy_id", "left_semi"
        )
    source_flags = expr("bool_or(NOT mapped) AS by_current_copy"), expr(
        "bool_or(mapped) AS by_copy_map"
    )
    pairs = pairs.groupBy("hold_id", "copy_id").agg(*source_flags)
    return lookup_join(
        pairs, holds.select("hold_id", *REQUEST_DETAILS), "hold_id", "inner"
    )


def hold_versions(events: DataFrame) -> DataFrame:
    """Select the queued hold events, each of which records a hold's state after a change."""
    return events.where("kind = 'hold' AND hold_id IS NOT NULL").select(
        "hold_id", "event_time", "event_id", *VERSION_STATE
    )


def version_struct(*columns: Column | str) -> Column:
    """Build a struct that sorts by event time and id, so ``min`` and ``max`` return the first and last version."""
    return struct("event_time", "event_id", *columns)


def latest_versions(
    versions: DataFrame, clock: Clock | None = None, per: Sequence[str] = ()
) -> DataFrame:
    """Return the latest version for each hold and any extra ``per`` columns, as of ``clock`` if given.

    Duplicate events do not affect the result.
    """
    if clock is not None:
        versions = versions.where(col("event_time") <= instant(clock.now))
    latest = F.max(version_struct(*VERSION_STATE)).alias("latest")
    return (
        versions.groupBy("hold_id", *per)
        .agg(latest)
        .select("hold_id", *per, "latest.*")
    )
