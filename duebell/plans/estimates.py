"""Approximate planning metrics computed with sketches, whose size is fixed regardless of data volume."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    hll_sketch_agg,
    percentile_approx,
)

from duebell.functions.times import local_month, seconds_between
from duebell.operators.catalog import select_call_numbers, with_item, with_title
from duebell.operators.joins import bloom_semi_join
from duebell.operators.patrons import join_subscribers
from duebell.session import materialize
from duebell.sources.tables import Source, open_tables

WAIT_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
MIN_SHARE = 0.00001


def approx_patron_reach(
    spark: SparkSession, source: Source, *, zone: str = "UTC", precision: int = 13
) -> DataFrame:
    """Estimate the distinct subscribers with loans due per library and month, with subtotals and a grand total.

    Each library and month gets a HyperLogLog sketch with 2 ** ``precision`` registers (about 1% error by
    default). Subtotals merge these sketches, so they need no second scan of the loans and no shuffle of patron ids.
    """
    tables = open_tables(spark, source)
    return (
        join_subscribers(tables.loans.where("due_date IS NOT NULL"), tables)
        .groupBy("circ_lib", local_month("due_date", zone).alias("due_month"))
        .agg(
            count("*").alias("loans"), hll_sketch_agg("usr", precision).alias("patrons")
        )
        .cube("circ_lib", "due_month")
        .agg(
            expr(
                "elt(int(grouping_id()) + 1, 'library_month', 'library', 'month', 'total') AS group_level"
            ),
            expr("sum(loans) AS loans"),
            expr(
                "least(hll_sketch_estimate(hll_union_agg(patrons)), sum(loans)) AS approx_patrons"
            ),
        )
        .select("group_level", "circ_lib", "due_month", "loans", "approx_patrons")
    )


def approx_pickup_wait_quantiles(
    spark: SparkSession, source: Source, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of shelf-to-pickup time for each library's holds."""
    fulfilled_holds = open_tables(spark, source).holds.where(
        "fulfillment_time >= shelf_time"
    )
    wait_seconds = seconds_between("shelf_time", "fulfillment_time")
    quantiles = percentile_approx(
        wait_seconds, list(WAIT_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        fulfilled_holds.groupBy("pickup_lib")
        .agg(count("*").alias("pickups"), quantiles.alias("waits"))
        .selectExpr(
            "pickup_lib",
            "pickups",
            *(f"waits[{i}] AS {name}" for i, name in enumerate(WAIT_QUANTILES)),
        )
    )


def approx_contended_records(
    spark: SparkSession,
    source: Source,
    *,
    share: float = 0.0005,
    counters: int = 65_536,
) -> DataFrame:
    """Find heavy-hitter titles with at least ``share`` of all hold-to-copy pairings, without counting every record.

    The first pass joins pairings to the catalogue and counts them in ``counters`` hash buckets keyed by record id.
    A bucket's count is an upper bound for each of its records, so only records in buckets that meet the threshold can
    qualify. The second pass counts pairings for those candidates only.
    """
    if share < MIN_SHARE:
        raise ValueError(f"share must be at least {MIN_SHARE}")
    tables = open_tables(spark, source)
    pairings = tables.hold_copy_map.selectExpr("target_copy AS copy_id")
    bucket = expr(f"pmod(xxhash64(record_id), {counters:d}) AS counter")
    observation = Observation()
    sketch = (
        with_item(pairings, tables)
        .groupBy(bucket)
        .count()
        .observe(observation, F.sum("count").alias("all"))
    )
    sketch = materialize(sketch, "counters")
    meets_threshold = col("count") >= math.ceil(
        Decimal(str(share)) * (observation.get["all"] or 0)
    )

    # At most 1 / share buckets can meet the threshold, which bounds the broadcast size.
    call_numbers = select_call_numbers(tables.call_number).select(
        "call_number", "record_id", bucket
    )
    call_numbers = call_numbers.join(
        broadcast(sketch.where(meets_threshold)), "counter", "left_semi"
    )
    copies = materialize(
        tables.item_copy.join(call_numbers, "call_number").selectExpr(
            "id AS copy_id", "record_id"
        ),
        "copies",
    )
    pairing_counts = (
        bloom_semi_join(pairings, copies, "copy_id")
        .join(copies, "copy_id")
        .groupBy("record_id")
        .count()
    )
    heavy_hitters = with_title(
        pairing_counts.where(meets_threshold), tables.record_entry
    )
    return heavy_hitters.selectExpr("record_id", "title", "count AS approx_pairings")
