"""Skew-tolerant window calculations.

A plain window function processes each group in a single task. These functions give the same results while
distributing large groups across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    lit,
    spark_partition_id,
)

from duebell.session import checkpoint

BLOCK_ROWS = 4096


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    amount: Column,
    name: str,
) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each group, including the current row.

    ``order_by`` must be unique within a group, and the group keys and amount must be non-null. Rows are
    range-partitioned by group and sort order, and each partition is summed independently. A group that spans
    partitions is offset by its total from earlier ones. There is at most one offset per partition boundary.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by)
    # Range boundaries are sampled, so checkpoint to prevent a recomputation from choosing different ones.
    partitioned = checkpoint(
        partitioned.select(
            "*", spark_partition_id().alias("_range"), amount.alias("_amount")
        )
    )
    offset_window = (
        Window.partitionBy(*group_by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*group_by, "_range")
        .agg(F.sum("_amount").alias("_amount"))
        .select(
            *group_by, "_range", F.sum("_amount").over(offset_window).alias("_carry")
        )
        .where("_carry IS NOT NULL")
    )
    local_window = (
        Window.partitionBy(*group_by, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumn(name, F.sum("_amount").over(local_window))
        .join(offsets, [*group_by, "_range"], "left")
        .selectExpr(*df.columns, f"{name} + coalesce(_carry, 0) AS {name}")
    )


def with_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_total(df, group_by, order_by, lit(1), name)


def with_preceding(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
    lookback: int,
    name: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add an array of the ``value_col`` values from up to ``lookback`` preceding rows in the group.

    Groups are processed in overlapping blocks: the last ``lookback`` rows of each block are replicated into the next.
    """
    block_size = max(block_rows, lookback)
    block_ids = expr(
        f"explode(sequence(_position DIV {block_size}, (_position + {lookback}) DIV {block_size}))"
    )
    lookback_window = (
        Window.partitionBy(*group_by, "_block")
        .orderBy("_position")
        .rowsBetween(-lookback, -1)
    )
    return (
        with_row_number(df, group_by, order_by, "_position")
        .withColumn("_block", block_ids)
        .withColumn(name, collect_list(value_col).over(lookback_window))
        .where(f"_block = _position DIV {block_size}")
        .drop("_position", "_block")
    )


def exact_median(
    df: DataFrame, group_by: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Compute the median of ``value_col`` per group, ignoring nulls and averaging the middle two for even counts.

    Spark's built-in ``median`` holds all distinct values of a group in one task's memory.
    """
    counts = (
        df.where(isnotnull(value_col))
        .groupBy(*group_by, value_col)
        .agg(count("*").alias("_count"))
    )
    ranked = with_running_total(
        counts, group_by, [value_col], col("_count"), "_through"
    )
    sizes = ranked.groupBy(*group_by).agg(F.sum("_count").alias("_size"))
    middle_rows = ranked.join(sizes, list(group_by)).where(
        "2 * (_through - _count) <= _size AND _size <= 2 * _through"
    )
    return middle_rows.groupBy(*group_by).agg(avg(value_col).alias(name))
