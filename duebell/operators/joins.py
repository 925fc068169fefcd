"""Skew-tolerant joins.

Only Bloom filters, whose size is fixed, get a broadcast hint. Spark broadcasts a table only if its size is under the
session's threshold, and otherwise shuffles both sides.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    expr,
    isnotnull,
    percentile_approx,
)
from pyspark.sql.types import IntegralType

from duebell.session import materialize

# A Bloom filter has at most 2 ** 20 64-bit words regardless of key count, unless overridden in the session config.
FILTER_WORD_BITS = 20
FILTER_SIZE_SETTING = "spark.duebell.filterWordBits"
FILTER_BITS_PER_KEY = 3
# Key count at which a filter's false positive rate approaches 50%.
FILTER_CAPACITY = 1 << 25
# Target keys per word for a partitioned filter, giving a false positive rate of about 4%.
KEYS_PER_WORD = 8
MAX_FILTERS = 64
# Maximum number of keys to inline in a pushed-down predicate.
MAX_LISTED_KEYS = 128


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, so that hot keys can be split across tasks.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle and
    nothing downstream relies on the join's partitioning. A plain join to per-patron totals meets neither
    condition, and would send all loans of an institutional borrower to one task. The join condition is
    therefore rewritten to an equivalent expression that no adjacent operator is partitioned by.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_{key}" for key in keys}
    conditions = [f"{key} = _{key}" for key in keys]
    mask = zlib.crc32(repr((lookup_df.columns, how)).encode())
    if isinstance(lookup_df.schema[keys[0]].dataType, IntegralType):
        conditions[0] = f"({keys[0]} ^ {mask}L) = (_{keys[0]} ^ {mask}L)"
    else:
        conditions.append(f"hash({keys[0]}, {mask}L) = hash(_{keys[0]}, {mask}L)")
    joined = df.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(" AND ".join(conditions)), how
    )
    return (
        joined
        if how in ("left_semi", "left_anti")
        else joined.drop(*key_aliases.values())
    )


def with_match_flag(
    df: DataFrame, lookup_df: DataFrame, on: str, flag_col: str
) -> DataFrame:
    """Add a non-null ``flag_col`` indicating whether the row's key is in ``lookup_df``, whose keys must be unique."""
    joined = lookup_join(df, lookup_df.selectExpr(on, f"true AS {flag_col}"), on)
    return joined.withColumn(flag_col, isnotnull(flag_col))


def distinct_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct keys in ``df``, for prefiltering a larger table before an expensive operation."""
    return df.select(*columns).distinct()


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose ``keys`` occur in ``keys_df``, plus some false positives, without shuffling ``df``.

    The keys are broadcast as a fixed-size Bloom filter. The false positive rate is under 1% at three
    million keys; far more keys only make the filter less selective.
    """
    return _join_bloom_filter(df, keys_df, keys, "left_semi")


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Return exactly the rows of ``df`` that ``bloom_semi_join`` filters out."""
    return _join_bloom_filter(df, keys_df, keys, "left_anti")


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Apply ``bloom_semi_join`` on an integer ``key``, using multiple filters if a single one would be saturated.

    The keys are split into up to ``MAX_FILTERS`` ranges with one filter each, and a task loads only the filter that
    it applies. Each range is a scan with its bounds pushed down, so a table sorted by the key is read once in total.
    If ``df`` is small enough to broadcast, it is returned unfiltered, since a filter would cost more than it saves.
    """
    if _estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold():
        return df
    capacity = KEYS_PER_WORD << _word_bits(df)
    # Distinct rows take at least one byte per column, so Spark's size estimate lets small tables skip the count.
    if _estimated_bytes(keys_df) <= capacity * len(keys_df.columns):
        return bloom_semi_join(df, keys_df, key)
    n_filters = min(
        math.ceil(keys_df.agg(approx_count_distinct(key)).first()[0] / capacity),
        MAX_FILTERS,
    )
    if n_filters < 2:
        return bloom_semi_join(df, keys_df, key)
    keys = materialize(distinct_keys(keys_df, key).orderBy(key), "wanted-keys")
    key_col = col(key)
    bounds = sorted(
        set(
            keys.agg(
                percentile_approx(key, [n / n_filters for n in range(1, n_filters)])
            ).first()[0]
        )
    )
    inner_predicates = (
        (key_col >= low) & (key_col < high) for low, high in pairwise(bounds)
    )
    predicates = key_col < bounds[0], *inner_predicates, key_col >= bounds[-1]
    return reduce(
        DataFrame.union,
        (bloom_semi_join(df.where(pred), keys.where(pred), key) for pred in predicates),
    )


def prefilter_sorted_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Like ``prefilter_by_keys`` for a table sorted by ``key``, but push down small key sets to skip Parquet pages."""
    key_rows = distinct_keys(keys_df, key).dropna().take(MAX_LISTED_KEYS + 1)
    if len(key_rows) > MAX_LISTED_KEYS:
        return prefilter_by_keys(df, keys_df, key)
    # Use OR because a long IN list is pushed down to Parquet only as a min/max range.
    return df.where(
        " OR ".join(f"{key} = {value}L" for (value,) in key_rows) or "false"
    )


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _word_bits(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(FILTER_SIZE_SETTING, str(FILTER_WORD_BITS)))


def _join_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    keys_df = keys_df.select(
        *(col(key).try_cast(df.schema[key].dataType).alias(key) for key in keys)
    )
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"shiftrightunsigned({key_hash}, {64 - _word_bits(df)})"
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))"
        for n in range(FILTER_BITS_PER_KEY)
    )
    bloom_filter = keys_df.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bits}) AS _bits")
    )
    return df.join(
        broadcast(bloom_filter),
        expr(f"{word_index} = _word AND (({bits}) & ~_bits) = 0"),
        how,
    )
