"""Find cliques within clusters of near-duplicates, in time linear in the cluster size.

Two rows that contain ``a`` and ``b`` of the ``n`` columns of a *pivot* set share at least ``a + b - n`` columns.
Multiplying each panel (a bounded batch of rows) by the pivot therefore gives a lower bound on every pairwise overlap,
and the rows that satisfy their half of the bound form a *clique*. Any pivot yields a valid clique; using the columns
present in most of the cluster yields the largest.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebell.llm.blocks import map_groups, unpack
from duebell.llm.sparse import SparseRows, count_overlaps
from duebell.operators.joins import distinct_keys, lookup_join


def _unpack_matrix(packed: pa.ChunkedArray) -> SparseRows:
    shingles, offsets = unpack(packed, "u8")
    return SparseRows(np.split(shingles, offsets[1:-1]))


def _compute_pivot(panel: pa.Table) -> pa.Table:
    """Return the matrix columns present in more than half of a panel's rows."""
    matrix = _unpack_matrix(panel["shingles"])
    majority_columns = matrix.columns[2 * matrix.counts > matrix.height]
    return pa.table(
        {"leader": panel["leader"][:1], "shingles": [majority_columns.tobytes()]}
    )


def _find_clique_members(panel: pa.Table, percent: int) -> pa.Table:
    """Return the panel's nodes that belong to the clique. The row with a null ``node`` is the pivot."""
    rows = panel.filter(panel["node"].is_valid())
    pivot = _unpack_matrix(panel.filter(panel["node"].is_null())["shingles"])
    overlaps = count_overlaps(_unpack_matrix(rows["shingles"]), pivot)[:, 0]
    is_member = (2 * overlaps - len(pivot.columns)) * (100 + percent) >= 2 * rows[
        "size"
    ].to_numpy() * percent
    return rows.select(["node"]).filter(is_member)


def clique_members(
    clusters: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return ``node`` IDs such that any two with the same leader have Jaccard similarity of at least ``percent``.

    ``clusters`` has ``(node, size, leader, panel)`` with bounded panel sizes.
    ``shingle_sets`` has ``(node, shingles)``.
    """
    rows = clusters.join(shingle_sets.select("node", "shingles"), "node")
    panels = distinct_keys(clusters, "leader", "panel")
    first_panels = rows.join(
        panels.groupBy("leader").agg(F.min("panel").alias("panel")),
        "panel",
        "left_semi",
    )
    pivots = map_groups(
        first_panels.select("leader", "shingles"),
        ["leader"],
        _compute_pivot,
        "leader bigint, shingles binary",
    )
    panel_pivots = lookup_join(panels, pivots, "leader", "inner").select(
        "panel", "shingles"
    )
    rows_with_pivots = rows.select("panel", "node", "size", "shingles").unionByName(
        panel_pivots, allowMissingColumns=True
    )
    return map_groups(
        rows_with_pivots,
        ["panel"],
        partial(_find_clique_members, percent=percent),
        "node bigint",
    )
