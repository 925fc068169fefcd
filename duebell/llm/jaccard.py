"""Exact Jaccard similarity self-join on word shingles, using a blocked product of the incidence matrix and its transpose.

Shingles unique to one document never contribute to an intersection, so equal-sized documents that differ only in such
shingles collapse into one row. This deduplicates both exact copies and templated pages. Rows are partitioned into
bounded-size *panels* that keep similar rows together, and the product of two panels is a *tile*. Most tiles contain no
matches and are pruned by prefix and length filtering: a row is sent to a tile only if the other panel has a row that
shares one of its prefix columns and has a compatible size.

Each task computes the overlap counts for one tile and drops pairs below the minimum overlap for their sizes. It emits
only per-row link counts and a spanning forest, so no stage outputs the full list of pairs.

Near duplicates spanning many panels would need a tile for every pair of panels. To avoid this, their panels are first
multiplied by one pivot row, which proves that most form a clique (see ``cliques``). Tiles within a clique are skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, first, lit, min_by

from duebell.llm.blocks import Batches, blocks, map_batches, map_groups, unpack
from duebell.llm.cliques import clique_members
from duebell.llm.components import find_connected_components, stars
from duebell.llm.corpus import (
    DOCUMENT_KEY_SCHEMA,
    doc_id,
    deduplicate_by_key,
    build_join_key,
    text_bytes,
    text_hash,
)
from duebell.llm.incidence import (
    BLOCK_TEXT_BYTES,
    build_incidence_matrix,
    set_digest,
    shared_shingles,
)
from duebell.llm.sparse import SparseRows, count_overlaps
from duebell.operators.joins import (
    distinct_keys,
    bloom_semi_join,
    lookup_join,
    with_match_flag,
)
from duebell.session import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80
PANEL_ROWS = 512
# A row uses one extra panel slot per this many shingles.
SHINGLES_PER_SLOT = 1024
NO_CLIQUE = -1
TILE_RESULT_SCHEMA = "node bigint, centre bigint, links bigint"


def _explode_prefixes(rows: DataFrame, percent: int) -> DataFrame:
    """Return one row per prefix ``column``, with ``reach``: the maximum size of a match sharing no earlier column."""
    entries = rows.selectExpr("*", "posexplode(prefix) AS (place, column)")
    return entries.withColumn(
        "reach", expr(f"(shared - place) * {100 + percent} DIV {percent} - size")
    )


def _with_leaders(rows: DataFrame) -> DataFrame:
    """Keep rows that share a prefix column with another row, and add ``leader``: the minimum node in those columns."""
    entries = rows.selectExpr("node", "explode(prefix) AS column")
    shared_columns = (
        entries.groupBy("column")
        .agg(F.min("node").alias("leader"), count("*").alias("rows"))
        .where("rows > 1")
    )
    leaders = (
        lookup_join(entries, shared_columns, "column", "inner")
        .groupBy("node")
        .agg(F.min("leader").alias("leader"))
    )
    return rows.join(leaders, "node")


def _extract_shared_shingles(
    texts: DataFrame, rows: DataFrame, extract_fn: Callable[[bytes, bytes], np.ndarray]
) -> DataFrame:
    """Return ``(node, core, shingles)``: the shingles each row shares with any other, with their digest as ``core``."""

    def extract_batches(batches: Batches) -> Batches:
        for block in blocks(batches):
            shingle_sets = list(
                map(
                    extract_fn,
                    block["text"].to_pylist(),
                    block["is_shared"].to_pylist(),
                )
            )
            serialized = [shingles.tobytes() for shingles in shingle_sets]
            yield pa.record_batch(
                {
                    "node": block["node"],
                    "core": list(map(set_digest, shingle_sets)),
                    "shingles": serialized,
                }
            )

    join_key = build_join_key(DOCUMENT_KEY_SCHEMA, "doc_id", "text_hash")
    candidate_texts = deduplicate_by_key(
        bloom_semi_join(texts, rows, "doc_id", "text_hash"), join_key
    )
    matched_texts = candidate_texts.join(
        rows.select(join_key, "node", "is_shared"), "key"
    ).select("node", "is_shared", "row.text")
    return map_batches(
        matched_texts, extract_batches, "node bigint, core binary, shingles binary"
    )


def _with_panels(rows: DataFrame, panel_rows: int) -> DataFrame:
    """Hash-partition each leader and clique group, adding its panel count (``panels``) and each row's ``panel``."""
    num_panels = expr(
        f"ceil(sum(1 + size / {SHINGLES_PER_SLOT}) / {panel_rows}) AS panels"
    )
    with_counts = lookup_join(
        rows, rows.groupBy("leader", "clique").agg(num_panels), ["leader", "clique"]
    )
    return with_counts.withColumn(
        "panel", expr("xxhash64(leader, clique, pmod(xxhash64(node), panels))")
    )


def _assign_cliques_and_panels(
    rows: DataFrame, shared_sets: DataFrame, percent: int, panel_rows: int
) -> DataFrame:
    """Add ``panel`` and ``clique`` columns. Each clique is identified by its leader and gets its own panels."""
    partitioned = materialize(
        _with_panels(rows.withColumn("clique", lit(NO_CLIQUE)), panel_rows), "panels"
    )
    if (multi_panel_rows := partitioned.where("panels > 1")).isEmpty():
        return partitioned
    flagged = with_match_flag(
        rows,
        materialize(clique_members(multi_panel_rows, shared_sets, percent), "cliques"),
        "node",
        "is_member",
    )
    flagged = flagged.withColumn("clique", expr(f"if(is_member, leader, {NO_CLIQUE})"))
    return materialize(_with_panels(flagged, panel_rows), "panels")


def _find_candidate_panels(rows: DataFrame, percent: int) -> DataFrame:
    """Return ``(node, other)``: the panels, including its own, where each row may have a match outside its clique."""
    entries = _explode_prefixes(rows, percent).select(
        "column", "clique", "panel", "node", "size", "reach"
    )
    aggregations = (
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
        count("*").alias("rows"),
    )
    panel_stats = materialize(
        entries.groupBy("column", "clique", "panel").agg(*aggregations), "panel-columns"
    )
    # Join at the clique level so that panels in the same clique are never paired.
    other_stats = panel_stats.withColumnsRenamed(
        {"clique": "other_clique", "panel": "other"}
    )
    clique_candidates = distinct_keys(panel_stats, "column", "clique").join(
        other_stats, "column"
    )
    clique_candidates = clique_candidates.where(
        f"other_clique != clique OR clique = {NO_CLIQUE}"
    )
    # Pair panels before joining rows, so the rows of a skewed column are distributed across tasks by panel.
    panel_pairs = panel_stats.select("column", "clique", "panel").join(
        clique_candidates, ["column", "clique"]
    )
    candidates = entries.join(
        panel_pairs.where("other != panel OR rows > 1"), ["column", "panel"]
    )
    return (
        candidates.where("smallest <= reach AND size <= farthest")
        .select("node", "other")
        .distinct()
    )


def _link_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return the star-graph ``centre`` and the matching document count (``links``) for each linked row in a tile."""
    nodes, copies, sizes, panels = (
        tile[name].to_numpy() for name in ("node", "copies", "size", "panel")
    )
    left, right = (
        np.flatnonzero(panels == tile[side][0].as_py()) for side in ("low", "high")
    )
    shingles, offsets = unpack(tile["shingles"], "u8")
    shingle_sets = np.split(shingles, offsets[1:-1])

    src = dst = np.empty(0, np.int64)
    if len(left) and len(right):
        overlaps = count_overlaps(
            *(SparseRows([shingle_sets[row] for row in side]) for side in (left, right))
        )
        src, dst = np.nonzero(
            overlaps * (100 + percent) >= (sizes[left, None] + sizes[right]) * percent
        )
        src, dst = left[src], right[dst]
        is_unique_pair = (panels[src] != panels[dst]) | (src < dst)
        src = src[is_unique_pair]
        dst = dst[is_unique_pair]
    linked, centres = stars(src, dst)
    link_counts = np.bincount(
        np.concatenate([src, dst]),
        np.concatenate([copies[dst], copies[src]]),
        len(nodes),
    ).astype(np.int64)
    return pa.table(
        {"node": nodes[linked], "centre": nodes[centres], "links": link_counts[linked]}
    )


def _link_cliques(rows: DataFrame) -> DataFrame:
    """Derive the skipped tiles' results: one star graph per clique, each row linked to the other rows' documents."""
    members = rows.where(f"clique != {NO_CLIQUE}")
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("centre"), F.sum("copies").alias("documents")
    )
    return lookup_join(members, cliques, "clique").selectExpr(
        "node", "centre", "documents - copies AS links"
    )


def _compute_linked_components(
    rows: DataFrame, shared_sets: DataFrame, percent: int
) -> DataFrame:
    """Return ``(node, component, links)`` for each row that links to at least one other row."""
    candidates = (
        _find_candidate_panels(rows, percent)
        .join(rows, "node")
        .join(shared_sets, "node")
    )
    tile_keys = "least(panel, other) AS low", "greatest(panel, other) AS high"
    tiles = candidates.selectExpr(
        *tile_keys, "panel", "node", "copies", "size", "shingles"
    )
    edges = map_groups(
        tiles, ["low", "high"], partial(_link_tile, percent=percent), TILE_RESULT_SCHEMA
    )
    edges = materialize(edges.union(_link_cliques(rows)), "tiles")
    components = find_connected_components(
        edges.where("node != centre").selectExpr("node AS a", "centre AS b")
    )
    return components.join(
        edges.groupBy("node").agg(F.sum("links").alias("links")), "node"
    )


def _link_sets(
    shingle_sets: DataFrame, shared_sets: DataFrame, percent: int, panel_rows: int
) -> DataFrame:
    """Return ``(node, component, n_links)`` for each shingle set with a leader. Unlinked sets have a null component."""
    shingle_sets = shingle_sets.join(shared_sets.drop("shingles"), "node")
    group_constants = (
        first(name).alias(name) for name in ("shared", "prefix", "leader")
    )
    rows = shingle_sets.groupBy("core", "size").agg(
        F.min("node").alias("node"), F.sum("copies").alias("copies"), *group_constants
    )
    rows = _assign_cliques_and_panels(
        materialize(rows, "folded-rows"), shared_sets, percent, panel_rows
    )
    # Documents collapsed into the same row intersect only in that row's shared shingles.
    has_internal_links = f"shared * {100 + percent} >= 2 * size * {percent}"
    linked = rows.join(
        _compute_linked_components(rows, shared_sets, percent), "node", "left"
    ).selectExpr(
        "core",
        "size",
        f"coalesce(component, if({has_internal_links}, node, NULL)) AS component",
        f"coalesce(links, 0) + if({has_internal_links}, copies - 1, 0) AS n_links",
    )
    return lookup_join(shingle_sets, linked, ["core", "size"]).select(
        "node", "component", "n_links"
    )


def find_jaccard_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    panel_rows: int = PANEL_ROWS,
    block_text: int = BLOCK_TEXT_BYTES,
) -> DataFrame:
    """Group near-duplicate documents, returning ``(doc_id, n_shingles, component_id, n_links)`` for every input row.

    Each document is represented by its distinct shingles of ``shingle_words`` words, ASCII-lowercased and identified
    by a 64-bit hash. A shorter text is a single shingle. Two documents are linked if their Jaccard similarity is at
    least ``min_percent`` percent. ``n_links`` is the number of rows a row links to, and ``component_id`` is the
    smallest ID in its connected component, including its own.

    Null texts and texts without words have no shingles and no links. Duplicate rows link to each other. Null IDs are
    preserved, and ``component_id`` is null only if all IDs in the component are null. Texts are never truncated, other
    columns are ignored, and empty input returns no rows. ``panel_rows`` and ``block_text`` only affect performance.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "a shingle has at least one word, and the similarity must be from 1 to 100 percent"
        )
    texts = docs.select(doc_id(), text_hash(), text_bytes().alias("text"))
    matrix = build_incidence_matrix(texts, shingle_words, min_percent, block_text)
    shingle_sets = matrix.rows.where("size > 0").groupBy("digest", "size")
    shingle_sets = shingle_sets.agg(
        F.min("serial").alias("node"),
        count("*").alias("copies"),
        F.min("doc_id").alias("first_id"),
        *(min_by(name, "serial").alias(name) for name in ("doc_id", "text_hash")),
    )
    shingle_sets = materialize(shingle_sets, "shingle-sets")

    candidates = materialize(
        _with_leaders(
            shingle_sets.join(
                matrix.prefixes.withColumnRenamed("serial", "node"), "node"
            )
        ),
        "led",
    )
    extract_fn = partial(
        shared_shingles, shingle_words=shingle_words, bands=matrix.bands
    )
    links = _link_sets(
        candidates,
        materialize(_extract_shared_shingles(texts, candidates, extract_fn), "cores"),
        min_percent,
        panel_rows,
    )

    linked = shingle_sets.join(links, "node", "left").selectExpr(
        "digest",
        "first_id",
        "coalesce(component, node) AS component",
        "coalesce(n_links, copies - 1) AS n_links",
    )
    linked = materialize(linked, "linked-sets")
    with_component_ids = lookup_join(
        linked,
        linked.groupBy("component").agg(F.min("first_id").alias("component_id")),
        "component",
    )
    return lookup_join(matrix.rows, with_component_ids, "digest").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )
