"""Near-duplicate detection with SimHash fingerprints and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Fingerprints within a small Hamming distance are even closer in at least one of their segments. Each segment
therefore gets an index, every key probes the small Hamming ball around it, and candidates are verified on all 64
bits. The search is exact. It runs on distinct fingerprints, so a group of duplicates costs the same as one document.

Each index is partitioned into *shards* by the leading bits of its keys. Fingerprints are sent only to the few shards
that their Hamming balls overlap. The balls are enumerated there, so individual probes and candidates are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    shiftright,
    shiftrightunsigned,
    struct,
)

from duebell.llm.blocks import (
    Batches,
    map_batches,
    map_texts,
    concat_ranges,
    slice_by_size,
)
from duebell.llm.components import find_connected_components, stars
from duebell.llm.corpus import doc_id, filter_documents, text_bytes, text_hash
from duebell.operators.joins import lookup_join
from duebell.session import materialize

FINGERPRINT_BITS = 64
SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHINGLES_PER_BATCH = 1 << 15
# Shards target at most half this many fingerprints; skewed shards are split into chunks of about this size.
CHUNK_SIZE = 1 << 15
PAIRS_PER_BATCH = 1 << 18
# At or above this fingerprint count, two segments (larger Hamming balls) are cheaper than three (larger buckets).
TWO_SEGMENT_THRESHOLD = 1 << 28

HammingBall = tuple[int, int, list[int]]


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8)
        ).reshape(-1, FINGERPRINT_BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return ``(doc_id, text_hash, fingerprint)``, with the fingerprint stored as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hash of more than half the text's shingles, after ASCII lowercasing.
    A text shorter than a shingle counts as one shingle. Null texts and texts without words have fingerprint 0.
    """

    def fingerprint_block(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    fingerprint = map_texts(
        docs.sparkSession, text_bytes(), fingerprint_block, "bigint"
    )
    return docs.select(doc_id(), text_hash(), fingerprint.alias("fingerprint"))


def build_hamming_balls(n_segments: int, max_distance: int) -> list[HammingBall]:
    """Return the bit offset, width and Hamming ball bit masks for each segment to search.

    Two fingerprints that are outside each other's ball in every segment differ in more than ``max_distance`` bits.
    """
    if not 2 <= n_segments <= FINGERPRINT_BITS or max_distance < 0:
        raise ValueError(
            f"fingerprints need 2 to {FINGERPRINT_BITS} segments and a distance of 0 or more"
        )
    balls = []
    for segment in range(min(n_segments, max_distance + 1)):
        low, high = (
            segment * FINGERPRINT_BITS // n_segments,
            (segment + 1) * FINGERPRINT_BITS // n_segments,
        )
        bits, radius = [1 << bit for bit in range(high - low)], (
            max_distance - segment
        ) // n_segments
        balls.append(
            (
                low,
                high - low,
                [
                    sum(flips)
                    for n in range(radius + 1)
                    for flips in combinations(bits, n)
                ],
            )
        )
    return balls


def _find_near_pairs(
    queries: np.ndarray, indexed: np.ndarray, ball: HammingBall, max_distance: int
) -> Iterator[np.ndarray]:
    """Probe ``indexed`` with the Hamming ball around each query and yield the pairs within ``max_distance``."""
    low, width, masks = ball

    def sort_by_key(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = values >> low & (1 << width) - 1
        order = np.argsort(keys)
        return values[order], keys[order]

    (queries, query_keys), (indexed, index_keys) = sort_by_key(queries), sort_by_key(
        indexed
    )
    for mask in masks:
        match_starts = np.searchsorted(index_keys, query_keys ^ mask)
        match_counts = (
            np.searchsorted(index_keys, query_keys ^ mask, "right") - match_starts
        )
        for batch in slice_by_size(match_counts, PAIRS_PER_BATCH):
            a = np.repeat(queries[batch], match_counts[batch])
            b = indexed[concat_ranges(match_starts[batch], match_counts[batch])]
            is_near = (a != b) & (
                np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            )
            yield np.stack([a[is_near], b[is_near]])


def _build_spanning_edges(pairs: Iterator[np.ndarray]) -> pa.RecordBatch:
    """Reduce ``pairs`` to at most one edge per fingerprint, preserving the connected components."""
    buffer, n_added = [np.empty((2, 0), np.int64)], 0
    for batch in pairs:
        buffer.append(batch)
        if (n_added := n_added + batch.shape[1]) > PAIRS_PER_BATCH:
            buffer = [np.stack(stars(*np.hstack(buffer)))]
            n_added = 0
    nodes, roots = stars(*np.hstack(buffer))
    return pa.record_batch([nodes[nodes != roots], roots[nodes != roots]], ["a", "b"])


def _search_chunks(
    batches: Batches, routes: dict[tuple[int, int], HammingBall], max_distance: int
) -> Batches:
    for batch in batches:
        for segment, prefix_mask, queries, indexed in zip(*batch.columns):
            ball = routes[segment.as_py(), prefix_mask.as_py()]
            yield _build_spanning_edges(
                _find_near_pairs(
                    queries.values.to_numpy(),
                    indexed.values.to_numpy(),
                    ball,
                    max_distance,
                )
            )


def _build_shard_routes(
    balls: list[HammingBall], shard_bits: int
) -> dict[tuple[int, int], HammingBall]:
    """Group Hamming ball masks by segment and by the shard prefix bits they flip."""
    routes: dict[tuple[int, int], HammingBall] = {}
    for segment, (low, width, masks) in enumerate(balls):
        for mask in masks:
            routes.setdefault((segment, mask >> width - shard_bits), (low, width, []))[
                2
            ].append(mask)
    return routes


def find_hamming_edges(
    distinct_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    n_segments: int | None = None,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all fingerprint pairs within ``max_distance``.

    ``distinct_df`` must have one row per ``fingerprint``. ``n_segments`` (chosen from the fingerprint count by
    default) and ``chunk_size`` affect only performance.
    """
    n_fingerprints = distinct_df.count()
    balls = build_hamming_balls(
        n_segments or (3 if n_fingerprints < TWO_SEGMENT_THRESHOLD else 2), max_distance
    )
    shard_bits = min(
        (2 * n_fingerprints // chunk_size).bit_length(),
        *(width for _, width, _ in balls),
    )
    prefixes = (
        shiftrightunsigned("fingerprint", low + width - shard_bits)
        for low, width, _ in balls
    )
    shard_ids = (
        bits.bitwiseAND((1 << shard_bits) - 1) + (segment << 32)
        for segment, bits in enumerate(prefixes)
    )
    entries = distinct_df.select(
        explode(array(*shard_ids)).alias("shard"), "fingerprint"
    )
    shards = materialize(
        entries.groupBy("shard").agg(ceil(count("*") / chunk_size).alias("chunks")),
        "shards",
    )
    index_df = (
        lookup_join(entries, shards.where("chunks > 1"), "shard")
        .groupBy(
            "shard", expr("pmod(xxhash64(fingerprint), coalesce(chunks, 1)) AS chunk")
        )
        .agg(collect_list("fingerprint").alias("stored"))
    )

    # Plan probes using keys only. Hamming distance is symmetric, so a chunk probes only itself and later chunks.
    routes = _build_shard_routes(balls, shard_bits)
    masks_sql = (
        ", ".join(
            f"{mask}L" for route_segment, mask in routes if route_segment == segment
        )
        for segment in range(len(balls))
    )
    masks_sql = f"array({', '.join(f'array({literals})' for literals in masks_sql)})"
    probe_plan = (
        shards.selectExpr(
            "shard AS home", "explode(sequence(0L, chunks - 1)) AS home_chunk"
        )
        .withColumn("segment", shiftright("home", 32).cast("int"))
        .selectExpr("*", f"explode({masks_sql}[segment]) AS flipped")
        .selectExpr("*", "home ^ flipped AS shard")
        .where("shard >= home")
        .join(shards, "shard")
    )
    # Sort-merge join by chunk instead of broadcasting, so the work for a skewed shard is spread across tasks.
    chunk_pairs = (
        probe_plan.join(
            index_df.toDF("home", "home_chunk", "probing"), ["home", "home_chunk"]
        )
        .selectExpr(
            "*",
            "explode(sequence(if(flipped = 0, home_chunk, 0L), chunks - 1)) AS chunk",
        )
        .join(index_df.hint("merge"), ["shard", "chunk"])
        .select("segment", "flipped", "probing", "stored")
    )
    return map_batches(
        chunk_pairs,
        partial(_search_chunks, routes=routes, max_distance=max_distance),
        "a bigint, b bigint",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, text_hash, fingerprint, component_id, kept)`` for every row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest id in the connected component, and ``kept`` flags that document. Null texts and texts without words
    are grouped like any others. Null ids sort last, and duplicate rows get the same result.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    doc_fingerprints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    distinct_df = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct-fingerprints",
    )

    components = find_connected_components(
        find_hamming_edges(distinct_df, max_distance)
    ).toDF("fingerprint", "component")
    members = distinct_df.join(components, "fingerprint", "left")
    members = members.withColumn("component", coalesce("component", "fingerprint"))
    canonical_docs = lookup_join(
        members,
        members.groupBy("component").agg(F.min("first").alias("keeper")),
        "component",
    )
    return lookup_join(
        doc_fingerprints, canonical_docs.select("fingerprint", "keeper"), "fingerprint"
    ).select(
        *doc_fingerprints.columns,
        col("keeper.doc_id").alias("component_id"),
        (sort_key == col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id, with all its columns."""
    return filter_documents(
        docs, find_near_duplicate_groups(docs, shingle_words, max_distance)
    )
