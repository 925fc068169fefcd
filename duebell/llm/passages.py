"""Remove every passage that occurs more than once in a corpus, using sharded suffix arrays.

A *window* is a substring of ``min_length`` bytes within a document. Its *anchor* (minimizer) is the minimum hash of
its n-grams, so identical windows have the same anchor, and adjacent windows usually share one.

1. Split each document into *runs* of consecutive windows with the same anchor. An anchor that occurs only once in
   the corpus cannot belong to a repeated window, so hashes alone filter out most of the text.
2. Extract the bytes of the remaining runs as *segments* and partition them into shards by anchor. Deduplicate the
   segments, keeping a copy count. If an anchor still has too many segments for one shard, split them again by the
   anchors of longer n-grams, and finally into single windows.
3. Build a suffix array and a longest common prefix (LCP) array per shard to find the candidate windows that are
   actually unique.
4. All remaining candidate windows are repeated, so remove the bytes they cover.

Anchors only determine where bytes are compared, so hash collisions affect performance but never the result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, first

from duebell.llm.blocks import (
    Batches,
    blocks,
    flatten_to_bytes,
    map_batches,
    combine_hashes,
    concat_ranges,
)
from duebell.llm.corpus import doc_id, text_bytes
from duebell.llm.suffix_array import build_lcp_array, build_suffix_array
from duebell.operators.joins import bloom_semi_join, lookup_join
from duebell.session import materialize

MIN_LENGTH = 200
MAX_RUN_WINDOWS = 256
MAX_ANCHOR_RUNS = 1024
WINDOWS_PER_SCAN = 1 << 16
SHARD_BYTES = 1 << 18

RUN_SCHEMA = (
    "key bigint, tag int, start int, windows int, anchor bigint, recurs boolean"
)
SEGMENT_SCHEMA = (
    "key bigint, tag int, start int, anchor bigint, text binary, copies bigint"
)
EDGE_SCHEMA = "key bigint, tag int, edge int"
RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start bigint, end bigint>>, kept binary"


def _ngram_lengths(length: int) -> tuple[int, int, int]:
    """Return the n-gram length for a window's initial anchor, then the lengths used to split skewed anchors."""
    return 1 << (length // 8).bit_length(), length - length // 6, length


def _find_anchor_changes(
    data: np.ndarray, windows: np.ndarray, length: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``windows`` (start offsets) where the minimum n-gram moves, and its hash at each."""
    hashes, hashed_bytes = data.astype(np.uint64), 1
    while step := min(hashed_bytes, gram - hashed_bytes):
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        hashed_bytes = hashed_bytes + step
    rolling_min = hashes >> np.uint64(32) << np.uint64(32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    grams_covered = 1
    grams_per_window = length - gram + 1
    while step := min(grams_covered, grams_per_window - grams_covered):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        grams_covered = grams_covered + step
    positions = rolling_min[windows].astype(np.uint32)
    changes = np.flatnonzero(np.concatenate([[True], positions[1:] != positions[:-1]]))
    return changes, hashes[positions[changes]].view(np.int64)


def _runs(
    data: np.ndarray, offsets: np.ndarray, windows: np.ndarray, length: int, gram: int
) -> tuple:
    """Group windows into runs and return their row indices and run columns.

    ``recurs`` flags a run that contains its anchor more than once and may therefore repeat itself.
    """
    changes, anchors = _find_anchor_changes(
        data[windows[0] : windows[-1] + length], windows - windows[0], length, gram
    )
    rows = np.searchsorted(offsets, windows[changes], "right") - 1
    run_starts = np.flatnonzero(
        np.concatenate(
            [[True], (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])]
        )
    )
    sizes = np.diff(changes[run_starts], append=len(windows))
    recurs = np.diff(run_starts, append=len(changes)) > 1
    # Periodic text produces unbounded runs, so split them into identical chunks that are deduplicated later.
    chunk_counts = -(-sizes // MAX_RUN_WINDOWS)
    run_idx = np.repeat(np.arange(len(run_starts)), chunk_counts)
    chunk_offsets = concat_ranges(0, chunk_counts) * MAX_RUN_WINDOWS
    row_idx = rows[run_starts[run_idx]]
    return row_idx, {
        "start": (
            windows[changes[run_starts[run_idx]]] - offsets[row_idx] + chunk_offsets
        ).astype(np.int32),
        "windows": np.minimum(sizes[run_idx] - chunk_offsets, MAX_RUN_WINDOWS).astype(
            np.int32
        ),
        "anchor": anchors[run_starts[run_idx]],
        "recurs": recurs[run_idx],
    }


def _scan(
    batches: Batches, length: int, gram: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, dict]]:
    """Yield the block, row indices and runs for each scan of up to ``WINDOWS_PER_SCAN`` windows.

    Only a text that is alone in its block needs multiple scans, so identical texts always produce the same runs.
    """
    for block in blocks(batches, WINDOWS_PER_SCAN):
        data, offsets = flatten_to_bytes(block["text"])
        windows = concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0)
        )
        for start in range(0, len(windows), WINDOWS_PER_SCAN):
            yield block, *_runs(
                data, offsets, windows[start : start + WINDOWS_PER_SCAN], length, gram
            )


def _find_anchor_runs(batches: Batches, length: int) -> Batches:
    for block, row_idx, runs in _scan(batches, length, _ngram_lengths(length)[0]):
        yield pa.record_batch(
            {
                "key": block["key"].take(row_idx),
                "tag": block["tag"].take(row_idx),
                **runs,
            }
        )


def _build_segments(
    block: pa.RecordBatch, row_idx: np.ndarray, runs: dict, length: int
) -> pa.RecordBatch:
    """Extract each run's bytes as a segment, adding its source row's ``start`` offset and inheriting its ``copies``."""
    data, offsets = flatten_to_bytes(block["text"])
    starts = offsets[row_idx] + runs["start"]
    content = data.tobytes()
    ends = starts + runs["windows"] + length - 1
    return pa.record_batch(
        {
            "key": block["key"].take(row_idx),
            "tag": block["tag"].take(row_idx),
            "start": block["start"].to_numpy()[row_idx] + runs["start"],
            "anchor": runs["anchor"],
            "text": [
                content[start:end] for start, end in zip(starts.tolist(), ends.tolist())
            ],
            "copies": block["copies"].take(row_idx),
        }
    )


def _extract_segments(batches: Batches, length: int) -> Batches:
    for block in blocks(batches):
        runs = {
            name: block["runs"].flatten().field(name).to_numpy()
            for name in ("start", "windows", "anchor")
        }
        yield _build_segments(
            block,
            np.repeat(np.arange(len(block)), block["runs"].value_lengths().to_numpy()),
            runs,
            length,
        )


def _resplit_segments(batches: Batches, length: int, gram: int) -> Batches:
    return (
        _build_segments(*scan_result, length)
        for scan_result in _scan(batches, length, gram)
    )


def _iter_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Group segments presorted by anchor into shards of about ``SHARD_BYTES``, keeping each anchor in one shard."""
    buffer: list[pa.RecordBatch] = []
    for block in blocks(batches, SHARD_BYTES):
        anchors = block["anchor"].to_numpy()
        if split_idx := int(np.searchsorted(anchors, anchors[-1])):
            yield pa.concat_batches([*buffer, block[:split_idx]])
            buffer = []
        buffer.append(block[split_idx:])
    if buffer:
        yield pa.concat_batches(buffer)


def _find_unique_window_edges(batches: Batches, length: int) -> Batches:
    """Yield the document offsets where ranges of unique windows start and end."""
    for shard in _iter_shards(batches):
        # Append a separator so runs of a single byte don't merge across segments; induced sorting handles
        # such runs one step at a time.
        data, offsets = flatten_to_bytes(
            pc.binary_join_element_wise(shard["text"].cast(pa.binary()), b"\xff", b"")
        )
        window_counts = np.diff(offsets) - length
        copies = np.zeros(len(data), np.int8)
        copies[concat_ranges(offsets[:-1], window_counts)] = np.repeat(
            np.minimum(shard["copies"].to_numpy(), 2), window_counts
        )

        suffix_array = build_suffix_array(data, length)
        group_ids = np.cumsum(build_lcp_array(data, suffix_array, length) < length)
        is_unique = np.zeros(len(data), bool)
        is_unique[suffix_array] = (
            np.bincount(group_ids, copies[suffix_array])[group_ids] == 1
        )
        edges = np.flatnonzero(np.diff(is_unique & (copies == 1), prepend=False))
        row_idx = np.searchsorted(offsets, edges, "right") - 1
        doc_offsets = (
            edges - offsets[row_idx] + shard["start"].to_numpy()[row_idx]
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "key": shard["key"].take(row_idx),
                "tag": shard["tag"].take(row_idx),
                "edge": doc_offsets,
            }
        )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Deduplicate segments and sum their copy counts. The location is only valid, and only used, for single copies."""
    location_cols = (first(name).alias(name) for name in ("key", "tag", "start"))
    return segments.groupBy("anchor", "text").agg(
        F.sum("copies").alias("copies"), *location_cols
    )


def _split_skewed_anchors(
    segments: DataFrame, length: int, ngram_lengths: Sequence[int], max_segments: int
) -> DataFrame:
    """Split segments until no anchor has more than ``max_segments``, preserving all windows.

    Identical windows share every anchor, so they are split the same way and stay co-located. The last entry in
    ``ngram_lengths`` is the full window length.
    """
    if not ngram_lengths:
        return _deduplicate_segments(segments)
    deduped = materialize(_deduplicate_segments(segments), "crowded-segments")
    skewed_anchors = (
        deduped.groupBy("anchor")
        .count()
        .where(col("count") > max_segments)
        .select("anchor")
    )
    skewed_anchors = materialize(skewed_anchors, "crowded-anchors")
    if skewed_anchors.isEmpty():
        return deduped
    resplit = partial(_resplit_segments, length=length, gram=ngram_lengths[0])
    split_segments = map_batches(
        lookup_join(deduped, skewed_anchors, "anchor", "left_semi"),
        resplit,
        SEGMENT_SCHEMA,
    )
    non_skewed = lookup_join(deduped, skewed_anchors, "anchor", "left_anti")
    return non_skewed.unionByName(
        _split_skewed_anchors(split_segments, length, ngram_lengths[1:], max_segments)
    )


def _find_repeated_spans(edges: list[int], length: int) -> list[list[int]]:
    """Return the maximal byte ranges covered by repeated windows.

    ``edges`` holds the boundaries of both candidate runs and unique ranges. Unique ranges lie within candidate
    runs, so the edges that occur an odd number of times mark where repeated windows start and end.
    """
    odd_edges: set[int] = set()
    for edge in edges:
        odd_edges ^= {edge}
    sorted_edges, spans = sorted(odd_edges), []
    for start, end in zip(sorted_edges[::2], sorted_edges[1::2], strict=True):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = end - 1 + length
        else:
            spans.append([start, end - 1 + length])
    return spans


def _remove_spans(batches: Batches, length: int) -> Batches:
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for block in blocks(batches):
        removed_spans = [
            _find_repeated_spans(edges or [], length)
            for edges in block["edges"].to_pylist()
        ]
        cleaned_texts = []
        for text, spans in zip(block["text"].to_pylist(), removed_spans):
            boundaries = [0, *(offset for span in spans for offset in span), len(text)]
            cleaned_texts.append(
                b"".join(
                    text[start:end]
                    for start, end in zip(boundaries[::2], boundaries[1::2])
                )
            )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": pc.binary_length(block["text"]).cast(pa.int64()),
                "spans": pa.array(
                    [list(map(tuple, spans)) for spans in removed_spans], spans_type
                ),
                "kept": pa.array(cleaned_texts, pa.binary()),
            }
        )


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_anchor_runs: int = MAX_ANCHOR_RUNS,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, spans, kept)`` for every row, with the removed byte ranges and the remaining bytes.

    A byte is removed if it lies in a window of ``min_length`` UTF-8 bytes that also occurs at another position, in
    any document. All occurrences are removed, including the first. Spans can split a multi-byte character, so
    ``kept`` is binary. Null texts are treated as empty, null ids are preserved, and duplicate rows count as repeats.
    ``max_anchor_runs`` limits the shard size and does not affect the result.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    if min_length < 1:
        raise ValueError("a passage has at least one byte")

    def apply_step(df: DataFrame, func, schema: str) -> DataFrame:
        return map_batches(df, partial(func, length=min_length), schema)

    # (key, tag) is a non-null join key that identifies a text even if ids are null or duplicated. It also encodes
    # the id, so all downstream uses of the texts need the same columns and reuse one shuffle.
    texts = docs.select(doc_id(), text_bytes().alias("text")).selectExpr(
        "coalesce(doc_id, xxhash64(text)) AS key",
        "if(doc_id IS NULL, 0, hash(text) | 1) AS tag",
        "text",
    )
    runs = materialize(apply_step(texts, _find_anchor_runs, RUN_SCHEMA), "anchor-runs")
    repeated_anchors = (
        runs.groupBy("anchor")
        .agg(expr("sum(1 + int(recurs)) AS runs"))
        .where("runs > 1")
    )
    repeated_anchors = repeated_anchors.select(
        "anchor", (col("runs") > max_anchor_runs).alias("crowded")
    )
    candidates = lookup_join(runs, repeated_anchors, "anchor", "inner").groupBy(
        "key", "tag"
    )
    candidates = candidates.agg(
        expr("collect_set(struct(start, windows, anchor, crowded)) AS runs")
    )
    candidates = materialize(candidates, "candidate-runs")

    def filter_runs(predicate: str) -> DataFrame:
        return candidates.selectExpr(
            "key", "tag", f"filter(runs, run -> {predicate}) AS runs"
        ).where("size(runs) > 0")

    def get_segments(source_texts: DataFrame, runs: DataFrame) -> DataFrame:
        texts_with_runs = source_texts.join(runs, ["key", "tag"]).selectExpr(
            "*", "0 AS start", "1L AS copies"
        )
        return apply_step(texts_with_runs, _extract_segments, SEGMENT_SCHEMA)

    segments = get_segments(texts, filter_runs("NOT run.crowded"))
    skewed = materialize(filter_runs("run.crowded"), "crowded-runs")
    if not skewed.isEmpty():
        skewed = get_segments(bloom_semi_join(texts, skewed, "key"), skewed)
        segments = segments.unionByName(
            _split_skewed_anchors(
                skewed, min_length, _ngram_lengths(min_length)[1:], max_anchor_runs
            )
        )
    sharded = _deduplicate_segments(
        segments.repartition("anchor")
    ).sortWithinPartitions("anchor")
    edges = apply_step(sharded, _find_unique_window_edges, EDGE_SCHEMA)
    edges = edges.unionByName(
        candidates.selectExpr("key", "tag", "inline(runs)").selectExpr(
            "key", "tag", "explode(array(start, start + windows)) AS edge"
        )
    )
    edges = edges.groupBy("key", "tag").agg(collect_list("edge").alias("edges"))
    texts_with_edges = texts.join(edges, ["key", "tag"], "left").selectExpr(
        "if(tag = 0, NULL, key) AS doc_id", "text", "edges"
    )
    return apply_step(texts_with_edges, _remove_spans, RESULT_SCHEMA)
