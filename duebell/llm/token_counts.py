"""Compute exact token counts with a two-tier map-side lookup.

Token counts for frequent pre-tokens are broadcast in a fixed-size hash table. A lookup miss falls back to
the worker's local cache, and then to the tokenizer. Pre-tokens are never shuffled.

Frequencies are computed over all documents. Each task keeps bounded partial counts of its most frequent pre-tokens,
which are materialized and merged by tree aggregation with a small fan-in.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, length

from duebell.llm.blocks import Batches, blocks, map_batches, map_texts
from duebell.llm.corpus import doc_id, text_bytes, valid_text
from duebell.llm.pretokens import (
    NOT_FOUND,
    KEY_WORDS,
    MAX_PROBES,
    PreTokenTable,
    pack_keys,
)
from duebell.llm.vocabulary import Vocabulary, worker_encoder
from duebell.session import materialize

TABLE_ENTRIES = 1 << 17
PARTIAL_COUNTS_PER_MERGE = 32
PRETOKEN_COUNT_SCHEMA = "pretoken binary, count bigint"


def _merge_top_counts(counts: Iterable[pa.RecordBatch], entries: int) -> Batches:
    """Merge partial counts and yield the top ``entries`` totals. Rare pre-tokens are evicted when the buffer fills."""

    def aggregate_top_k(batches: list[pa.RecordBatch], k: int) -> list[pa.RecordBatch]:
        totals = (
            pa.Table.from_batches(batches)
            .group_by("pretoken", use_threads=False)
            .aggregate([("count", "sum")])
        )
        top_indices = pc.array_sort_indices(totals["count_sum"], "descending")[:k]
        return (
            totals.take(top_indices)
            .rename_columns({"count_sum": "count"})
            .cast(batches[0].schema)
            .to_batches()
        )

    buffer, n_rows = [], 0
    for batch in counts:
        buffer.append(batch)
        if (n_rows := n_rows + len(batch)) > 4 * entries:
            buffer = aggregate_top_k(buffer, 2 * entries)
            n_rows = 2 * entries
    if buffer:
        yield from aggregate_top_k(buffer, entries)


def _count_top_pretokens(
    batches: Batches, vocabulary: Vocabulary, entries: int
) -> Batches:
    """Count a partition's most frequent pre-tokens, excluding those too long to be lookup table keys."""

    def count_pretokens(block: pa.RecordBatch) -> pa.RecordBatch:
        pretokens = worker_encoder(vocabulary).split(block["text"])
        distinct = pretokens.distinct.cast(pa.binary())
        counts = pa.record_batch(
            {"pretoken": distinct, "count": np.bincount(pretokens.sequence)}
        )
        return counts.filter(pc.less(pc.binary_length(distinct), 8 * KEY_WORDS))

    return _merge_top_counts(map(count_pretokens, blocks(batches)), entries)


def _compute_top_pretoken_lengths(
    tallies: Batches, vocabulary: Vocabulary, entries: int
) -> Batches:
    for batch in _merge_top_counts(tallies, entries):
        _, lengths = worker_encoder(vocabulary).locate(batch["pretoken"])
        yield pa.record_batch({"pretoken": batch["pretoken"], "n_tokens": lengths})


def build_token_count_lookup(
    docs: DataFrame,
    vocabulary: Vocabulary,
    entries: int = TABLE_ENTRIES,
    merge_fan_in: int = PARTIAL_COUNTS_PER_MERGE,
) -> PreTokenTable:
    """Build a lookup table of token counts for the ``entries`` most frequent pre-tokens in the full corpus.

    Bounded partial counts may misrank a pre-token near the cutoff. This only affects which tier serves its lookup.
    """
    if entries < 1 or merge_fan_in < 2:
        raise ValueError("the table needs an entry, and a merge two tallies")
    texts = docs.select(valid_text().alias("text"))
    counts = map_batches(
        texts,
        partial(_count_top_pretokens, vocabulary=vocabulary, entries=entries),
        PRETOKEN_COUNT_SCHEMA,
    )
    while True:
        metrics = Observation()
        counts = materialize(
            counts.observe(metrics, count("*").alias("rows")), "pretoken-tallies"
        )
        if (
            n_partitions := math.ceil(metrics.get["rows"] / (merge_fan_in * entries))
        ) <= 1:
            break
        counts = map_batches(
            counts.coalesce(n_partitions),
            partial(_merge_top_counts, entries=entries),
            PRETOKEN_COUNT_SCHEMA,
        )
    compute_lengths = partial(
        _compute_top_pretoken_lengths, vocabulary=vocabulary, entries=entries
    )
    top_pretokens = map_batches(
        counts.coalesce(1), compute_lengths, "pretoken binary, n_tokens bigint"
    ).toArrow()
    keys = pack_keys(top_pretokens["pretoken"].combine_chunks())
    lengths = top_pretokens["n_tokens"].to_numpy()
    lookup = PreTokenTable(entries.bit_length())
    # When keys in the same insert collide on a slot, only the first is stored, so retry the rest.
    for _ in range(MAX_PROBES - 1):
        missing = lookup.get(keys) == NOT_FOUND
        lookup.put(keys[missing], lengths[missing])
    return lookup


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, lookup: PreTokenTable | None = None
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for every row, matching the counts of the vocabulary's tokenizer library.

    Both counts are 0 for null and empty texts. Null and duplicate ids are preserved. Pass a ``lookup`` built by
    ``build_token_count_lookup`` for the same vocabulary to scan the corpus only once.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        lookup or build_token_count_lookup(docs, vocabulary)
    )

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        encoder = worker_encoder(vocabulary)
        pretokens = encoder.split(texts)
        lengths = broadcast_lookup.value.get(pack_keys(pretokens.distinct))
        missing = np.flatnonzero(lengths == NOT_FOUND)
        lengths[missing] = encoder.locate(pretokens.distinct.take(missing))[1]
        return pa.array(pretokens.totals(lengths))

    n_tokens = map_texts(docs.sparkSession, valid_text(), count_batch_tokens, "bigint")
    return docs.select(
        doc_id(),
        length(text_bytes()).cast("bigint").alias("n_bytes"),
        n_tokens.alias("n_tokens"),
    )
