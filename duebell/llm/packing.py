"""Pack documents into training sequences using bounded-space online best-fit bin packing (Csirik and Johnson, 1991).

Each task tokenizes and packs its own partition as a stream, so no shuffle is needed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import batched, count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array, spark_partition_id, struct

from duebell.llm.blocks import (
    Batches,
    arrow_schema,
    blocks,
    map_batches,
    lengths_to_offsets,
)
from duebell.llm.corpus import doc_id, valid_text
from duebell.llm.vocabulary import Vocabulary, worker_encoder

SEQUENCE_LENGTH = 2048
MAX_OPEN_BINS = 4096
CHUNK_SCHEMA = """
    doc_id bigint, piece int, start bigint, length bigint, ids binary, epoch int, sequence_id bigint, offset bigint"""
CHUNKS_PER_BATCH = 512


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class BestFitPacker:
    """Places each item in the fullest open bin that has room, keeping at most ``open_bins`` bins open.

    Open bins are bucketed by free space, and a bitset tracks the non-empty buckets, so finding the best bin takes one
    shift and one lowest-set-bit lookup. If a new bin would exceed the limit, the fullest is closed permanently.
    New bins get their IDs from ``bin_ids``, which defaults to counting from 0.
    """

    def __init__(
        self, capacity: int, open_bins: int, bin_ids: Iterator[int] | None = None
    ) -> None:
        self.capacity = capacity
        self.open_bins = open_bins
        self.bins_open = 0
        self._numbers = bin_ids or count()
        self._by_free: dict[int, list[int]] = {}
        self._frees = 0

    def _take(self, free_space: int) -> int:
        self.bins_open -= 1
        if len(self._by_free[free_space]) == 1:
            self._frees ^= 1 << free_space
        return self._by_free[free_space].pop()

    def place(self, size: int) -> tuple[int, int]:
        """Place an item of size 1 to ``capacity`` and return its bin ID and offset within the bin."""
        if fit_mask := self._frees >> size:
            free_space = size + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space = self.capacity
            bin_id = next(self._numbers)
        if remaining := free_space - size:
            if self.bins_open == self.open_bins:
                self._take(_lowest_set_bit(self._frees))
            self._by_free.setdefault(remaining, []).append(bin_id)
            self._frees |= 1 << remaining
            self.bins_open += 1
        return bin_id, self.capacity - free_space


class _Chunk(NamedTuple):
    doc_id: int | None
    piece: int
    start: int
    length: int
    ids: bytes
    epoch: int
    partition: int


def _tokenize_and_chunk(
    batches: Batches, vocabulary: Vocabulary, end_id: int, capacity: int, epochs: int
) -> Iterator[_Chunk]:
    previous_id, copy_index = object(), 0
    for block in blocks(batches):
        token_ids, lengths = worker_encoder(vocabulary).encode(block["text"], end_id)
        partition = block["partition"][0].as_py()
        for document_id, doc_offset, length in zip(
            block["doc_id"].to_pylist(),
            lengths_to_offsets(lengths).tolist(),
            lengths.tolist(),
        ):
            previous_id, copy_index = document_id, (
                copy_index + 1 if document_id == previous_id else 0
            )
            for chunk_index, start in enumerate(range(0, length, capacity)):
                chunk_tokens = token_ids[
                    doc_offset + start : doc_offset + min(start + capacity, length)
                ]
                yield _Chunk(
                    document_id,
                    chunk_index,
                    start,
                    len(chunk_tokens),
                    chunk_tokens.tobytes(),
                    copy_index % epochs,
                    partition,
                )


def _pack_chunks(
    chunks: Iterator[_Chunk], capacity: int, open_bins: int, schema: pa.Schema
) -> Batches:
    packers_by_epoch: dict[int, BestFitPacker] = defaultdict(
        partial(BestFitPacker, capacity, open_bins, count())
    )

    def place_chunk(chunk: _Chunk) -> tuple:
        bin_id, offset = packers_by_epoch[chunk.epoch].place(chunk.length)
        return *chunk[:-1], (chunk.partition << 32) + bin_id, offset

    # Pack chunks longest first, in groups small enough that no bin closes before the short chunks can fill it.
    for group in batched(chunks, open_bins):
        for batch in batched(
            sorted(group, key=lambda chunk: -chunk.length), CHUNKS_PER_BATCH
        ):
            yield pa.record_batch(
                [list(column) for column in zip(*map(place_chunk, batch))], schema
            )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    open_bins: int = MAX_OPEN_BINS,
    epochs: int = 1,
) -> DataFrame:
    """Tokenize and pack documents, returning ``(doc_id, piece, start, length, ids, epoch, sequence_id, offset)`` per chunk.

    Each document is encoded as its token IDs followed by ``end_id``. Only documents longer than ``sequence_length``
    are split, into full-length chunks and a remainder. ``ids`` holds a chunk's token IDs as little-endian uint32
    values, and chunks in a sequence are contiguous from offset 0. Null and empty texts produce one chunk containing
    only ``end_id``. Null document IDs are preserved, and duplicate rows are packed separately. Within a partition, rows
    with the same ID are assigned round-robin to ``epochs`` separate sets of sequences, so a document repeated up to
    ``epochs`` times never shares a sequence with its own copy.

    Packing is deterministic across task retries: chunks of equal length are placed in order of document ID and text,
    and ties between equally full sequences go to the most recently updated one.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    if min(sequence_length, open_bins, epochs) < 1:
        raise ValueError(
            "packing needs at least one epoch and one open bin with room for one token"
        )
    texts = docs.select(doc_id(), valid_text().alias("text")).sortWithinPartitions(
        "doc_id", "text"
    )
    schema = arrow_schema(CHUNK_SCHEMA)

    def pack_partition(batches: Batches) -> Batches:
        return _pack_chunks(
            _tokenize_and_chunk(batches, vocabulary, end_id, sequence_length, epochs),
            sequence_length,
            open_bins,
            schema,
        )

    # Pass the partition ID as a column: after a downstream coalesce, several input partitions share one task's ID.
    return map_batches(
        texts.withColumn("partition", spark_partition_id()),
        pack_partition,
        CHUNK_SCHEMA,
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return ``(sequence_id, length, ids, doc_ids, offsets)``: each sequence's token IDs and chunk start offsets.

    The offsets let a trainer mask cross-document attention. Group size is bounded by one chunk per token.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_chunks
    )
    ids_expr = (
        "aggregate(pieces.ids, X'', (joined, piece) -> concat(joined, piece)) AS ids"
    )
    return sequences.selectExpr(
        "sequence_id",
        "length",
        ids_expr,
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )
