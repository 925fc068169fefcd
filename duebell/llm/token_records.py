"""Store token ids as length-delimited binary records, with a separate index for random access.

A store is a folder containing ``records/`` (data files), ``index/`` (a row per record) and ``shards/`` (a row per file).
All numbers in a record are little-endian::

    uint64  length of the payload
    uint32  masked CRC-32 of that length
    payload int64 doc_id, uint8 1 unless doc_id is null, uint8 bytes per token id (2 or 4), then the token ids
    uint32  masked CRC-32 of the payload

Each task attempt writes its own file, and only files referenced by the committed index belong to the store.
A lost executor or a speculative task can therefore leave an orphan file, but never a missing or duplicate record.

Tasks stream the files through Arrow. On file systems that only Spark supports, I/O falls back to Spark's writer and
reader, with each file inlined in one row. Those files have a bounded size and end with a trailing newline.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import chain, groupby
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    sort_array,
    xxhash64,
)

from duebell.llm.blocks import (
    BLOCK_BYTES,
    Batches,
    blocks,
    map_batches,
    lengths_to_offsets,
    slice_by_size,
)
from duebell.llm.corpus import doc_id, valid_text
from duebell.llm.vocabulary import Vocabulary, worker_encoder
from duebell.session import materialize, scratch_tables
from duebell.sources.folders import Files

LENGTH = struct.Struct("<Q")
CHECKSUM = struct.Struct("<I")
DOCUMENT = struct.Struct("<q?B")
# Standard CRC masking constant. Masking avoids degenerate checksums over data that already contains CRCs.
CRC_MASK_DELTA = 0xA282EAD8
# Roll over to a new file once a file inlined in a row reaches this size.
INLINE_FILE_BYTES = 8 << 20

INDEX_SCHEMA = "doc_id bigint, file string, offset bigint, size bigint, n_tokens bigint, start_in_file bigint"
SHARD_SCHEMA = "file string, records bigint, n_tokens bigint, file_start bigint"
RECORD_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


class CorruptRecord(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def _checksum(content: bytes) -> bytes:
    crc = zlib.crc32(content)
    return CHECKSUM.pack(((crc >> 15 | crc << 17) + CRC_MASK_DELTA) & 0xFFFFFFFF)


def encode_record(document_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialize one document as a record. ``token_ids`` must be 2- or 4-byte little-endian integers."""
    payload = (
        DOCUMENT.pack(document_id or 0, document_id is not None, token_ids.itemsize)
        + token_ids.tobytes()
    )
    length = LENGTH.pack(len(payload))
    return length + _checksum(length) + payload + _checksum(payload)


def read_record(stream: BinaryIO) -> tuple[int | None, np.ndarray]:
    """Read the next record from ``stream`` and return its document id and token ids."""

    def read_verified(size: int) -> bytes:
        content = stream.read(size)
        if len(content) != size or stream.read(CHECKSUM.size) != _checksum(content):
            raise CorruptRecord(
                "a token record is cut short or does not match its checksum"
            )
        return content

    payload = read_verified(*LENGTH.unpack(read_verified(LENGTH.size)))
    document_id, has_id, width = DOCUMENT.unpack_from(payload)
    return document_id if has_id else None, np.frombuffer(
        payload, f"<u{width}", offset=DOCUMENT.size
    )


def _encode_record_blocks(
    batches: Batches, vocabulary: Vocabulary, end_id: int
) -> Iterator[tuple[pa.RecordBatch, bytes]]:
    """Tokenize each block of texts and yield its ``(doc_id, size, n_tokens)`` metadata and concatenated records."""
    for block in blocks(batches):
        encoder = worker_encoder(vocabulary)
        dtype = "<u2" if max(encoder.size - 1, end_id) < 1 << 16 else "<u4"
        ids, lengths = encoder.encode(block["text"], end_id)
        ids, starts, doc_ids = (
            ids.astype(dtype),
            lengths_to_offsets(lengths),
            block["doc_id"].to_pylist(),
        )
        records = [
            encode_record(document_id, ids[start:end])
            for document_id, start, end in zip(doc_ids, starts, starts[1:])
        ]
        sizes = np.fromiter(map(len, records), np.int64)
        yield pa.record_batch(
            {"doc_id": block["doc_id"], "size": sizes, "n_tokens": lengths}
        ), b"".join(records)


def _build_index_batch(
    metadata: pa.RecordBatch,
    file_name: str,
    byte_offset: int = 0,
    token_offset: int = 0,
) -> pa.RecordBatch:
    """Build index rows for consecutive records starting at the given byte and token offsets in a file."""
    return pa.record_batch(
        {
            "doc_id": metadata["doc_id"],
            "file": pa.repeat(file_name, len(metadata)),
            "offset": byte_offset
            + lengths_to_offsets(metadata["size"].to_numpy())[:-1],
            "size": metadata["size"],
            "n_tokens": metadata["n_tokens"],
            "start_in_file": token_offset
            + lengths_to_offsets(metadata["n_tokens"].to_numpy())[:-1],
        }
    )


def _shard_name() -> str:
    return f"shard-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}"


def _write_shard(
    batches: Batches, vocabulary: Vocabulary, end_id: int, folder_uri: str
) -> Batches:
    encoded_blocks = _encode_record_blocks(batches, vocabulary, end_id)
    if (first_block := next(encoded_blocks, None)) is None:
        return
    fs, folder = FileSystem.from_uri(folder_uri)
    file_name = f"{_shard_name()}.bin"
    token_offset = 0
    fs.create_dir(folder)
    with fs.open_output_stream(f"{folder}/{file_name}") as file:
        for metadata, content in chain([first_block], encoded_blocks):
            yield _build_index_batch(metadata, file_name, file.tell(), token_offset)
            file.write(content)
            token_offset += metadata["n_tokens"].sum().as_py()


def _build_inline_shard(
    batches: Batches, vocabulary: Vocabulary, end_id: int, file_bytes: int
) -> Batches:
    """Yield the index rows for a task's files, with each file's bytes inlined in the ``content`` of its first row."""
    encoded_blocks = _encode_record_blocks(batches, vocabulary, end_id)
    stem = _shard_name()
    for file_number, first_block in enumerate(encoded_blocks):
        metadata_batches, buffer = [], bytearray()
        for metadata, content in chain([first_block], encoded_blocks):
            metadata_batches.append(metadata)
            buffer += content
            if len(buffer) >= file_bytes:
                break
        index_batch = _build_index_batch(
            pa.concat_batches(metadata_batches), f"{stem}-{file_number:08d}.bin"
        )
        yield index_batch.append_column(
            "content", pa.array([bytes(buffer), *[None] * (len(index_batch) - 1)])
        )


def _group_contiguous_entries(entries: list[dict]) -> Iterator[list[dict]]:
    """Group one file's index entries into contiguous byte ranges, so each needs a single read of bounded size."""
    span: list[dict] = []
    for entry in entries:
        is_contiguous = (
            span and span[-1]["offset"] + span[-1]["size"] == entry["offset"]
        )
        if span and (
            not is_contiguous or entry["offset"] - span[0]["offset"] > BLOCK_BYTES
        ):
            yield span
            span = []
        span.append(entry)
    yield span


def _decode_records(stream: BinaryIO, token_offsets: list[int]) -> pa.RecordBatch:
    """Decode the next records from ``stream``, one for each of ``token_offsets``."""
    doc_ids, token_arrays = zip(*(read_record(stream) for _ in token_offsets))
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "start": token_offsets,
            "n_tokens": list(map(len, token_arrays)),
            "ids": [token_ids.astype("<u4").tobytes() for token_ids in token_arrays],
        }
    )


def _fetch_records(batches: Batches, folder_uri: str) -> Batches:
    fs, folder = FileSystem.from_uri(folder_uri)
    for batch in batches:
        for file_name, entries in groupby(
            batch.to_pylist(), lambda entry: entry["file"]
        ):
            with fs.open_input_file(f"{folder}/{file_name}") as file:
                for span in _group_contiguous_entries(list(entries)):
                    reader = pa.BufferReader(
                        file.read_at(
                            sum(entry["size"] for entry in span), span[0]["offset"]
                        )
                    )
                    yield _decode_records(reader, [entry["start"] for entry in span])


def _extract_inline_records(batches: Batches) -> Batches:
    """Decode the ``wanted`` records from each file's ``content``, keeping their request order in ``place``."""
    for batch in batches:
        for content, entries in zip(batch["content"], batch["wanted"]):
            content, (offsets, sizes, starts, positions) = content.as_py() or b"", map(
                np.asarray, entries.values.flatten()
            )
            for chunk in slice_by_size(sizes, BLOCK_BYTES):
                records = b"".join(
                    content[offset : offset + size]
                    for offset, size in zip(offsets[chunk], sizes[chunk])
                )
                yield _decode_records(
                    pa.BufferReader(records), starts[chunk].tolist()
                ).append_column("place", positions[chunk])


class TokenStore:
    """An indexed store of token records on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._files = Files(spark, self.folder)
        self._records_uri = self._files.uri(f"{self.folder}/records").replace(
            "s3a://", "s3://", 1
        )

    @cached_property
    def _arrow_can_open(self) -> bool:
        try:
            FileSystem.from_uri(self._records_uri)
        except (OSError, pa.ArrowException):
            return False
        return True

    def write(self, docs: DataFrame, vocabulary: Vocabulary, end_id: int = 0) -> None:
        """Write each row's token ids followed by ``end_id``, in ascending ``doc_id`` order within and across files.

        Null and empty texts produce only ``end_id``. Null document ids sort last, rows are not deduplicated, and
        ties on ``doc_id`` are broken by a hash of the text. The folder must not already contain a store.
        Texts are never truncated, other columns are ignored, and empty input produces an empty store.
        """
        sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
        texts = docs.select(doc_id(), valid_text().alias("text"))
        texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        if self._arrow_can_open:
            write_shard = partial(
                _write_shard,
                vocabulary=vocabulary,
                end_id=end_id,
                folder_uri=self._records_uri,
            )
            map_batches(texts, write_shard, INDEX_SCHEMA).write.parquet(
                f"{self.folder}/index"
            )
        else:
            self._write_through_spark(texts, vocabulary, end_id)

        preceding_files = Window.orderBy("file").rowsBetween(
            Window.unboundedPreceding, -1
        )
        aggregates = count("*").alias("records"), F.sum("n_tokens").alias("n_tokens")
        shards = self._table("index", INDEX_SCHEMA).groupBy("file").agg(*aggregates)
        shards = shards.withColumn(
            "file_start", coalesce(F.sum("n_tokens").over(preceding_files), lit(0))
        )
        shards.write.parquet(f"{self.folder}/shards")

    def _write_through_spark(
        self, texts: DataFrame, vocabulary: Vocabulary, end_id: int
    ) -> None:
        build_shard = partial(
            _build_inline_shard,
            vocabulary=vocabulary,
            end_id=end_id,
            file_bytes=INLINE_FILE_BYTES,
        )
        staging_dir = f"{self.folder}/_staging-{uuid.uuid4().hex}"
        with scratch_tables():
            rows = materialize(
                map_batches(texts, build_shard, f"{INDEX_SCHEMA}, content binary"),
                "carried-records",
            )
            rows.drop("content").write.parquet(f"{self.folder}/index")
            files = rows.where("content IS NOT NULL").selectExpr(
                "file", "string(content)"
            )
            files.write.partitionBy("file").text(
                staging_dir, compression="none", lineSep="\n"
            )
        for path in self._files.below(staging_dir):
            *_, partition_dir, file_name = path.split("/")
            if file_name.startswith("part-"):
                self._files.move(
                    path, f"{self.folder}/records/{partition_dir.removeprefix('file=')}"
                )
        self._files.remove_own(staging_dir, with_content=True)

    def _read_through_spark(self, entries: DataFrame) -> DataFrame:
        """Read the records for the given index rows, grouping requests by file. ``place`` holds the input row order."""
        numbered = entries.withColumn("place", monotonically_increasing_id())
        sorted_entries = sort_array(
            collect_list(F.struct("offset", "size", "start", "place"))
        ).alias("wanted")
        folders = [
            folder
            for folder in [f"{self.folder}/records"]
            if self._files.exists(folder)
        ]
        files = (
            self.spark.read.format("binaryFile")
            .load(folders)
            .selectExpr("_metadata.file_name AS file", "content")
        )
        file_requests = (
            numbered.groupBy("file").agg(sorted_entries).join(files, "file", "left")
        )
        return map_batches(
            file_requests, _extract_inline_records, f"{RECORD_SCHEMA}, place bigint"
        )

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def index(self) -> DataFrame:
        """Return ``(doc_id, file, offset, size, n_tokens, start)``: each record's location and global token offset."""
        entries = self._table("index", INDEX_SCHEMA).join(
            self._table("shards", SHARD_SCHEMA).select("file", "file_start"), "file"
        )
        return entries.selectExpr(
            "doc_id",
            "file",
            "offset",
            "size",
            "n_tokens",
            "file_start + start_in_file AS start",
        )

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Read ``(doc_id, start, n_tokens, ids)`` for the given index rows in order, or for all records by default.

        ``ids`` holds little-endian unsigned 32-bit integers. A corrupt record fails the job.
        """
        requests = (self.index() if entries is None else entries).select(
            "file", "offset", "size", "start"
        )
        if self._arrow_can_open:
            return map_batches(
                requests,
                partial(_fetch_records, folder_uri=self._records_uri),
                RECORD_SCHEMA,
            )
        records = self._read_through_spark(requests)
        return (records if entries is None else records.orderBy("place")).drop("place")

    def read_shuffled(self, seed: int) -> DataFrame:
        """Read all records in a random order determined by ``seed``. With Arrow I/O, only the index is shuffled."""
        return self.read(self.index().orderBy(xxhash64("start", lit(seed))))
