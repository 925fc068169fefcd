"""Utilities for running vectorized Arrow and NumPy code on executors in size-bounded blocks of text."""

from __future__ import annotations

import io
import re
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duebell.session import fresh_folder
from duebell.sources.folders import Files

BLOCK_BYTES = 1 << 20
# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
ROW_OVERHEAD_BYTES = 16

Batches = Iterator[pa.RecordBatch]

_WHITESPACE_PATTERN = re.compile(rb"\s")
_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to executors through the shared folder, so they do not need it installed."""
    if spark.sparkContext in _contexts_with_library:
        return
    zip_buffer = io.BytesIO()
    pending = [("duebell", resources.files("duebell"))]
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    path = f"{fresh_folder(spark, 'library')}.zip"
    files = Files(spark, path)
    files.write(path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(files.uri(path))
    _contexts_with_library.add(spark.sparkContext)


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with this package available on the executors."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def map_groups(
    rows: DataFrame,
    key: Sequence[str],
    function: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Run ``applyInArrow`` with this package available on the executors. The caller must bound the group size."""
    ship_library(rows.sparkSession)
    return rows.groupBy(*key).applyInArrow(lambda group: function(group), schema)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_texts(
    spark: SparkSession,
    text: Column,
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``function`` to each block of a non-null ``text`` column, returning a column of ``return_type``."""
    ship_library(spark)

    @arrow_udf(return_type)
    def apply_by_block(texts: pa.Array) -> pa.Array:
        text_blocks = [
            texts[row_slice] for row_slice in _slice_by_bytes(texts, BLOCK_BYTES)
        ] or [texts]
        return pa.concat_arrays([function(block) for block in text_blocks])

    # Mark the UDF nondeterministic to prevent filter pushdown, which would process every text twice.
    return apply_by_block.asNondeterministic()(text)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def _slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    return slice_by_size(
        pc.binary_length(texts).to_numpy() + ROW_OVERHEAD_BYTES, max_bytes
    )


def blocks(batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES) -> Batches:
    """Split batches into blocks with at most ``max_bytes`` of ``text``. An oversized text gets its own block."""
    for batch in batches:
        for row_slice in _slice_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array delimited by ``offsets``, without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize the values between each pair of adjacent ``offsets`` as a byte string."""
    return to_binary_array(values.view(np.uint8), offsets * values.itemsize).cast(
        pa.binary()
    )


def unpack(packed: pa.ChunkedArray, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of ``pack`` into values and offsets. ``dtype`` must match the original values."""
    data, offsets = flatten_to_bytes(packed.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def iter_text_chunks(text: bytes, max_bytes: int = BLOCK_BYTES) -> Iterator[bytes]:
    """Yield chunks of about ``max_bytes``, splitting only at word boundaries."""
    start = 0
    while start < len(text):
        separator = _WHITESPACE_PATTERN.search(text, start + max_bytes)
        end = separator.end() if separator else len(text)
        yield text[start:end]
        start = end


def split_words(text: bytes) -> Iterator[bytes]:
    """Iterate lazily over the words of ``text.split()`` to limit memory use on long texts."""
    return chain.from_iterable(map(bytes.split, iter_text_chunks(text)))


def sliding_uint64_words(data: np.ndarray, padding: int) -> np.ndarray:
    """Return the big-endian uint64 starting at each byte offset, including ``padding`` trailing zero bytes."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, ">u8", padded, strides=1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of each pair of unsigned integers."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed += right
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed
