"""Build the sparse document-shingle incidence matrix and compute prefixes for similarity joins.

The matrix is partitioned into size-bounded *blocks* of consecutive rows and *bands* of columns. Only their
intersections, called *cells*, are shuffled, as packed arrays. A cell stores each column ID once, so even a shingle
that appears in every document adds just one entry per block to its band.

Prefix filtering (Bayardo, Ma and Srikant, 2007) relies on highly similar rows sharing a column in their *prefixes*,
the few rarest columns of each. Most prefixes contain only columns unique to their row, so those rows can be pruned.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, monotonically_increasing_id

from duebell.llm.blocks import (
    Batches,
    arrow_schema,
    blocks,
    map_batches,
    map_groups,
    combine_hashes,
    pack,
    concat_ranges,
    find_run_starts,
    split_words,
    lengths_to_offsets,
    unpack,
)
from duebell.session import fresh_folder, materialize
from duebell.sources.folders import Files

# Bytes of input text per block and per band, and the maximum number of rows per block.
BLOCK_TEXT_BYTES = 4 << 20
BLOCK_ROWS = 1 << 13
# Frequencies are quantized to one byte on a log scale with this many levels per doubling. Level 0 is one occurrence.
LEVELS_PER_DOUBLING = 8

ROW_SCHEMA = (
    "serial bigint, doc_id bigint, text_hash bigint, digest binary, size bigint"
)
CELL_SCHEMA = "block bigint, band bigint, columns binary, counts binary, rows binary"


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's shingles, ignoring ASCII case.

    A text with fewer than ``shingle_words`` words produces a single shingle.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, split_words(text.lower())), np.uint64
    )
    width = min(shingle_words, len(word_hashes))
    shingles = word_hashes[: len(word_hashes) - width + 1]
    for offset in range(1, width):
        shingles = combine_hashes(
            shingles, word_hashes[offset : offset + len(shingles)]
        )
    shingles.sort()
    return shingles[find_run_starts(shingles)]


def set_digest(shingles: np.ndarray) -> bytes:
    """Return a 128-bit digest of a shingle set."""
    return xxhash.xxh3_128_digest(shingles)


def _columns(shingles: np.ndarray, bands: int) -> np.ndarray:
    """Map each shingle to a column ID made of its band and 32 hash bits. Collisions affect only performance."""
    return (
        (shingles >> np.uint64(32)) * np.uint64(bands) >> np.uint64(32) << np.uint64(32)
    ) | shingles.astype("u4")


def shared_shingles(
    text: bytes, is_shared: bytes, shingle_words: int, bands: int
) -> np.ndarray:
    """Return a text's shingles, excluding those that the ``is_shared`` mask marks as unique to its row."""
    shingles = hash_shingles(text, shingle_words)
    return np.sort(
        shingles[np.argsort(_columns(shingles, bands))][np.frombuffer(is_shared, bool)]
    )


def _build_cells(shingle_sets: list[np.ndarray], block_id: int, bands: int) -> dict:
    """Build a block's cells: per band, the distinct ``columns``, their entry ``counts``, and the entries' ``rows``."""
    columns = _columns(np.concatenate(shingle_sets), bands)
    order = np.argsort(columns)
    rows = np.repeat(
        np.arange(len(shingle_sets), dtype="u2"), list(map(len, shingle_sets))
    )[order]
    column_offsets = np.append(find_run_starts(columns[order]), len(order))
    columns = columns[order[column_offsets[:-1]]].astype("i8")
    band_offsets = np.append(find_run_starts(columns >> 32), len(columns))
    return {
        "block": np.full(len(band_offsets) - 1, block_id),
        "band": columns[band_offsets[:-1]] >> 32,
        "columns": pack(columns.astype("u4"), band_offsets),
        "counts": pack(np.diff(column_offsets).astype("u2"), band_offsets),
        "rows": pack(rows, column_offsets[band_offsets]),
    }


def _partition_matrix(
    batches: Batches, shingle_words: int, bands: int, block_text: int, schema: pa.Schema
) -> Batches:
    bounded_batches = (
        batch[start : start + BLOCK_ROWS]
        for batch in batches
        for start in range(0, len(batch), BLOCK_ROWS)
    )
    for block in blocks(bounded_batches, block_text):
        shingle_sets = [
            hash_shingles(text, shingle_words) for text in block["text"].to_pylist()
        ]
        row_metadata = {name: block[name] for name in ("serial", "doc_id", "text_hash")}
        row_metadata |= {
            "digest": list(map(set_digest, shingle_sets)),
            "size": list(map(len, shingle_sets)),
        }
        for column_data in (
            row_metadata,
            _build_cells(shingle_sets, block["serial"][0].as_py(), bands),
        ):
            null_column = pa.nulls(len(next(iter(column_data.values()))))
            yield pa.record_batch(
                [column_data.get(name, null_column) for name in schema.names], schema
            )


def _compute_band_frequencies(cells: pa.Table) -> pa.Table:
    """Compute the column frequency ``levels`` and the ``shared`` columns for each cell in a band."""
    (columns, offsets), (counts, _) = unpack(cells["columns"], "u4"), unpack(
        cells["counts"], "u2"
    )
    _, inverse = np.unique(columns, return_inverse=True)
    levels = (
        np.ceil(LEVELS_PER_DOUBLING * np.log2(np.bincount(inverse, counts)))
        .clip(max=255)
        .astype("u1")[inverse]
    )
    shared = pack(columns[levels > 0], lengths_to_offsets(levels > 0)[offsets])
    return pa.table(
        {
            "block": cells["block"],
            "band": cells["band"],
            "levels": pack(levels, offsets),
            "shared": shared,
        }
    )


def _compute_block_prefixes(
    cells: pa.Table, frequencies: pa.Table, percent: int
) -> pa.Table:
    cells = cells.sort_by("band")
    frequencies = frequencies.sort_by("band")
    (rows, _), (counts, _) = unpack(cells["rows"], "u2"), unpack(cells["counts"], "u2")
    (levels, _), (columns, offsets) = unpack(frequencies["levels"], "u1"), unpack(
        frequencies["shared"], "u4"
    )
    columns = (
        np.repeat(frequencies["band"].to_numpy(), np.diff(offsets)) << 32 | columns
    )
    counts, is_shared = counts[levels > 0], np.repeat(levels > 0, counts)
    sizes = np.bincount(rows)
    shared_counts = np.bincount(rows[is_shared], minlength=len(sizes))
    prefix_lengths = shared_counts + 1 + (-sizes * percent) // 100
    is_candidate = (prefix_lengths > 0) & (sizes > 0)

    # Sort entries in shared columns by row, then by ascending frequency. Both sorts are stable, so ties keep column order.
    order = np.lexsort((np.repeat(levels[levels > 0], counts), rows[is_shared]))
    prefixes = np.repeat(columns, counts)[
        order[
            concat_ranges(
                lengths_to_offsets(shared_counts)[:-1][is_candidate],
                prefix_lengths[is_candidate],
            )
        ]
    ]
    shared_masks = is_shared[is_candidate[rows]][
        np.argsort(rows[is_candidate[rows]], kind="stable")
    ]
    return pa.table(
        {
            "serial": cells["block"][0].as_py() + np.flatnonzero(is_candidate),
            "shared": shared_counts[is_candidate],
            "prefix": pa.ListArray.from_arrays(
                lengths_to_offsets(prefix_lengths[is_candidate]).astype("i4"), prefixes
            ),
            "is_shared": pack(shared_masks, lengths_to_offsets(sizes[is_candidate])),
        }
    )


def _compute_prefixes(cells: DataFrame, percent: int) -> DataFrame:
    ddl = "block bigint, band bigint, levels binary, shared binary"
    frequencies = map_groups(
        cells.select("block", "band", "columns", "counts"),
        ["band"],
        _compute_band_frequencies,
        ddl,
    )
    cogrouped = (
        cells.select("block", "band", "counts", "rows")
        .groupBy("block")
        .cogroup(frequencies.groupBy("block"))
    )
    ddl = "serial bigint, shared bigint, prefix array<bigint>, is_shared binary"
    return cogrouped.applyInArrow(
        lambda cells, frequencies: _compute_block_prefixes(cells, frequencies, percent),
        ddl,
    )


class IncidenceMatrix(NamedTuple):
    """Row metadata and prefixes of an incidence matrix whose columns are partitioned into ``bands`` bands.

    ``rows`` has ``(serial, doc_id, text_hash, digest, size)``: the row ID, document key, and shingle set summary.
    ``prefixes`` has ``(serial, shared, prefix, is_shared)`` for candidate rows. ``shared`` counts the columns that
    also occur in other rows, ``prefix`` lists the rarest of them in order, and ``is_shared`` is a mask of all of them.
    """

    rows: DataFrame
    prefixes: DataFrame
    bands: int


def build_incidence_matrix(
    texts: DataFrame,
    shingle_words: int,
    percent: int,
    block_text: int = BLOCK_TEXT_BYTES,
) -> IncidenceMatrix:
    """Build the matrix for ``texts (doc_id, text_hash, text)``, with prefixes for a row overlap of ``percent``."""
    spark = texts.sparkSession
    ddl = f"{ROW_SCHEMA}, {CELL_SCHEMA}"
    bands = (texts.agg(F.sum(length("text"))).first()[0] or 0) // block_text + 1
    partition_fn = partial(
        _partition_matrix,
        shingle_words=shingle_words,
        bands=bands,
        block_text=block_text,
    )
    # Serials are consecutive within a partition, so a block's ID is its first serial and rows are offsets from it.
    texts_with_ids = texts.withColumn("serial", monotonically_increasing_id())
    path = fresh_folder(spark, "incidence")
    map_batches(
        texts_with_ids, partial(partition_fn, schema=arrow_schema(ddl)), ddl
    ).write.parquet(path)
    staged = spark.read.schema(ddl).parquet(path)
    rows = materialize(
        staged.where("serial IS NOT NULL").select(arrow_schema(ROW_SCHEMA).names),
        "incidence-rows",
    )
    prefixes = materialize(
        _compute_prefixes(staged.where("block IS NOT NULL"), percent), "prefixes"
    )
    # Delete the staged cells, which are as large as the input texts and no longer needed.
    Files(spark, path).remove_own(path, with_content=True)
    return IncidenceMatrix(rows, prefixes, bands)
