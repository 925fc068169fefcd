"""Hard negative mining for contrastive training: find rows with a different label that score close to a positive.

Vectors are quantized to integers, so scores and ties are deterministic across machines. Anchors and candidates are
partitioned into bounded-size blocks, and each task multiplies one *tile* (a block of each) with Strassen's algorithm.
Score matrices are never shuffled. Scores that can still reach the top k go into small heaps that can be merged in any
order, first within a task and then across tasks.

The search has two passes: one over rows with the same label to find each anchor's positives, then one over the other
rows, with a heap for the score window below each positive. Neither side is broadcast, so both can be arbitrarily large.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    desc,
    expr,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    transform,
    xxhash64,
)

from duebell.llm.blocks import map_groups, lengths_to_offsets
from duebell.llm.strassen import select_exact_dtype, strassen_matmul
from duebell.operators.joins import lookup_join
from duebell.session import materialize

# Default rows per block. With more anchors than that, blocks grow up to the limit on total vector components.
BLOCK_ROWS, BLOCK_COMPONENTS = 8192, 1 << 21
# Tiles are multiplied in chunks of this many anchors and candidates so that the scores fit in the CPU cache.
PIECE_ANCHORS, PIECE_CANDIDATES = 256, 2048
# Empty heaps cannot prune any scores, so the first chunk is kept small.
INITIAL_CANDIDATES = 256
SHORT_LIST_THRESHOLD = 48
# Sentinel score for an empty heap slot, lower than any real score.
EMPTY_SLOT = np.iinfo(np.int64).min
HEAP_ENTRY_SCHEMA = "serial bigint, slot bigint, vec_id bigint, score bigint"


@dataclass(frozen=True)
class MiningConfig:
    """Settings for mining up to ``positives`` positives per anchor and ``negatives`` negatives per positive.

    A negative must score from ``min_percent`` to ``max_percent`` of its positive's score. The upper bound excludes
    rows so similar that they are probably mislabelled. Each component ``x`` is quantized to ``floor(scale * x)``.
    """

    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: int = 256

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives, self.scale) < 1
            or not 0 <= self.min_percent <= self.max_percent <= 100
        ):
            raise ValueError(
                "counts and scale must be positive, and the window must lie within 0 to 100 percent"
            )

    def window(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive lower and upper bounds on a negative's score for each positive's score."""
        quotient, remainder = np.divmod(scores, 100)
        return (
            quotient * self.min_percent - (-remainder * self.min_percent // 100),
            quotient * self.max_percent + remainder * self.max_percent // 100,
        )


class TopKHeaps(NamedTuple):
    """Bounded heaps along the last axis, each sorted by descending score and then ascending ID."""

    scores: np.ndarray
    ids: np.ndarray

    @classmethod
    def fill(
        cls, scores: np.ndarray, eligible: np.ndarray, ids: np.ndarray, size: int
    ) -> TopKHeaps:
        """Build heaps from the top ``size`` eligible scores. The last axis must be ordered by ascending ``ids``."""
        remaining = np.where(eligible, scores, EMPTY_SLOT)
        top_indices = []
        top_scores = []
        for _ in range(size):
            top_indices.append(remaining.argmax(axis=-1, keepdims=True))
            top_scores.append(np.take_along_axis(remaining, top_indices[-1], -1))
            np.put_along_axis(remaining, top_indices[-1], EMPTY_SLOT, -1)
        return cls(np.concatenate(top_scores, -1), ids[np.concatenate(top_indices, -1)])

    def merge(self, other: TopKHeaps) -> TopKHeaps:
        """Return new heaps holding the top k entries from ``self`` and ``other`` combined."""
        scores, ids = (np.concatenate(arrays, -1) for arrays in zip(self, other))
        top_indices = np.lexsort((ids, ~scores))[..., : self.ids.shape[-1]]
        return TopKHeaps(
            np.take_along_axis(scores, top_indices, -1),
            np.take_along_axis(ids, top_indices, -1),
        )


def _pad_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert integer lists to a zero-padded matrix with one row per list, plus a validity mask."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    valid_mask = np.arange(lengths.max()) < lengths[:, None]
    matrix = np.zeros(valid_mask.shape, np.int64)
    matrix[valid_mask] = pc.list_flatten(lists).to_numpy()
    return matrix, valid_mask


def _iter_candidate_lists(
    candidate_mask: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices, padded column indices and a validity mask for the true entries of ``candidate_mask``.

    Short and long lists are batched separately so that one dense row does not increase the padding for all rows.
    """
    row_indices, col_indices = np.divmod(
        np.flatnonzero(candidate_mask), candidate_mask.shape[1]
    )
    counts = np.bincount(row_indices)
    offsets = lengths_to_offsets(counts)
    for batch_mask in (
        (counts > 0) & (counts <= SHORT_LIST_THRESHOLD),
        counts > SHORT_LIST_THRESHOLD,
    ):
        if len(rows := np.flatnonzero(batch_mask)):
            positions = offsets[rows, None] + np.arange(counts[rows].max())
            yield rows, col_indices.take(positions, mode="clip"), positions < offsets[
                rows + 1, None
            ]


class _Tile:
    """The rows of one tile, sorted by ID. Only anchors have ``positive_scores``, which is empty in the first pass."""

    def __init__(self, rows: pa.Table, mining: MiningConfig) -> None:
        rows = rows.sort_by("vec_id")
        self.mining = mining
        self.serials = rows["serial"].to_numpy()
        self.ids = rows["vec_id"].to_numpy()
        self.labels = pc.index_in(rows["label"], rows["label"].unique()).to_numpy()
        vectors, _ = _pad_lists(rows["vector"])
        self.positive_scores, self.has_positive = _pad_lists(rows["positive_scores"])
        is_anchor = rows["positive_scores"].is_valid().to_numpy()
        self.anchors = np.flatnonzero(is_anchor)
        candidates = np.flatnonzero(~is_anchor)
        norms = np.linalg.norm(vectors.astype(float), axis=1)
        max_norms = norms[self.anchors].max(initial=0), norms[candidates].max(initial=0)
        if math.prod(max_norms) >= 2.0**62:
            raise OverflowError(
                "scores may not fit in 64 bits; normalize the vectors or use a smaller scale"
            )
        self.vectors = vectors.astype(
            select_exact_dtype(*max_norms, vectors.shape[1]), copy=False
        )
        chunks = [
            candidates[:INITIAL_CANDIDATES],
            *_chunk_rows(candidates[INITIAL_CANDIDATES:], PIECE_CANDIDATES),
        ]
        self.pieces = [
            (chunk, self.vectors[chunk].T.copy()) for chunk in chunks if len(chunk)
        ]

    def _heaps(
        self,
        anchors: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        size: int,
        pair_filter: Callable,
    ) -> TopKHeaps:
        """Build a heap per anchor and score window ``[low, high]`` from the candidates that pass ``pair_filter``."""
        heaps = TopKHeaps(
            np.full((*low.shape, size), EMPTY_SLOT),
            np.zeros((*low.shape, size), np.int64),
        )
        anchor_vectors = self.vectors[anchors]
        for candidates, candidate_matrix in self.pieces:
            score_matrix = strassen_matmul(anchor_vectors, candidate_matrix)
            # Candidates are processed in ID order, so a tie with a heap's last entry cannot replace it.
            thresholds = np.maximum(low, heaps.scores[..., -1] + 1)
            can_improve = thresholds <= high
            min_score = thresholds.min(
                1, keepdims=True, where=can_improve, initial=~EMPTY_SLOT
            ).astype(score_matrix.dtype)
            max_score = high.max(
                1, keepdims=True, where=can_improve, initial=EMPTY_SLOT
            ).astype(score_matrix.dtype)
            for rows, cols, valid_mask in _iter_candidate_lists(
                (score_matrix >= min_score) & (score_matrix <= max_score)
            ):
                candidate_indices = candidates[cols]
                scores = score_matrix[rows[:, None], cols].astype(np.int64)[:, None]
                is_valid_pair = valid_mask & pair_filter(
                    anchors[rows, None], candidate_indices
                )
                in_window = (scores >= thresholds[rows, :, None]) & (
                    scores <= high[rows, :, None]
                )
                top_scores, top_indices = TopKHeaps.fill(
                    scores,
                    is_valid_pair[:, None] & in_window,
                    np.arange(cols.shape[1]),
                    size,
                )
                chunk_heaps = TopKHeaps(
                    top_scores,
                    self.ids[
                        np.take_along_axis(candidate_indices[:, None], top_indices, -1)
                    ],
                )
                heaps.scores[rows], heaps.ids[rows] = chunk_heaps.merge(
                    TopKHeaps(heaps.scores[rows], heaps.ids[rows])
                )
        return heaps

    def _alike(self, anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        return (self.labels[anchors] == self.labels[candidates]) & (
            self.ids[anchors] != self.ids[candidates]
        )

    def _unlike(self, anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        return self.labels[anchors] != self.labels[candidates]

    def positive_heaps(self, anchors: np.ndarray) -> TopKHeaps:
        """Build one heap per anchor from candidates with the same label and a different ID."""
        low = np.full((len(anchors), 1), EMPTY_SLOT)
        return self._heaps(anchors, low, ~low, self.mining.positives, self._alike)

    def window_heaps(self, anchors: np.ndarray) -> TopKHeaps:
        """Build one heap per anchor-positive pair from candidates in its score window that have a different label."""
        low, high = self.mining.window(self.positive_scores[anchors])
        high = np.where(self.has_positive[anchors], high, EMPTY_SLOT)
        return self._heaps(anchors, low, high, self.mining.negatives, self._unlike)


def _chunk_rows(rows: np.ndarray, size: int) -> list[np.ndarray]:
    return [rows[start : start + size] for start in range(0, len(rows), size)]


def _search_tile(
    rows: pa.Table, mining: MiningConfig, heaps_of: Callable[..., TopKHeaps]
) -> pa.Table:
    """Return the heap entries built by the ``_Tile`` method ``heaps_of``. ``slot`` indexes an anchor's heaps."""
    tile = _Tile(rows, mining)
    entries = [np.empty((4, 0), np.int64)]
    if tile.pieces:
        for anchors in _chunk_rows(tile.anchors, PIECE_ANCHORS):
            heaps = heaps_of(tile, anchors)
            anchor, slot, _ = occupied = np.nonzero(heaps.scores != EMPTY_SLOT)
            entries.append(
                np.stack(
                    [
                        tile.serials[anchors[anchor]],
                        slot,
                        heaps.ids[occupied],
                        heaps.scores[occupied],
                    ]
                )
            )
    return pa.table([*np.hstack(entries)], ["serial", "slot", "vec_id", "score"])


def _search_top_k(
    anchors: DataFrame,
    candidates: DataFrame,
    search_fn: Callable[[pa.Table], pa.Table],
    size: int,
) -> DataFrame:
    """Search all tiles, merge their heaps and add each entry's ``rank``.

    Rows are compared only within a ``part``, on a grid of ``down`` anchor blocks by ``across`` candidate blocks.
    """

    def assign_tiles(rows: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        rows = rows.withColumn(hash_axis, expr(f"pmod(xxhash64(serial), {hash_axis})"))
        return rows.withColumn(
            replicate_axis, expr(f"explode(sequence(0L, {replicate_axis} - 1))")
        )

    tiles = assign_tiles(anchors, "down", "across").unionByName(
        assign_tiles(candidates, "across", "down"), allowMissingColumns=True
    )
    entries = map_groups(
        tiles, ["part", "down", "across"], search_fn, HEAP_ENTRY_SCHEMA
    )
    # Spark applies this limit before the shuffle too, so a task sends at most one full heap per slot.
    rank = row_number().over(
        Window.partitionBy("serial", "slot").orderBy(desc("score"), "vec_id")
    )
    return entries.withColumn("rank", rank).where(col("rank") <= size)


def _find_positives(
    rows: DataFrame, mining: MiningConfig, block_rows: int
) -> DataFrame:
    """Return ``(serial, positives)``. Rows are hash-partitioned by label, and skewed partitions get a larger grid."""
    partitioned = rows.withColumn(
        "part", pmod(xxhash64("label"), lit(rows.count() // block_rows + 1))
    )
    grid_dims = (
        ceil(count / block_rows) for count in (count_if("is_anchor"), F.count("*"))
    )
    grids = materialize(
        partitioned.groupBy("part")
        .agg(*grid_dims)
        .toDF("part", "down", "across")
        .where("down > 0"),
        "grids",
    )
    candidates = lookup_join(partitioned, grids, "part", "inner")
    anchors = candidates.where("is_anchor").withColumn(
        "positive_scores", array().cast("array<bigint>")
    )
    search_fn = partial(_search_tile, mining=mining, heaps_of=_Tile.positive_heaps)
    positives = _search_top_k(anchors, candidates, search_fn, mining.positives)
    return positives.groupBy("serial").agg(
        expr("sort_array(collect_list(struct(rank, vec_id, score))) AS positives")
    )


def _find_negatives(
    matched_anchors: DataFrame, rows: DataFrame, mining: MiningConfig, block_rows: int
) -> DataFrame:
    """Return the top negatives for anchors that have positives. ``slot`` is the index of the corresponding positive."""
    num_anchor_blocks, num_candidate_blocks = (
        lit(df.count() // block_rows + 1) for df in (matched_anchors, rows)
    )
    grid = {"part": lit(0), "down": num_anchor_blocks, "across": num_candidate_blocks}
    anchors = matched_anchors.selectExpr(
        *rows.columns, "positives.score AS positive_scores"
    )
    search_fn = partial(_search_tile, mining=mining, heaps_of=_Tile.window_heaps)
    return _search_top_k(
        anchors.withColumns(grid), rows.withColumns(grid), search_fn, mining.negatives
    )


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    # Spark orders NaN above infinity, and a null component makes the predicate null, so both are filtered out.
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return embeddings.where(
        is_finite & isnotnull("label") & isnotnull("vec_id")
    ).select(
        monotonically_increasing_id().alias("serial"),
        col("vec_id").cast("bigint").alias("vec_id"),
        col("label").cast("string").alias("label"),
        transform(vector, lambda x: floor(x * scale)).alias("vector"),
        is_anchor.alias("is_anchor"),
    )


def _choose_block_rows(rows: DataFrame) -> int:
    """Scale the block size with the anchor count, since each vector is shuffled once per block on the other side."""
    num_anchors, max_dim = rows.agg(
        count_if("is_anchor"), F.max(F.size("vector"))
    ).first()
    return max(BLOCK_ROWS, min(num_anchors + 1, BLOCK_COMPONENTS // (max_dim or 1)))


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
    block_rows: int | None = None,
) -> DataFrame:
    """Return ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` using exact search.

    ``embeddings`` has columns ``(vec_id, embedding, label)``, and ``is_anchor`` selects the anchor rows. Candidates
    are ranked by descending inner product with the anchor, then by ascending ID. An anchor's positives are its
    top-ranked rows with the same label and a different ID. A positive that scores below zero has an empty score
    window, and a positive without negatives produces no rows.

    Rows with a null ID, label or vector, or with a null or non-finite component, are dropped. Shorter vectors are
    zero-padded. Duplicate rows are separate anchors and candidates. The job fails if vector norms are large enough
    that a score could overflow. Other columns are ignored, empty input returns no rows, and ``block_rows`` only
    affects performance.
    """
    rows = materialize(
        _quantize_embeddings(embeddings, is_anchor, mining.scale), "quantized-vectors"
    )
    block_rows = block_rows or _choose_block_rows(rows)
    matched_anchors = materialize(
        rows.where("is_anchor").join(
            _find_positives(rows, mining, block_rows), "serial"
        ),
        "anchors",
    )
    negatives = _find_negatives(matched_anchors, rows, mining, block_rows)
    return negatives.join(
        matched_anchors.selectExpr("serial", "vec_id AS anchor_id", "positives"),
        "serial",
    ).selectExpr(
        "anchor_id",
        "positives[int(slot)].vec_id AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "positives[int(slot)].score AS positive_score",
        "score AS negative_score",
    )
