"""Sparse binary matrix product ``A @ B.T``, used to compute pairwise set intersection sizes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from duebell.llm.blocks import concat_ranges, find_run_starts, slice_by_size

# Dense multiplication is cheaper for columns that contribute to more than 1 / DENSE_THRESHOLD of the output entries.
DENSE_THRESHOLD = 256
STRIP_COLUMNS = 2048
ADDITIONS_PER_BATCH = 1 << 20


class SparseRows:
    """A binary matrix with one row per set, stored in compressed sparse column (CSC) format."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        entries = np.concatenate(sets)
        order = np.argsort(entries)
        self.height = len(sets)
        self.rows = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
        self.starts = find_run_starts(entries[order])
        self.columns, self.counts = entries[order[self.starts]], np.diff(
            self.starts, append=len(entries)
        )

    def rows_in(self, col_indices: np.ndarray) -> np.ndarray:
        """Return the concatenated nonzero row indices for ``self.columns[col_indices]``."""
        return self.rows[
            concat_ranges(self.starts[col_indices], self.counts[col_indices])
        ]

    def strip(self, col_indices: np.ndarray) -> np.ndarray:
        """Return the selected columns as a dense matrix. Sums over a strip are small enough to be exact in float32."""
        dense = np.zeros((self.height, len(col_indices)), np.float32)
        dense[
            self.rows_in(col_indices),
            np.repeat(np.arange(len(col_indices)), self.counts[col_indices]),
        ] = 1
        return dense


def count_overlaps(left: SparseRows, right: SparseRows) -> np.ndarray:
    """Count the columns shared by each pair of ``left`` and ``right`` rows, accumulating column by column."""
    _, left_cols, right_cols = np.intersect1d(
        left.columns, right.columns, assume_unique=True, return_indices=True
    )
    overlaps = np.zeros((left.height, right.height), np.int64)
    pair_counts = left.counts[left_cols] * right.counts[right_cols]
    is_dense = pair_counts * DENSE_THRESHOLD > overlaps.size
    sparse_indices = np.flatnonzero(~is_dense)
    dense_indices = np.flatnonzero(is_dense)
    for batch in slice_by_size(pair_counts[sparse_indices], ADDITIONS_PER_BATCH):
        left_batch = left_cols[sparse_indices[batch]]
        right_batch = np.repeat(
            right_cols[sparse_indices[batch]], left.counts[left_batch]
        )
        cells = np.repeat(
            left.rows_in(left_batch) * right.height, right.counts[right_batch]
        ) + right.rows_in(right_batch)
        overlaps += np.bincount(cells, minlength=overlaps.size).reshape(overlaps.shape)
    for start in range(0, len(dense_indices), STRIP_COLUMNS):
        batch = dense_indices[start : start + STRIP_COLUMNS]
        overlaps += (
            left.strip(left_cols[batch]) @ right.strip(right_cols[batch]).T
        ).astype(np.int64)
    return overlaps
