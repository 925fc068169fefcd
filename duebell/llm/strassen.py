"""Exact integer matrix multiplication using Strassen's algorithm (1969)."""

from __future__ import annotations

import numpy as np

# Multiply directly once any dimension is at most this size.
LEAF_SIZE = 16


def _split_quadrants(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    mid_row, mid_col = (dim // 2 for dim in matrix.shape)
    return (
        matrix[:mid_row, :mid_col],
        matrix[:mid_row, mid_col:],
        matrix[mid_row:, :mid_col],
        matrix[mid_row:, mid_col:],
    )


def _multiply(left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
    if not depth:
        return left @ right
    (a11, a12, a21, a22), (b11, b12, b21, b22) = _split_quadrants(
        left
    ), _split_quadrants(right)
    factors = (
        (a11 + a22, b11 + b22),
        (a21 + a22, b11),
        (a11, b12 - b22),
        (a22, b21 - b11),
        (a11 + a12, b22),
        (a21 - a11, b11 + b12),
        (a12 - a22, b21 + b22),
    )
    m1, m2, m3, m4, m5, m6, m7 = (_multiply(a, b, depth - 1) for a, b in factors)
    product = np.empty((len(left), right.shape[1]), m1.dtype)
    c11, c12, c21, c22 = _split_quadrants(product)
    m7 += m1
    m7 += m4
    m6 += m1
    m6 += m3
    np.subtract(m7, m5, out=c11)
    np.add(m3, m5, out=c12)
    np.add(m2, m4, out=c21)
    np.subtract(m6, m2, out=c22)
    return product


def _recursion_depth(dim: int, leaf: int) -> int:
    return (max(dim - 1, 0) // leaf).bit_length()


def select_exact_dtype(
    left_norm: float, right_norm: float, inner_dim: int, leaf: int = LEAF_SIZE
) -> type:
    """Return the fastest dtype that multiplies integer rows and columns within these norm bounds without rounding.

    Floats are much faster than integers and are exact for any integer that fits the mantissa. Each recursion level
    at most doubles the norms of both operands and sums four products.
    """
    upper_bound = (
        4.0 ** (_recursion_depth(inner_dim, leaf) + 1)
        * max(left_norm, 1)
        * max(right_norm, 1)
    )
    return next(
        (
            dtype
            for dtype in (np.float32, np.float64)
            if upper_bound <= 2 ** np.finfo(dtype).nmant
        ),
        np.int64,
    )


def strassen_matmul(
    left: np.ndarray, right: np.ndarray, leaf: int = LEAF_SIZE
) -> np.ndarray:
    """Compute ``left @ right`` for ``int64`` matrices of any shape, using seven half-size products instead of eight.

    Dimensions are zero-padded so they can be halved down to ``leaf``. Intermediate sums may overflow, but the
    wraparound cancels out, so every output entry that fits in 64 bits is exact. The result is also exact for
    matrices cast to the dtype returned by ``select_exact_dtype``.
    """
    (n_rows, inner_dim), n_cols = left.shape, right.shape[1]
    depth = _recursion_depth(min(n_rows, inner_dim, n_cols), leaf)
    padded = (
        np.pad(matrix, [(0, -dim % 2**depth) for dim in matrix.shape])
        for matrix in (left, right)
    )
    return _multiply(*padded, depth)[:n_rows, :n_cols]
