"""Integer bitsets for exact distinct counts over small, dense domains.

A bitset is stored as rows of ``(word, bits)``. Bitsets are merged with ``bit_or``, so only one row is
shuffled per word instead of up to ``WORD_BITS``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, shiftright

WORD_SHIFT = 6
WORD_BITS = 1 << WORD_SHIFT


def word_index(member: str) -> Column:
    """Return the index of the word that contains ``member``."""
    return shiftright(member, WORD_SHIFT)


def bit_mask(member: str) -> Column:
    """Return the bitmask for ``member`` within its word."""
    return expr(f"shiftleft(1L, int(pmod({member}, {WORD_BITS})))")


def range_mask(word: str, first: str, last: str) -> Column:
    """Return a word's bitmask for the inclusive range ``first`` to ``last``, which must overlap the word."""
    low = f"int(greatest({first} - {word} * {WORD_BITS}, 0))"
    high = f"int(least({last} - {word} * {WORD_BITS}, {WORD_BITS - 1}))"
    return expr(
        f"shiftleft(-1L, {low}) & shiftrightunsigned(-1L, {WORD_BITS - 1} - {high})"
    )


def unpack(df: DataFrame, output_col: str) -> DataFrame:
    """Explode each ``(word, bits)`` row into one row per set member, stored in ``output_col``."""
    positions = df.selectExpr("*", f"explode(sequence(0, {WORD_BITS - 1})) AS position")
    return positions.where("getbit(bits, position) = 1").selectExpr(
        "*", f"word * {WORD_BITS} + position AS {output_col}"
    )
