"""Pre-tokenization and a compact hash table for pre-token lookups.

A pre-token is a word with its leading whitespace. Subword tokenizers never merge across pre-token boundaries, so a
text's token ids are the concatenated ids of its pre-tokens, and each distinct pre-token only needs encoding once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from duebell.llm.blocks import (
    to_binary_array,
    sliding_uint64_words,
    flatten_to_bytes,
    combine_hashes,
    lengths_to_offsets,
)

KEY_WORDS = 3
MAX_PROBES = 4
NOT_FOUND = -1

# Second-to-last bytes of the multi-byte characters that a tokenizer may treat as whitespace, such as U+00A0,
# U+2003 and U+2581. Some letters also match, which is harmless: the split after them is just skipped.
_BEFORE_WIDE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x96, 0x9A, 0xA0, 0xC2])
_LEADING_BYTE_MASKS = np.array(
    [(1 << 64) - (1 << 8 * (8 - n)) for n in range(9)], np.uint64
)


@dataclass(frozen=True)
class PreTokens:
    """Dictionary-encoded pre-tokens for a batch of texts.

    ``sequence`` holds indices into ``distinct``, and ``starts`` holds each text's offset in ``sequence``.
    """

    distinct: pa.Array
    sequence: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, split_words: bool = True) -> PreTokens:
        """Split texts before each space or line feed that follows a visible character.

        If ``split_words`` is false, each text is a single pre-token.
        """
        data, offsets = flatten_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if split_words:
            space_idx = np.flatnonzero((data[1:] == 0x20) | (data[1:] == 0x0A)) + 1
            prev_bytes = data[space_idx - 1]
            is_boundary[
                space_idx[
                    (prev_bytes > 0x20)
                    & ((prev_bytes < 0x80) | ~_BEFORE_WIDE_SPACE[data[space_idx - 2]])
                ]
            ] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = to_binary_array(data, boundaries).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per distinct pre-token, over each text."""
        return np.diff(lengths_to_offsets(values[self.sequence])[self.starts])


def pack_keys(pretokens: pa.Array) -> np.ndarray:
    """Pack each pre-token's bytes and length into a fixed-width key. Pre-tokens that don't fit get an all-zero key."""
    data, offsets = flatten_to_bytes(pretokens)
    words = sliding_uint64_words(data, 8 * KEY_WORDS)
    lengths = np.diff(offsets)
    keys = np.empty((len(lengths), KEY_WORDS), np.uint64)
    for i in range(KEY_WORDS):
        keys[:, i] = (
            words[offsets[:-1] + 8 * i]
            & _LEADING_BYTE_MASKS[np.clip(lengths - 8 * i, 0, 8)]
        )
    keys[:, -1] |= lengths.astype(np.uint64)
    keys[lengths >= 8 * KEY_WORDS] = 0
    return keys


class PreTokenTable:
    """A fixed-size open-addressing hash table that maps packed pre-tokens to non-negative integers.

    Lookups compare full keys, so they never return a wrong value. Entries may be evicted as the table fills up.
    """

    def __init__(self, slot_bits: int) -> None:
        self._shift = np.uint64(64 - slot_bits)
        self._slots = np.zeros(
            ((1 << slot_bits) + MAX_PROBES, KEY_WORDS + 1), np.uint64
        )

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(keys), np.uint64)
        for word in keys.T:
            hashes = combine_hashes(hashes, word)
        return (hashes >> self._shift).astype(np.intp)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or ``NOT_FOUND`` if it is missing."""
        values = np.full(len(keys), NOT_FOUND)
        home_slots = self._homes(keys)
        pending = np.flatnonzero(keys[:, -1])
        for probe in range(MAX_PROBES):
            entries, query_keys = self._slots.take(
                home_slots[pending] + probe, axis=0
            ), keys.take(pending, axis=0)
            found = np.logical_and.reduce(
                [entries[:, i] == query_keys[:, i] for i in range(KEY_WORDS)]
            )
            values[pending[found]] = entries[:, KEY_WORDS][found]
            pending = pending[~found & (entries[:, KEY_WORDS - 1] != 0)]
        return values

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert new keys with linear probing, overwriting the last probed slot if none is free."""
        entries = np.column_stack([keys, values.astype(np.uint64)])[keys[:, -1] != 0]
        slot_idx = self._homes(entries[:, :KEY_WORDS])
        for _ in range(MAX_PROBES - 1):
            slot_idx += self._slots[slot_idx, KEY_WORDS - 1] != 0
        slot_idx, first_idx = np.unique(slot_idx, return_index=True)
        self._slots[slot_idx] = entries[first_idx]

    def clear(self) -> None:
        """Remove all entries."""
        self._slots[:] = 0
