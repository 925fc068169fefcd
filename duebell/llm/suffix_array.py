"""Build a suffix array over the bytes of one size-bounded shard using two-stage sorting (Itoh and Tanaka, 1999).

Suffixes are ordered by their first ``depth`` bytes, which is sufficient to find repeated substrings of that length.
"""

from __future__ import annotations

import numpy as np

from duebell.llm.blocks import sliding_uint64_words, concat_ranges


def _is_s_type_suffix(data: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes, which sort before the next suffix. In a run of equal bytes, the next byte sets the type."""
    run_ends = np.flatnonzero(data[:-1] != data[1:])
    is_s_type_run = np.append(data[run_ends] < data[run_ends + 1], False)
    return np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1, append=len(data) - 1))


def _radix_sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Sort ``suffixes`` in place with an MSD radix sort. Each pass breaks remaining ties on the next few bytes."""
    words = sliding_uint64_words(data, depth).astype(np.uint64)
    tied = np.arange(len(suffixes))
    group_ids = np.zeros(len(suffixes), np.uint64)
    offset = 0
    while len(tied) and offset < depth:
        step = (64 - int(group_ids[-1]).bit_length()) // 8
        tied_suffixes = suffixes[tied]
        keys = group_ids << np.uint64(8 * step % 64) | words[
            tied_suffixes + offset
        ] >> np.uint64(64 - 8 * step)
        order = np.argsort(keys)
        suffixes[tied], keys = tied_suffixes[order], keys[order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        tied = tied[is_tied]
        group_ids = np.cumsum(is_boundary[:-1][is_tied], dtype=np.uint64)
        offset = offset + step
    return suffixes


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data``, sorted by their first ``depth`` bytes.

    Stage one sorts only the S-type suffixes and places them at the ends of their first-byte buckets.
    Stage two is an induced sort: it scans the buckets in ascending order and writes each suffix's
    predecessor, if L-type, to the next free slot of that predecessor's bucket.
    """
    suffix_array = np.empty(len(data), np.int64)
    if not len(data):
        return suffix_array
    is_s_type = _is_s_type_suffix(data)
    bucket_sizes = np.bincount(data, minlength=256)
    s_counts = np.bincount(data[is_s_type], minlength=256)
    ends = np.cumsum(bucket_sizes)
    suffix_array[concat_ranges(ends - s_counts, s_counts)] = _radix_sort_suffixes(
        data, np.flatnonzero(is_s_type), depth
    )

    next_free = ends - bucket_sizes

    def induce_from(suffixes: np.ndarray) -> None:
        predecessors = suffixes[suffixes > 0] - 1
        predecessors = predecessors[~is_s_type[predecessors]]
        counts = np.bincount(data[predecessors], minlength=256)
        suffix_array[concat_ranges(next_free, counts)] = predecessors[
            np.argsort(data[predecessors], kind="stable")
        ]
        next_free[:] += counts

    induce_from(np.array([len(data)]))
    for byte in np.flatnonzero(bucket_sizes):
        scan_start = ends[byte] - bucket_sizes[byte]
        while scan_start < (scan_end := next_free[byte]):
            induce_from(suffix_array[scan_start:scan_end])
            scan_start = scan_end
        induce_from(suffix_array[scan_start : ends[byte]])
    return suffix_array


def _count_leading_zero_bytes(words: np.ndarray) -> np.ndarray:
    swapped = words.byteswap()
    return np.bitwise_count(~swapped & (swapped - np.uint64(1))).astype(np.int64) >> 3


def build_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each sorted suffix's longest common prefix (LCP) length with the previous one, capped at ``depth``."""
    words = sliding_uint64_words(data, depth).astype(np.uint64)
    lcp = np.full(len(suffixes), depth)
    pending = np.arange(1, len(suffixes))
    left = suffixes[:-1]
    right = suffixes[1:]
    for offset in range(0, depth, 8):
        diff_bits = words[offset:].take(left) ^ words[offset:].take(right)
        lcp[pending] = offset + _count_leading_zero_bytes(diff_bits)
        matches = np.flatnonzero(diff_bits == 0)
        pending = pending[matches]
        left = left[matches]
        right = right[matches]
    lcp[:1] = 0
    lcp[1:] = np.minimum(lcp[1:], len(data) - np.maximum(suffixes[:-1], suffixes[1:]))
    return np.minimum(lcp, depth)
