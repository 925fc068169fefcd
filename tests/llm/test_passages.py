"""Test suffix arrays against naive sorting, and passage deduplication against brute-force window counts."""

import hashlib
import random
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebell.llm import passages, queries
from duebell.llm.corpus import read_table
from duebell.llm.passages import WINDOWS_PER_SCAN, remove_repeated_passages
from duebell.llm.suffix_array import build_lcp_array, build_suffix_array
from duebell.session import create_small_dataframe
from tests.llm.corpora import (
    documents,
    fail_first_task_attempt,
    sort_rows,
    generate_edge_case_rows,
    generate_text,
)
from tests.support import data_dir, to_sorted_tuples


def brute_force_duplicate_passages(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[n : n + length] for text in texts for n in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for n in range(len(text) - length + 1):
            if counts[text[n : n + length]] > 1:
                duplicate_mask[n : n + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, masked in zip(text, duplicate_mask) if not masked
        )


def removed(docs, *args):
    result = remove_repeated_passages(docs, *args).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 97, 255]), max_size=120).map(bytes) | st.binary(),
    st.integers(1, 40),
)
def test_suffix_and_lcp_arrays_are_correct_up_to_depth(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert sorted(suffix_array) == list(range(len(text))) and padded == sorted(padded)
    assert list(build_lcp_array(data, suffix_array, depth)[1:]) == [
        len(commonprefix(pair)) for pair in pairwise(prefixes)
    ]


@pytest.mark.parametrize("max_anchor_runs", [4096, 3])
def test_injected_duplicates_and_edge_cases_match_brute_force(spark, max_anchor_runs):
    shared = generate_text(0, 200).replace("é", "e")
    rows = generate_edge_case_rows() + [
        *(
            (
                100 + n,
                f"{generate_text(100 + n, n)}{shared[:500]}{generate_text(200 + n, 30 - n)}",
            )
            for n in range(30)
        ),
        (30, f"[{shared[600:799]}]"),
        (31, f"({shared[600:799]})"),
        (32, f"[{shared[900:1100]}]"),
        (33, shared[900:1100]),
        (34, f"{generate_text(34, 60)} between {generate_text(34, 60)}"),
        (35, "z" * 200),
        (36, "q" * 201),
        (37, "😀ab" * 400 + "end"),
        (38, generate_text(38, 100)[:150]),
        (39, generate_text(38, 100)[150:300]),
        (40, generate_text(38, 100)[:300]),
    ]
    assert removed(documents(spark, rows), 200, max_anchor_runs) == sort_rows(
        brute_force_duplicate_passages(rows, 200)
    )


@pytest.mark.parametrize("length", [1, 17])
def test_binary_alphabet_matches_brute_force_with_task_retries(spark, length):
    rng = random.Random(length)
    rows = [
        (n, "".join(rng.choices("a\0", k=rng.randrange(400)))) for n in range(100)
    ] + [(100, "b")]
    assert removed(
        fail_first_task_attempt(documents(spark, rows)), length
    ) == sort_rows(brute_force_duplicate_passages(rows, length))


def test_removes_duplicate_text_at_scan_boundary(spark):
    duplicate = (1, "t" * 210)
    filler = (2, "f" * (WINDOWS_PER_SCAN + 199 - 5))
    docs = create_small_dataframe(
        spark, [filler, duplicate, duplicate], "doc_id bigint, text string"
    ).coalesce(1)
    assert [row[3] for row in removed(docs)] == [b""] * 3


def test_suffix_arrays_stay_bounded_with_many_exact_and_near_duplicates(
    spark, monkeypatch
):
    shared = generate_text(0, 70)
    segment_dfs = []
    original_map_batches = passages.map_batches
    rows = [
        (
            n,
            (
                generate_text(1, 70)
                if n % 2
                else f"{generate_text(n, 8)}{shared}{generate_text(-n - 99_999, 8)}"
            ),
        )
        for n in range(10_000)
    ]

    def spy_map_batches(segments, func, schema):
        segment_dfs.extend([segments] * (schema == passages.EDGE_SCHEMA))
        return original_map_batches(segments, func, schema)

    monkeypatch.setattr(passages, "map_batches", spy_map_batches)
    assert removed(documents(spark, rows)) == sort_rows(
        brute_force_duplicate_passages(rows, 200)
    )
    assert (
        segment_dfs[0]
        .groupBy("anchor")
        .count()
        .where(f"count > {passages.MAX_ANCHOR_RUNS}")
        .isEmpty()
    )


def test_empty_input_returns_no_rows(spark):
    assert removed(documents(spark, [])) == []


def test_report_matches_brute_force_on_sample_data(spark):
    folder = data_dir("sf0.001")
    rows = to_sorted_tuples(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    assert to_sorted_tuples(queries.repeated_passages(spark, folder)) == [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_duplicate_passages(
            rows, 200
        )
    ]
