"""Tests for the Jaccard similarity join against a brute-force comparison of word shingle sets."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebell.llm import jaccard
from duebell.llm.blocks import iter_text_chunks
from duebell.llm.corpus import read_table
from duebell.llm.jaccard import find_jaccard_groups
from duebell.llm.queries import similar_documents
from duebell.llm.queries_sql import SIMILAR_DOCUMENTS_SQL
from duebell.llm.sparse import SparseRows, count_overlaps
from tests.llm.corpora import (
    documents,
    fail_first_task_attempt,
    sort_rows,
    generate_edge_case_rows,
    generate_text,
    run_sql,
)
from tests.support import assert_results_equal, configured, data_dir, to_sorted_tuples


def brute_force_similar_pairs(rows, width, percent):
    words = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        (
            {tuple(w[n : n + width]) for n in range(max(len(w) - width + 1, 1))}
            if w
            else set()
        )
        for w in words
    ]
    neighbors = [
        [
            n
            for n, b in enumerate(shingle_sets)
            if n != i and a and 100 * len(a & b) >= percent * (len(a) + len(b - a))
        ]
        for i, a in enumerate(shingle_sets)
    ]
    result = []
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = {i}, {i}
        while frontier := {n for node in frontier for n in neighbors[node]} - visited:
            visited |= frontier
        component_doc_ids = [rows[n][0] for n in visited if rows[n][0] is not None]
        result.append(
            (
                doc_id,
                len(shingle_sets[i]),
                min(component_doc_ids, default=None),
                len(neighbors[i]),
            )
        )
    return sort_rows(result)


def generate_near_duplicates(seed, families, copies, words):
    """Generate near-duplicates by making small edits to earlier texts, so many pairs fall near any threshold."""
    rng, texts = random.Random(seed), []
    for family in range(families):
        versions = [
            generate_text(seed + family, words + 9 * family).split()
            + "All rights are reserved here".split()
        ]
        for _ in range(copies):
            version = list(rng.choice(versions))
            for _ in range(rng.randint(0, 2)):
                index = rng.randrange(len(version))
                version[index : index + rng.randint(0, 3)] = (
                    generate_text(rng.random(), rng.randint(0, 3)).upper().split()
                )
            versions.append(version)
        texts += map(" ".join, versions)
    rng.shuffle(texts)
    return list(enumerate(texts, start=100))


def test_sparse_product_counts_rare_and_common_columns():
    rng = np.random.default_rng(0)
    matrix = rng.random((150, 6000)) < np.linspace(0, 0.6, 6000) ** 2
    left, right = (
        SparseRows([np.flatnonzero(row) for row in rows])
        for rows in (matrix[:90], matrix[90:])
    )
    assert np.array_equal(
        count_overlaps(left, right), matrix[:90].astype(int) @ matrix[90:].T
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sets(st.integers(0, 30), min_size=1), min_size=1),
        min_size=2,
        max_size=2,
    )
)
def test_sparse_product_matches_set_intersection_sizes(panels):
    left, right = (
        SparseRows([np.array(sorted(row)) for row in panel]) for panel in panels
    )
    assert count_overlaps(left, right).tolist() == [
        [len(a & b) for b in panels[1]] for a in panels[0]
    ]


def test_long_text_is_chunked_at_word_boundaries():
    text = generate_text(1, 300).encode() + b"\x0b\x1c" + b"y" * 99
    assert [
        word for chunk in iter_text_chunks(text, 20) for word in chunk.split()
    ] == text.split()


@pytest.mark.parametrize(
    ("width", "percent", "sizes"),
    [
        (3, 90, {}),
        (5, 80, {"panel_rows": 7, "block_text": 5000}),
        (1, 35, {"panel_rows": 40}),
        (2, 100, {}),
    ],
)
def test_groups_and_match_counts_equal_brute_force(spark, width, percent, sizes):
    rows = [
        *generate_edge_case_rows(4000),
        (30, "two words"),
        (31, "X"),
        (32, "a b a b a"),
        (33, "b a b a b a b"),
    ]
    rows += generate_near_duplicates(width, families=5, copies=35, words=70)
    assert to_sorted_tuples(
        find_jaccard_groups(documents(spark, rows), width, percent, **sizes)
    ) == brute_force_similar_pairs(rows, width, percent)


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    rows = [(size, " ".join(map(str, range(size)))) for size in (100, 90, 81, 72)]
    expected = [(72, 72, 72, 0), (81, 81, 81, 1), (90, 90, 81, 2), (100, 100, 81, 1)]
    assert (
        to_sorted_tuples(find_jaccard_groups(documents(spark, rows), 1, 90)) == expected
    )


def test_finds_very_long_near_duplicates_with_task_retries(spark):
    text = generate_text(7, 200_000)
    rows = [(1, text), (2, text[:-50_000]), (3, text[:600_000]), (4, None)]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert to_sorted_tuples(
            find_jaccard_groups(fail_first_task_attempt(documents(spark, rows)), 3, 90)
        ) == brute_force_similar_pairs(rows, 3, 90)


@pytest.fixture
def tiles(monkeypatch):
    """Spy on ``map_groups`` to capture the row count of each tile and the output DataFrame."""
    captured, map_groups = [], jaccard.map_groups

    def map_groups_spy(df, key, *args):
        captured.extend(
            [
                [row["count"] for row in df.groupBy(key).count().collect()],
                map_groups(df, key, *args),
            ]
        )
        return captured[-1]

    monkeypatch.setattr(jaccard, "map_groups", map_groups_spy)
    return captured


def assert_clusters_large_group(spark):
    base = generate_text(1, 100)
    rows = [(n, f"{base} edition{n // 3}" if n % 3 else base) for n in range(4500)]
    rows += [(n, generate_text(n, 50)) for n in range(4500, 4800)]
    groups = find_jaccard_groups(documents(spark, rows), 3, 90, panel_rows=300).drop(
        "n_shingles"
    )
    assert to_sorted_tuples(groups) == [
        (n, 0, 4499) if n < 4500 else (n, n, 0) for n, _ in rows
    ]


def test_large_group_without_clique_uses_bounded_tiles_and_does_not_materialize_pairs(
    spark, tiles, monkeypatch
):
    monkeypatch.setattr(
        jaccard,
        "clique_members",
        lambda groups, *_: groups.select("node").where("false"),
    )
    assert_clusters_large_group(spark)
    tile_sizes, tile_output = tiles
    assert (
        len(tile_sizes) == 21
        and max(tile_sizes) < 600
        and tile_output.count() == sum(tile_sizes) == 6 * 1501
    )


def test_clique_skips_tiling(spark, tiles):
    assert_clusters_large_group(spark)
    assert tiles[0] == []


def test_dense_group_with_borderline_members_matches_brute_force_using_few_tiles(
    spark, tiles
):
    rng = random.Random(5)
    base = [f"word{n}" for n in range(200)]

    def make_variant(num_dropped):
        return " ".join(rng.sample(base, len(base) - num_dropped))

    texts = [make_variant(rng.randint(0, 8)) for _ in range(700)] + [
        make_variant(rng.randint(9, 24)) for _ in range(40)
    ]
    rows = list(enumerate(texts + texts[::9]))
    assert to_sorted_tuples(
        find_jaccard_groups(documents(spark, rows), 1, 90, panel_rows=40)
    ) == brute_force_similar_pairs(rows, 1, 90)
    num_panels = len(texts) // 40
    assert 0 < len(tiles[0]) < 3 * num_panels


def test_pages_sharing_a_template_collapse_to_one_row_regardless_of_similarity(
    spark, tiles
):
    def make_page(template_seed, n, num_unique_words):
        return " ".join(
            [
                generate_text(template_seed, 100),
                *(f"own{n}x{word}" for word in range(num_unique_words)),
            ]
        )

    # The three page types match each other, nothing, and only their unmodified template, respectively.
    page_specs = [(1, 2), (2, 8), (3, 8)]
    rows = [
        *(
            (n, make_page(page_specs[n % 3][0], n, page_specs[n % 3][1]))
            for n in range(300)
        ),
        (300, make_page(3, 300, 0)),
    ]
    assert to_sorted_tuples(
        find_jaccard_groups(documents(spark, rows), 3, 90)
    ) == brute_force_similar_pairs(rows, 3, 90)
    assert tiles[0] == [2]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " "), (2, " ")]])
def test_empty_documents_have_no_matches(spark, rows):
    assert to_sorted_tuples(find_jaccard_groups(documents(spark, rows))) == [
        (doc_id, 0, doc_id, 0) for doc_id, _ in rows
    ]


def test_sample_corpus_matches_reference_sql(spark):
    folder = data_dir("sf0.01")
    expected = run_sql(
        SIMILAR_DOCUMENTS_SQL, documents=read_table(spark, folder, "documents")
    )
    assert_results_equal(similar_documents(spark, folder), expected)
