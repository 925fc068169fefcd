"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import collect_list, sort_array

from duebell.llm import queries
from duebell.llm.components import find_connected_components
from duebell.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicate_groups,
    build_hamming_balls,
)
from duebell.session import create_small_dataframe
from tests.llm.corpora import (
    documents,
    fail_first_task_attempt,
    sort_rows,
    generate_edge_case_rows,
    generate_text,
)
from tests.support import to_sorted_tuples


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    bits = [f"{xxhash.xxh64(shingle, 42).intdigest():064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def brute_force_groups(fingerprints, max_distance):
    groups = {fp: {fp} for fp in fingerprints}
    for a, b in combinations(groups, 2):
        if ((a ^ b) % 2**64).bit_count() <= max_distance and groups[a] is not groups[b]:
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return groups


def corpus():
    near_duplicates = [
        (100 + n, f"{generate_text(n % 5, 300)} {generate_text(n, n // 5)}")
        for n in range(60)
    ]
    return (
        generate_edge_case_rows()
        + near_duplicates
        + [(200 + n, generate_text(3, 300).upper()) for n in range(30)]
    )


def compute_expected_groups(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    groups = brute_force_groups([fp for _, fp in fingerprints], 4)
    return sort_rows(
        (
            doc_id,
            fp,
            min(
                (
                    n
                    for n, other in fingerprints
                    if other in groups[fp] and n is not None
                ),
                default=None,
            ),
        )
        for doc_id, fp in fingerprints
    )


def test_groups_match_brute_force(spark, tmp_path):
    documents(spark, corpus()).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in compute_expected_groups(corpus())
    ]
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 20
    assert to_sorted_tuples(queries.near_duplicates(spark, tmp_path)) == expected


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    rows = [
        *generate_edge_case_rows(100),
        (7, generate_text(1, 900)),
        (6, generate_text(1, 899)),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.schema == docs.schema
    assert [row[0] for row in to_sorted_tuples(deduped_df)] == [
        None,
        -(2**63),
        -4,
        -1,
        0,
        1,
        2,
        3,
        4,
        6,
        20,
        21,
        22,
        22,
        2**63 - 1,
    ]


@pytest.mark.parametrize("rows", [[], [(1, "alone"), (2, "alone")]])
def test_handles_empty_input_or_no_edges_with_task_retries(spark, rows):
    groups = find_near_duplicate_groups(fail_first_task_attempt(documents(spark, rows)))
    assert to_sorted_tuples(groups.select("doc_id", "component_id")) == [
        (doc_id, 1) for doc_id, _ in rows
    ]


@pytest.mark.parametrize("segments", [2, 3, 4, 6])
@pytest.mark.parametrize("distance", [0, 1, 4, 5])
def test_hamming_balls_cover_fingerprints_within_distance(segments, distance):
    rng = random.Random(1)
    balls = build_hamming_balls(segments, distance)
    for _ in range(2000):
        xor_mask = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert any(
            (xor_mask >> offset) % (1 << width) in masks
            for offset, width, masks in balls
        )


@pytest.mark.parametrize("segments, links_per_task", [(2, 10**6), (3, 400)])
def test_bucket_splitting_and_graph_partitioning_preserve_components(
    spark, segments, links_per_task
):
    rng = random.Random(segments)
    fingerprints = [rng.getrandbits(64)]
    for _ in range(300):
        fingerprints.append(
            fingerprints[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice([4, 4, 4, 5])))
        )
    fingerprints += [
        fingerprints[0] ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), 5))
        for _ in range(500)
    ]
    fingerprints = {fp - 2**63 for fp in fingerprints}
    fingerprints_df = create_small_dataframe(
        spark, [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    components_df = find_connected_components(
        find_hamming_edges(fingerprints_df, 4, segments, chunk_size=8), links_per_task
    )
    expected = {
        tuple(sorted(group))
        for group in brute_force_groups(fingerprints, 4).values()
        if len(group) > 1
    }
    members_df = components_df.groupBy("component").agg(
        sort_array(collect_list("node"))
    )
    assert {tuple(nodes) for _, nodes in to_sorted_tuples(members_df)} == expected


def test_edge_count_is_linear_for_bucket_of_near_duplicates(spark):
    # Over a million pairs are within the Hamming distance threshold, and all of them share the first segment.
    fingerprints = [
        sum(1 << bit for bit in bits)
        for n in range(4)
        for bits in combinations(range(30, 56), n)
    ]
    edges_df = find_hamming_edges(
        create_small_dataframe(
            spark, [(fp,) for fp in fingerprints], "fingerprint bigint"
        )
    )
    assert edges_df.count() <= 3 * len(fingerprints)
    assert to_sorted_tuples(
        find_connected_components(edges_df).groupBy("component").count()
    ) == [(0, len(fingerprints))]
