"""Test hard-negative mining against a brute-force reference that uses arbitrary-precision integers."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from duebell.llm import negatives
from duebell.llm.negatives import TopKHeaps, MiningConfig, mine_hard_negatives
from duebell.llm.strassen import select_exact_dtype, strassen_matmul
from tests.llm.corpora import documents, fail_first_task_attempt, sort_rows
from tests.support import configured, to_sorted_tuples

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_negatives(rows, anchor_stride, mining=MiningConfig()):
    valid_rows = [
        (vec_id, label, [math.floor(mining.scale * x) for x in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, label, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    results = []
    for anchor, label, vector in (
        row for row in valid_rows if row[0] % anchor_stride == 0
    ):
        scored = [
            (sum(x * y for x, y in zip(vector, other)), vec_id, other_label)
            for vec_id, other_label, other in valid_rows
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for pos_score, pos_id, _ in [
            row for row in scored if row[2] == label and row[1] != anchor
        ][: mining.positives]:
            low, high = mining.min_percent * pos_score, mining.max_percent * pos_score
            window = [
                row for row in scored if row[2] != label and low <= 100 * row[0] <= high
            ][: mining.negatives]
            results += [
                (anchor, pos_id, rank, row[1], pos_score, row[0])
                for rank, row in enumerate(window, 1)
            ]
    return sort_rows(results)


def generate_edge_case_vectors():
    """Return coarse vectors with many ties, plus invalid rows. One label and one vector each cover a third of the rows."""
    rng = random.Random(5)

    def random_vector():
        return [rng.choice([-0.004, 0, 0.001, 0.004, 0.01]) for _ in range(37)]

    common_vector = random_vector()
    rows = [
        (
            n,
            common_vector if n % 3 == 1 else random_vector(),
            max(0, rng.randint(-3, 7)),
        )
        for n in range(-20, 300)
    ]
    return [
        *rows,
        *rows[20:23],
        (5, random_vector(), 2),
        (300, None, 1),
        (305, random_vector(), None),
        (310, [None, *random_vector()], 1),
        (315, [math.nan, *random_vector()], 1),
        (320, [-math.inf, *random_vector()], 1),
        (None, common_vector, 1),
        (325, [], 1),
        (330, random_vector()[:9], 1),
        (335, random_vector(), 99),
        (340, [1.0] * 37, 98),
        (345, [-1.0] * 37, 98),
        (2**63 - 3, random_vector(), 3),
        (-(2**63), common_vector, 4),
    ]


@pytest.mark.parametrize(
    "shape", [(1, 1, 1), (0, 5, 3), (4, 0, 2), (17, 33, 65), (64, 64, 64), (130, 70, 9)]
)
@pytest.mark.parametrize("leaf", [2, 16])
def test_strassen_matches_numpy_matmul(shape, leaf):
    rng = np.random.default_rng(0)
    left = rng.integers(-999, 999, shape[:2])
    right = rng.integers(-999, 999, shape[1:])
    assert np.array_equal(strassen_matmul(left, right, leaf), left @ right)


def test_strassen_is_exact_despite_intermediate_overflow():
    left = np.diag([2**62 + 1, 2**62 + 3, -(2**62), 2**62 + 5])
    assert np.array_equal(
        strassen_matmul(left, np.eye(4, dtype=np.int64), leaf=1), left
    )


def test_strassen_is_exact_in_selected_dtype_across_magnitudes():
    rng, dtypes = np.random.default_rng(3), set()
    for bits in range(1, 28):
        left, right = (
            rng.integers(2**bits // 2, 2**bits, (64, 64))
            * rng.choice([-1, 1], (64, 64))
            for _ in "lr"
        )
        dtype = select_exact_dtype(
            np.linalg.norm(left, axis=1).max(), np.linalg.norm(right, axis=0).max(), 64
        )
        for a, b in ((left, right), (abs(left), abs(right))):
            assert np.array_equal(
                strassen_matmul(a.astype(dtype), b.astype(dtype)).astype(np.int64),
                a @ b,
            )
        dtypes.add(dtype)
    assert dtypes == {np.float32, np.float64, np.int64}


@pytest.mark.parametrize("largest", [2, 2**12, 2**27])
def test_large_tile_finds_top_k_per_window_and_prunes_heap_candidates(
    monkeypatch, largest
):
    ids = np.arange(12_000)
    anchors = np.arange(0, 12_000, 400)
    vectors = np.random.default_rng(4).integers(-largest // 2, largest, (len(ids), 40))
    scores = vectors[anchors] @ vectors.T
    top_scores = np.sort(scores)[:, :-4:-1]
    row_ids = np.concatenate([ids, anchors])
    columns = {
        "serial": row_ids,
        "vec_id": row_ids,
        "label": row_ids % 3,
        "vector": vectors[row_ids].tolist(),
    }
    tile = pa.table(
        columns | {"positive_scores": [None] * len(ids) + top_scores.tolist()}
    )
    expected = []
    for anchor, anchor_scores, pos_scores in zip(
        anchors.tolist(), scores.tolist(), top_scores.tolist()
    ):
        ranked = sorted(
            (n for n in range(len(anchor_scores)) if n % 3 != anchor % 3),
            key=lambda n: -anchor_scores[n],
        )
        for slot, pos_score in enumerate(pos_scores):
            expected += [
                (anchor, slot, n, anchor_scores[n])
                for n in ranked
                if 50 * pos_score <= 100 * anchor_scores[n] <= 95 * pos_score
            ][:3]

    candidate_counts = []
    original_fill = TopKHeaps.fill
    monkeypatch.setattr(
        TopKHeaps,
        "fill",
        lambda scores, *args: candidate_counts.append(scores.size)
        or original_fill(scores, *args),
    )
    assert (
        to_sorted_tuples(
            negatives._search_tile(tile, MiningConfig(), negatives._Tile.window_heaps)
        )
        == sort_rows(expected)
        != []
    )
    assert sum(candidate_counts) < scores.size / 10


@pytest.mark.parametrize(("width", "copies"), [(2, 1), (64, 6)])
def test_block_size_grows_with_anchor_count_unless_vectors_are_high_dimensional(
    spark, monkeypatch, width, copies
):
    rng = np.random.default_rng(5)
    tile_dfs = []
    original_map_groups = negatives.map_groups
    rows = [(n, rng.normal(0, 0.2, width).tolist(), n % 3) for n in range(90)]
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 16)
    monkeypatch.setattr(negatives, "BLOCK_COMPONENTS", 1024)
    monkeypatch.setattr(
        negatives,
        "map_groups",
        lambda tiles, *args: tile_dfs.append(tiles)
        or original_map_groups(tiles, *args),
    )
    assert to_sorted_tuples(
        mine_hard_negatives(documents(spark, rows, SCHEMA), lit(True))
    ) == brute_force_negatives(rows, 1)
    assert tile_dfs[-1].count() == 2 * copies * len(rows)


@settings(deadline=None, max_examples=300)
@given(
    st.integers(-(2**62), 2**62),
    st.lists(st.integers(0, 100), min_size=2, max_size=2).map(sorted),
)
def test_window_bounds_are_exact_for_in_range_scores(score, percents):
    min_percent, max_percent = percents
    low, high = (
        int(bound[0])
        for bound in MiningConfig(
            min_percent=min_percent, max_percent=max_percent
        ).window(np.array([score]))
    )
    assert 100 * (
        low - 1
    ) < min_percent * score <= 100 * low and 100 * high <= max_percent * score < 100 * (
        high + 1
    )


def test_merged_heaps_match_global_top_k_in_any_order():
    rng = np.random.default_rng(1)
    scores = rng.integers(-3, 3, (50, 30))
    eligible = rng.random((50, 30)) < 0.7
    ids = np.arange(30)
    a, b, c = (
        TopKHeaps.fill(scores[:, n::3], eligible[:, n::3], ids[n::3], 4)
        for n in range(3)
    )
    for merged in (a.merge(b).merge(c), c.merge(b.merge(a))):
        assert np.array_equal(merged, TopKHeaps.fill(scores, eligible, ids, 4))


@pytest.mark.parametrize(
    ("mining", "block_rows"),
    [(MiningConfig(), 8192), (MiningConfig(2, 6, 0, 100, 1000), 24)],
)
def test_edge_cases_match_brute_force_across_block_sizes(spark, mining, block_rows):
    rows = generate_edge_case_vectors()
    mined_df = mine_hard_negatives(
        documents(spark, rows, SCHEMA), col("vec_id") % 5 == 0, mining, block_rows
    )
    assert to_sorted_tuples(mined_df) == brute_force_negatives(rows, 5, mining) != []


def test_window_bounds_are_inclusive(spark):
    scores = {1: 100, 2: 96, 3: 95, 4: 50, 5: 49}
    rows = [
        (0, [1 / 256], 0),
        *((n, [score / 256], int(n > 1)) for n, score in scores.items()),
    ]
    mined_df = mine_hard_negatives(documents(spark, rows, SCHEMA), col("vec_id") == 0)
    assert to_sorted_tuples(mined_df) == [(0, 1, 1, 3, 100, 95), (0, 1, 2, 4, 100, 50)]


def test_multi_chunk_tiles_tolerate_task_retries_without_broadcast(spark):
    rng = np.random.default_rng(2)
    rows = [(n, rng.normal(0, 0.2, 4).tolist(), n % 3) for n in range(1200)]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mined_df = mine_hard_negatives(
            fail_first_task_attempt(documents(spark, rows, SCHEMA)),
            col("vec_id") % 8 == 0,
        )
        assert to_sorted_tuples(mined_df) == brute_force_negatives(rows, 8)
    plan = mined_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "WindowGroupLimit" in plan
        and "Broadcast" not in plan
        and "Cartesian" not in plan
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [0.5], 1)], [(0, [0.5], 1)], [(0, [0.5], 1), (1, [0.5], 1)]]
)
def test_returns_no_rows_without_anchor_positive_or_negative(spark, rows):
    assert (
        to_sorted_tuples(
            mine_hard_negatives(documents(spark, rows, SCHEMA), col("vec_id") == 0)
        )
        == []
    )


def test_rejects_potential_score_overflow_and_invalid_config(spark):
    with pytest.raises(PythonException, match="64 bits"):
        mine_hard_negatives(
            documents(spark, [(0, [1e30], 1), (1, [1.0], 1)], SCHEMA), lit(True)
        )
    with pytest.raises(ValueError, match="window"):
        MiningConfig(min_percent=96)
