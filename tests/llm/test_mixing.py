"""Tests that source targets match a reference allocation and that the mixed output matches its plan."""

from collections import Counter
from fractions import Fraction

import pytest
import xxhash

from duebell.llm.mixing import MixConfig, mix_documents, plan_mix
from duebell.llm.queries import MIX_CONFIG, source_mix
from tests.llm.corpora import (
    documents,
    fail_first_task_attempt,
    sort_rows,
    generate_edge_case_rows,
    generate_text,
)
from tests.support import NO_COALESCE_CONF, configured, to_sorted_tuples

SCHEMA = "doc_id bigint, text string, source string, n_chars bigint"
SOURCES = ["hot", "hot", "hot", "hot", "Z", "a", "", "é", "～", "😀", None]
ROWS = [
    (doc_id, text, SOURCES[n % len(SOURCES)], text and len(text) or None)
    for n, (doc_id, text) in enumerate(
        generate_edge_case_rows(9000)
        + [(100 + n, generate_text(n, n % 90)) for n in range(400)]
    )
] + [(900, None, "wordless", None), *[(901, "said three times", "twins", 16)] * 3]


def words(text):
    return len((text or "").encode().split())


def compute_expected_targets(rows):
    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += words(text)
    weights = {
        name: (5, 2, 1)[n % 3]
        for n, name in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    targets, remaining = {}, Fraction(3, 2) * sizes.total()
    while over_cap := [
        name
        for name in weights
        if remaining * weights[name] / sum(weights.values()) > 2 * sizes[name]
    ]:
        for name in over_cap:
            targets[name] = 2 * sizes[name]
            remaining -= targets[name]
            del weights[name]
    return targets | {
        name: remaining * weight / sum(weights.values())
        for name, weight in weights.items()
    }


def test_plan_meets_source_targets_and_is_deterministic(spark):
    docs = documents(spark, ROWS, SCHEMA)
    targets = compute_expected_targets(ROWS)
    plan = plan_mix(docs, MIX_CONFIG)
    rows = plan.collect()
    assert len(rows) == len(ROWS) and all(
        0 <= row.taken <= 2 * row.size for row in rows
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert [row.target for row in source_rows] == pytest.approx(
            [float(target)] * len(source_rows)
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1
    with configured(spark, NO_COALESCE_CONF):
        assert to_sorted_tuples(
            plan_mix(fail_first_task_attempt(docs).repartition(7), MIX_CONFIG)
        ) == to_sorted_tuples(plan)


def hash_key(doc_id, text):
    """Reproduce Spark's signed ``xxhash64`` of the seed, the document id (skipped if null) and the text hash."""
    key = xxhash.xxh64_intdigest(bytes(4), 42)
    if doc_id is not None:
        key = xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), key)
    text_hash = xxhash.xxh64_intdigest((text or "").encode(), 42).to_bytes(8, "little")
    return int.from_bytes(xxhash.xxh64_digest(text_hash, key), signed=True)


def test_mix_matches_sequential_allocation_in_hash_order(spark, tmp_path):
    expected = []
    for source, target in compute_expected_targets(ROWS).items():
        source_rows = sorted(
            (row[:2] for row in ROWS if row[2] == source),
            key=lambda row: hash_key(*row),
        )
        remaining, allocated = int(target + Fraction(1, 2)), Counter()
        for index, (_, text) in [*enumerate(source_rows)] * 2:
            allocated[index] += min(remaining, words(text))
            remaining -= min(remaining, words(text))
        expected += [
            (doc_id, source, allocated[index])
            for index, (doc_id, _) in enumerate(source_rows)
        ]
    documents(spark, ROWS, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_sorted_tuples(
        source_mix(spark, tmp_path).select("doc_id", "source", "taken")
    ) == sort_rows(expected)


def test_mix_meets_word_targets_and_preserves_schema(spark):
    docs = documents(spark, ROWS, SCHEMA)
    mixed = mix_documents(docs, MIX_CONFIG)
    word_counts = Counter()
    assert mixed.dtypes == docs.dtypes
    for doc_id, text, source, n_chars, *_ in mixed.collect():
        assert n_chars == len(text) and any(
            row[0] == doc_id and (row[1] or "").startswith(text) for row in ROWS
        )
        word_counts[source] += words(text)
    assert all(
        abs(word_counts[source] - target) <= 0.5
        for source, target in compute_expected_targets(ROWS).items()
    )


@pytest.mark.parametrize(
    "recipe",
    [
        MixConfig([1], total=0.003),
        MixConfig([3, 0, 1], total=1.7, max_epochs=4, seed=5),
    ],
)
def test_mix_matches_plan_when_cutoff_falls_within_duplicate_rows(spark, recipe):
    docs = documents(
        spark,
        ROWS + [(902, "seven words that are said very often", "echo", 36)] * 4000,
        SCHEMA,
    )
    planned_counts = Counter()
    actual_counts = Counter()
    for row in plan_mix(docs, recipe).collect():
        planned_counts[row.doc_id, row.source] += row.taken
    for doc_id, text, source, *_ in mix_documents(docs, recipe).collect():
        actual_counts[doc_id, source] += words(text)
    assert (
        planned_counts[902, "echo"] % (7 * 4000) > 7 and actual_counts == planned_counts
    )


def test_plan_respects_named_weights_seed_and_max_epochs(spark):
    docs = documents(
        spark,
        [(n, "one two", ["a", None, "left out"][n % 3], 7) for n in range(300)],
        SCHEMA,
    )
    first_plan, second_plan = (
        plan_mix(docs, MixConfig({"a": 3, None: 1}, total=0.2, seed=seed))
        for seed in (1, 2)
    )
    assert dict(first_plan.groupBy("source").sum("taken").collect()) == {
        "a": 90,
        None: 30,
        "left out": 0,
    }
    assert to_sorted_tuples(first_plan) != to_sorted_tuples(second_plan)
    capped_plan = plan_mix(docs, MixConfig({"a": 3, None: 1}, total=9, max_epochs=3))
    assert dict(capped_plan.groupBy("source").sum("taken").collect()) == {
        "a": 600,
        None: 600,
        "left out": 0,
    }


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_empty_input_produces_empty_mix(spark, rows):
    assert mix_documents(documents(spark, rows, SCHEMA), MIX_CONFIG).isEmpty()
