"""Test the FTRL learner and the toxicity model. The insults here are made-up words."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, when

from duebell.llm import queries, toxicity
from duebell.llm.corpus import read_table
from duebell.llm.ftrl import Ftrl
from duebell.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from duebell.session import create_small_dataframe
from tests.llm.corpora import (
    documents,
    fail_first_task_attempt,
    generate_edge_case_rows,
    generate_text,
)
from tests.support import data_dir, to_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"
# The last two are toxic only as a bigram and a skip-gram; their words also occur in non-toxic texts.
TOXIC_TEMPLATES = ["Grobble!", "you wug", "go {} fep"]
NON_TOXIC_TEMPLATES = ["wug you", "fep {} go", "{}"]


def example(n):
    is_toxic = n % 4 == 0
    phrase = (TOXIC_TEMPLATES if is_toxic else NON_TOXIC_TEMPLATES)[n % 3].format(
        generate_text(-n, 1)
    )
    return f"{generate_text(n, 20)} {phrase} {generate_text(n + 10_000, 20)}", int(
        is_toxic
    )


@pytest.fixture(scope="module")
def model(spark):
    examples = [example(n) for n in range(2400)]
    docs = documents(
        spark,
        [(n, text) for n, (text, _) in enumerate(examples)]
        + [(None, None), (-1, None)],
    )
    labels = [(n, label) for n, (_, label) in enumerate(examples)] + [
        (None, 1),
        (5, None),
        (8, 1),
        (-1, 0),
        (-9, 1),
    ]
    return train_toxicity(
        docs, create_small_dataframe(spark, labels, LABELS_SCHEMA), shard_bytes=250_000
    )


def test_ftrl_matches_published_per_coordinate_update():
    learner = Ftrl(0.5, 1.0, 0.2, 0.1, epochs=1)
    examples = [[0, 1], [0, 2], [0, 1, 3], [0]] * 5
    labels = [1, 0, 1, 0] * 5
    z, n = [0.0] * 4, [0.0] * 4
    for index in np.random.default_rng(0).permutation(20):
        rate = {i: 1 / ((1.0 + math.sqrt(n[i])) / 0.5 + 0.1) for i in examples[index]}
        weights = {
            i: 0 if abs(z[i]) <= 0.2 else -rate[i] * (z[i] - math.copysign(0.2, z[i]))
            for i in rate
        }
        gradient = 1 / (1 + math.exp(-sum(weights.values()))) - labels[index]
        for i, weight in weights.items():
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 0.5 * weight
            )
            n[i] += gradient**2
    assert np.allclose(
        learner.accumulate(list(map(np.array, examples)), labels, np.ones(4)), [z, n]
    )


def compute_expected_features(text):
    def hash_pair(left, right):
        mixed = (left * 0x9E3779B97F4A7C15 + right) % 2**64
        return (mixed ^ mixed >> 32) * 0xD6E8FEB86659FD93 % 2**64 >> 32 | 1

    word_hashes = [
        zlib.crc32(word)
        for word in re.findall(rb"[a-z0-9\x80-\xff]+", text.lower().encode())
    ]
    pair_hashes = {
        hash_pair(a, b + (gap << 32))
        for gap in (1, 2, 3)
        for a, b in zip(word_hashes, word_hashes[gap:])
    }
    return {0, *pair_hashes, *(hash_pair(word_hash, 0) for word_hash in word_hashes)}


def test_scores_match_reference_with_task_retries(spark, model, monkeypatch):
    weights = dict(zip(model.features.tolist(), model.weights))
    texts = ["", *(example(n)[0] for n in range(200))]
    expected = [
        1
        / (
            1
            + math.exp(
                -sum(
                    weights.get(feature, 0)
                    for feature in compute_expected_features(text)
                )
            )
        )
        for text in texts
    ]
    scores = to_sorted_tuples(
        score_toxicity(
            fail_first_task_attempt(documents(spark, list(enumerate(texts)))), model
        )
    )
    assert [score for _, score, _ in scores] == pytest.approx(expected)
    monkeypatch.setattr(toxicity, "WORDS_AT_ONCE", 7)
    assert model.scores(pa.array(texts)).to_pylist() == pytest.approx(expected)


def test_model_matches_reference_trained_from_exact_counts(model):
    examples = [
        (compute_expected_features(text), label)
        for text, label in [*map(example, range(2400)), ("", 0)]
    ]
    toxic_rate = (sum(label for _, label in examples) + 0.5) / (len(examples) + 10)
    counts = Counter(
        (feature, label) for features, label in examples for feature in features
    )
    feature_scales = {0: 1.0}
    for feature in sorted({feature for feature, _ in counts} - {0}):
        class_stats = [
            (counts[feature, 0], 1 - toxic_rate),
            (counts[feature, 1], toxic_rate),
        ]
        total = class_stats[0][0] + class_stats[1][0]
        if (
            total >= 3
            and 2
            * sum(n * math.log(n / total / prior) for n, prior in class_stats if n)
            >= 10.83
        ):
            feature_scales[feature] = (
                abs(
                    math.log(
                        (class_stats[1][0] / toxic_rate + 2)
                        / (class_stats[0][0] / (1 - toxic_rate) + 2)
                    )
                )
                / 4
            )
    encoded = sorted(
        (
            np.flatnonzero([f in features for f in feature_scales])
            .astype("i4")
            .tobytes(),
            y,
        )
        for features, y in examples
    )
    active = [np.frombuffer(indices, "i4") for indices, _ in encoded]
    scale = np.array([*feature_scales.values()])
    weights = (
        Ftrl().weights(
            *Ftrl().accumulate(active, [label for _, label in encoded], scale)
        )
        * scale
    )
    expected = {
        feature: weight for feature, weight in zip(feature_scales, weights) if weight
    }
    assert dict(zip(model.features.tolist(), model.weights)) == pytest.approx(
        expected
    ) and len(expected) < len(feature_scales)


def test_model_over_broadcast_limit_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_BROADCAST_FEATURES", 1)
    docs = documents(
        spark,
        [(n, *example(n)) for n in range(200)],
        "doc_id bigint, text string, toxic int",
    )
    with pytest.raises(ValueError, match="too many to broadcast"):
        train_toxicity(docs, docs)


def test_sparse_model_learns_unigrams_bigrams_and_skip_grams(model):
    texts, labels = zip(*(example(n) for n in range(5000, 5600)))
    assert np.mean((model.scores(pa.array(texts)).to_numpy() >= 0.3) == labels) > 0.99
    assert len(model.features) < 300


def test_long_text_is_scored_without_truncation(model):
    text = generate_text(1, 50) * 4000
    clean_score, toxic_score = model.scores(
        pa.array([text, f"{text} GROBBLE"])
    ).to_pylist()
    assert clean_score < 0.3 < toxic_score


def test_scores_edge_cases_and_preserves_non_toxic_rows(spark, model):
    rows = generate_edge_case_rows(long_words=100)
    docs = documents(spark, [*rows, (99, "grobble")])
    scores = to_sorted_tuples(score_toxicity(docs, model))
    assert len(scores) == len(rows) + 1 and all(
        0 <= score <= 1 for _, score, _ in scores
    )
    assert [doc_id for doc_id, _, predicted in scores if predicted] == [99]
    assert to_sorted_tuples(drop_toxic(docs, model)) == to_sorted_tuples(
        docs.where("NOT doc_id <=> 99")
    )


@pytest.mark.parametrize(
    "rows, labels",
    [([], [(1, 1)]), ([(1, "a")], []), ([(1, "a"), (2, None)], [(1, 1), (2, 0)])],
)
def test_drops_nothing_with_insufficient_training_data(spark, rows, labels, caplog):
    docs = documents(spark, rows)
    model = train_toxicity(docs, create_small_dataframe(spark, labels, LABELS_SCHEMA))
    assert [row[1:] for row in to_sorted_tuples(score_toxicity(docs, model))] == [
        (pytest.approx(0.05), 0)
    ] * len(rows)
    assert (
        drop_toxic(docs, model).count() == len(rows) and "taught nothing" in caplog.text
    )


def test_held_out_accuracy_on_sample_data(spark):
    folder = data_dir("sf0.1")
    held_out = queries.toxicity_scores(spark, folder).where("held_out")
    held_out = held_out.join(read_table(spark, folder, "labels"), "doc_id")
    positive_rates = dict(held_out.groupBy("toxic").agg(avg("predicted")).collect())
    assert positive_rates[1] > 0.88 and positive_rates[0] < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    folder = data_dir("sf0.01")
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    flipped = labels.withColumn(
        "toxic", when(queries.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    )
    flipped.write.parquet(f"{tmp_path}/labels.parquet")
    baseline_model = queries.build_toxicity_model(docs, folder)
    flipped_model = queries.build_toxicity_model(docs.repartition(5), tmp_path)
    assert np.array_equal(baseline_model.weights, flipped_model.weights)


def test_model_is_independent_of_shard_count(spark):
    docs, labels = (
        read_table(spark, data_dir("sf0.01"), name) for name in ("documents", "labels")
    )
    total_bytes = (
        docs.join(labels, "doc_id").selectExpr("sum(octet_length(text))").first()[0]
    )
    baseline, *sharded_models = (
        train_toxicity(docs, labels, shard_bytes=total_bytes // n_shards + 1)
        for n_shards in (1, 4, 9)
    )
    assert all(
        np.array_equal(baseline.features, sharded.features)
        for sharded in sharded_models
    )
    assert (
        all(
            np.array_equal(baseline.weights, sharded.weights)
            for sharded in sharded_models
        )
        and len(baseline.weights) > 1
    )
