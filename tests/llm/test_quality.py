"""Test quality metrics, the label model and quality filtering. The low-quality texts are synthetic."""

import math
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from duebell.llm import queries
from duebell.llm.corpus import read_table
from duebell.llm.quality import (
    RULES,
    Rule,
    _compute_text_metrics,
    drop_low_quality,
    fit_rules,
    score_quality,
    compute_quality_metrics,
)
from duebell.llm.queries_sql import QUALITY_MEASURES_SQL
from duebell.llm.weak_labels import fit_label_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    fail_first_task_attempt,
    generate_edge_case_rows,
    generate_text,
    run_sql,
)
from tests.support import assert_results_equal, data_dir, to_sorted_tuples


def test_label_model_recovers_accuracies_from_votes_alone():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.5])
    labels = rng.choice([-1, 1], (100_000, 1), p=[0.3, 0.7])
    votes = np.where(rng.random((100_000, 5)) < accuracies, labels, -labels) * (
        rng.random((100_000, 5)) < 0.7
    )
    priors = np.array([Rule("any", "false", "true").belief()] * 5)
    model = fit_label_model(
        *np.unique(votes, axis=0, return_counts=True), priors, belief_share=0
    )
    assert np.allclose(model.accuracies, accuracies, atol=0.02) and np.allclose(
        model.priors, [0.3, 0.7], atol=0.02
    )


def test_metrics_match_reference_sql(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c x a b c",
        "x\n \nx\n \nx \nx\r\nx",
        "#*$%&|<>!",
    ]
    texts += [generate_text(1, 30_000), generate_text(2, 30) * 2]
    docs = documents(spark, list(enumerate(texts, start=-100))).select("doc_id", "text")
    docs = docs.union(
        read_table(spark, data_dir("sf0.001"), "documents").select("doc_id", "text")
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = run_sql(QUALITY_MEASURES_SQL, documents=docs)
    assert_results_equal(
        queries.quality_verdicts(spark, tmp_path).drop("kept", "quality"), expected
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [b"a ", b"b ", b"a\n", b"b", b"\n", b"\r", b"\x0b", b"\x1c", b"\xff"]
        )
    ).map(b"".join)
)
def test_repetition_metrics_match_brute_force(text):
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.split()]
    trigrams = [words[n : n + 3] for n in range(len(words) - 2)]
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for offset in range(3)
    }
    adjacent_repeats = sum(a == b for a, b in zip(words, words[1:]))
    assert _compute_text_metrics(text)[:5] == [
        len(words),
        adjacent_repeats,
        len(repeated_positions),
        len(lines),
        len(lines) - len(set(lines)),
    ]


def test_metrics_peak_memory_is_bounded_for_long_text():
    text = f"{generate_text(1, 5000)}\n".encode() * 150
    tracemalloc.start()
    try:
        (n_words, _, n_repeated, *_), (_, peak_bytes) = (
            _compute_text_metrics(text),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert n_words == n_repeated == 750_000 and peak_bytes < 6 * len(text)


def test_predictions_agree_with_unseen_labels(spark):
    folder = data_dir("sf0.1")
    labels = read_table(spark, folder, "labels").selectExpr("doc_id", "quality AS good")
    grouped = (
        queries.quality_verdicts(spark, folder)
        .join(labels, "doc_id")
        .groupBy("base_failed", "good")
    )
    pass_rates = {
        (failed, label): rate
        for failed, label, rate in grouped.agg(expr("avg(int(kept))")).collect()
    }
    assert (
        pass_rates[False, 1] > 0.98
        and pass_rates[False, 0] < 0.1
        and pass_rates[True, 0] == pass_rates[True, 1] == 0
    )


def test_clean_corpus_passes_despite_weak_rule(spark):
    docs = documents(spark, [(n, generate_text(n, 30 + n)) for n in range(200)])
    assert score_quality(docs).where("NOT passed").isEmpty()


@pytest.mark.parametrize("rows", [generate_edge_case_rows(), []], ids=["odd", "empty"])
def test_every_row_gets_a_probability(spark, rows):
    scores = to_sorted_tuples(
        score_quality(documents(spark, rows)).select("n_words", "quality", "passed")
    )
    assert len(scores) == len(rows) and all(
        0 <= quality <= 1 for _, quality, _ in scores
    )
    assert {row for row in scores if not row[0]} <= {(0, 0.0, False)}


@pytest.mark.parametrize(
    "rows",
    [[*generate_edge_case_rows(), (99, "$$$ BUY!!! " * 200)], []],
    ids=["odd", "empty"],
)
def test_filter_preserves_passing_rows_without_shuffle(spark, rows, capsys):
    docs = documents(spark, rows)
    filtered_df = drop_low_quality(docs)
    filtered_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert filtered_df.schema == docs.schema and set(
        to_sorted_tuples(filtered_df)
    ) <= set(to_sorted_tuples(docs))
    assert to_sorted_tuples(filtered_df.select("doc_id")) == to_sorted_tuples(
        score_quality(docs).where("passed").select("doc_id")
    )


def test_rules_fitted_on_one_corpus_filter_another(spark):
    model = fit_rules(
        compute_quality_metrics(read_table(spark, data_dir("sf0.01"), "documents"))
    )
    docs = documents(
        spark, [(1, generate_text(1, 200)), (2, "$$$ BUY!!! " * 200), (3, None)]
    )
    assert to_sorted_tuples(drop_low_quality(docs, model=model).select("doc_id")) == [
        (1,)
    ]


def compute_expected_posteriors(votes):
    """Compute posteriors with per-document expectation-maximisation. Votes are 0 (negative), 1 (abstain) or 2 (positive)."""
    priors = [rule.belief().tolist() for rule in RULES]
    prior_weight = 1 + 0.02 * len(votes)
    likelihoods, class_counts = priors, [1, 1]
    for _ in range(200):
        joint = [
            [
                class_counts[c]
                * math.prod(rule[v][c] for rule, v in zip(likelihoods, row))
                for c in (0, 1)
            ]
            for row in votes
        ]
        posteriors = [[p / sum(probs) for p in probs] for probs in joint]
        class_counts = [
            prior_weight + sum(probs[c] for probs in posteriors) for c in (0, 1)
        ]
        likelihoods = [
            [
                [prior_weight * vote[c] / class_counts[c] for c in (0, 1)]
                for vote in rule
            ]
            for rule in priors
        ]
        for row, probs in zip(votes, posteriors):
            for rule, vote in zip(likelihoods, row):
                rule[vote] = [
                    rule[vote][c] + probs[c] / class_counts[c] for c in (0, 1)
                ]
    return [p_good for _, p_good in posteriors]


def test_predictions_match_reference_em_with_task_retries(spark):
    folder = data_dir("sf0.001")
    scored_df = score_quality(
        fail_first_task_attempt(read_table(spark, folder, "documents"))
    ).where("n_words > 0")
    vote_exprs = (
        f"CASE WHEN {rule.against} THEN 0 WHEN {rule.in_favour or False} THEN 2 ELSE 1 END"
        for rule in RULES
    )
    ids, scores, votes = zip(
        *to_sorted_tuples(
            run_sql(
                f"SELECT doc_id, quality, [{', '.join(vote_exprs)}] FROM m", m=scored_df
            )
        )
    )
    expected = dict(zip(ids, compute_expected_posteriors(votes)))
    assert list(scores) == pytest.approx([*expected.values()], abs=1e-6)
    for doc_id, failed, kept in to_sorted_tuples(
        queries.quality_verdicts(spark, folder).select("doc_id", "base_failed", "kept")
    ):
        assert kept == (not failed and expected[doc_id] >= 0.5)
