"""Document quality scoring with weak supervision.

Each rule is a labeling function that votes good or bad, or abstains. Rule accuracies are estimated from the votes
on the whole corpus, without labels. A document is scored by its posterior probability of being good instead of
having to pass every rule.
"""

from __future__ import annotations

import io
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, expr, lit, struct, when

from duebell.llm.blocks import BLOCK_BYTES, map_texts, split_words
from duebell.llm.corpus import doc_id, text_bytes
from duebell.llm.weak_labels import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from duebell.session import materialize

# Only vote pattern counts are collected to the driver. With three possible votes per rule, this limit allows
# at most 531,441 patterns.
MAX_RULES = 12

# The byte values counted by each metric. A code point is counted by its leading byte.
BYTE_CLASSES = {
    "word_chars": bytes(
        byte
        for byte in range(256)
        if not 0x80 <= byte < 0xC0 and not bytes([byte]).isspace()
    ),
    "n_symbols": b"#*$%&|<>",
    "n_letters": string.ascii_letters.encode() + bytes(range(0xC0, 0x100)),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_exclamations": b"!?",
    "n_full_stops": b".",
}
METRIC_COLUMNS = (
    "n_words",
    "n_stutters",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *BYTE_CLASSES,
)

_BYTE_CLASS_MATRIX = np.array(
    [np.isin(np.arange(256), list(members)) for members in BYTE_CLASSES.values()],
    np.int64,
)


@dataclass(frozen=True)
class Rule:
    """A labeling function with SQL predicates over ``METRIC_COLUMNS`` for voting a document bad or good."""

    name: str
    against: str
    in_favour: str | None = None

    def vote(self) -> Column:
        """Return the rule's vote as a column. The rule abstains when both predicates are false or null."""
        return (
            when(expr(self.against), BAD)
            .when(expr(self.in_favour or "false"), GOOD)
            .otherwise(ABSTAIN)
        )

    def belief(self) -> np.ndarray:
        """Return the prior probability of each vote given a bad or a good document."""
        if self.in_favour:
            return np.array([[0.4, 0.01], [0.3, 0.19], [0.3, 0.8]])
        return np.array([[0.4, 0.01], [0.6, 0.99], [1e-9, 1e-9]])


RULES = (
    Rule("length", "n_words < 50"),
    Rule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule("letters", "n_letters < 0.8 * word_chars", "n_letters >= 0.9 * word_chars"),
    Rule("capitals", "n_capitals > 0.5 * n_letters"),
    Rule("exclamations", "n_exclamations > 0.3 * n_words"),
    Rule(
        "sentences",
        "200 * n_full_stops < n_words - 100",
        "n_words BETWEEN 5 * n_full_stops AND 50 * n_full_stops",
    ),
    Rule("stutter", "n_stutters > 0.2 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", "n_repeat_words > 0.5 * n_words"),
)


def _encode_words(text: bytes) -> np.ndarray:
    """Encode each word as the index of its first occurrence, so only distinct words are stored as strings."""
    return np.fromiter(map({}.setdefault, split_words(text), count()), np.int32)


def _count_repeated_words(word_ids: np.ndarray) -> int:
    if len(word_ids) < 4:
        return 0
    bigrams = word_ids[:-2].astype(np.int64) << 32 | word_ids[1:-1]
    third_words = word_ids[2:]
    order = np.lexsort((third_words, bigrams))
    bigrams = bigrams[order]
    third_words = third_words[order]
    equals_next = (bigrams[1:] == bigrams[:-1]) & (third_words[1:] == third_words[:-1])
    is_repeated = np.zeros(len(order), np.int8)
    is_repeated[order[:-1][equals_next]] = is_repeated[order[1:][equals_next]] = 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(3, np.int8)))


def _compute_text_metrics(text: bytes) -> list[int]:
    word_ids = _encode_words(text)
    data = np.frombuffer(text, np.uint8)
    n_adjacent_dups = np.count_nonzero(word_ids[1:] == word_ids[:-1])
    n_repeat_words = _count_repeated_words(word_ids)
    lines = Counter(
        line.removesuffix(b"\n") for line in io.BytesIO(text) if not line.isspace()
    )
    byte_counts = np.zeros(256, np.int64)
    for start in range(0, len(data), BLOCK_BYTES):
        byte_counts += np.bincount(data[start : start + BLOCK_BYTES], minlength=256)
    return [
        len(word_ids),
        n_adjacent_dups,
        n_repeat_words,
        lines.total(),
        lines.total() - len(lines),
        *_BYTE_CLASS_MATRIX @ byte_counts,
    ]


def _measures(spark: SparkSession) -> Column:
    def compute_block_metrics(texts: pa.Array) -> pa.Array:
        values = np.array(
            [_compute_text_metrics(text) for text in texts.to_pylist()], np.int64
        ).reshape(-1, len(METRIC_COLUMNS))
        return pa.StructArray.from_arrays(list(values.T), METRIC_COLUMNS)

    schema = ", ".join(f"{name} bigint" for name in METRIC_COLUMNS)
    return map_texts(spark, text_bytes(), compute_block_metrics, schema).alias(
        "measures"
    )


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``METRIC_COLUMNS`` for each full text. All metrics are 0 for null or empty texts.

    ``n_stutters`` counts words equal to the previous word, ``n_repeat_words`` counts words in a repeated trigram,
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts non-blank lines that duplicate an earlier one.
    """
    return docs.select(doc_id(), _measures(docs.sparkSession)).select(
        "doc_id", "measures.*"
    )


def fit_rules(metrics: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate rule accuracies from the frequency of each vote pattern across ``metrics``."""
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"give 1 to {MAX_RULES} rules")
    votes = [rule.vote().alias(f"vote_{i}") for i, rule in enumerate(rules)]
    pattern_counts = np.array(
        sorted(metrics.groupBy(*votes).count().collect()), np.int64
    ).reshape(-1, len(rules) + 1)
    return fit_label_model(
        pattern_counts[:, :-1],
        pattern_counts[:, -1],
        np.array([rule.belief() for rule in rules]),
    )


def _posterior(model: LabelModel, rules: Sequence[Rule]) -> Column:
    """Return the posterior probability that a document is good, given its metrics."""
    log_odds = lit(model.prior_odds)
    for rule, evidence in zip(rules, model.evidence, strict=True):
        log_odds += lit(evidence.tolist())[rule.vote() - BAD]
    return when(col("n_words") > 0, 1 / (1 + exp(-log_odds))).otherwise(0.0)


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the ``METRIC_COLUMNS``, the posterior ``quality`` and ``passed`` (``quality >= threshold``).

    Null texts and texts without words have quality 0 and are excluded from fitting. Null ids are preserved.
    Duplicate rows are each counted and get the same result.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    metrics = materialize(compute_quality_metrics(docs), "quality-measures")
    quality = _posterior(fit_rules(metrics.where("n_words > 0"), rules), rules)
    return metrics.withColumn("quality", quality).withColumn(
        "passed", col("quality") >= threshold
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    threshold: float = 0.5,
    model: LabelModel | None = None,
) -> DataFrame:
    """Return the rows that pass ``score_quality``, with all their columns. No text is shuffled.

    The corpus is scanned twice: once to fit the rules and once to filter. To scan it only once, pass a ``model``
    fitted by ``fit_rules`` with the same rules, for example on an earlier crawl.
    """
    model = model or fit_rules(
        compute_quality_metrics(docs).where("n_words > 0"), rules
    )
    docs_with_metrics = docs.select(
        struct("*").alias("row"), _measures(docs.sparkSession)
    ).select("row", "measures.*")
    return docs_with_metrics.where(_posterior(model, rules) >= threshold).select(
        "row.*"
    )
