"""Toxicity scoring with a sparse logistic regression over hashed word n-grams and skip-grams.

Spark counts every feature across a bounded training sample and selects those significantly associated with the label.
This reduces each example from thousands of features to a few dozen, so a single FTRL-proximal learner can process all
examples and the model is independent of partitioning. L1 regularisation leaves a few hundred nonzero weights, which are
broadcast, so scoring a corpus needs no shuffle.
"""

from __future__ import annotations

import logging
import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from duebell.llm.blocks import (
    Batches,
    blocks,
    map_batches,
    map_groups,
    map_texts,
    combine_hashes,
    pack,
    find_run_starts,
    split_words,
    unpack,
)
from duebell.llm.corpus import doc_id, valid_text
from duebell.llm.ftrl import Ftrl, logistic
from duebell.session import materialize

logger = logging.getLogger(__name__)

THRESHOLD = 0.3
# Distances between the two words of a pair: bigrams, and skip-grams that skip one or two words.
PAIR_DISTANCES = (1, 2, 3)
# Constant feature present in every text; its weight is the intercept. All other feature hashes are odd.
INTERCEPT = 0
PREFILTER_BITS = 22
WORDS_AT_ONCE = 1 << 18
# Prior fraction of toxic texts, and the strength of that prior as a pseudo-count of examples.
PRIOR_SHARE, PRIOR_TEXTS = 0.05, 10
# A feature must occur in at least this many examples and pass a likelihood-ratio test at the 0.1% level.
MIN_EXAMPLES, MIN_EVIDENCE = 3, 10.83
PRIOR_EXAMPLES = 2
STRONG_LOG_ODDS = 4
MAX_BROADCAST_FEATURES = 1 << 23

_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


def _hash_pair(left: np.ndarray, right: np.ndarray | np.uint64) -> np.ndarray:
    return (combine_hashes(left, right) >> np.uint64(32)).astype("u4") | 1


def extract_hashed_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and 32-bit hash of every word and word pair, in chunks of bounded size.

    Texts are lowercased and stripped of ASCII punctuation first.
    """
    normalized = (
        text.translate(_PUNCTUATION_TO_SPACE)
        for text in pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    )
    hashes_by_text = [
        np.fromiter(map(zlib.crc32, split_words(text)), "u8") for text in normalized
    ]
    hashes = np.concatenate([np.empty(0, "u8"), *hashes_by_text])
    rows = np.repeat(
        np.arange(len(texts), dtype="u4"),
        [len(text_hashes) for text_hashes in hashes_by_text],
    )
    yield np.arange(len(texts), dtype="u4"), np.full(len(texts), INTERCEPT, "u4")
    for start in range(0, len(hashes), WORDS_AT_ONCE):
        yield rows[start : start + WORDS_AT_ONCE], _hash_pair(
            hashes[start : start + WORDS_AT_ONCE], np.uint64(0)
        )
        for distance in PAIR_DISTANCES:
            right = slice(start + distance, start + distance + WORDS_AT_ONCE)
            left = slice(start, start + len(hashes[right]))
            same_text = rows[left] == rows[right]
            yield rows[left][same_text], _hash_pair(
                hashes[left], hashes[right] + np.uint64(distance << 32)
            )[same_text]


def _deduplicate_features(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row, feature) pairs, sorted by row."""
    pairs = np.concatenate(
        [rows.astype("i8") << 32 | features for rows, features in chunks]
    )
    pairs.sort()
    pairs = pairs[find_run_starts(pairs)]
    return pairs >> 32, pairs.astype("u4")


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: feature hashes in ascending order and their corresponding weights."""

    features: np.ndarray
    weights: np.ndarray

    @cached_property
    def _sieve(self) -> np.ndarray:
        """Prefilter on hash prefixes that lets nearly all features outside the model skip the binary search."""
        prefilter = np.zeros(1 << PREFILTER_BITS, bool)
        prefilter[self.features >> (32 - PREFILTER_BITS)] = True
        return prefilter

    def matches(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (row, feature index) pairs for model features found in ``texts``, sorted by row."""

        def apply_prefilter(
            rows: np.ndarray, features: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            candidates = np.flatnonzero(self._sieve[features >> (32 - PREFILTER_BITS)])
            return rows[candidates], features[candidates]

        rows, features = _deduplicate_features(
            apply_prefilter(*chunk) for chunk in extract_hashed_features(texts)
        )
        indices = np.searchsorted(self.features, features).clip(
            max=len(self.features) - 1
        )
        found = self.features[indices] == features
        return rows[found], indices[found]

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return each text's toxicity probability. Features are binary, so position and frequency are ignored."""
        rows, indices = self.matches(texts)
        return pa.array(logistic(np.bincount(rows, self.weights[indices], len(texts))))

    def column(self, spark: SparkSession) -> Column:
        """Broadcast the model and return an expression that scores the ``text`` column."""
        broadcast_model = spark.sparkContext.broadcast(self)
        return map_texts(
            spark,
            valid_text(),
            lambda texts: broadcast_model.value.scores(texts),
            "double",
        )


def _count_features(batches: Batches, shards: int) -> Batches:
    """Yield the distinct (feature, label) ``keys`` and their counts for each block and feature ``shard``."""
    for block in blocks(batches):
        rows, features = _deduplicate_features(extract_hashed_features(block["text"]))
        # Feature hashes are odd, so their lowest bit can store the label.
        keys = np.sort(
            (features - 1 + block["label"].to_numpy().astype("u4")[rows])[
                features != INTERCEPT
            ]
        )
        starts = find_run_starts(keys)
        keys, counts = keys[starts], np.diff(starts, append=len(keys)).astype("u2")
        shard = (keys | 1).astype("i8") * shards >> 32
        offsets = np.append(find_run_starts(shard), len(keys))
        yield pa.record_batch(
            {
                "shard": shard[offsets[:-1]],
                "keys": pack(keys, offsets),
                "counts": pack(counts, offsets),
            }
        )


def _select_informative_features(shard: pa.Table, toxic_share: float) -> pa.Table:
    """Return the features in one shard that pass selection, each with its feature value.

    The value is the absolute log-count ratio, as in Wang and Manning (2012), scaled to at most about 1. This lets the
    model learn rare, predictive words from few examples while down-weighting common ones.
    """
    (keys, _), (counts, _) = unpack(shard["keys"], "u4"), unpack(shard["counts"], "u2")
    features, inverse = np.unique(keys | 1, return_inverse=True)
    observed = np.bincount(2 * inverse + (keys & 1), counts, 2 * len(features)).reshape(
        -1, 2
    )
    is_frequent = observed.sum(axis=1) >= MIN_EXAMPLES
    priors = np.array([1 - toxic_share, toxic_share])
    features = features[is_frequent]
    observed = observed[is_frequent]
    g_stat = 2 * (
        observed
        * np.log(observed.clip(min=1) / (observed.sum(axis=1, keepdims=True) * priors))
    ).sum(axis=1)
    log_clean, log_toxic = np.log(observed / priors + PRIOR_EXAMPLES).T
    values = pa.table(
        {
            "feature": features.astype("i8"),
            "value": np.abs(log_toxic - log_clean) / STRONG_LOG_ODDS,
        }
    )
    return values.filter(g_stat >= MIN_EVIDENCE)


def _build_feature_space(
    examples: DataFrame, toxic_share: float, shards: int
) -> ToxicityModel:
    """Return a model of the intercept and selected features, with feature values stored in place of weights."""
    counts = map_batches(
        examples,
        partial(_count_features, shards=shards),
        "shard bigint, keys binary, counts binary",
    )
    selector = partial(_select_informative_features, toxic_share=toxic_share)
    selected = materialize(
        map_groups(counts, ["shard"], selector, "feature bigint, value double"),
        "telling-features",
    )
    if (count := selected.count()) > MAX_BROADCAST_FEATURES:
        raise ValueError(
            f"{count} features are too many to broadcast; lower max_examples"
        )
    features, values = (
        column.to_numpy() for column in selected.toArrow().sort_by("feature").columns
    )
    return ToxicityModel(
        np.append(INTERCEPT, features).astype("u4"), np.append(1.0, values)
    )


def _fit_weights(
    examples: DataFrame, feature_space: ToxicityModel, learner: Ftrl
) -> np.ndarray:
    """Fit one weight per feature. Examples are vectorized in parallel, then a single task trains on all of them."""
    broadcast_features = examples.sparkSession.sparkContext.broadcast(feature_space)

    def vectorize_examples(batches: Batches) -> Batches:
        for block in blocks(batches):
            rows, indices = broadcast_features.value.matches(block["text"])
            active = pack(
                indices.astype("i4"), np.append(find_run_starts(rows), len(rows))
            )
            yield pa.record_batch({"active": active, "label": block["label"]})

    def train(vectors: pa.Table) -> pa.Table:
        vectors = vectors.sort_by([("active", "ascending"), ("label", "ascending")])
        values = broadcast_features.value.weights
        active, offsets = unpack(vectors["active"], "i4")
        accumulators = learner.accumulate(
            np.split(active, offsets[1:-1]), vectors["label"].to_pylist(), values
        )
        return pa.table(
            {
                "place": np.arange(len(values)),
                "weight": learner.weights(*accumulators) * values,
            }
        )

    vectors = map_batches(examples, vectorize_examples, "active binary, label int")
    return (
        map_groups(vectors, [], train, "place bigint, weight double")
        .toArrow()
        .sort_by("place")["weight"]
        .to_numpy()
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    learner: Ftrl = Ftrl(),
    max_examples: int = 40_000,
    shard_bytes: int = 4 << 20,
) -> ToxicityModel:
    """Train a toxicity model on the ``docs`` labelled 0 or 1 in ``labels (doc_id, toxic)``.

    At most ``max_examples`` labels are used, sampled by a hash of their id. Labels with a null id or value are dropped,
    and examples are deduplicated by text and label. Features are counted in one shard per ``shard_bytes`` of text,
    which affects only performance. If no feature is predictive of the label, a warning is logged and every text scores
    ``PRIOR_SHARE``, so none is rejected.
    """
    valid_labels = labels.select(
        doc_id(), (col("toxic").cast("int") > 0).cast("int").alias("label")
    ).dropna()
    sample = valid_labels.orderBy(xxhash64("doc_id"), "label").limit(max_examples)
    examples = docs.select(doc_id(), "text").join(broadcast(sample), "doc_id")
    examples = examples.select(valid_text().alias("text"), "label").distinct()
    stats = Observation()
    metrics = map(
        expr,
        (
            "count(*) AS examples",
            "count_if(label = 1) AS toxic",
            "sum(octet_length(text)) AS bytes",
        ),
    )
    examples = materialize(examples.observe(stats, *metrics), "toxicity-examples")

    toxic_share = (stats.get["toxic"] + PRIOR_SHARE * PRIOR_TEXTS) / (
        stats.get["examples"] + PRIOR_TEXTS
    )
    feature_space = _build_feature_space(
        examples, toxic_share, (stats.get["bytes"] or 0) // shard_bytes + 1
    )
    weights = _fit_weights(examples, feature_space, learner)
    if not weights[1:].any():
        logger.warning(
            "%d labelled texts taught nothing about toxicity, so no text is rejected",
            stats.get["examples"],
        )
        return ToxicityModel(
            feature_space.features[:1],
            np.array([math.log(PRIOR_SHARE / (1 - PRIOR_SHARE))]),
        )
    return ToxicityModel(feature_space.features[weights != 0], weights[weights != 0])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``(doc_id, score, predicted)`` for every row; ``predicted`` is 1 when ``score >= threshold``.

    Null and empty texts get the intercept-only score. Null and duplicate ids are preserved.
    Texts are never truncated, other columns are ignored, and empty input produces no rows.
    """
    scored = docs.select(doc_id(), model.column(docs.sparkSession).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` predicts to be toxic, leaving the rest unchanged."""
    return docs.where(model.column(docs.sparkSession) < threshold)
