"""Queries that run each operator on a full stored corpus with production settings, reporting digests instead of texts.

Each query takes the folder containing ``documents.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    flatten,
    lit,
    transform,
    zip_with,
)

from duebell.llm.chat import (
    turns_to_event_log,
    format_whole_chats,
    read_loss_text,
    read_turns,
)
from duebell.llm.corpus import read_table
from duebell.llm.exact_dedup import find_exact_duplicate_groups
from duebell.llm.jaccard import find_jaccard_groups
from duebell.llm.mixing import MixConfig, plan_mix
from duebell.llm.packing import pack_documents
from duebell.llm.passages import remove_repeated_passages
from duebell.llm.quality import score_quality
from duebell.llm.simhash import find_near_duplicate_groups
from duebell.llm.token_counts import count_tokens
from duebell.llm.token_records import TokenStore
from duebell.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from duebell.llm.vocabulary import Vocabulary
from duebell.session import fresh_folder

PACKING_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
RECORD_VOCABULARY = "byte_bpe_50k.json"
CONTEXT_LIMIT = 4096
MIX_CONFIG = MixConfig(weights=(5, 2, 1), total=1.5, max_epochs=2)


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout split, whose labels are reserved for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def build_toxicity_model(docs: DataFrame, folder: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` using the labels in ``folder``, excluding the holdout split."""
    return train_toxicity(
        docs, read_table(docs.sparkSession, folder, "labels").where(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    docs = read_table(spark, folder, "documents")
    scores = score_toxicity(docs, build_toxicity_model(docs, folder))
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in repeated passages of at least 200 bytes, and hash the remaining text."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def build_packing_report(docs: DataFrame, epochs: int = 1) -> DataFrame:
    """Pack ``docs`` into 2048-token sequences and return each piece's position and token id checksum."""
    return pack_documents(
        docs, Vocabulary.load(PACKING_VOCABULARY), epochs=epochs
    ).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
        "epoch",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences and return the packing report."""
    return build_packing_report(read_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 4096-token context limit."""
    counts = count_tokens(
        read_table(spark, folder, "documents"), Vocabulary.load(COUNTING_VOCABULARY)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_LIMIT)


def build_chat_report(turns: DataFrame) -> DataFrame:
    """Format transcripts, then report sizes and digests of the turns and loss text parsed back from the output."""
    parsed_chats = format_whole_chats(turns_to_event_log(turns)).select(
        "conv_id",
        flatten(transform("parts.formatted", read_turns)).alias("turns"),
        array_join(
            zip_with("parts.formatted", "parts.loss_spans", read_loss_text), ""
        ).alias("loss_text"),
        expr(
            "aggregate(parts.formatted, 0L, (total, part) -> total + length(part)) AS formatted_chars"
        ),
    )
    return parsed_chats.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "formatted_chars",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id as the one to keep."""
    groups = find_exact_duplicate_groups(
        read_table(spark, folder, "documents"), keep="largest"
    )
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic metrics and filter result. Short or mostly repeated texts always fail."""
    scored = score_quality(read_table(spark, folder, "documents"))
    scored = scored.withColumn(
        "base_failed", expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored.selectExpr(
        "doc_id",
        *metric_cols,
        "base_failed",
        "passed AND NOT base_failed AS kept",
        "quality",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count sampled per document for a mix of 150% of the corpus, cycling source weights 5, 2, 1."""
    plan = plan_mix(read_table(spark, folder, "documents"), MIX_CONFIG)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def token_records(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Write all documents as binary token records, then read them back and return each one's offset and checksum."""
    store = TokenStore(spark, output_path or fresh_folder(spark, "token-records"))
    store.write(
        read_table(spark, folder, "documents"), Vocabulary.load(RECORD_VOCABULARY)
    )
    return store.read().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's match count and connected component at Jaccard similarity >= 0.9 on 3-word shingles."""
    return find_jaccard_groups(
        read_table(spark, folder, "documents"), shingle_words=3, min_percent=90
    )
