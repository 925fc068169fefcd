"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and processes the previous
stage's full output. Results are written to shared storage, so executor loss does not recompute earlier stages.

All stages read texts in full regardless of length, treat null text as empty, and return no rows for empty input.
Every stage except packing preserves the input columns, regardless of their names, including null values.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from duebell.llm.corpus import read_table
from duebell.llm.exact_dedup import drop_exact_duplicates
from duebell.llm.mixing import mix_documents
from duebell.llm.packing import assemble_sequences, pack_documents
from duebell.llm.queries import (
    PACKING_VOCABULARY,
    MIX_CONFIG,
    build_packing_report,
    build_toxicity_model,
)
from duebell.llm.simhash import drop_near_duplicates
from duebell.llm.stages import Stage, fingerprint_files, run_stages
from duebell.llm.toxicity import drop_toxic
from duebell.llm.vocabulary import Vocabulary
from duebell.session import build_session, fresh_folder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a model trained on the corpus labels; keep all rows if the model learned nothing.

    Scores depend only on the text, so duplicates are kept or dropped together. Rows at the threshold are dropped.
    """
    return drop_toxic(docs, build_toxicity_model(docs, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id. Null and empty texts are treated as equal.

    A null id is kept only if its text has no non-null id. Ties on id are broken arbitrarily.
    """
    return drop_exact_duplicates(docs, keep="largest")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near duplicates, keeping the row with the smallest id in each cluster.

    Null ids sort last, ties on id are broken by text hash, and texts with no words form a single cluster.
    """
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to fill each source's budget, truncating one copy per source to meet it exactly.

    Null counts as a separate source, duplicate rows count as separate documents, and texts with no words are dropped.
    Rows that tie in the hash order are duplicates, so it does not matter which one is truncated.
    """
    return mix_documents(docs, MIX_CONFIG)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each chunk's position and document ``epoch``.

    A row sampled twice is packed twice, never into the same sequence. Empty text yields one chunk with only the end
    token, null ids are preserved, and chunks of equal length are placed in ascending id order.
    """
    return build_packing_report(docs, MIX_CONFIG.max_epochs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("simhash_near_dedup", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def _build_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return assemble_sequences(
        pack_documents(
            docs, Vocabulary.load(PACKING_VOCABULARY), epochs=MIX_CONFIG.max_epochs
        )
    )


def _run_pipeline(
    spark: SparkSession, stages: Sequence[Stage], sf_dir: str, work_dir: str | None
) -> DataFrame:
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return run_stages(
        stages,
        docs,
        sf_dir,
        work_dir or fresh_folder(spark, "pipeline"),
        fingerprint_files(docs, labels),
    )


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Pass the ``work_dir`` of a previous run over the same files to resume it, skipping completed stages.
    Changes to input files are detected, but code or configuration changes require a new ``work_dir``.
    """
    return _run_pipeline(spark, STAGES, sf_dir, work_dir)


def build_training_sequences(
    spark: SparkSession, sf_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Like ``run``, but return the assembled sequences: ``(sequence_id, length, ids, doc_ids, offsets)``."""
    return _run_pipeline(
        spark, [*STAGES[:-1], ("sequences", _build_sequences)], sf_dir, work_dir
    )


def main(arguments: Sequence[str] | None = None) -> None:
    """Turn a corpus into training sequences, and log where each stage's result is stored."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus", help="folder of documents.parquet and labels.parquet")
    parser.add_argument(
        "work_dir",
        help="shared folder for the results; name it again to go on after a stop",
    )
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("duebell").setLevel(logging.INFO)
    build_training_sequences(build_session(), options.corpus, options.work_dir)


if __name__ == "__main__":
    main()
