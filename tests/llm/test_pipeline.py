"""Per-stage and end-to-end tests for the corpus pipeline."""

import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from duebell.llm.corpus import read_table
from duebell.llm.queries import PACKING_VOCABULARY
from duebell.llm.vocabulary import Vocabulary
from duebell.session import materialize, create_small_dataframe
from tests.llm.corpora import documents, generate_edge_case_rows, generate_text
from tests.support import configured, to_sorted_tuples

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def store(spark, folder, texts, labels):
    rows = [
        (doc_id, text, None, ["a", "b", None][n % 3], None)
        for n, (doc_id, text) in enumerate(texts)
    ]
    documents(spark, rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    create_small_dataframe(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # "grobble" is a made-up insult.
    labelled = [
        (1000 + n, generate_text(1000 + n, 40) + " grobble" * (n % 5 == 0))
        for n in range(500)
    ]
    injected = [
        (50, generate_text(50, 60) + " grobble"),
        (51, generate_text(51, 60)),
        (52, generate_text(51, 60)),
    ]
    injected += [(53, generate_text(1, 899)), (54, generate_text(1, 900))]
    labels = [(20, 0), *((1000 + n, int(n % 5 == 0)) for n in range(500))]
    store(
        spark,
        tmp_path,
        generate_edge_case_rows(long_words=200_000) + labelled + injected,
        labels,
    )
    docs = read_table(spark, tmp_path, "documents")
    id_counts = [Counter(row[0] for row in to_sorted_tuples(docs))]
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, tmp_path), name)
        id_counts.append(
            Counter(
                row[0]
                for row in to_sorted_tuples(
                    docs.where("piece = 0") if name == "packing" else docs
                )
            )
        )
    raw, non_toxic, exact_deduped, near_deduped, mixed, packed = id_counts
    assert set(raw - non_toxic) == {50, *range(1000, 1500, 5)}
    assert non_toxic - exact_deduped == {51: 1, 22: 1, -4: 1, None: 2}
    assert exact_deduped - near_deduped == {54: 1, -2: 1}
    assert mixed.total() > near_deduped.total() and mixed <= near_deduped + near_deduped
    assert packed == mixed and packed[20]
    assert (
        docs.groupBy("sequence_id", "doc_id")
        .count()
        .where("doc_id > 22 AND count > 1")
        .isEmpty()
    )


def count_shuffles_per_text_scan(plan):
    """Return the number of shuffles downstream of each text column scan in a printed query plan."""
    path, counts = {}, []
    for line in plan.splitlines():
        node = line.lstrip(" :+-")
        depth = len(line) - len(node)
        path = {level: name for level, name in path.items() if level < depth} | {
            depth: node
        }
        if re.match(r"FileScan parquet \[doc_id#\d+L,text#", node):
            counts.append(sum(name.startswith("Exchange") for name in path.values()))
    return counts


@pytest.mark.parametrize(
    "stage, broadcast_limit, shuffles",
    [
        (corpus_pipeline.without_copies, "-1", 0),
        (corpus_pipeline.mixed, "-1", 1),
        (corpus_pipeline.mixed, "1MB", 0),
    ],
)
def test_join_back_shuffles_text_at_most_once(
    spark, stage, broadcast_limit, shuffles, capsys
):
    docs = documents(spark, [(1, "one two", None, "a", 7)], SCHEMA)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        stage(spark, docs, "").explain()
    # The second scan is for the few rows that pass a Bloom filter.
    assert count_shuffles_per_text_scan(capsys.readouterr().out) == [shuffles, 1]


@pytest.mark.parametrize(
    "texts, pieces", [([], 0), ([(1, "one two"), (2, "one two")], 2)]
)
def test_end_to_end_on_empty_and_minimal_input(spark, tmp_path, texts, pieces):
    store(spark, tmp_path, texts, [])
    assert corpus_pipeline.run(spark, tmp_path).count() == pieces


def test_cli_writes_mixture_token_ids_and_rerun_writes_nothing(
    spark, tmp_path, monkeypatch
):
    store(spark, tmp_path, [(1, "one two"), (2, "one two")], [])
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/work"])
    written_paths = set(tmp_path.rglob("*"))
    sequences = corpus_pipeline.build_training_sequences(
        spark, tmp_path, f"{tmp_path}/work"
    ).collect()
    assert set(tmp_path.rglob("*")) == written_paths
    pieces = [
        piece.tolist()
        for row in sequences
        for piece in np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
    ]
    tokenizer = Tokenizer.from_buffer(Vocabulary.load(PACKING_VOCABULARY).content)
    first_token, second_token = tokenizer.encode(
        "one two", add_special_tokens=False
    ).ids
    assert sorted(pieces) == [[first_token, 0], [first_token, second_token, 0]]
