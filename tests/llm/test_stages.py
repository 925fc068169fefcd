"""Test resuming stages after a failure and detecting input changes."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from duebell.llm.stages import fingerprint_files, run_stages
from duebell.session import materialize
from tests.support import to_sorted_tuples


def test_reruns_stages_only_when_incomplete_or_input_changed(spark, tmp_path):
    source_path, calls = f"{tmp_path}/numbers", []

    def make_stage(name, expr):
        return name, lambda spark, df, folder: calls.append(name) or df.select(
            F.expr(expr).alias("id")
        )

    def run_pipeline(second_expr):
        calls.clear()
        df = spark.read.parquet(source_path)
        stages = [make_stage("first", "id + 1"), make_stage("second", second_expr)]
        return (
            to_sorted_tuples(
                run_stages(stages, df, "", f"{tmp_path}/work", fingerprint_files(df))
            ),
            calls,
        )

    spark.range(2).write.parquet(source_path)
    with pytest.raises(Exception, match="stopped midway"):
        run_pipeline("if(id = 2, raise_error('stopped midway'), id)")
    assert run_pipeline("10 * id") == ([(10,), (20,)], ["second"])
    assert run_pipeline("10 * id") == ([(10,), (20,)], [])
    spark.range(2, 3).write.mode("append").parquet(source_path)
    assert run_pipeline("10 * id") == ([(10,), (20,), (30,)], ["first", "second"])


def test_deletes_intermediate_tables_and_preserves_stage_input(spark, tmp_path):
    input_df = materialize(spark.range(3), "given")
    files = []

    def stage(spark, df, folder):
        intermediate_df = materialize(df, "between")
        files.extend(
            Path(uri.removeprefix("file://")) for uri in intermediate_df.inputFiles()
        )
        return intermediate_df

    assert to_sorted_tuples(
        run_stages([("copy", stage)], input_df, "", tmp_path, "0")
    ) == to_sorted_tuples(input_df)
    assert files and not any(file.exists() for file in files)


def test_single_partition_output_is_read_in_parallel_by_next_stage(spark, tmp_path):
    text_expr = "array_join(transform(sequence(1, 50), n -> sha2(concat(id, ':', n), 256)), ' ') AS text"
    stages = [
        ("one_task", lambda spark, df, folder: df.selectExpr(text_expr)),
        (
            "next",
            lambda spark, df, folder: df.groupBy(
                spark_partition_id().alias("task")
            ).count(),
        ),
    ]
    counts = [
        count
        for _, count in to_sorted_tuples(
            run_stages(stages, spark.range(5000, numPartitions=1), "", tmp_path, "0")
        )
    ]
    assert sum(counts) == 5000 and len(counts) >= min(
        3, spark.sparkContext.defaultParallelism
    )
