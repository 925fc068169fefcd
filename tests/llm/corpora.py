"""Small test corpora. All text is synthetic, and some is intentionally malformed."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from duebell.session import materialize, create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "size",
    "rank",
    "text_hash",
    "score",
    "kept",
    "start",
    "taken",
    "copy",
    "range",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "Two WORDS",
    "ÉTÉ été 😀 語\u00a0語\u2003 \u0085 a\u0301 \u0301 ΟΔΟΣ İ",
    "  leading, and trailing \n\n  ",
    "nul\0inside \x1c \x7f",
    "<|endoftext|> a<|startoftext|>b </s> <s> <unk> ▁ ▁▁x ;\r\n it's 1234",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ré vo zi pa gu be on ar el".split()

    def generate_word() -> str:
        return (
            "".join(rng.choices(syllables, k=rng.randint(1, 4)))
            + rng.choices([" ", ". ", ".\n"], [40, 3, 1])[0]
        )

    return "".join(generate_word() for _ in range(num_words)).rstrip()


def generate_edge_case_rows(long_words: int = 40_000) -> list[tuple]:
    """Generate edge-case ``(doc_id, text)`` rows.

    Covers unusual and very long texts; extreme, null and duplicate ids; and duplicate rows.
    """
    return [
        *enumerate(EDGE_CASE_TEXTS, start=-4),
        (20, generate_text(20, long_words)),
        (21, "y" * 5000),
        (22, generate_text(22, 80)),
        (22, generate_text(22, 80)),
        (22, generate_text(23, 80)),
        (None, generate_text(24, 80)),
        (None, generate_text(25, 80)),
        (None, None),
        (2**63 - 1, generate_text(25, 80)),
        (-(2**63), generate_text(26, 80)),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Materialize rows in three files, adding columns whose names conflict with the operators' internal columns."""
    df = create_small_dataframe(spark, rows, schema).select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
    return materialize(df.repartition(3), "test-documents")


def fail_first_task_attempt(
    df: DataFrame, drop_columns: tuple[str, ...] = CONFLICTING_COLUMN_NAMES
) -> DataFrame:
    """Drop ``drop_columns`` and force retries by failing each task's first attempt after it emits its rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = df.drop(*drop_columns)
    return df.mapInArrow(fail_once, df.schema)


def sort_rows(rows) -> list[tuple]:
    """Rows in the order of ``tests.support.tuples``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(sql: str, **tables: DataFrame) -> pa.Table:
    """Run a DuckDB query against the named DataFrames and return an Arrow table."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).to_arrow_table()
