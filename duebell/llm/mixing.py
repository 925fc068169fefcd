"""Mix data sources according to target weights, with exact word counts.

Each source gets a budget and is repeated for as many full epochs as fit. The remainder is sampled by sorting its
documents by a seeded hash and stopping where the cumulative size reaches the budget. The cumulative sum is computed
over about sqrt(n) hash ranges for n documents, so a source of any size is distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    expr,
    greatest,
    isnull,
    least,
    left,
    length,
    lit,
    regexp_count,
    split,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from duebell.llm.corpus import (
    DOCUMENT_KEY_SCHEMA,
    WORD_PATTERN,
    doc_id,
    deduplicate_by_key,
    build_join_key,
    text_hash,
    valid_text,
)
from duebell.operators.joins import bloom_semi_join, lookup_join
from duebell.operators.ordering import with_row_number
from duebell.session import materialize

BUDGET_EXPR = "bigint(round(target))"


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``total`` times the corpus size, with each source capped at ``max_epochs`` epochs.

    ``weights`` maps sources to weights; missing sources default to 0. If it is a sequence, weights are assigned
    cyclically to the sources in code point order, nulls last. ``seed`` determines the document sampling order.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def _source_sort_key() -> Column:
    """Wrap ``source`` in a non-null struct that sorts nulls last."""
    return struct(
        isnull("source").alias("unnamed"), col("source").cast("string").alias("name")
    ).alias("source")


def _with_sampling_key(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add the seeded hash ``key`` that determines the sampling order within each source."""
    return docs.withColumn("key", xxhash64(lit(config.seed), "doc_id", "text_hash"))


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        map_entries = chain(
            *(
                (lit(name), lit(float(weight)))
                for name, weight in weights.items()
                if name is not None
            )
        )
        weight_map = create_map(*map_entries).cast("map<string,double>")
        weight = coalesce(try_element_at(weight_map, "source.name"), lit(0.0))
        return sources.withColumn(
            "weight",
            when(col("source.unnamed"), weights.get(None, 0.0)).otherwise(weight),
        )
    ranked = with_row_number(
        sources.withColumn("corpus", lit(0)), ["corpus"], ["source"], "rank"
    )
    weight = lit(list(map(float, weights)))[
        ((col("rank") - 1) % len(weights)).cast("int")
    ]
    return ranked.select(*sources.columns, weight.alias("weight"))


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate each source's ``target`` by weight, redistributing any excess until no source exceeds its cap."""
    cap = (col("source_size") * config.max_epochs).cast("double")
    weight = col("weight")
    size_per_weight = 0.0
    while True:
        is_capped = weight * size_per_weight >= cap
        sum_cols = (
            col("source_size"),
            when(is_capped, cap).otherwise(0),
            when(is_capped, 0).otherwise(weight),
        )
        corpus_size, capped_size, uncapped_weight = sources.agg(
            *map(F.sum, sum_cols)
        ).first()
        if (
            not uncapped_weight
            or (
                next_size_per_weight := (config.total * corpus_size - capped_size)
                / uncapped_weight
            )
            <= size_per_weight
        ):
            return sources.withColumn("target", least(weight * size_per_weight, cap))
        size_per_weight = next_size_per_weight


def plan_mix(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Return the sampling plan: ``(doc_id, text_hash, source, size, source_size, target, taken)`` for every input row.

    ``size`` defaults to the document's word count. ``taken`` is the amount sampled from it, including repeats. For
    each source, ``taken`` sums to the rounded ``target``, and at most one document is partially sampled.
    Null texts and sizes count as 0, and null is treated as a separate source. Null IDs are preserved. Duplicate rows
    are separate documents. If the caps sum to less than the total, each weighted source contributes its cap. Ties on
    the hash key are broken by ID, text hash and size.
    Texts of any length are read in full, other columns are ignored, and empty input returns no rows.
    """
    size = (
        regexp_count(valid_text(), lit(WORD_PATTERN))
        if size is None
        else greatest(size, lit(0))
    )
    doc_sizes = materialize(
        docs.select(
            doc_id(), text_hash(), _source_sort_key(), size.cast("bigint").alias("size")
        ),
        "sizes",
    )
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), expr("ceil(sqrt(count(*))) AS ranges")
    )
    sources = _with_targets(
        materialize(_with_weights(sources, config.weights), "sources"), config
    )

    bucketed = _with_sampling_key(lookup_join(doc_sizes, sources, "source"), config)
    bucketed = bucketed.withColumn(
        "range", expr("shiftright(shiftright(key, 32) * ranges, 32)")
    )

    def sum_preceding_sizes(partition_cols: Sequence[str], *order_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum("size").over(window), lit(0))

    range_offsets = bucketed.groupBy("source", "range").agg(F.sum("size").alias("size"))
    range_offsets = range_offsets.select(
        "source", "range", sum_preceding_sizes(["source"], "range").alias("carry")
    )
    position = col("carry") + sum_preceding_sizes(
        ["source", "range"], "key", "doc_id", "text_hash", "size"
    )
    with_positions = bucketed.join(range_offsets, ["source", "range"]).withColumn(
        "position", position
    )
    taken_expr = f"{BUDGET_EXPR} DIV source_size * size + least(greatest({BUDGET_EXPR} % source_size - position, 0), size)"
    output_cols = (
        "doc_id",
        "text_hash",
        "source.name AS source",
        "size",
        "source_size",
        "target",
    )
    return with_positions.selectExpr(
        *output_cols, f"if(size = 0, 0, {taken_expr}) AS taken"
    )


def _truncate_to_words(text: Column, num_words: Column) -> Column:
    """Truncate ``text`` after its first ``num_words`` words."""
    suffix = split(text, WORD_PATTERN, num_words + 1)[num_words]
    return left(text, length(text) - length(suffix))


def _apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Expand each document into the full copies and any truncated copy specified by ``plan``."""
    key_schema = f"{DOCUMENT_KEY_SCHEMA}, source string"
    # Duplicate rows share a join key, so keep one and assign it their combined sampled size.
    grouped_plan = plan.where("taken > 0").groupBy(
        build_join_key(key_schema, "doc_id", "text_hash", "source.name"), "size"
    )
    rows = deduplicate_by_key(
        docs, build_join_key(key_schema, doc_id(), text_hash(), "source")
    )
    rows = rows.join(grouped_plan.agg(F.sum("taken").alias("taken")), "key")
    copies = rows.selectExpr(
        "row", "size", "explode(sequence(taken, 1, -size)) AS words"
    )

    truncated_text = _truncate_to_words(
        col("row.text").cast("string"), col("words").cast("int")
    )
    truncated_row = col("row").withField("text", truncated_text)
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        truncated_row = truncated_row.withField(
            "n_chars", length(truncated_text).cast(n_chars_type)
        )
    return copies.withColumn(
        "row", when(expr("words < size"), truncated_row).otherwise(col("row"))
    ).select("row.*")


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed dataset with the same columns as ``docs`` and one row per sampled copy.

    For the document that exhausts a source's budget, the last copy is truncated to the sampled word count and
    ``n_chars``, if present, is updated to match. Documents without words are dropped.

    Each source's plan reduces to a number of full epochs and a cutoff key for the final partial epoch. Texts are
    therefore joined to one row per source, and only those at the cutoff are joined to the per-document plan.
    """
    plan = plan_mix(docs, config).where("size > 0")
    plan = plan.select(
        "doc_id",
        "text_hash",
        _source_sort_key(),
        "size",
        "taken",
        expr(f"{BUDGET_EXPR} DIV source_size AS epochs"),
    )
    plan = _with_sampling_key(materialize(plan, "mix-plan"), config)
    cutoffs = (
        plan.where("taken < (epochs + 1) * size")
        .groupBy("source", "epochs")
        .agg(F.min("key").alias("cut"))
    )
    cutoffs = materialize(cutoffs, "cuts")

    rows = docs.where(valid_text().rlike(WORD_PATTERN)).select(
        doc_id(), text_hash(), _source_sort_key(), struct("*").alias("row")
    )
    rows = _with_sampling_key(rows, config)
    full_copies = lookup_join(rows, cutoffs, "source", "inner").where("key != cut")
    full_copies = full_copies.selectExpr(
        "row", "explode(array_repeat(0, int(epochs) + int(key < cut)))"
    ).select("row.*")
    cutoff_plan = (
        lookup_join(plan.drop("epochs"), cutoffs, "source", "inner")
        .where("key = cut")
        .drop("key")
    )
    candidates = bloom_semi_join(rows, cutoffs.selectExpr("cut AS key"), "key").select(
        "row.*"
    )
    return full_copies.union(_apply_mix_plan(candidates, cutoff_plan))
