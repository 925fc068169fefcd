"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, expr

from duebell.operators.joins import lookup_join
from duebell.session import materialize

HOPS_PER_PASS = 3
PASSES_PER_HASH = 4


def _compose_labels(first: DataFrame, second: DataFrame) -> DataFrame:
    """Apply two ``(node, component)`` mappings in order. Labels missing from ``second`` are left unchanged."""
    joined = lookup_join(first, second.toDF("component", "renamed"), "component")
    return joined.selectExpr("node", "coalesce(renamed, component) AS component")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node in undirected ``edges (a, b)``; a component's id is one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each pass labels every node with the
    lowest-hash node among itself and its neighbours, follows those labels for a few hops, and drops edges
    whose endpoints share a label. The graph shrinks by a constant factor per pass regardless of topology.
    Adjacency lists are never collected, so a high-degree node costs only a minimum with partial aggregation.
    """
    labels_by_pass: list[DataFrame] = []
    while True:
        # Reusing a seed for a few passes lets a hub adopt its lowest-hash neighbour's label and then propagate it.
        seed = len(labels_by_pass) // PASSES_PER_HASH
        candidates = edges.selectExpr(
            f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS choice",
            "explode(array(a, b)) AS node",
        )
        min_hash_node = expr(f"min_by(choice, xxhash64({seed}, choice)) AS component")
        labels = parents = materialize(
            candidates.groupBy("node").agg(min_hash_node), "component-choices"
        )
        for _ in range(HOPS_PER_PASS):
            labels = _compose_labels(labels, parents)
        labels = materialize(labels, "component-names")
        labels_by_pass.append(labels)

        relabelled = lookup_join(
            lookup_join(edges, labels.toDF("a", "new_a"), "a"),
            labels.toDF("b", "new_b"),
            "b",
        )
        contracted = relabelled.where("new_a != new_b").selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        stats = Observation()
        edges = materialize(
            contracted.distinct().observe(stats, count("*").alias("edges")),
            "component-edges",
        )
        if not stats.get["edges"]:
            break

    components = labels_by_pass.pop()
    for previous_labels in reversed(labels_by_pass):
        components = _compose_labels(previous_labels, components)
    return components
