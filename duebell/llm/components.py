"""Connected components for similarity graphs, where clusters are dense and mostly small."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from duebell.llm.blocks import Batches, map_batches
from duebell.operators.graphs import connected_components
from duebell.operators.joins import lookup_join
from duebell.session import materialize

EDGES_PER_TASK = 1 << 20


def stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and, for each, the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = endpoints[: len(src)]
    right = endpoints[len(src) :]
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    return nodes, nodes[parent]


def _contract_edges(batches: Batches) -> Batches:
    if edge_batches := list(batches):
        table = pa.Table.from_batches(edge_batches)
        yield pa.record_batch(
            [*stars(table["a"].to_numpy(), table["b"].to_numpy())],
            ["node", "component"],
        )


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` for each node in ``edges (a, b)``. A component's ID is one of its nodes.

    Each task first contracts a bounded partition of the edges into star graphs. Only the roots of overlapping
    stars are passed to the iterative algorithm.
    """
    observation = Observation()
    edges = materialize(edges.observe(observation, count("*").alias("links")), "links")
    partitioned_edges = edges.repartition(
        max(1, math.ceil(observation.get["links"] / edges_per_task))
    )
    members = materialize(
        map_batches(
            partitioned_edges, _contract_edges, "node bigint, component bigint"
        ),
        "stars",
    )

    observation = Observation()
    min_roots = members.groupBy("node").agg(
        F.min("component").alias("lowest"), count("*").alias("stars")
    )
    min_roots = materialize(
        min_roots.observe(observation, count_if(col("stars") > 1).alias("overlaps")),
        "star-centres",
    )
    if not observation.get["overlaps"]:
        return min_roots.selectExpr("node", "lowest AS component")
    root_edges = (
        lookup_join(members, min_roots, "node")
        .where("component != lowest")
        .selectExpr("component AS a", "lowest AS b")
    )
    merged_roots = connected_components(
        materialize(root_edges.distinct(), "star-overlaps")
    ).toDF("lowest", "component")
    return lookup_join(min_roots, merged_roots, "lowest").selectExpr(
        "node", "coalesce(component, lowest) AS component"
    )
