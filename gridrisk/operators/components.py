"""Compute connected components of arbitrarily large graphs by iterative contraction.

Each task merges its edges and picks one root per local component. When tasks assign different roots
to a node, those roots are connected to form a much smaller graph for the next pass. Each pass picks
roots in a new pseudo-random order, so it removes a constant fraction of the nodes regardless of
path length, and no component has to fit in a single task.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridrisk.operators.joins import lookup_join
from gridrisk.session import materialize, runs_in_tasks

# Limit the number of Arrow batches merged at once to bound task memory.
_BATCHES_PER_MERGE = 400


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node in the edge list (a, b, tile).

    Each component is identified by one of its node ids. Edges with the same ``tile`` are merged
    together in the first pass, so tiles that preserve graph locality reduce work in later passes.
    """
    labels_by_pass = []
    while True:
        # Sort so that a retried task produces the same merges as the original attempt.
        sorted_edges = edges.hint("rebalance", "tile").sortWithinPartitions(
            "tile", "a", "b"
        )
        merge = partial(_merge_edges, seed=len(labels_by_pass))
        assignments = sorted_edges.select("a", "b").mapInArrow(
            merge, "node bigint, root bigint"
        )
        # Each merge emits a node once, so a window partition has at most one row per merge.
        assignments = assignments.withColumn(
            "component", F.min("root").over(Window.partitionBy("node"))
        )
        assignments = materialize(assignments.distinct(), "components")
        labels_by_pass.append(assignments.filter("root = component").drop("root"))
        conflicts = assignments.filter("root != component")
        if conflicts.isEmpty():
            break
        symmetric_edges = conflicts.selectExpr(
            "stack(2, root, component, component, root) AS (a, b)"
        )
        edges = symmetric_edges.distinct().withColumn("tile", col("a"))

    labels = labels_by_pass.pop()
    for roots in reversed(labels_by_pass):
        component_mapping = labels.selectExpr(
            "node AS component", "component AS merged_into"
        )
        labels = lookup_join(
            roots, component_mapping, ["component"], ["node"], key_source=roots
        )
        labels = labels.selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
        labels = materialize(labels, "components")
    return labels


@runs_in_tasks
def _merge_edges(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    for group in batched(batches, _BATCHES_PER_MERGE):
        endpoints = np.concatenate(
            [batch[side].to_numpy() for side in "ab" for batch in group]
        )
        _, first_indices, node_indices = np.unique(
            _permute_ids(endpoints, seed), return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = find_component_roots(*np.split(node_indices, 2), len(nodes))
        yield pa.record_batch([nodes, nodes[roots]], names=["node", "root"])


def _permute_ids(ids: np.ndarray, seed: int) -> np.ndarray:
    """Hash ids bijectively into a pseudo-random order shared by all tasks in a pass."""
    odd_multiplier = np.uint64(0x9E3779B97F4A7C15)
    mixed = (ids.view(np.uint64) + np.uint64(seed)) * odd_multiplier
    return (mixed ^ (mixed >> np.uint64(32))) * odd_multiplier


def find_component_roots(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node id in each node's component, for nodes 0 to ``num_nodes`` - 1."""
    parent = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        left, right = parent[left], parent[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return parent
