"""Connected components of a graph whose nodes are 64-bit integers.

Each iteration labels every node with its minimum neighbour, rewires all edges to those labels, and
contracts each task's edges into star graphs. The edge count never grows and the depth of every tree
halves, so the number of iterations is logarithmic in the longest path length. No component is ever
collected into one task: minima use partial aggregation, and the joins can be split on skewed keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when

from martkit.operators.reuse import materialize, materialized

EDGE_SCHEMA = "node bigint, other bigint"

# Approximate maximum number of edges that a task contracts at once.
EDGE_BATCH_SIZE = 1 << 20


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` with its smallest reachable node as ``component``.

    Edges are undirected and may contain duplicates. Nodes with only self-loops are omitted.
    """
    with ExitStack() as stack:
        edges = stack.enter_context(materialized(_contract_edges(input_edges)))
        while True:
            labels = stack.enter_context(materialized(_neighbour_range(edges)))
            if labels.filter("lowest <> highest").isEmpty():
                return materialize(
                    labels.select("node", col("lowest").alias("component"))
                )
            with stack.pop_all():
                edges = stack.enter_context(
                    materialized(_contract_edges(_rewire_edges(edges, labels)))
                )


def _neighbour_range(edges: DataFrame) -> DataFrame:
    """Return each node's min and max edge target, including itself if it has an incoming edge.

    The two values are equal in a star graph.
    """
    endpoints = edges.select(explode(array("node", "other")).alias("node"), "other")
    return endpoints.groupBy("node").agg(
        F.min("other").alias("lowest"), F.max("other").alias("highest")
    )


def _rewire_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply pointer jumping to minimum-neighbour edges and relabel both ends of all other edges."""
    node_labels = labels.select("node", col("lowest").alias("below_node"))
    other_labels = labels.select(
        col("node").alias("other"), col("lowest").alias("below_other")
    )
    source = when(col("other") == col("below_node"), col("node"))
    labelled = edges.join(node_labels, "node").join(other_labels, "other")
    return labelled.select(
        source.otherwise(col("below_node")).alias("node"),
        col("below_other").alias("other"),
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract edges into star graphs, preserving connectivity.

    The result depends on row order, so materialize it before use.
    """

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return reduce_to_stars(
            (batch[0].to_numpy(), batch[1].to_numpy()) for batch in batches
        )

    return edges.select("node", "other").mapInArrow(contract_partition, EDGE_SCHEMA)


def reduce_to_stars(
    edge_batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Reduce an edge stream, in bounded batches, to star graphs rooted at their minimum nodes."""
    buffer, buffer_size = [], 0
    for batch in edge_batches:
        buffer.append(np.stack(batch))
        buffer_size += len(batch[0]) + 1
        if buffer_size >= EDGE_BATCH_SIZE:
            yield _build_star_edges(np.hstack(buffer))
            buffer, buffer_size = [], 0
    if buffer:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoint_indices = np.unique(edges.ravel(), return_inverse=True)
    roots = nodes[union_sets(np.arange(len(nodes)), *np.split(endpoint_indices, 2))]
    return pa.record_batch({"node": nodes, "other": roots}).filter(nodes != roots)


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on index pairs; ``roots`` maps each index to the smallest index in its set."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return roots
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
