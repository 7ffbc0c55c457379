"""Compute connected components by iterative graph contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from reelmill.operators.lookup import LookupTable
from reelmill.operators.staging import written

# Number of Arrow batches a task processes at once (one million edges at the default batch size).
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the connected components of an undirected graph whose edges are the integer columns ``a`` and ``b``.

    Returns ``node`` and ``component`` for every node with a neighbour. A component's label is the ID of one of
    its nodes.

    Each iteration merges every node into the lowest-hash node that any task finds connected to it,
    considering at least its direct neighbours. This shrinks the graph by a constant factor regardless of topology,
    so even a long chain takes a logarithmic number of progressively cheaper iterations. The edges of a high-degree
    node stay distributed across tasks, which emit only their best merge candidates for it.
    """
    merge_mappings: list[LookupTable] = []
    edges = _simplify_edges(edges)
    while not edges.isEmpty():
        merge_mappings.append(
            LookupTable(_find_merge_targets(edges, seed=len(merge_mappings)), ["node"])
        )
        edges = _simplify_edges(_relabel_nodes(edges, ["a", "b"], merge_mappings[-1]))
    if not merge_mappings:
        return edges.toDF("node", "component")

    labels = merge_mappings.pop().table
    for mapping in reversed(merge_mappings):
        merge_targets = mapping.table.toDF("origin", "target")
        labels = _relabel_nodes(
            merge_targets, ["target"], LookupTable(labels, ["node"])
        ).toDF("node", "component")
    return labels


def local_connected_components(node_count: int, endpoints: np.ndarray) -> np.ndarray:
    """Label nodes 0, 1, ... with the smallest node in their component, given a local 2 x n array of edge endpoints."""
    labels = np.arange(node_count)
    while np.any(endpoints[0] != endpoints[1]):
        np.minimum.at(labels, endpoints.max(axis=0), endpoints.min(axis=0))
        while np.any(labels != labels[labels]):
            labels = labels[labels]
        endpoints = labels[endpoints]
    return labels


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    non_loop_edges = edges.where(col("a") != col("b"))
    return written(
        non_loop_edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )


def _local_merge_targets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        a, b, hash_a, hash_b = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        nodes, first_indices, endpoints = np.unique(
            np.concatenate([a, b]), return_index=True, return_inverse=True
        )
        hash_order = np.argsort(
            np.concatenate([hash_a, hash_b])[first_indices], kind="stable"
        )
        labels = local_connected_components(
            len(nodes), np.argsort(hash_order)[endpoints].reshape(2, -1)
        )
        yield pa.record_batch(
            {"node": nodes[hash_order], "offer": nodes[hash_order][labels]}
        )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    hashed_edges = edges.select(
        "a",
        "b",
        *[xxhash64(lit(seed), column).alias(f"hash_{column}") for column in ("a", "b")],
    )
    candidates = hashed_edges.mapInArrow(
        _local_merge_targets, edges.toDF("node", "offer").schema
    )
    merge_target = min_by("offer", struct(xxhash64(lit(seed), "offer"), "offer"))
    return candidates.groupBy("node").agg(merge_target.alias("component"))


def _relabel_nodes(df: DataFrame, columns: list[str], labels: LookupTable) -> DataFrame:
    """Replace the node IDs in ``columns`` with their component labels, leaving unmatched nodes unchanged."""
    relabelled = df
    for column in columns:
        nodes = df.select(col(column).alias("node"))
        joined = labels.join_onto(
            relabelled.withColumnRenamed(column, "node"), "left", keys_from=nodes
        )
        relabelled = joined.withColumn(column, coalesce("component", "node")).select(
            df.columns
        )
    return relabelled
