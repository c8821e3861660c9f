"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Each iteration merges every node into the node with the lowest hash within two hops. This collapses
stars and cliques immediately and shrinks any other graph, including long chains, by a constant factor
in expectation, so the number of iterations is logarithmic. Iterations use only aggregations and joins;
adjacency lists are never collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.workspace import checkpoint, materialize

# Approximate number of edges a task buffers in memory, regardless of partition size.
BLOCK_EDGES = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node connected to another by an edge (``a``, ``b``).

    Node IDs are integers. Each component is labelled with the ID of one of its nodes.
    """
    edges = _normalize_edges(edges)
    mappings = []
    while not edges.isEmpty():
        mappings.append(materialize(_merge_neighbours(edges, seed=len(mappings))))
        edges = _normalize_edges(
            map_to_components(
                map_to_components(edges, "a", mappings[-1]), "b", mappings[-1]
            )
        )
    components = (
        mappings.pop() if mappings else edges.toDF("node", "component").limit(0)
    )
    for mapping in reversed(mappings):
        components = materialize(map_to_components(mapping, "component", components))
    return components


def connected_components_large(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node, first contracting edge blocks locally to reduce the shuffle."""
    subgraphs = checkpoint(
        edges.mapInArrow(
            partial(_contract_partition, BLOCK_EDGES), "node bigint, part bigint"
        )
    )
    min_labels = subgraphs.groupBy("node").agg(F.min("part").alias("component"))
    components = connected_components(
        lookup(subgraphs, min_labels, "node").selectExpr("part AS a", "component AS b")
    )
    return map_to_components(min_labels, "component", components)


def map_to_components(rows: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their component IDs. Unmatched nodes are left unchanged."""
    joined = rows.join(components.toDF(column, "_component"), column, "left")
    return joined.withColumn(column, F.coalesce("_component", column)).select(
        *rows.columns
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: str | Column) -> Column:
        return F.xxhash64(F.lit(seed), node)

    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    min_endpoint = F.when(
        hash_node("node") < hash_node("neighbour"), F.col("node")
    ).otherwise(F.col("neighbour"))
    one_hop = symmetric_edges.groupBy("neighbour").agg(
        F.min_by(min_endpoint, hash_node(min_endpoint)).alias("lowest")
    )
    two_hop = lookup(symmetric_edges, one_hop, "neighbour")
    return two_hop.groupBy("node").agg(
        F.min_by("lowest", hash_node("lowest")).alias("component")
    )


def _contract_partition(
    block_edges: int, chunks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block, size = [], 0
    for chunk in chunks:
        block.append(np.stack([chunk["a"], chunk["b"]]))
        size += len(chunk)
        if size >= block_edges:
            yield _contract_edges(np.hstack(block))
            block, size = [], 0
    if size:
        yield _contract_edges(np.hstack(block))


def _contract_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        endpoints = root[endpoints]
    return pa.record_batch({"node": nodes, "part": nodes[root]})
