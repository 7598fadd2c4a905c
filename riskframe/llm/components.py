"""Distributed connected components, computed without collecting the graph to the driver.

Iterations alternate the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The small-star step contracts a whole block of edges at once, which
eliminates most iterations. The number of edges never grows.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.arrays import coalesce_batches
from riskframe.sources.scratch import Scratch

EDGE_SCHEMA = "node bigint, parent bigint"

_BLOCK_BYTES = 16 << 20


def find_local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes of an edge list and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    src = endpoints[: len(left)]
    dst = endpoints[len(left) :]
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while ((next_root := root[root]) != root).any():
            root = next_root
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    return nodes, nodes[root]


def build_spanning_forest(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce an edge list to one edge from each non-root node to its component's smallest node."""
    nodes, roots = find_local_components(left, right)
    return pa.record_batch({"node": nodes, "parent": roots}).filter(
        pa.array(nodes != roots)
    )


def _contract_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in coalesce_batches(batches, _BLOCK_BYTES):
        yield build_spanning_forest(
            block["node"].to_numpy(), block["parent"].to_numpy()
        )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have multiple parents, or both a parent and a child, with their ``lowest`` parent."""
    endpoints = edges.unionByName(
        edges.select(F.col("parent").alias("node")), allowMissingColumns=True
    )
    return (
        endpoints.groupBy("node")
        .agg(
            F.min("parent").alias("lowest"),
            F.max("parent").alias("highest"),
            F.bool_or(F.isnull("parent")).alias("has_child"),
        )
        .filter("lowest < highest OR has_child AND lowest IS NOT NULL")
        .select("node", "lowest")
    )


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``node`` and ``root`` for every non-root node. The root is the smallest node in its component.

    ``edges`` has two bigint columns, in either order. Duplicate edges, self-loops and edges with a
    null endpoint are ignored. The result is backed by ``scratch``.
    """
    oriented = edges.select(
        F.greatest(*edges.columns).alias("node"),
        F.least(*edges.columns).alias("parent"),
    )
    edges = scratch.store(oriented.filter("node > parent"))
    while not (unconverged := scratch.store(_find_unconverged_nodes(edges))).isEmpty():
        reparented = edges.join(
            unconverged.withColumnRenamed("node", "parent"), "parent", "left"
        ).select("node", F.coalesce("lowest", "parent").alias("parent"))
        by_node = reparented.repartition("node").sortWithinPartitions("node")
        edges = scratch.store(by_node.mapInArrow(_contract_blocks, EDGE_SCHEMA))
    return edges.select("node", F.col("parent").alias("root")).distinct()


def min_per_component(
    nodes: DataFrame, edges: DataFrame, value_column: str, scratch: Scratch
) -> DataFrame:
    """Replace ``value_column`` with its minimum per component. ``nodes`` must have one row per ``node``."""
    roots = connected_components(edges, scratch)
    with_roots = scratch.store(
        nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    )
    component_stats = with_roots.groupBy("root").agg(
        F.min(value_column).alias("minimum"), F.count("*").alias("size")
    )
    minima = scratch.store(component_stats.filter("size > 1").drop("size"))
    joined = with_roots.join(minima, "root", "left").withColumn(
        value_column, F.coalesce("minimum", value_column)
    )
    return joined.drop("root", "minimum")
