"""Distributed connected components.

Large-star and small-star steps (Kiveris et al., 2014) rewire the edges until each component is a star
around its smallest node. Every step is an aggregation and a join, so adjacency lists are never collected.
The aggregations include row counts, which are used to salt high-degree nodes in the subsequent join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, nullif, struct

from comove.llm.arrays import to_numpy_columns
from comove.llm.batches import coalesce_batches
from comove.llm.columns import NULL_ID_RANK
from comove.llm.joins import SkewSpec, salted_join
from comove.runtime import materialize

_EDGES_PER_POOL = 500_000
_EDGE_BYTES = 16


def label_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest reachable id, and ``leads``, which flags one representative per component.

    ``nodes`` has ``node``, the ``rank`` of its id and a ``digest`` that breaks ties. ``edges`` has ``node``
    and ``root`` and is undirected. A component in which every id is null gets a null ``component_id``.
    """
    node_roots = nodes.join(_compute_star_edges(edges), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    sort_key = struct("rank", "digest")
    leaders = materialize(
        node_roots.groupBy("root").agg(
            F.min(sort_key).alias("leader"), count("*").alias("members")
        )
    )
    return salted_join(
        node_roots, leaders, ["root"], SkewSpec("members", "node")
    ).select(
        *nodes.columns,
        nullif("leader.rank", lit(NULL_ID_RANK)).alias("component_id"),
        (sort_key == col("leader")).alias("leads"),
    )


def find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map nodes 0 to ``size - 1`` of an in-memory graph to the smallest node in their component."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return roots


def _compute_star_edges(edges: DataFrame) -> DataFrame:
    """Return a ``(node, root)`` edge for every node except the smallest in each component."""
    edges = edges.filter("node != root").select("node", "root")
    while True:
        coalesced = edges.coalesce(edges.count() // _EDGES_PER_POOL + 1)
        edges = materialize(
            coalesced.mapInArrow(_contract_edges, "node long, root long")
        )
        neighbours = edges.union(edges.select("root", "node"))
        node_stats = neighbours.groupBy("node").agg(
            F.min("root").alias("smallest"), count("*").alias("degree")
        )
        if node_stats.filter("smallest < node AND degree > 1").count() == 0:
            return edges
        node_stats = materialize(node_stats).withColumnRenamed("node", "root")
        joined = salted_join(edges, node_stats, ["root"], SkewSpec("degree", "node"))
        large_star = materialize(
            joined.select("node", least("root", "smallest").alias("root"))
        )
        edges = materialize(_small_star(large_star))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    node_stats = materialize(
        edges.groupBy("node").agg(
            F.min("root").alias("smallest"), count("*").alias("degree")
        )
    )
    siblings = salted_join(
        edges, node_stats, ["node"], SkewSpec("degree", "root")
    ).filter("root != smallest")
    return (
        node_stats.drop("degree")
        .union(siblings.select("root", "smallest").distinct())
        .toDF("node", "root")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each bounded batch of edges into stars with the same connectivity, reducing distributed iterations."""
    for edges in coalesce_batches(batches, _EDGES_PER_POOL * _EDGE_BYTES):
        nodes, endpoints = np.unique(
            np.stack(to_numpy_columns(edges, "node", "root")), return_inverse=True
        )
        roots = nodes[find_component_roots(len(nodes), *endpoints)]
        is_non_root = roots != nodes
        yield pa.record_batch({"node": nodes[is_non_root], "root": roots[is_non_root]})
