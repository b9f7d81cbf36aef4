"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelode.llm.corpus import skew_aware_join
from tunelode.session import IterationCheckpoint

MAX_EDGES_PER_TASK = 1_000_000
EDGE_SCHEMA = "node long, root long"


def connected_components(
    edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where ``root`` is its component's minimum id.

    ``edges`` has the same two columns, is undirected, and is read twice. Each iteration contracts
    partitions of about ``task_edges`` edges into stars. Large-star and small-star steps then merge
    overlapping stars, converging in a number of iterations logarithmic in their size.
    """
    checkpoint = IterationCheckpoint()
    while True:
        n_partitions = max(math.ceil(edges.count() / task_edges), 1)
        partitioned = edges.select("node", "root").repartition(n_partitions)
        stars = checkpoint.replace(partitioned.mapInArrow(_contract_edges, EDGE_SCHEMA))
        if n_partitions == 1 or _are_disjoint(stars):
            return stars
        edges = checkpoint.replace(_small_star(checkpoint.replace(_large_star(stars))))


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each node in ``range(n_nodes)`` to the minimum node id in its connected component."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs = [np.column_stack([batch["node"], batch["root"]]) for batch in batches]
    if pairs:
        nodes, endpoints = np.unique(np.concatenate(pairs), return_inverse=True)
        roots = nodes[find_component_roots(len(nodes), *endpoints.reshape(-1, 2).T)]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )


def _are_disjoint(stars: DataFrame) -> bool:
    """Check that no node has multiple roots or is both a leaf and a root."""
    assignments = stars.union(stars.select(F.col("root").alias("node"), "root"))
    conflict_flags = assignments.groupBy("node").agg(
        (F.min("root") < F.max("root")).alias("torn")
    )
    return conflict_flags.filter("torn").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    joined = skew_aware_join(edges, min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum of those neighbours."""
    joined = skew_aware_join(
        edges, edges.groupBy("node").agg(F.min("root").alias("least")), "node"
    )
    leaf = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(leaf.alias("node"), F.col("least").alias("root")).distinct()
