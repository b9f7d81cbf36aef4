"""Builds verified clusters of similar items from hash buckets without materializing pairs.

Used for both documents and lines. Exact duplicates collapse into one *node*, and nodes that share a
bucket are candidates. A skewed bucket may hold a third of all nodes, so work is split as follows:

1. Nodes are grouped by *home*, the minimum node id in their buckets, to co-locate near-duplicates.
   A home's *pivot* is the node in the largest buckets, or a consensus of the top few such nodes.
2. Nodes close to the pivot form the home's *core* and need no pairwise comparison.
3. A home's core and non-core nodes form two *cells*. A node is replicated as a *guest* to every
   larger cell it shares a bucket with, and to its own unless that is a core. The smaller side is
   therefore the one sent to the larger *host* cell.
4. A cell and its guests are each split into blocks of bounded size. Each pair of blocks, a *tile*,
   is verified by one task, which returns only link counts and spanning forests.

Every candidate pair is covered by exactly one tile or core, and none is dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby, islice, product
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelode.llm.batches import chunk_by_size
from tunelode.llm.components import connected_components, find_component_roots
from tunelode.llm.corpus import materialize_and_free_shuffles, skew_aware_join
from tunelode.operators.ordering import top_rows_per_key

BLOCK_BYTES = 8 * 2**20
# A task compares its two blocks in chunks of this size.
PART_BYTES = 2 * 2**20
# Minimum size counted for a node, which caps a chunk at about 1,024 nodes.
MIN_NODE_BYTES = 2048
CONSENSUS_NODES = 7
RESULT_ROWS = 10_000

TILE_KEY = ("host", "host_block", "guest_block")


class SimilarityMeasure(NamedTuple):
    """Functions and threshold for comparing binary node payloads.

    ``is_close(left, right, threshold)`` tests one pair. ``links(lefts, rights, asked, threshold)``
    tests the pairs selected by the boolean matrix ``asked``, which has one row per left payload. It
    may omit links between nodes it has already connected, unless links are being counted. Counting
    also requires ``1 - similarity`` to be a metric, and a ``consensus`` function to merge payloads.
    """

    is_close: Callable[[bytes, bytes, float], bool]
    links: Callable[[Sequence[bytes], Sequence[bytes], np.ndarray, float], np.ndarray]
    threshold: float
    consensus: Callable[[Sequence[bytes]], bytes] | None = None


def corpus_position(*order_cols: str) -> Column:
    """Return a struct that sorts occurrences by document (null ids last), then ``order_cols``."""
    return F.struct(
        F.isnull("doc_id").alias("anonymous"), "doc_id", "variant", *order_cols
    )


def distinct_nodes(occurrences: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate ``(digest, place, ...)`` rows by digest.

    Returns ``(digest, node, copies, first, *extra_cols)``.
    """
    with_ids = occurrences.withColumn("serial", F.monotonically_increasing_id())
    return materialize_and_free_shuffles(
        with_ids.groupBy("digest").agg(
            F.min("serial").alias("node"),
            F.count("*").alias("copies"),
            F.min("place").alias("first"),
            *(F.first(name).alias(name) for name in extra_cols),
        )
    )


def shared_buckets(memberships: DataFrame) -> DataFrame:
    """Drop singleton buckets from ``(bucket, node)`` rows.

    Adds each bucket's ``size`` and its minimum node id, ``least``.
    """
    bucket_stats = memberships.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("node").alias("least")
    )
    return materialize_and_free_shuffles(
        skew_aware_join(memberships, bucket_stats.filter(F.col("size") > 1), "bucket")
    )


def candidate_nodes(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Filter ``distinct_nodes`` to those in ``shared_buckets``; add ``home`` and ``centrality``."""
    homes = members.groupBy("node").agg(
        F.min("least").alias("home"), F.sum("size").alias("centrality")
    )
    return nodes.join(homes, "node")


def link_candidates(
    candidates: DataFrame,
    members: DataFrame,
    measure: SimilarityMeasure,
    count_links: bool,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``(node, root, links)`` for nodes with a verified link.

    ``candidates`` is the output of ``candidate_nodes`` plus a ``payload``, with one row per node.
    Connected nodes share a ``root``. With ``count_links``, ``links`` is the sum of ``copies`` over
    all linked nodes.
    """
    candidates = materialize_and_free_shuffles(
        candidates.select("node", "copies", "home", "centrality", "payload")
    )
    cell_nodes = materialize_and_free_shuffles(
        _assign_cells(candidates, measure, count_links)
    )
    cell_stats = materialize_and_free_shuffles(
        cell_nodes.groupBy("cell").agg(
            _blocks(block_bytes).alias("blocks"),
            F.sum("copies").alias("cell_copies"),
            F.min("node").alias("root"),
        )
    )
    cell_nodes = materialize_and_free_shuffles(cell_nodes.join(cell_stats, "cell"))
    core_edges = cell_nodes.filter("in_core").selectExpr(
        "node", "root", "cell_copies - copies AS links"
    )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        tiles = groupby(rows, itemgetter(*TILE_KEY))
        edges = (
            edge for _, tile in tiles for edge in _verify_tile(list(tile), measure)
        )
        while edge_batch := list(islice(edges, RESULT_ROWS)):
            yield pa.RecordBatch.from_pylist(edge_batch)

    tile_edges = (
        _assign_tiles(_replicate_to_cells(members, cell_nodes), cell_nodes, block_bytes)
        .join(candidates.select("node", "copies", "payload"), "node")
        .repartition(*TILE_KEY)
        .sortWithinPartitions(*TILE_KEY, "node")
        .mapInArrow(verify_partition, "node long, root long, links long")
    )
    verified_edges = materialize_and_free_shuffles(
        core_edges.union(tile_edges).filter(F.col("links") > 0)
    )
    link_counts = verified_edges.groupBy("node").agg(F.sum("links").alias("links"))
    return link_counts.join(
        connected_components(verified_edges), "node", "left"
    ).select("node", F.coalesce("root", "node").alias("root"), "links")


def summarize_clusters(nodes: DataFrame, linked_nodes: DataFrame) -> DataFrame:
    """Return ``(digest, class_first, class_size, n_links)`` for nodes with duplicates or links."""
    clustered_nodes = materialize_and_free_shuffles(
        nodes.join(linked_nodes, "node", "left")
        .filter(F.isnotnull("root") | (F.col("copies") > 1))
        .select(
            "digest",
            "copies",
            "first",
            F.coalesce("root", "node").alias("root"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    cluster_stats = clustered_nodes.groupBy("root").agg(
        F.min("first").alias("class_first"), F.sum("copies").alias("class_size")
    )
    return skew_aware_join(clustered_nodes, cluster_stats, "root").select(
        "digest", "class_first", "class_size", "n_links"
    )


def _assign_cells(
    candidates: DataFrame, measure: SimilarityMeasure, count_links: bool
) -> DataFrame:
    """Assign each candidate to its home's core or non-core cell by similarity to the pivot.

    A core is connected through its pivot, but counting links requires it to be a clique. That holds
    if all its nodes are within half the maximum distance of one point, which needn't be a node.
    """
    core_threshold = (1 + measure.threshold) / 2 if count_links else measure.threshold

    @F.arrow_udf("binary")
    def compute_consensus(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [measure.consensus(group.as_py()) for group in payloads], pa.binary()
        )

    @F.arrow_udf("boolean")
    def is_close(payloads: pa.Array, pivots: pa.Array) -> pa.Array:
        pairs = ((a.as_py(), b.as_py()) for a, b in zip(payloads, pivots, strict=True))
        return pa.array(
            [a == b or measure.is_close(a, b, core_threshold) for a, b in pairs]
        )

    top_n = CONSENSUS_NODES if count_links else 1
    central_nodes = top_rows_per_key(
        candidates, "home", [F.desc("centrality"), "node"], top_n
    )
    central_payloads = central_nodes.groupBy("home").agg(
        F.collect_list("payload").alias("payloads")
    )
    pivot = compute_consensus("payloads") if count_links else F.col("payloads")[0]
    with_pivot = skew_aware_join(
        candidates, central_payloads.select("home", pivot.alias("pivot")), "home"
    )
    with_pivot = with_pivot.withColumn("in_core", is_close("payload", "pivot"))
    return with_pivot.select(
        "node",
        "copies",
        "in_core",
        (2 * F.col("home") + F.col("in_core").cast("long")).alias("cell"),
        F.greatest(F.length("payload"), F.lit(MIN_NODE_BYTES)).alias("bytes"),
    )


def _replicate_to_cells(members: DataFrame, cell_nodes: DataFrame) -> DataFrame:
    """Replicate each node once per ``host`` cell that it must be compared with."""
    bucket_nodes = materialize_and_free_shuffles(
        members.select("bucket", "node").join(cell_nodes.drop("root"), "node")
    )
    hosts = bucket_nodes.groupBy("bucket", "cell", "cell_copies", "blocks").count()
    hosts = hosts.toDF("bucket", "host", "host_copies", "host_blocks", "host_members")
    return (
        skew_aware_join(bucket_nodes, hosts, "bucket")
        .filter(
            "CASE WHEN cell = host THEN NOT in_core AND host_members > 1 "
            "ELSE array(cell_copies, cell) < array(host_copies, host) END"
        )
        .select("node", "cell", "bytes", "host", "host_blocks")
        .distinct()
    )


def _assign_tiles(
    guest_nodes: DataFrame, cell_nodes: DataFrame, block_bytes: int
) -> DataFrame:
    """Assign each node to the tiles that pair its block with every block on the other side."""
    guest_nodes = materialize_and_free_shuffles(guest_nodes)
    guest_block_counts = materialize_and_free_shuffles(
        guest_nodes.groupBy("host").agg(_blocks(block_bytes).alias("guest_blocks"))
    )
    host_nodes = cell_nodes.withColumns(
        {"host": F.col("cell"), "host_blocks": F.col("blocks")}
    )

    def replicate(nodes: DataFrame, side: str, other_side: str) -> DataFrame:
        return nodes.join(guest_block_counts, "host").select(
            "node",
            "cell",
            "bytes",
            "host",
            F.lit(side == "guest").alias("is_guest"),
            F.pmod(F.hash("node"), f"{side}_blocks").alias(f"{side}_block"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)).alias(
                f"{other_side}_block"
            ),
        )

    return replicate(guest_nodes, "guest", "host").unionByName(
        replicate(host_nodes, "host", "guest")
    )


def _blocks(block_bytes: int) -> Column:
    return F.ceil(F.sum("bytes") / block_bytes).cast("int")


def _verify_tile(tile_rows: list[dict], measure: SimilarityMeasure) -> Iterator[dict]:
    def split_side(is_guest: bool) -> list[list[dict]]:
        rows = [row for row in tile_rows if row["is_guest"] == is_guest]
        return [
            rows[chunk]
            for chunk in chunk_by_size([row["bytes"] for row in rows], PART_BYTES)
        ]

    for guest_rows, host_rows in product(split_side(True), split_side(False)):
        yield from _verify_part(guest_rows + host_rows, measure)


def _verify_part(tile_rows: list[dict], measure: SimilarityMeasure) -> Iterator[dict]:
    """Yield each node's count of ``links`` to the other side and its component ``root``."""
    nodes, copies, cells, is_guest = (
        np.array([row[name] for row in tile_rows])
        for name in ("node", "copies", "cell", "is_guest")
    )
    left = np.flatnonzero(is_guest)
    right = np.flatnonzero(~is_guest)
    # The host cell's own nodes appear on both sides, so compare those pairs in one direction only.
    pair_mask = (cells[left, None] != cells[right]) | (nodes[left, None] < nodes[right])
    if not pair_mask.any():
        return
    payloads = ([tile_rows[i]["payload"] for i in side] for side in (left, right))
    linked = measure.links(*payloads, pair_mask, measure.threshold)
    if not linked.any():
        return
    link_counts = np.zeros_like(copies)
    link_counts[left], link_counts[right] = (
        linked @ copies[right],
        copies[left] @ linked,
    )
    rows, cols = np.nonzero(linked)
    roots = find_component_roots(len(tile_rows), left[rows], right[cols])
    for node, root, count in zip(nodes, nodes[roots], link_counts, strict=True):
        yield {"node": node, "root": root, "links": count}
