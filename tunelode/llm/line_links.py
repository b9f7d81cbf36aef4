"""Clusters bucketed candidate lines into connected components by edit similarity.

Lines that quote parts of the same passage share many buckets without being similar, so pairs are
only formed within a bucket. A line is shuffled at most once per bucket, except in oversized groups:

1. Buckets with the same minimum node id form a *host* group, which holds each of their lines once.
2. A host that fits in one block is a single *tile*. In a larger host, the line in the largest
   buckets is the *pivot*. Lines similar to it form a *core* and need no pairwise comparison. Core
   and non-core lines are split into blocks, and each non-core block forms a tile with every block.
3. Each task processes many tiles at a time and skips pairs that it has already connected.

Two similar lines that share a bucket always end up in the same component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelode.llm.batches import (
    parent_indices,
    chunk_by_size,
    concat_ranges,
    run_bounds,
)
from tunelode.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    find_component_roots,
)
from tunelode.llm.corpus import (
    IdFilter,
    materialize_and_free_shuffles,
    first_per_key,
    skew_aware_join,
)
from tunelode.llm.edit_bands import BandedLines
from tunelode.llm.linking import SimilarityMeasure

# Minimum size counted for a line, which caps the number of lines per block.
MIN_LINE_BYTES = 256
# Approximate bytes of complete tiles a task buffers, and how many pairs it generates at a time.
GATHERED_BYTES, PAIRS_AT_ONCE = 2**24, 2**20

TILE_KEY = ("host", "low_block", "high_block")


def connect_lines(
    lines: DataFrame, members: DataFrame, measure: SimilarityMeasure, block_bytes: int
) -> DataFrame:
    """Return ``(node, root)`` for lines with a verified link; connected lines share a root.

    ``members`` is the output of ``linking.shared_buckets``, and ``lines`` holds ``(node, payload)``
    for each member.
    """
    host_lines = members.groupBy(F.col("least").alias("host"), "node").agg(
        F.collect_set("bucket").alias("buckets"), F.sum("size").alias("centrality")
    )
    line_bytes = F.greatest(F.length("payload"), F.lit(MIN_LINE_BYTES))
    host_lines = materialize_and_free_shuffles(
        host_lines.join(lines, "node").withColumn("bytes", line_bytes)
    )
    host_sizes = materialize_and_free_shuffles(
        host_lines.groupBy("host").agg(F.sum("bytes").alias("bytes"))
    )
    oversized, regular = IdFilter(
        host_sizes.filter(F.col("bytes") > block_bytes), "host"
    ).split(host_lines)
    oversized = materialize_and_free_shuffles(_add_core_membership(oversized, measure))
    single_tile = regular.withColumns(
        {"in_core": F.lit(False), "block": F.lit(0), "other": F.lit(0)}
    )
    tile_edges = (
        _assign_block_pairs(oversized, block_bytes)
        .unionByName(single_tile, allowMissingColumns=True)
        .withColumn("low_block", F.least("block", "other"))
        .withColumn("high_block", F.greatest("block", "other"))
        .select(*TILE_KEY, "block", "in_core", "node", "buckets", "payload")
        .repartition(_task_count(host_sizes), *TILE_KEY)
        .sortWithinPartitions(*TILE_KEY)
        .mapInArrow(partial(_verify_tiles, measure), EDGE_SCHEMA)
    )
    core_edges = oversized.filter("in_core").select("node", "root")
    components = connected_components(
        materialize_and_free_shuffles(tile_edges.union(core_edges))
    )
    return components.union(
        components.select(F.col("root").alias("node"), "root").distinct()
    )


def _task_count(host_sizes: DataFrame) -> int:
    """Choose a task count, favoring few large tasks as each edit distance step has a fixed cost."""
    parallelism = host_sizes.sparkSession.sparkContext.defaultParallelism
    total_bytes = host_sizes.agg(F.sum("bytes")).first()[0] or 1
    return parallelism * math.ceil(total_bytes / GATHERED_BYTES / parallelism)


def _add_core_membership(
    host_lines: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Add each host's most central line as ``root``, and flag lines similar to it as ``in_core``."""

    @F.arrow_udf("boolean")
    def is_close(payloads: pa.Array, pivots: pa.Array) -> pa.Array:
        pairs = zip(payloads.to_pylist(), pivots.to_pylist(), strict=True)
        return pa.array(
            [a == b or measure.is_close(a, b, measure.threshold) for a, b in pairs]
        )

    pivot_lines = first_per_key(
        host_lines.drop("buckets"), F.col("host"), [-F.col("centrality"), F.col("node")]
    )
    with_pivot = skew_aware_join(
        host_lines,
        pivot_lines.selectExpr("host", "node AS root", "payload AS pivot"),
        "host",
    )
    return with_pivot.withColumn("in_core", is_close("payload", "pivot")).drop("pivot")


def _assign_block_pairs(host_lines: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each line a ``block`` and replicate it for each ``other`` block to compare against.

    Core blocks are numbered last.
    """

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("bytes")).otherwise(0)) / block_bytes
        ).cast("int")

    in_core = F.col("in_core")
    n_core = F.col("core")
    n_non_core = F.col("rest")
    node_hash = F.hash("node")
    block_counts = host_lines.groupBy("host").agg(
        count_blocks(in_core).alias("core"), count_blocks(~in_core).alias("rest")
    )
    n_paired_blocks = F.when(in_core, n_non_core).otherwise(n_non_core + n_core)
    return skew_aware_join(
        host_lines, block_counts.filter(n_non_core > 0), "host"
    ).select(
        "*",
        F.when(in_core, n_non_core + F.pmod(node_hash, n_core))
        .otherwise(F.pmod(node_hash, n_non_core))
        .alias("block"),
        F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)).alias("other"),
    )


def _verify_tiles(
    measure: SimilarityMeasure, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile_rows in _rebatch_by_tile(batches):
        yield _TileLinker(tile_rows, measure).edges()


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables of about ``GATHERED_BYTES`` without splitting a tile."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        if sum(buffered.nbytes for buffered in buffer) > GATHERED_BYTES:
            table = pa.Table.from_batches(buffer)
            if last_tile_start := _tile_bounds(table)[-2]:
                yield table[:last_tile_start]
                buffer = table[last_tile_start:].to_batches()
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _tile_bounds(tile_rows: pa.Table) -> np.ndarray:
    return run_bounds(*(tile_rows[name].to_numpy() for name in TILE_KEY))


class _TileLinker:
    """Connects similar lines in a batch of tiles by assigning them the same root.

    An *entry* is one line in one bucket of a tile. Entries are sorted by bucket and line length.
    """

    def __init__(self, tile_rows: pa.Table, measure: SimilarityMeasure) -> None:
        hosts, low_blocks, high_blocks, blocks, in_core, nodes = (
            tile_rows[name].to_numpy()
            for name in (*TILE_KEY, "block", "in_core", "node")
        )
        self._nodes, first_rows, line_ids = np.unique(
            nodes, return_index=True, return_inverse=True
        )
        self._measure = measure
        self._payloads = tile_rows["payload"].take(first_rows).combine_chunks()
        self._banded = BandedLines(self._payloads.cast(pa.string()), measure.threshold)
        core_rows = np.flatnonzero(in_core)
        first_core_rows = core_rows[np.searchsorted(hosts[core_rows], hosts[core_rows])]
        self._roots = find_component_roots(
            len(first_rows), line_ids[core_rows], line_ids[first_core_rows]
        )

        bucket_lists = tile_rows["buckets"].combine_chunks()
        rows = parent_indices(bucket_lists.offsets.to_numpy())
        bucket_ids = bucket_lists.flatten().to_numpy()
        tiles = parent_indices(_tile_bounds(tile_rows))[rows]
        order = np.lexsort((self._banded.lengths[line_ids[rows]], bucket_ids, tiles))
        rows = rows[order]
        self._lines = line_ids[rows]
        self._buckets = parent_indices(run_bounds(tiles, bucket_ids[order]))
        # Lines in the same block are only compared in the tile that pairs that block with itself.
        self._sides = np.where(
            low_blocks == high_blocks, np.arange(len(nodes)), blocks
        )[rows]
        self._earlier = _earlier_bucket_masks(self._buckets, tiles, rows)

    def edges(self) -> pa.RecordBatch:
        """Return ``(node, root)`` for every line connected to one with a smaller node id."""
        entries = np.arange(len(self._lines))
        # Comparing adjacent entries first resolves most near-duplicate buckets without more pairs.
        adjacent = np.flatnonzero(self._buckets[1:] == self._buckets[:-1])
        self._join(adjacent, adjacent + 1)
        max_probes = 16
        while len(entries):
            entries = self._sweep(entries, max_probes)
            max_probes = 64 * max_probes
        nodes = self._nodes
        roots = self._nodes[self._roots]
        return pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )

    def _sweep(self, entries: np.ndarray, max_probes: int) -> np.ndarray:
        """Compare up to ``max_probes`` entries per bucket with the rest; return pending entries.

        Entries in a bucket's largest component aren't used as probes, since all other entries are
        compared against them.
        """
        buckets = self._buckets[entries]
        line_ids = self._lines[entries]
        eligible = np.flatnonzero(
            ~_in_largest_component(buckets, self._roots[line_ids])
        )
        is_probe = _positions_in_runs(buckets[eligible]) < max_probes
        probes = eligible[is_probe]
        length_keys = buckets << 32 | self._banded.lengths[line_ids]
        min_length_keys = length_keys - self._banded.edits[line_ids]
        starts = np.searchsorted(length_keys, min_length_keys[probes])
        counts = np.searchsorted(min_length_keys, length_keys[probes], "right") - starts
        for chunk in chunk_by_size(counts, PAIRS_AT_ONCE):
            right_entries = entries[concat_ranges(starts[chunk], counts[chunk])]
            left_entries = np.repeat(entries[probes[chunk]], counts[chunk])
            # If both entries are probes, compare the pair in one direction only.
            pair_mask = (left_entries < right_entries) | ~np.isin(
                right_entries, entries[probes], kind="table"
            )
            self._join(left_entries[pair_mask], right_entries[pair_mask])
        is_pending = np.isin(buckets, buckets[eligible[~is_probe]])
        is_pending[probes] = False
        return entries[is_pending]

    def _join(self, left_entries: np.ndarray, right_entries: np.ndarray) -> None:
        left = self._lines[left_entries]
        right = self._lines[right_entries]
        pair_mask = self._roots[left] != self._roots[right]
        pair_mask &= self._sides[left_entries] != self._sides[right_entries]
        pair_mask &= self._earlier[left_entries] & self._earlier[right_entries] == 0
        left, right = left[pair_mask], right[pair_mask]
        is_similar = self._banded.are_similar(left, right, self._one_by_one)
        endpoints = self._roots[left[is_similar]], self._roots[right[is_similar]]
        self._roots = find_component_roots(len(self._roots), *endpoints)[self._roots]

    def _one_by_one(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        unique_left, rows = np.unique(left, return_inverse=True)
        unique_right, cols = np.unique(right, return_inverse=True)
        pair_mask = np.zeros((len(unique_left), len(unique_right)), bool)
        pair_mask[rows, cols] = True
        payloads = (
            self._payloads.take(side).to_pylist()
            for side in (unique_left, unique_right)
        )
        return self._measure.links(*payloads, pair_mask, self._measure.threshold)[
            rows, cols
        ]


def _earlier_bucket_masks(
    buckets: np.ndarray, tiles: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return a bitmask per entry of its line's larger buckets, among the tile's 64 largest.

    A pair whose masks overlap is compared in that larger bucket and can be skipped here.
    """
    bounds = run_bounds(buckets)
    bucket_tiles = tiles[bounds[:-1]]
    ranks = np.empty(len(bounds) - 1, np.uint64)
    ranks[np.lexsort((-np.diff(bounds), bucket_tiles))] = _positions_in_runs(
        bucket_tiles
    )
    bucket_bits = ((ranks < 64).astype(np.uint64) << ranks % 64)[buckets]
    row_masks = np.zeros(rows.max() + 1, np.uint64)
    np.bitwise_or.at(row_masks, rows, bucket_bits)
    return row_masks[rows] & bucket_bits - 1


def _in_largest_component(buckets: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Return a mask of the entries that have their bucket's most common root."""
    keys, inverse, sizes = np.unique(
        buckets << 32 | roots, return_inverse=True, return_counts=True
    )
    is_largest = np.zeros(len(keys), bool)
    is_largest[np.lexsort((-sizes, keys >> 32))[run_bounds(keys >> 32)[:-1]]] = True
    return is_largest[inverse]


def _positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index in its run of equal values; input must be sorted."""
    return np.arange(len(values)) - np.searchsorted(values, values)
