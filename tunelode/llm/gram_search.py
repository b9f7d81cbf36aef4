"""Candidate generation for an edit-similarity join on lines, using character n-grams.

Word-level SimHash has poor recall on short lines and on lines with small edits in many words.
Instead, each line gets a bottom-k sketch: 16-bit blocks for its smallest n-gram hashes, in hash
order. Two lines collide if they share a leading block and a later block, at any ranks. This needs
half as many leading blocks as comparing one minimum per permutation. The n-gram sizes and the
number of blocks are derived from the similarity threshold.

The search is tuned for pairs exactly at the threshold with randomly placed edits. Recall is higher
for fewer or clustered edits, and lower for edits spaced evenly through a long line.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelode.llm.batches import (
    PACKED_SCHEMA,
    binary_array,
    sizes_to_bounds,
    parent_indices,
    chunk_by_size,
    concat_ranges,
    raw_bytes,
    run_bounds,
    unpack_records,
)
from tunelode.llm.components import find_component_roots
from tunelode.llm.corpus import materialize_and_free_shuffles
from tunelode.llm.edit_distance import max_edit_distance
from tunelode.llm.minhash import permutation_multipliers, compute_signatures
from tunelode.llm.simhash import ENTRIES_PER_GROUP, MEMBER_SCHEMA
from tunelode.llm.words import GOLDEN_GAMMA, mix64
from tunelode.session import materialize

# Target false-negative rates at the threshold, for block matching and for the MinHash sample filter.
BLOCK_MISSES, SAMPLE_MISSES = 0.02, 0.005
SAMPLES = 64
# Each n-gram is hashed with its segment of the line (one of STRETCHES), which separates the common
# words of unrelated lines. SHIFTED is the approximate fraction that edits move to another segment.
STRETCHES, SHIFTED = 4, 0.04
# Per length range: minimum length, target fraction of block n-grams that survive the edits, minima
# per block, and the same target for sample n-grams. Long lines need long n-grams because they
# share most short ones by chance.
LENGTH_RANGES = (
    (0, 0.6, 2, 0.6),
    (80, 0.37, 1, 0.5),
    (160, 0.32, 1, 0.44),
    (320, 0.27, 1, 0.37),
)
# An edit changes the counts of at most two characters and four bigrams.
PARITY_CHANGES = (2, 4)
# Sketching makes many passes over four bytes per character, so keep its chunks small.
SKETCHED_CHARACTERS = 2**16

# Each pass shuffles every sketch for about PASS_FIRSTS leading blocks, or as many as fit in
# PASS_BYTES, and then frees its shuffle files.
PASS_FIRSTS, PASS_BYTES = 2, 2**26
# Past this many groups, the groups grow instead, which bounds the array of per-group counts.
MAX_GROUPS = 2**21
# Sketches per stored row, and the approximate input bytes per task in a pass.
ROW_ENTRIES, TASK_BYTES = 16, 2**25
# A larger bucket may be a single cluster of near-duplicates, so its pairs are not enumerated.
LISTED_BUCKET = 128
# A component larger than WHOLE_SET is emitted as pairs if it has at most SPARSE_PAIRS per line.
WHOLE_SET, SPARSE_PAIRS = 128, 8
KEYS_AT_ONCE, PAIRS_AT_ONCE = 2**18, 2**17
# The samples of this many pairs, and of this many sketches, fit in the CPU cache.
CACHED_PAIRS, CACHED_ENTRIES = 2**10, 2**13

STORED_SCHEMA = "nodes long, records binary"
SCRAMBLER = np.uint32(GOLDEN_GAMMA >> 32)


class SketchScale(NamedTuple):
    """Sketch parameters for pairs whose longer line has ``shortest`` to ``longest`` characters."""

    shortest: int
    longest: float
    block_gram: int
    rows: int
    sample_gram: int
    equal_samples: int
    seed: int = 0


class GramSearch(NamedTuple):
    """Builds and self-joins n-gram sketches for a given edit-similarity threshold."""

    similarity: float
    firsts: int
    blocks: int
    scales: tuple[SketchScale, ...]

    @classmethod
    def for_similarity(cls, similarity: float) -> GramSearch:
        """Return the search with the fewest blocks that meets the target false-negative rates."""
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be in (0, 1]")

        def ngram_size(survival_rate: float) -> int:
            return max(
                (n for n in range(2, 17) if min(similarity, 0.9) ** n >= survival_rate),
                default=1,
            )

        def expected_jaccard(n: int) -> float:
            shared = similarity**n * (1 - SHIFTED)
            return shared / (2 - shared)

        scales, ends = [], [*(spec[0] - 1 for spec in LENGTH_RANGES[1:]), math.inf]
        for (start, block_survival, rows, sample_survival), end in zip(
            LENGTH_RANGES, ends, strict=True
        ):
            match_prob = expected_jaccard(ngram_size(sample_survival))
            min_matches = next(
                n
                for n in count()
                if _binomial_cdf(n, SAMPLES, match_prob) > SAMPLE_MISSES
            )
            scales.append(
                SketchScale(
                    start,
                    end,
                    ngram_size(block_survival),
                    rows,
                    ngram_size(sample_survival),
                    min_matches,
                )
            )
        match_prob = min(
            expected_jaccard(scale.block_gram) for scale in scales if scale.rows == 1
        )
        sizes = ((n, math.ceil(1.5 * n)) for n in count(1))
        num_leading, num_blocks = next(
            size
            for size in sizes
            if _bottom_k_miss_probability(*size, match_prob) <= BLOCK_MISSES
        )
        # Blocks of multiple minima only collide at equal ranks, so their lines get several sketches.
        for scale in [scale for scale in scales if scale.rows > 1]:
            miss_prob = _aligned_miss_probability(
                num_leading,
                num_blocks,
                expected_jaccard(scale.block_gram) ** scale.rows,
            )
            scales += [scale] * (math.ceil(math.log(BLOCK_MISSES, miss_prob)) - 1)
        seeded = (scale._replace(seed=seed) for seed, scale in enumerate(scales))
        return cls(similarity, num_leading, num_blocks, tuple(seeded))

    def entry(self) -> np.dtype:
        """Return the shuffle record dtype: a sketch keyed by leading block ``lead`` at ``rank``."""
        header = [
            ("node", "<i8"),
            ("parities", "<u8", 2),
            ("length", "<i4"),
            ("equal", "<i2"),
        ]
        body = [("samples", "u1", SAMPLES), ("blocks", "<u2", self.blocks)]
        return np.dtype([*header, ("rank", "<u2"), ("lead", "<u4"), *body])

    def stored_entry(self) -> np.dtype:
        """Return the storage dtype, which adds eight bits per leading block to allow more groups."""
        return np.dtype([*self.entry().descr, ("high_bits", "u1", (self.firsts,))])

    def sketches(self, lines: pa.Array) -> pa.Array:
        """Sketch each non-empty line at every scale that it or a longer match may fall in."""
        lengths = pc.utf8_length(lines).to_numpy()
        in_scale = np.column_stack(
            [
                (lengths >= self._least_length(scale)) & (lengths <= scale.longest)
                for scale in self.scales
            ]
        )
        line_ids, scale_ids = np.nonzero(in_scale)
        entries = np.zeros(len(line_ids), self.stored_entry())
        for scale_id, scale in enumerate(self.scales):
            rows = np.flatnonzero(scale_ids == scale_id)
            for chunk in chunk_by_size(lengths[line_ids[rows]], SKETCHED_CHARACTERS):
                chunk_line_ids = line_ids[rows[chunk]]
                text = "\n\n\n\n".join(
                    lines.take(chunk_line_ids).to_numpy(zero_copy_only=False)
                )
                padded = np.frombuffer(f"\n\n{text}\n\n".encode("utf-32-le"), "<u4")
                entries[rows[chunk]] = self._sketch(
                    padded, lengths[chunk_line_ids], scale
                )
        return binary_array(entries, sizes_to_bounds(in_scale.sum(axis=1)))

    def buckets(
        self, nodes: DataFrame, entries_per_group: int = ENTRIES_PER_GROUP
    ) -> DataFrame:
        """Return ``(bucket, node)`` for the ``(node, sketches)`` rows that have a candidate match.

        Sketches are shuffled once per leading block. Skewed groups, far above their target size,
        bypass the shuffle: their rows are emitted map-side with all their buckets, unfiltered.
        """
        spark = nodes.sparkSession
        distinct = nodes.select("node", "sketches").distinct()
        stored = materialize_and_free_shuffles(
            distinct.mapInArrow(self._pack, STORED_SCHEMA)
        )
        num_nodes = stored.agg(F.sum("nodes")).first()[0] or 0
        # A sketch is about four times the size of a SimHash fingerprint entry.
        target_group_size = math.ceil(entries_per_group / 4)
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        cores = spark.sparkContext.defaultParallelism
        total_bytes = max(num_nodes, 1) * self.entry().itemsize
        num_tasks = cores * math.ceil(total_bytes / TASK_BYTES / cores)
        stored = stored.select("records").coalesce(num_tasks)
        num_passes = math.ceil(
            self.firsts / max(PASS_FIRSTS, PASS_BYTES // total_bytes)
        )
        target_groups = min(
            max(num_nodes * self.firsts / target_group_size, shuffle_partitions),
            MAX_GROUPS,
        )
        # Give every task in a pass the same number of groups.
        groups_per_pass = num_tasks * math.ceil(target_groups / num_passes / num_tasks)
        num_groups = groups_per_pass * num_passes

        def count_group_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(num_groups, np.int64)
            for entries in map(self._entries, batches):
                np.add.at(counts, _leading_blocks(entries).ravel() % num_groups, 1)
            group_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {"group": group_ids.astype(np.int32), "entries": counts[group_ids]}
            )

        def filter_candidates(packed: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                self._members(unpack_records(packed, self.entry()))
            )

        def emit_all_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                entries = unpack_records(batch, self.entry())
                rows, blocks = _later_blocks(entries)
                buckets = mix64(
                    entries["lead"][rows].astype(np.uint64) << 16 | blocks
                ).view(np.int64)
                yield pa.record_batch(
                    {"bucket": buckets, "node": entries["node"][rows]}
                )

        def run_pass(group_range: range) -> DataFrame:
            def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                # Read the whole partition first so the socket never carries bulk data both ways.
                for batch in list(batches):
                    yield self._route(self._entries(batch), num_groups, group_range)

            routed = stored.mapInArrow(route, PACKED_SCHEMA)
            non_skewed = (
                routed.join(skewed_groups, "group", "left_anti") if has_skew else routed
            )
            non_skewed = non_skewed.repartitionById(num_tasks, "group")
            members = non_skewed.groupBy("group").applyInArrow(
                filter_candidates, MEMBER_SCHEMA
            )
            if has_skew:
                skewed = routed.join(skewed_groups, "group", "left_semi")
                members = members.union(
                    skewed.mapInArrow(emit_all_buckets, MEMBER_SCHEMA)
                )
            return materialize_and_free_shuffles(members)

        partial_counts = stored.mapInArrow(
            count_group_entries, "group int, entries long"
        )
        group_sizes = partial_counts.groupBy("group").agg(
            F.sum("entries").alias("entries")
        )
        skew_threshold = 3 * max(
            target_group_size, num_nodes * self.firsts / num_groups
        )
        skewed_groups = F.broadcast(
            materialize(group_sizes.filter(F.col("entries") > skew_threshold))
        )
        has_skew = not skewed_groups.isEmpty()
        pass_results = [
            run_pass(range(start, start + groups_per_pass))
            for start in range(0, num_groups, groups_per_pass)
        ]
        return materialize_and_free_shuffles(
            reduce(DataFrame.union, pass_results).distinct()
        )

    def _least_length(self, scale: SketchScale) -> int:
        return scale.shortest - int(max_edit_distance(scale.shortest, self.similarity))

    def _sketch(
        self, padded: np.ndarray, lengths: np.ndarray, scale: SketchScale
    ) -> np.ndarray:
        bounds = sizes_to_bounds(lengths + 4)
        min_length = self._least_length(scale)
        entries = np.zeros(len(lengths), self.stored_entry())
        entries["length"], entries["equal"] = lengths, scale.equal_samples
        for column, flips_per_edit in enumerate(PARITY_CHANGES):
            # The parity filter prunes nothing once the allowed edits can flip all 64 bits.
            if flips_per_edit * max_edit_distance(min_length, self.similarity) < 64:
                bits = (
                    _mix_bits(padded << 11 ^ np.roll(padded, 1)) if column else padded
                )
                flips = np.uint64(1) << (bits & 63)
                entries["parities"][:, column] = np.bitwise_xor.reduceat(
                    flips, bounds[:-1]
                )
        sample_ngrams, block_ngrams = _positional_ngrams(padded, bounds, scale)
        entries["samples"] = (
            _binned_minhash(sample_ngrams, bounds, min_length) * SCRAMBLER >> 24
        )
        if scale.rows == 1:
            blocks = _bottom_k_distinct(block_ngrams, bounds, self.blocks)
        else:
            minima = _mix_bits(
                compute_signatures(block_ngrams, bounds, scale.rows * self.blocks)
            )
            blocks = (
                minima.reshape(scale.rows, self.blocks, -1)
                .sum(axis=0, dtype=np.uint32)
                .T
            )
        blocks = _mix_bits(_mix_bits(blocks) + scale.seed) * SCRAMBLER
        entries["blocks"], entries["high_bits"] = (
            blocks >> 16,
            blocks[:, : self.firsts] >> 8,
        )
        return entries

    def _pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack several sketches per row; ``nodes`` counts the nodes whose sketches start in it."""
        for batch in batches:
            data, bounds = raw_bytes(batch["sketches"])
            entries = data.copy().view(self.stored_entry())
            bounds = bounds // entries.itemsize
            entries["node"] = batch["node"].to_numpy()[parent_indices(bounds)]
            row_bounds = np.append(
                np.arange(0, len(entries), ROW_ENTRIES), len(entries)
            )
            node_counts = np.diff(bounds[:-1].searchsorted(row_bounds))
            yield pa.record_batch(
                {"nodes": node_counts, "records": binary_array(entries, row_bounds)}
            )

    def _entries(self, batch: pa.RecordBatch) -> np.ndarray:
        return unpack_records(batch, self.stored_entry())

    def _route(
        self, stored: np.ndarray, num_groups: int, group_range: range
    ) -> pa.RecordBatch:
        """Pack one row per group in ``group_range``, with a sketch copy per leading block in it."""
        leads = _leading_blocks(stored).ravel()
        group_ids = leads - leads // num_groups * num_groups
        selected = np.flatnonzero(
            (group_ids >= group_range.start) & (group_ids < group_range.stop)
        )
        selected = (
            np.sort(group_ids[selected].astype(np.int64) << 32 | selected) & 2**32 - 1
        )
        rows, ranks = np.divmod(selected, self.firsts)
        truncated = np.ndarray(
            len(stored), f"V{self.entry().itemsize}", stored, strides=stored.strides
        )
        entries = truncated[rows].view(self.entry())
        bounds = run_bounds(group_ids[selected])
        entries["lead"], entries["rank"] = leads[selected], ranks
        distinct_groups = group_ids[selected[bounds[:-1]]].astype(np.int32)
        return pa.record_batch(
            {"group": distinct_groups, "records": binary_array(entries, bounds)}
        )

    def _members(self, group: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield a bucket per connected component of candidate pairs, a few leading blocks at a time.

        False positives chain lines with a common n-gram into large components in which almost no
        other pairs are candidates. These sparse components yield a bucket per candidate pair instead.
        """
        shard_ids = _mix_bits(group["lead"].copy()) % math.ceil(
            len(group) / CACHED_ENTRIES
        )
        order = np.argsort(shard_ids.astype(np.int64) << 32 | group["length"])
        for start, end in pairwise(run_bounds(shard_ids[order])):
            entries = group.take(order[start:end])
            linker = _PairLinker(entries, self.similarity)
            _match_block_keys(entries, linker)
            sizes = np.bincount(linker.roots)
            emit_component = sizes > 1
            for root in np.flatnonzero(sizes > WHOLE_SET):
                component = entries[linker.roots == root]
                collector = _PairCollector(component, self.similarity)
                _match_block_keys(component, collector)
                if collector.is_sparse:
                    emit_component[root] = False
                    endpoints = component["node"][collector.found.view(np.uint32)]
                    yield _assign_bucket_ids(endpoints, np.arange(len(endpoints)) // 2)
            mask = emit_component[linker.roots]
            yield _assign_bucket_ids(entries["node"][mask], linker.roots[mask])


class _PairLinker:
    """Merges candidate pairs into connected components. Sketches must be sorted by length."""

    def __init__(self, entries: np.ndarray, similarity: float) -> None:
        self.roots = np.arange(len(entries))
        self._lengths = entries["length"].copy()
        self._equal = entries["equal"].copy()
        self._parities = entries["parities"].T.copy()
        self._samples = entries["samples"].copy()
        self._edits = max_edit_distance(self._lengths, similarity).astype(np.int32)
        # Length filter: for each row, the index of the first row long enough to match it.
        self._reach = np.searchsorted(
            self._lengths, self._lengths - self._edits
        ).astype(np.uint64)

    def connect(self, keys: np.ndarray, rows: np.ndarray | None = None) -> None:
        """Compare all pairs with equal 32-bit ``keys``, skipping those already connected.

        ``rows`` gives the row index of each key. If omitted, there is one key per row.
        """
        packed = keys.astype(np.uint64) << 32
        packed |= (np.arange(len(keys)) if rows is None else rows).view(np.uint64)
        packed.sort()
        same_key = packed[1:] ^ packed[:-1] < 2**32
        if not same_key.any():
            return
        packed = packed.compress(
            np.append(same_key, False) | np.append(False, same_key)
        )
        rows = (packed & 2**32 - 1).view(np.int64)
        bounds = run_bounds(packed >> 32)
        sizes = np.diff(bounds)
        lower_bounds = packed >> 32 << 32 | self._reach[rows]
        # Compare adjacent rows first, which resolves most near-duplicate buckets without all pairs.
        probes = np.flatnonzero(packed[:-1] >= lower_bounds[1:]) + 1
        self._join(rows[probes], rows[probes - 1])
        roots = self.roots[rows]
        is_unresolved = np.minimum.reduceat(roots, bounds[:-1]) < np.maximum.reduceat(
            roots, bounds[:-1]
        )
        probes = np.flatnonzero(packed[:-2] >= lower_bounds[2:]) + 2
        probes = probes[
            np.repeat(is_unresolved & (sizes <= LISTED_BUCKET), sizes)[probes]
        ]
        starts = np.searchsorted(packed, lower_bounds[probes])
        counts = probes - 1 - starts
        for chunk in chunk_by_size(counts, PAIRS_AT_ONCE):
            candidates = rows[concat_ranges(starts[chunk], counts[chunk])]
            self._join(np.repeat(rows[probes[chunk]], counts[chunk]), candidates)
        for bucket in np.flatnonzero(is_unresolved & (sizes > LISTED_BUCKET)):
            self._sweep(rows[bounds[bucket] : bounds[bucket + 1]])

    def _sweep(self, rows: np.ndarray) -> None:
        """Compare growing batches of rows with the rest until only one component remains."""
        batch_size = 1
        while len(rows):
            roots, sizes = np.unique(self.roots[rows], return_counts=True)
            probes = np.flatnonzero(self.roots[rows] != roots[sizes.argmax()])[
                :batch_size
            ]
            if not len(probes):
                return
            lengths = self._lengths[rows]
            min_lengths = lengths - self._edits[rows]
            starts = np.searchsorted(lengths, min_lengths[probes])
            counts = np.searchsorted(min_lengths, lengths[probes], "right") - starts
            self._join(
                np.repeat(rows[probes], counts), rows[concat_ranges(starts, counts)]
            )
            rows, batch_size = np.delete(rows, probes), min(
                16 * batch_size, PAIRS_AT_ONCE // len(rows) + 1
            )

    def _join(self, left: np.ndarray, right: np.ndarray) -> None:
        matches = np.flatnonzero(self._share_samples(left, right))
        left, right = left[matches], right[matches]
        matches = self.roots[left] != self.roots[right]
        max_edits = self._edits[np.maximum(left, right)]
        for parities, flips_per_edit in zip(
            self._parities, PARITY_CHANGES, strict=True
        ):
            matches &= (
                np.bitwise_count(parities[left] ^ parities[right])
                <= flips_per_edit * max_edits
            )
        if matches.any():
            self._accept(left[matches], right[matches])

    def _accept(self, left: np.ndarray, right: np.ndarray) -> None:
        # Reindex only the components being merged, since they are usually a tiny fraction.
        affected, local_ids = np.unique(
            (self.roots[left], self.roots[right]), return_inverse=True
        )
        merged = np.arange(len(self.roots))
        merged[affected] = affected[
            find_component_roots(len(affected), *local_ids.reshape(2, -1))
        ]
        self.roots = merged[self.roots]

    def _share_samples(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        match_counts = np.empty(len(left), np.uint8)
        for start in range(0, len(left), CACHED_PAIRS):
            chunk = slice(start, start + CACHED_PAIRS)
            left_samples, right_samples = (
                self._samples.take(side[chunk], axis=0) for side in (left, right)
            )
            match_counts[chunk] = np.bitwise_count(
                np.packbits(left_samples == right_samples).view(np.uint64)
            )
        return match_counts >= self._equal[left]


class _PairCollector(_PairLinker):
    """Collects candidate pairs, each packed as two 32-bit row indices, up to the sparsity limit."""

    def __init__(self, entries: np.ndarray, similarity: float) -> None:
        super().__init__(entries, similarity)
        self.found = np.zeros(0, np.int64)
        self.is_sparse = True

    def _accept(self, left: np.ndarray, right: np.ndarray) -> None:
        self.found = np.union1d(
            self.found, np.minimum(left, right) << 32 | np.maximum(left, right)
        )
        if len(self.found) > SPARSE_PAIRS * len(self.roots):
            # Mark all rows as connected so the remaining pairs are skipped.
            self.roots[:], self.is_sparse = 0, False


def _match_block_keys(entries: np.ndarray, pairs: _PairLinker) -> None:
    """Compare the sketches that share their leading block and a later block."""
    rows, blocks = _later_blocks(entries)
    keys = (entries["lead"] * SCRAMBLER).take(rows) ^ blocks
    num_shards = math.ceil(len(keys) / KEYS_AT_ONCE)
    for shard in range(num_shards):
        in_shard = keys % num_shards == shard if num_shards > 1 else slice(None)
        pairs.connect(keys[in_shard], rows[in_shard])


def _assign_bucket_ids(nodes: np.ndarray, component_ids: np.ndarray) -> pa.RecordBatch:
    """Hash each component's members into a bucket id, so repeats across leading blocks deduplicate."""
    bucket_ids = np.zeros(component_ids.max(initial=0) + 1, np.uint64)
    np.add.at(bucket_ids, component_ids, mix64(nodes.view(np.uint64) + GOLDEN_GAMMA))
    return pa.record_batch(
        {"bucket": bucket_ids[component_ids].view(np.int64), "node": nodes}
    )


def _positional_ngrams(
    code_points: np.ndarray, bounds: np.ndarray, scale: SketchScale
) -> Iterator[np.ndarray]:
    """Yield the n-gram hash at each position, first for the samples and then for the blocks.

    Segment boundaries are jittered per n-gram. Positions too close to the end of a line for a full
    n-gram repeat the line's first n-gram, which does not affect any minimum.
    """
    starts, sizes = bounds[:-1], np.diff(bounds)
    steps = ((2**32 - 1) // sizes).astype(np.uint32)
    positions = np.repeat(steps, sizes) * np.arange(len(code_points), dtype=np.uint32)
    positions -= np.repeat(steps * starts.astype(np.uint32), sizes)
    positions //= 2**24 // STRETCHES
    max_n = max(scale.sample_gram, scale.block_gram)
    multipliers = permutation_multipliers(max_n + 1)
    window_hashes = {
        1: _mix_bits(np.append(code_points, np.zeros(max_n, code_points.dtype)))
        + scale.seed
    }
    for n in (scale.sample_gram, scale.block_gram):
        width = 1
        while width < n:
            step = min(width, n - width)
            previous = window_hashes[width]
            width += step
            if width not in window_hashes:
                window_hashes[width] = (
                    previous[:-step] * multipliers[width] + previous[step:]
                )
        hashes = _mix_bits(window_hashes[n][: len(code_points)].copy())
        hashes += positions + (hashes >> 24) >> 8
        hashes[bounds[1:, None] - np.arange(1, n)] = hashes[starts, None]
        yield _mix_bits(hashes)


def _binned_minhash(
    ngrams: np.ndarray, bounds: np.ndarray, min_length: int
) -> np.ndarray:
    """Compute a row of ``SAMPLES`` MinHash values per line.

    Each permutation supplies values for several bins (as in one-permutation hashing) when the lines
    are long enough to provide four n-grams per bin.
    """
    permutations = math.ceil(4 * SAMPLES / max(min_length, 1))
    if permutations > 2:
        # Short lines build their blocks from the same n-grams, so use different permutations here.
        return compute_signatures(_mix_bits(ngrams + 1), bounds, SAMPLES).T
    num_bins = SAMPLES // permutations
    minima = np.full((len(bounds) - 1) * SAMPLES, ~np.uint32(0))
    row_offsets = np.repeat(np.arange(0, len(minima), SAMPLES), np.diff(bounds))
    for start in range(0, SAMPLES, num_bins):
        permuted = _mix_bits(ngrams + start) if start else ngrams
        np.minimum.at(minima[start:], row_offsets + (permuted & num_bins - 1), permuted)
    return minima.reshape(-1, SAMPLES)


def _bottom_k_distinct(ngrams: np.ndarray, bounds: np.ndarray, k: int) -> np.ndarray:
    """Return each line's ``k`` smallest distinct hashes, padded with derived values if too few."""
    sizes = np.diff(bounds)
    line_keys = np.arange(len(bounds), dtype=np.int64) << 32
    # Sort only the hashes below a cutoff, and raise the cutoff for lines that need more.
    fractions = 2 * k / sizes
    while True:
        cutoffs = (np.minimum(fractions, 1) * (2**32 - 1)).astype(np.uint32)
        selected = np.flatnonzero(ngrams <= np.repeat(cutoffs, sizes))
        packed = np.sort(
            np.repeat(line_keys[:-1], np.diff(selected.searchsorted(bounds)))
            | ngrams[selected]
        )
        packed = packed[run_bounds(packed)[:-1]]
        starts = packed.searchsorted(line_keys)
        if not (needs_more := (np.diff(starts) < k) & (fractions < 1)).any():
            pad_offsets, ranks = np.divmod(np.arange(k), np.diff(starts)[:, None])
            return (packed[starts[:-1, None] + ranks] + pad_offsets).astype(np.uint32)
        fractions[needs_more] *= 16


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a multiply-xorshift mix to ``values`` in place."""
    values *= SCRAMBLER
    values ^= values >> 15
    return values


def _leading_blocks(stored: np.ndarray) -> np.ndarray:
    """Return the full 24-bit leading blocks, one row per sketch."""
    leads = stored["high_bits"].astype(np.uint32) << 16
    return leads | stored["blocks"][:, : leads.shape[1]]


def _later_blocks(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of every block ranked after its sketch's ``lead``."""
    ranks = entries["rank"].astype(np.int64)
    width = entries["blocks"].shape[1]
    is_later = (~np.tri(width, dtype=bool)).take(ranks, axis=0)
    return (
        np.repeat(np.arange(len(ranks)), width - 1 - ranks),
        entries["blocks"][is_later],
    )


def _bottom_k_miss_probability(
    num_leading: int, num_blocks: int, jaccard: float
) -> float:
    """Return the probability that the bottom-k sketches of two lines do not collide.

    ``gap_probs[a, b]`` is the probability that ``a`` and ``b`` unshared n-grams precede a shared one.
    """
    gaps = np.arange(num_blocks - 1)
    gap_sums = gaps[:, None] + gaps
    log_factorials = np.array([math.lgamma(n + 1) for n in range(2 * num_blocks)])
    log_binomials = (
        log_factorials[gap_sums] - log_factorials[gaps, None] - log_factorials[gaps]
    )
    gap_probs = jaccard * np.exp(log_binomials + gap_sums * math.log((1 - jaccard) / 2))
    second_match_probs = gap_probs.cumsum(axis=0).cumsum(axis=1)[::-1, ::-1]
    return 1 - (gap_probs * second_match_probs)[:num_leading, :num_leading].sum()


def _aligned_miss_probability(num_leading: int, num_blocks: int, p: float) -> float:
    """Return the probability of no collision when each rank matches with probability ``p``."""
    return (1 - p) ** num_leading + num_leading * p * (1 - p) ** (num_blocks - 1)


def _binomial_cdf(successes: int, trials: int, p: float) -> float:
    """Evaluate the binomial cumulative distribution function."""
    return sum(
        math.comb(trials, n) * p**n * (1 - p) ** (trials - n)
        for n in range(successes + 1)
    )
