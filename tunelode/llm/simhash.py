"""SimHash fingerprints for short texts, and a pigeonhole join that finds near duplicates.

A fingerprint has twelve 16-bit blocks. Two fingerprints within Hamming distance 10 must match on at
least two blocks, and many more distant pairs do too. Each such pair of blocks is a bucket key.
Fingerprints are shuffled once per first block, and second blocks are enumerated within the task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelode.llm.batches import (
    PACKED_SCHEMA,
    parent_indices,
    pack_by_group,
    raw_bytes,
    run_bounds,
    unpack_records,
)
from tunelode.llm.corpus import materialize_and_free_shuffles
from tunelode.llm.words import GOLDEN_GAMMA, WordSpans, mix64
from tunelode.session import materialize

BLOCKS = 12
FIRST_BLOCKS = BLOCKS - 1
FINGERPRINT_WORDS = BLOCKS // 4
FINGERPRINT_BYTES = 2 * BLOCKS
# Unrelated texts differ in about 96 bits; pairs in a bucket beyond this distance collided by chance.
MAX_HAMMING_DISTANCE = 48

ENTRY_DTYPE = np.dtype([("node", "<i8"), ("fingerprint", "<u8", FINGERPRINT_WORDS)])
MEMBER_SCHEMA = "bucket long, node long"
ENTRIES_PER_GROUP = 400_000
# Larger buckets are emitted in full instead of being filtered pairwise.
MAX_SCREENED_BUCKET_SIZE = 16

# Bit weights are summed in four 16-bit lanes per uint64, in chunks small enough not to overflow.
COUNTER_LANES = np.uint64(0x0001_0001_0001_0001)
FEATURES_PER_COUNT = 4096
MAX_WEIGHT = 15


def compute_fingerprints(words: WordSpans, hashes: np.ndarray) -> np.ndarray:
    """Return one fingerprint per text that has words. Requires fewer than 2^20 texts.

    Each distinct word is weighted by the square root of its length, so the angular distance between
    two texts tracks the fraction of their characters that differ.
    """
    if not len(hashes):
        return np.zeros((0, FINGERPRINT_WORDS), np.uint64)
    weights = np.minimum(2 * np.sqrt(words.ends - words.starts), MAX_WEIGHT).astype(
        np.uint64
    )
    # Pack the text index (20 bits), word hash (40) and weight (4) to deduplicate with one sort.
    features = (
        parent_indices(words.bounds).astype(np.uint64) << 44
        | hashes >> 24 << 4
        | weights
    )
    features.sort()
    features = features[run_bounds(features)[:-1]]
    text_starts = run_bounds(features >> 44)[:-1]
    weights = features & MAX_WEIGHT
    chunk_starts = np.union1d(
        text_starts, np.arange(0, len(features), FEATURES_PER_COUNT)
    )
    lanes = []
    for seed in np.arange(FINGERPRINT_WORDS, dtype=np.uint64) * GOLDEN_GAMMA:
        bits = mix64((features << 20) + seed)
        for shift in range(16):
            lanes.append(
                np.add.reduceat((bits >> shift & COUNTER_LANES) * weights, chunk_starts)
            )
    bit_sums = np.column_stack(lanes).view(np.uint16)
    bit_sums = np.add.reduceat(
        bit_sums, np.searchsorted(chunk_starts, text_starts), dtype=np.uint32
    )
    thresholds = (np.add.reduceat(weights, text_starts) // 2).astype(np.uint32)
    return np.packbits(bit_sums > thresholds[:, None], axis=1).view(np.uint64)


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distances between fingerprints along the last axis."""
    return sum(
        np.bitwise_count(left[..., i] ^ right[..., i]) for i in range(FINGERPRINT_WORDS)
    )


def pigeonhole_buckets(
    nodes: DataFrame, entries_per_group: int = ENTRIES_PER_GROUP
) -> DataFrame:
    """Return ``(bucket, node)`` for the ``(node, fingerprint)`` rows that have a near neighbour.

    Two near neighbours may share dozens of buckets and are guaranteed to appear in the first one.
    Skewed first-block groups, far larger than ``entries_per_group``, bypass the shuffle: their rows
    are emitted map-side with all of their buckets.
    """
    n_nodes = nodes.count()
    n_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = min(
        math.ceil(max(n_nodes / entries_per_group, n_partitions / FIRST_BLOCKS)), 2**16
    )

    def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = _entries(batch)
            for group_ids in _assign_groups(entries, n_shards):
                yield pack_by_group(group_ids, entries)

    def count_group_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_shards * FIRST_BLOCKS, np.int64)
        for batch in batches:
            counts += np.bincount(
                _assign_groups(_entries(batch), n_shards).ravel(), minlength=len(counts)
            )
        group_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {"group": group_ids.astype(np.int32), "entries": counts[group_ids]}
        )

    def filter_members(packed: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_members(packed, screened=True))

    def emit_all_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from _members(batch.slice(row, 1), screened=False)

    nodes = nodes.select("node", "fingerprint")
    packed_entries = nodes.mapInArrow(pack_entries, PACKED_SCHEMA)
    skew_threshold = 3 * max(entries_per_group, n_nodes / n_shards)
    partial_counts = nodes.mapInArrow(count_group_entries, "group int, entries long")
    group_sizes = partial_counts.groupBy("group").agg(F.sum("entries").alias("entries"))
    # Safe to broadcast: there are at most 2^16 groups per block.
    skewed_groups = F.broadcast(
        materialize(group_sizes.filter(F.col("entries") > skew_threshold))
    )
    non_skewed = packed_entries.join(skewed_groups, "group", "left_anti")
    non_skewed = non_skewed.repartitionById(
        min(n_shards * FIRST_BLOCKS, 2 * n_partitions), "group"
    )
    members = non_skewed.groupBy("group").applyInArrow(filter_members, MEMBER_SCHEMA)
    if not skewed_groups.isEmpty():
        skewed_members = packed_entries.join(
            skewed_groups, "group", "left_semi"
        ).mapInArrow(emit_all_members, MEMBER_SCHEMA)
        members = members.union(skewed_members)
    return materialize_and_free_shuffles(members)


def _entries(batch: pa.RecordBatch) -> np.ndarray:
    entries = np.empty(len(batch), ENTRY_DTYPE)
    entries["node"] = batch["node"].to_numpy()
    fingerprint_bytes = raw_bytes(batch["fingerprint"])[0]
    entries["fingerprint"] = fingerprint_bytes.view("<u8").reshape(
        -1, FINGERPRINT_WORDS
    )
    return entries


def _assign_groups(entries: np.ndarray, n_shards: int) -> np.ndarray:
    """Return each entry's group id per first block, in the narrowest dtype for faster sorting."""
    block_indices = np.arange(FIRST_BLOCKS, dtype=np.uint32)[:, None]
    group_ids = _blocks(entries)[:-1] % n_shards * FIRST_BLOCKS + block_indices
    return group_ids.astype(np.min_scalar_type(n_shards * FIRST_BLOCKS))


def _blocks(entries: np.ndarray) -> np.ndarray:
    return (
        np.ascontiguousarray(entries["fingerprint"])
        .view("<u2")
        .T.astype(np.uint32, order="C")
    )


def _members(
    packed: pa.Table | pa.RecordBatch, screened: bool
) -> Iterator[pa.RecordBatch]:
    """Yield one group's ``(bucket, node)`` rows, pairing its first block with each later block."""
    first = packed["group"][0].as_py() % FIRST_BLOCKS
    entries = unpack_records(packed, ENTRY_DTYPE)
    blocks = _blocks(entries)
    for second in range(first + 1, BLOCKS):
        keys = blocks[first] << 16 | blocks[second]
        mask = (
            _has_new_neighbour(keys, entries["fingerprint"], second)
            if screened
            else slice(None)
        )
        buckets = keys[mask].astype(np.int64) | (first * BLOCKS + second) << 32
        yield pa.record_batch({"bucket": buckets, "node": entries["node"][mask]})


def _has_new_neighbour(
    keys: np.ndarray, fingerprints: np.ndarray, second_block: int
) -> np.ndarray:
    """Flag rows that are in an oversized bucket or have a near neighbour no earlier bucket found."""
    sorted_key_rows = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    keys = sorted_key_rows >> 32
    rows = sorted_key_rows.astype(np.uint32)
    mask = np.zeros(len(keys), bool)
    pair_starts = np.flatnonzero(keys[1:] == keys[:-1])
    for offset in range(1, MAX_SCREENED_BUCKET_SIZE):
        left = rows[pair_starts]
        right = rows[pair_starts + offset]
        left_fp = fingerprints[left]
        right_fp = fingerprints[right]
        is_first_bucket = (left_fp.view("<u2") == right_fp.view("<u2"))[
            :, :second_block
        ].sum(axis=1) == 1
        is_new_match = is_first_bucket & (
            hamming_distance(left_fp, right_fp) <= MAX_HAMMING_DISTANCE
        )
        mask[left[is_new_match]] = mask[right[is_new_match]] = True
        pair_starts = pair_starts[pair_starts + offset + 1 < len(keys)]
        pair_starts = pair_starts[keys[pair_starts] == keys[pair_starts + offset + 1]]
        if not len(pair_starts):
            return mask
    mask[rows[np.isin(keys, keys[pair_starts])]] = True
    return mask
