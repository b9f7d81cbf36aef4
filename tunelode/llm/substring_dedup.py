"""Deduplicates long passages across documents using prefix-partitioned suffix trees.

A word is removed if it falls in a 50-word window that also occurs in a document with a smaller
``doc_id``. Words are split on ASCII whitespace, without normalization, and compared by hash.

1. Identical windows have the same anchor, their minimum n-gram hash (minimizer). A suffix whose
   anchor occurs in no other document can't share a deep node (depth >= window) with one, so it is
   pruned from the tree.
2. Prefixes of the remaining suffixes are counted and extended until each fits in a task's memory.
3. Each task builds the subtrees for its prefixes and extracts maximal repeats from the deep nodes.

A null text has no words. Duplicates within one ``doc_id`` are ignored, so rows that share an id are
never deduplicated against each other. A row with a null id is unordered relative to the others: it
keeps all its words and causes no removals. Empty input produces an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelode.llm.batches import (
    PACKED_SCHEMA,
    batch_slices,
    sizes_to_bounds,
    limit_batch_bytes,
    list_array,
    parent_indices,
    pack_by_group,
    concat_ranges,
    run_bounds,
    unpack_records,
)
from tunelode.llm.corpus import (
    DOCUMENT_KEY,
    materialize_and_free_shuffles,
    with_document_key,
    join_annotations,
    join_texts,
)
from tunelode.llm.suffix_tree import LEAF_DTYPE, PrefixPartition, Subtree, Suffixes
from tunelode.llm.words import (
    WordSpans,
    hash_ngrams,
    hash_words,
    join_words,
    ngram_starts,
    split_words,
)

WINDOW_WORDS = 50
SUFFIXES_PER_GROUP = 400_000
# Cap each prefix at a fraction of a group so that hash partitioning by prefix stays balanced.
PREFIXES_PER_GROUP = 4
# Longer anchors prune more suffixes but produce more anchors to shuffle.
ANCHOR_FRACTION = 0.5
ROUTING_SLICE_BYTES = 2**21

MARK_SCHEMA = "doc_id long, variant long, start int"
RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, text string, "
    "removed array<struct<start: long, end: long>>"
)


def dedup_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    group_suffixes: int = SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Return ``(doc_id, n_words, n_removed, text, removed)`` for every row, ignoring other columns.

    ``text`` is the remaining words joined by single spaces, and ``removed`` lists the maximal
    removed spans as word offsets with exclusive ends. ``group_suffixes`` is the approximate number
    of leaves per subtree.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    limit_batch_bytes(docs.sparkSession)
    passages = materialize_and_free_shuffles(
        _candidate_passages(docs.filter(F.isnotnull("doc_id")), window)
    )
    marks = _mark_repeated_windows(passages, window, group_suffixes)
    doc_marks = materialize_and_free_shuffles(
        marks.groupBy(*DOCUMENT_KEY).agg(F.collect_set("start").alias("marks"))
    )

    def remove_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_remove_marked_words(batch, window) for batch in batch_slices(batches))

    return join_annotations(docs, doc_marks).mapInArrow(
        remove_duplicates, RESULT_SCHEMA
    )


def _candidate_passages(docs: DataFrame, window: int) -> DataFrame:
    """Return ``(doc_id, variant, start, suffixes, text)`` per run of windows with shared anchors."""

    def compute_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_anchor_runs(batch, window) for batch in batch_slices(batches))

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_extract_passages(batch, window) for batch in batch_slices(batches))

    # Anchors are cheaper to recompute than to persist.
    anchor_runs = with_document_key(docs).mapInArrow(
        compute_anchors, f"{MARK_SCHEMA}, windows int, anchor long"
    )
    anchors = anchor_runs.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared")
    )
    candidate_runs = (
        anchor_runs.join(
            materialize_and_free_shuffles(anchors.filter("shared").select("anchor")),
            "anchor",
            "left_semi",
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("start", "windows")).alias("stretches"))
    )
    candidate_docs = join_texts(materialize_and_free_shuffles(candidate_runs), docs)
    return candidate_docs.mapInArrow(
        extract_passages, f"{MARK_SCHEMA}, suffixes long, text string"
    )


def _mark_repeated_windows(
    passages: DataFrame, window: int, group_suffixes: int
) -> DataFrame:
    """Return the start offsets of enough duplicate windows to cover every word to be removed."""
    n_suffixes = passages.agg(F.sum("suffixes")).first()[0] or 0
    n_partitions = int(passages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_groups = max(math.ceil(n_suffixes / group_suffixes), n_partitions)
    skew_threshold = math.ceil(group_suffixes / PREFIXES_PER_GROUP)
    partition, min_doc_ids = _partition_by_prefix(passages, window, skew_threshold)

    def pack_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches, ROUTING_SLICE_BYTES):
            suffixes = Suffixes(batch, window)
            prefixes, unassigned = partition.descend(suffixes)
            leaves = np.delete(suffixes.leaves(), unassigned)
            yield pack_by_group(np.delete(prefixes, unassigned) % n_groups, leaves)

    def mark_subtree_duplicates(packed: pa.Table) -> pa.Table:
        return pa.table(
            _to_mark_columns(
                Subtree(unpack_records(packed, LEAF_DTYPE)).repeat_marks(window)
            )
        )

    # A prefix that is still skewed at full length is itself a deep node, and the counting pass has
    # already found its earliest document. Its leaves are checked map-side, without a shuffle.
    def mark_skewed_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches):
            suffixes = Suffixes(batch, window)
            prefixes, unassigned = partition.descend(suffixes)
            leaves = suffixes.leaves()[unassigned]
            node_indices = partition.crowded[-1].searchsorted(prefixes[unassigned])
            duplicates = leaves[leaves["doc_id"] > min_doc_ids[node_indices]]
            yield pa.record_batch(
                _to_mark_columns(_downsample_leaves(duplicates, window))
            )

    n_tasks = min(n_groups, 2 * n_partitions)
    packed_leaves = passages.mapInArrow(pack_leaves, PACKED_SCHEMA).repartitionById(
        n_tasks, "group"
    )
    marks = packed_leaves.groupBy("group").applyInArrow(
        mark_subtree_duplicates, MARK_SCHEMA
    )
    if len(min_doc_ids):
        marks = marks.union(passages.mapInArrow(mark_skewed_duplicates, MARK_SCHEMA))
    return marks


def _partition_by_prefix(
    passages: DataFrame, window: int, skew_threshold: int
) -> tuple[PrefixPartition, np.ndarray]:
    """Double the length of prefixes with over ``skew_threshold`` suffixes, up to ``window`` words.

    Also returns the minimum ``doc_id`` of each prefix still skewed at full length. Only skewed
    prefixes are collected, and each level has fewer than ``PREFIXES_PER_GROUP`` of them per group.
    """
    partition, length = PrefixPartition(), 1
    while True:
        counts = _count_prefixes(passages, window, partition, length)
        skewed_prefixes = (
            counts.filter(F.col("suffixes") > skew_threshold)
            .toArrow()
            .sort_by("prefix")
        )
        partition = partition.lengthened(length, skewed_prefixes["prefix"].to_numpy())
        if length == window or not len(skewed_prefixes):
            return partition, skewed_prefixes["first_doc"].to_numpy()
        length = min(2 * length, window)


def _count_prefixes(
    passages: DataFrame, window: int, partition: PrefixPartition, length: int
) -> DataFrame:
    """Group unassigned suffixes by ``length``-word prefix into ``(prefix, suffixes, first_doc)``."""

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches, ROUTING_SLICE_BYTES):
            suffixes = Suffixes(batch, window)
            _, unassigned = partition.descend(suffixes)
            doc_ids = np.repeat(
                batch["doc_id"].to_numpy(), batch["suffixes"].to_numpy()
            )
            columns = {
                "prefix": suffixes.prefixes(length, unassigned),
                "doc": doc_ids[unassigned],
            }
            grouped = pa.table(columns).group_by("prefix", use_threads=False)
            yield from grouped.aggregate(
                [("doc", "count"), ("doc", "min")]
            ).to_batches()

    partial_counts = passages.mapInArrow(
        pre_aggregate, "prefix long, doc_count long, doc_min long"
    )
    return partial_counts.groupBy("prefix").agg(
        F.sum("doc_count").alias("suffixes"), F.min("doc_min").alias("first_doc")
    )


def _anchor_runs(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the runs of consecutive windows that have the same anchor."""
    words = split_words(batch["text"])
    covered_words = math.ceil(ANCHOR_FRACTION * window)
    min_hashes = hash_ngrams(hash_words(words), covered_words)
    covered_ngrams = 1
    while covered_words < window:
        step = min(covered_ngrams, window - covered_words)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered_words = covered_words + step
        covered_ngrams = covered_ngrams + step
    positions, bounds = ngram_starts(words.bounds, window)
    anchors = min_hashes[positions]
    rows = parent_indices(bounds)
    runs = run_bounds(anchors, rows)
    run_starts = runs[:-1]
    return pa.record_batch(
        {
            **{name: batch[name].take(rows[run_starts]) for name in DOCUMENT_KEY},
            "start": (run_starts - bounds[rows[run_starts]]).astype(np.int32),
            "windows": np.diff(runs).astype(np.int32),
            "anchor": anchors[run_starts].view(np.int64),
        }
    )


def _extract_passages(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = split_words(batch["text"])
    runs = batch["stretches"].flatten()
    run_starts = (
        _word_offsets(words, batch["stretches"]) + runs.field("start").to_numpy()
    )
    rows, starts, ends = _merge_intervals(
        words, run_starts, run_starts + runs.field("windows").to_numpy()
    )
    sizes = ends - starts + window - 1
    return pa.record_batch(
        {
            **{name: batch[name].take(rows) for name in DOCUMENT_KEY},
            "start": (starts - words.bounds[rows]).astype(np.int32),
            "suffixes": ends - starts,
            "text": join_words(
                words, concat_ranges(starts, sizes), sizes_to_bounds(sizes)
            ),
        }
    )


def _remove_marked_words(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = split_words(batch["text"])
    window_starts = (
        _word_offsets(words, batch["marks"]) + batch["marks"].flatten().to_numpy()
    )
    rows, starts, ends = _merge_intervals(words, window_starts, window_starts + window)
    kept_indices = np.delete(
        np.arange(len(words.starts)), concat_ranges(starts, ends - starts)
    )
    kept_bounds = np.searchsorted(kept_indices, words.bounds)
    offsets = words.bounds[rows]
    spans = pa.StructArray.from_arrays(
        [starts - offsets, ends - offsets], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(words.bounds),
            "n_removed": np.diff(words.bounds - kept_bounds),
            "text": join_words(words, kept_indices, kept_bounds),
            "removed": list_array(spans, np.searchsorted(starts, words.bounds)),
        }
    )


def _word_offsets(words: WordSpans, list_column: pa.Array) -> np.ndarray:
    """Return the offset of the parent text's first word for each element of a list column."""
    return np.repeat(
        words.bounds[:-1], pc.list_value_length(list_column).fill_null(0).to_numpy()
    )


def _merge_intervals(
    words: WordSpans, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent word ranges per text; return text indices, starts and ends."""
    n_boundaries = len(words.starts) + 1
    deltas = np.bincount(starts, minlength=n_boundaries) - np.bincount(
        ends, minlength=n_boundaries
    )
    is_covered = np.cumsum(deltas[:-1]) > 0
    rows = parent_indices(words.bounds)
    runs = run_bounds(is_covered, rows)
    is_covered_run = is_covered[runs[:-1]]
    return (
        rows[runs[:-1][is_covered_run]],
        runs[:-1][is_covered_run],
        runs[1:][is_covered_run],
    )


def _downsample_leaves(leaves: np.ndarray, window: int) -> np.ndarray:
    """Keep the first, the last and every ``window``-th leaf in each run of consecutive leaves."""
    runs = run_bounds(
        leaves["doc_id"], leaves["variant"], leaves["start"] - np.arange(len(leaves))
    )
    mask = leaves["start"] % window == 0
    mask[runs[:-1]] = mask[runs[1:] - 1] = True
    return leaves[mask]


def _to_mark_columns(leaves: np.ndarray) -> dict[str, np.ndarray]:
    return {
        name: np.ascontiguousarray(leaves[name]) for name in (*DOCUMENT_KEY, "start")
    }
