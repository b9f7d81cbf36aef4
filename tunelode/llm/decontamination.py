"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

An item has leaked into a document if the document contains at least 80% of its five-word shingles,
ignoring case and punctuation. The Jaccard similarity between a short item and a long document is
close to zero, so items are partitioned by size and each partition is matched against windows of
twice its maximum item size. This converts the containment threshold into a per-partition Jaccard
threshold, which determines the LSH banding. Every candidate is verified by computing its exact
containment in the full document.

The index is broadcast in blocks of bounded size, and documents are never shuffled. Null, empty and
short texts have no shingles, so such documents and items never match. Rows are evaluated
independently, so ids may be null or duplicated. Duplicate benchmark items are counted once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelode.llm.batches import (
    CachedBroadcast,
    sizes_to_bounds,
    limit_batch_bytes,
    list_array,
    parent_indices,
    chunk_by_size,
    concat_ranges,
    text_slices,
)
from tunelode.llm.corpus import doc_id, text_or_empty
from tunelode.llm.minhash import (
    Banding,
    to_sorted_sets,
    permutation_multipliers,
    hash_shingles,
    compute_signatures,
)
from tunelode.llm.words import GOLDEN_GAMMA, fold_words, hash_words
from tunelode.session import materialize

# Maximum shingles per item in the first size partition; the limit doubles for each subsequent one.
MIN_PARTITION_SIZE = 8
PROBED_WINDOWS = 4096
VERIFIED_SHINGLES = 2**20
# Estimated index overhead per item, excluding its text. Most of it is band keys.
ITEM_BYTES = 1024

LEAKS_TYPE = "array<struct<item_id: long, containment: double>>"


@dataclass(frozen=True)
class SearchSettings:
    """Containment search settings.

    ``recall`` is the minimum probability of detecting an item copied as one contiguous span.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    block_bytes: int = 64 * 2**20


class SizePartition(NamedTuple):
    """LSH index of similarly sized items: sorted band ``keys`` and a prefilter on their top bits."""

    banding: Banding
    keys: np.ndarray
    items: np.ndarray
    occupied: np.ndarray

    @classmethod
    def of(
        cls, banding: Banding, items: np.ndarray, signatures: np.ndarray
    ) -> SizePartition:
        """Index ``items`` by the band keys of their signatures."""
        keys = banding.keys(signatures).ravel()
        order = np.argsort(keys)
        prefix_bits = max(len(keys).bit_length() + 3, 18)
        occupied = np.zeros(2**prefix_bits, bool)
        occupied[keys >> 64 - prefix_bits] = True
        return cls(banding, keys[order], items[order % len(items)], occupied)

    def probe(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window and item indices of all pairs that share a band key."""
        keys = self.banding.keys(signatures).ravel()
        top_bits = (keys >> 65 - len(self.occupied).bit_length()).view(np.int64)
        candidates = np.flatnonzero(self.occupied.take(top_bits))
        starts = self.keys.searchsorted(keys[candidates])
        counts = self.keys.searchsorted(keys[candidates], "right") - starts
        windows = np.repeat(candidates % signatures.shape[1], counts)
        return windows, self.items[concat_ranges(starts, counts)]


class ItemIndex:
    """Search index over one block of ``(item_id, text)`` benchmark items."""

    def __init__(self, items: pa.Table, settings: SearchSettings) -> None:
        self._settings = settings
        self._ids = items["item_id"].combine_chunks()
        self._shingles, self._bounds = to_sorted_sets(
            *self._shingle(items["text"].combine_chunks())
        )
        self._sizes = np.diff(self._bounds)
        levels = np.ceil(
            np.log2(np.maximum(self._sizes / MIN_PARTITION_SIZE, 1))
        ).astype(int)
        self._partitions = {
            level: self._partition(
                np.flatnonzero((levels == level) & (self._sizes > 0)), level
            )
            for level in np.unique(levels[self._sizes > 0]).tolist()
        }

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return the leaked items in each text as a ``LEAKS_TYPE`` value."""
        shingles, bounds = self._shingle(texts)
        pairs = np.unique(
            np.concatenate([np.zeros(0, int), *self._candidates(shingles, bounds)])
        )
        rows, items = np.divmod(pairs, max(len(self._ids), 1))
        containment = self._containment(shingles, bounds, rows, items)
        is_leak = containment >= self._settings.threshold
        leaks = pa.StructArray.from_arrays(
            [self._ids.take(items[is_leak]), containment[is_leak]],
            ["item_id", "containment"],
        )
        return list_array(
            leaks, np.searchsorted(rows[is_leak], np.arange(len(texts) + 1))
        )

    def _shingle(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = fold_words(texts)
        return hash_shingles(
            hash_words(words), words.bounds, self._settings.shingle_words
        )

    def _partition(self, items: np.ndarray, level: int) -> SizePartition:
        sizes = self._sizes[items]
        window_size = 2 * MIN_PARTITION_SIZE << level
        min_overlap = self._settings.threshold * sizes.min()
        min_jaccard = min_overlap / (window_size + sizes.min() - min_overlap)
        banding = Banding.for_recall(min_jaccard, self._settings.recall)
        shingles = self._shingles[concat_ranges(self._bounds[items], sizes)]
        signatures = compute_signatures(
            shingles, sizes_to_bounds(sizes), banding.permutations
        )
        return SizePartition.of(banding, items, signatures)

    def _candidates(
        self, shingles: np.ndarray, bounds: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of candidate (text, item) pairs, each pair encoded as one integer.

        A window spans two adjacent tiles of a text, and every second window becomes a tile for the
        next size partition, so each shingle is hashed only once across all partitions.
        """
        if not (self._partitions and len(shingles)):
            return
        n_tiles = -(-np.diff(bounds) // MIN_PARTITION_SIZE)
        rows = parent_indices(sizes_to_bounds(n_tiles))
        tile_idx = concat_ranges(np.zeros_like(n_tiles), n_tiles)
        positions = (
            bounds[rows] + tile_idx * MIN_PARTITION_SIZE + np.c_[:MIN_PARTITION_SIZE]
        )
        tiles = shingles.astype(np.uint32)[np.minimum(positions, bounds[rows + 1] - 1)]
        n_permutations = max(
            part.banding.permutations for part in self._partitions.values()
        )
        multipliers = permutation_multipliers(n_permutations)
        signatures = np.stack(
            [(tiles * multiplier).min(axis=0) for multiplier in multipliers]
        )
        for level in range(max(self._partitions) + 1):
            next_tile = np.arange(len(rows)) + np.append(rows[1:] == rows[:-1], False)
            signatures = np.minimum(signatures, signatures.take(next_tile, axis=1))
            if partition := self._partitions.get(level):
                for start in range(0, len(rows), PROBED_WINDOWS):
                    windows, items = partition.probe(
                        signatures[:, start : start + PROBED_WINDOWS]
                    )
                    yield np.unique(rows[start + windows] * len(self._ids) + items)
            even = np.flatnonzero(tile_idx % 2 == 0)
            signatures = signatures.take(even, axis=1)
            rows = rows[even]
            tile_idx = tile_idx[even] // 2

    def _containment(
        self,
        shingles: np.ndarray,
        bounds: np.ndarray,
        rows: np.ndarray,
        items: np.ndarray,
    ) -> np.ndarray:
        """Return the fraction of the item's shingles found in the text for each candidate pair."""

        def salt_by_row(
            hashes: np.ndarray, row_idx: np.ndarray, sizes: np.ndarray
        ) -> np.ndarray:
            return hashes + np.repeat(row_idx.astype(np.uint64) * GOLDEN_GAMMA, sizes)

        doc_rows = np.unique(rows)
        lengths = np.diff(bounds)[doc_rows]
        doc_keys = np.sort(
            salt_by_row(
                shingles[concat_ranges(bounds[doc_rows], lengths)], doc_rows, lengths
            )
        )
        scores = np.zeros(len(rows))
        sizes = self._sizes[items]
        for chunk in chunk_by_size(sizes, VERIFIED_SHINGLES):
            item_keys = self._shingles[
                concat_ranges(self._bounds[items[chunk]], sizes[chunk])
            ]
            item_keys = salt_by_row(item_keys, rows[chunk], sizes[chunk])
            found = (
                doc_keys.take(doc_keys.searchsorted(item_keys), mode="clip")
                == item_keys
            )
            scores[chunk] = (
                np.diff(sizes_to_bounds(found)[sizes_to_bounds(sizes[chunk])])
                / sizes[chunk]
            )
        return scores


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return ``(doc_id, leaks)`` per row, with leaks as sorted ``(item_id, containment)`` pairs."""
    leaks_df = docs.select(doc_id(), "text", F.array().cast(LEAKS_TYPE).alias("leaks"))
    for block_idx, leaks in enumerate(_block_search_exprs(benchmark, settings)):
        leaks_df = materialize(leaks_df) if block_idx else leaks_df
        leaks_df = leaks_df.withColumn("leaks", F.concat("leaks", leaks))
    return leaks_df.select("doc_id", F.sort_array("leaks").alias("leaks"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Drop rows that contain any ``benchmark`` item, preserving all columns."""
    for block_idx, leaks in enumerate(_block_search_exprs(benchmark, settings)):
        docs = (materialize(docs) if block_idx else docs).filter(F.size(leaks) == 0)
    return docs


def _block_search_exprs(
    benchmark: DataFrame, settings: SearchSettings
) -> Iterator[Column]:
    """Yield one expression per block that searches ``text`` for that block's items.

    Callers materialize between blocks so that a task never holds more than one block in memory.
    """
    limit_batch_bytes(benchmark.sparkSession)
    columns = F.col("item_id").cast("long"), text_or_empty().alias("text")
    items_df = benchmark.select(*columns).distinct()
    n_bytes = (
        items_df.agg(
            F.sum(2 * F.octet_length("text").cast("long") + ITEM_BYTES)
        ).first()[0]
        or 0
    )
    n_blocks = math.ceil(n_bytes / settings.block_bytes)
    for block_idx in range(n_blocks):
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_idx
        )
        yield _search_expr(
            CachedBroadcast(
                benchmark.sparkSession, ItemIndex(block_df.toArrow(), settings)
            )
        )


def _search_expr(index: CachedBroadcast) -> Column:
    @F.arrow_udf(LEAKS_TYPE)
    def search(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [index.value.search(chunk) for chunk in text_slices(texts)]
        )

    return search(text_or_empty())
