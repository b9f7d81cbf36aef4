"""Depth-limited suffix tree over the corpus, built one subtree at a time.

Each suffix is truncated to its first ``depth`` words and encoded as a few symbols, each the 64-bit
hash of a block of words, so leaves have a small fixed size regardless of depth. A subtree is stored
as a suffix array (the sorted leaves) and a longest common prefix (LCP) array. Its internal nodes
are the intervals of leaves that share a prefix.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tunelode.llm.batches import parent_indices
from tunelode.llm.words import hash_ngrams, hash_words, ngram_starts, split_words

SYMBOLS = 3
# ``before`` and ``after`` hash the words adjacent to the first ``depth`` words; 0 means no word.
LEAF_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("variant", "<i8"),
        ("start", "<i4"),
        ("before", "<u4"),
        ("symbols", "<u8", SYMBOLS),
        ("after", "<u4"),
    ]
)


class Suffixes:
    """The suffixes of at least ``depth`` words in passages ``(doc_id, variant, start, text)``."""

    def __init__(self, passages: pa.RecordBatch, depth: int) -> None:
        words = split_words(passages["text"])
        self._passages, self._depth = passages, depth
        self._hashes = hash_words(words)
        self._positions, self._bounds = ngram_starts(words.bounds, depth)

    def __len__(self) -> int:
        return len(self._positions)

    def prefixes(self, length: int, indices: np.ndarray) -> np.ndarray:
        """Hash the first ``length`` words of each suffix selected by ``indices``."""
        return hash_ngrams(self._hashes, length)[self._positions[indices]].view(
            np.int64
        )

    def leaves(self) -> np.ndarray:
        """Return one ``LEAF_DTYPE`` record per suffix."""
        leaves = np.empty(len(self), LEAF_DTYPE)
        rows = parent_indices(self._bounds)
        for name in ("doc_id", "variant", "start"):
            leaves[name] = self._passages[name].to_numpy()[rows]
        leaves["start"] += np.arange(len(self)) - self._bounds[rows]
        width = -(-self._depth // SYMBOLS)
        offsets = np.minimum(np.arange(SYMBOLS) * width, self._depth - width)
        leaves["symbols"] = hash_ngrams(self._hashes, width)[
            self._positions[:, None] + offsets
        ]
        context_hashes = self._hashes.astype(np.uint32) | 1
        leaves["before"] = context_hashes[self._positions - 1]
        leaves["after"] = context_hashes.take(
            self._positions + self._depth, mode="clip"
        )
        leaves["before"][self._bounds[:-1]] = 0
        leaves["after"][self._bounds[1:] - 1] = 0
        return leaves


@dataclass(frozen=True)
class PrefixPartition:
    """Partitions suffixes by variable-length prefix, using the shortest that is not a hot key.

    ``crowded[i]`` holds the sorted hot prefixes of ``lengths[i]`` words: those shared by too many
    suffixes.
    """

    lengths: tuple[int, ...] = ()
    crowded: tuple[np.ndarray, ...] = ()

    def lengthened(self, length: int, hot_prefixes: np.ndarray) -> PrefixPartition:
        """Return a copy with one more prefix level."""
        return PrefixPartition((*self.lengths, length), (*self.crowded, hot_prefixes))

    def descend(self, suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's prefix hash, and the indices whose longest prefix is still hot."""
        prefixes = np.zeros(len(suffixes), np.int64)
        unassigned = np.arange(len(suffixes))
        for length, hot_prefixes in zip(self.lengths, self.crowded, strict=True):
            prefixes[unassigned] = hashes = suffixes.prefixes(length, unassigned)
            is_hot = hot_prefixes.searchsorted(hashes) < hot_prefixes.searchsorted(
                hashes, "right"
            )
            unassigned = unassigned[is_hot]
        return prefixes, unassigned


class Subtree:
    """The subtree under a set of prefixes, built from all of its leaves."""

    def __init__(self, leaves: np.ndarray) -> None:
        self.leaves = leaves.take(np.lexsort(leaves["symbols"].T[::-1]))
        symbols = self.leaves["symbols"]
        prefix_matches = np.logical_and.accumulate((symbols[1:] == symbols[:-1]).T)
        self.common_symbols = prefix_matches.sum(axis=0, dtype=np.int8)

    def nodes(self, min_symbols: int) -> np.ndarray:
        """Return the bounds of each run of leaves that share the first ``min_symbols`` symbols."""
        split_points = np.flatnonzero(self.common_symbols < min_symbols) + 1
        return np.concatenate([[0], split_points, [len(self.leaves)]])

    def repeat_marks(self, depth: int) -> np.ndarray:
        """Return leaves whose first ``depth`` words cover all text repeated from earlier documents.

        Under a full-depth node, every leaf outside the earliest document is a repeat. It starts or
        ends a maximal repeat if its preceding or following word differs from the earliest leaf's.
        Between those endpoints, sampling one leaf per ``depth`` positions covers every word.
        """
        leaves, bounds = self.leaves, self.nodes(SYMBOLS)
        node_ids = parent_indices(bounds)
        doc_ids = leaves["doc_id"]
        is_repeat = doc_ids > np.minimum.reduceat(doc_ids, bounds[:-1])[node_ids]
        original_indices = np.flatnonzero(~is_repeat)
        first_original = original_indices[
            np.searchsorted(original_indices, bounds[:-1])
        ][node_ids]
        is_needed = leaves["start"] % depth == 0
        for context_hashes in (leaves["before"], leaves["after"]):
            is_needed |= (context_hashes == 0) | (
                context_hashes != context_hashes[first_original]
            )
        return leaves[is_repeat & is_needed]
