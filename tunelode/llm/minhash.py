"""Shingling, MinHash signatures, and LSH banding of signatures into bucket keys."""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tunelode.llm.batches import parent_indices, run_bounds
from tunelode.llm.words import GOLDEN_GAMMA, hash_ngrams, mix64, ngram_starts

MAX_PERMUTATIONS = 128


class Banding(NamedTuple):
    """LSH parameters: two sets are candidates if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, similarity: float, recall: float) -> Banding:
        """Return the most selective banding that achieves ``recall`` at this Jaccard similarity."""
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise ValueError(
                "the similarity must be in (0, 1] and the recall in (0, 1)"
            )

        def build_banding(rows: int) -> Banding:
            band_miss_prob = max(1 - similarity**rows, 1e-300)
            return cls(math.ceil(math.log(1 - recall, band_miss_prob)), rows)

        best = build_banding(1)
        while (
            candidate := build_banding(best.rows + 1)
        ).permutations <= MAX_PERMUTATIONS:
            best = candidate
        return best

    @property
    def permutations(self) -> int:
        """Number of MinHash values required per signature."""
        return self.bands * self.rows

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash signatures (one row per permutation) into 64-bit keys (one row per band)."""
        keys = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))[:, None]
        for row in range(self.rows):
            keys = keys + signatures[row : self.permutations : self.rows]
            keys *= GOLDEN_GAMMA
        return keys


def permutation_multipliers(count: int) -> np.ndarray:
    """Return ``count`` odd multipliers, each of which permutes the 32-bit hash space."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA).astype(
        np.uint32
    ) | np.uint32(1)


def hash_shingles(
    word_hashes: np.ndarray, bounds: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's ``n``-word shingles in order. Input and output are ragged arrays."""
    starts, shingle_bounds = ngram_starts(bounds, n)
    return hash_ngrams(word_hashes, n)[starts], shingle_bounds


def to_sorted_sets(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row of a ragged array."""
    values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    run_starts = run_bounds(values, parent_indices(bounds))[:-1]
    return values[run_starts], np.searchsorted(run_starts, bounds)


def compute_signatures(
    shingles: np.ndarray, bounds: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Compute the MinHash signatures of non-empty shingle sets, with one row per permutation."""
    shingles_u32 = shingles.astype(np.uint32)
    permuted = np.empty_like(shingles_u32)
    signatures = np.empty((num_permutations, len(bounds) - 1), np.uint32)
    for multiplier, row in zip(
        permutation_multipliers(num_permutations), signatures, strict=True
    ):
        np.minimum.reduceat(
            np.multiply(shingles_u32, multiplier, out=permuted), bounds[:-1], out=row
        )
    return signatures
