"""Vectorized, banded Levenshtein similarity for batches of line pairs.

Any alignment within the edit budget lies in a diagonal band of the pair's distance matrix. The band
is stored as a bit vector and advanced with Hyyrö's variant of Myers's algorithm, with each step
vectorized across all pairs. The distance never decreases along the diagonal that ends in the last
cell of the matrix, so a pair is pruned as soon as that diagonal exceeds the edit budget.

Bit vectors follow Hyyrö's notation: ``vp`` and ``vn`` mark vertical deltas of +1 and -1, ``hp``
marks horizontal deltas of +1, and ``d0`` marks diagonal deltas of 0.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tunelode.llm.batches import sizes_to_bounds, raw_bytes
from tunelode.llm.edit_distance import max_edit_distance

# Bands are split into limbs small enough to read at any bit offset and leave room for a carry.
LIMB_BITS, MAX_LIMBS = 56, 16
FULL_LIMB = np.uint64(2**LIMB_BITS - 1)
# A band can read this far past either end of its line. Those values do not affect the result.
MARGIN = LIMB_BITS * MAX_LIMBS + 64
# Characters get dense ids, matched this many bits at a time to keep tables small for any alphabet.
DIGIT_BITS = 6
# Pairs are pruned after each round of this many columns.
COLUMNS = np.arange(8)[:, None]
LIMBS_AT_ONCE, CACHED_LIMBS = 2**19, 2**12
# Below this many pairs, comparing them individually is faster.
FEW_PAIRS = 32


class BandedLines:
    """Non-empty lines, preprocessed for comparison at a fixed similarity ``threshold``."""

    def __init__(self, lines: pa.Array, threshold: float) -> None:
        self.lengths = pc.utf8_length(lines).to_numpy().astype(np.int64)
        self.edits = max_edit_distance(self.lengths, threshold).astype(np.int64)
        codes = np.frombuffer(
            str(raw_bytes(lines)[0], "utf-8").encode("utf-32-le"), "<u4"
        )
        starts = sizes_to_bounds(self.lengths)[:-1]
        present = np.zeros(codes.max() + 1, bool)
        present[codes] = True
        char_ids = np.cumsum(present) - 1
        max_char_ids = char_ids[np.maximum.reduceat(codes, starts)]
        self._starts = starts + MARGIN
        self._digits = (_bit_lengths(max_char_ids | 1) - 1) // DIGIT_BITS + 1
        self._tables = [
            _DigitTable(((char_ids >> shift) % 2**DIGIT_BITS).astype(np.uint8)[codes])
            for shift in range(0, DIGIT_BITS * self._digits.max(), DIGIT_BITS)
        ]

    def are_similar(
        self,
        left: np.ndarray,
        right: np.ndarray,
        fallback: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Return whether each pair of lines, given by index, meets the similarity threshold.

        ``fallback`` handles very long lines and the last few unresolved pairs of each band width.
        """
        swap = self.lengths[left] < self.lengths[right]
        longer = np.where(swap, right, left)
        shorter = np.where(swap, left, right)
        widths = 1 << _bit_lengths(self.edits // LIMB_BITS)[longer]
        digit_counts = np.maximum(self._digits[left], self._digits[right])
        similar = np.zeros(len(left), bool)
        unresolved = widths > MAX_LIMBS
        for n_limbs in np.flatnonzero(np.bincount(widths[~unresolved])).tolist():
            for n_digits in range(1, len(self._tables) + 1):
                group = np.flatnonzero((widths == n_limbs) & (digit_counts == n_digits))
                for chunk in _slices(len(group), LIMBS_AT_ONCE // n_limbs):
                    pairs = group[chunk]
                    result = self._slide(
                        longer[pairs], shorter[pairs], n_limbs, n_digits
                    )
                    similar[pairs], unresolved[pairs] = result
        if unresolved.any():
            similar[unresolved] = fallback(left[unresolved], right[unresolved])
        return similar

    def _slide(
        self, longer: np.ndarray, shorter: np.ndarray, n_limbs: int, n_digits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the banded comparison and return masks of the similar and unresolved pairs."""
        similar, unresolved = np.zeros((2, len(longer)), bool)
        pairs, remaining = np.arange(len(longer)), self.lengths[shorter]
        len_diff = self.lengths[longer] - remaining
        budget = self.edits[longer] - len_diff
        # Any shift beyond the length difference must be reversed, so it costs two edits.
        slack = budget // 2
        rows, columns = self._starts[longer] - slack, self._starts[shorter]
        vn = _low_bit_masks(slack, n_limbs)
        last_diagonal = _low_bit_masks(slack + len_diff + 1, n_limbs) ^ _low_bit_masks(
            slack + len_diff, n_limbs
        )
        bands = np.stack([vn ^ FULL_LIMB, vn, last_diagonal])
        while True:
            similar[pairs[budget >= remaining]] = True
            active = np.flatnonzero((budget >= 0) & (budget < remaining))
            if len(active) < FEW_PAIRS:
                unresolved[pairs[active]] = True
                return similar, unresolved
            pairs, remaining, budget, rows, columns, bands = (
                arr.take(active, axis=-1)
                for arr in (pairs, remaining, budget, rows, columns, bands)
            )
            for chunk in _slices(len(pairs), CACHED_LIMBS // n_limbs):
                matches = self._tables[0].matches(rows[chunk], columns[chunk], n_limbs)
                for table in self._tables[1:n_digits]:
                    matches &= table.matches(rows[chunk], columns[chunk], n_limbs)
                costs = _advance(matches, *bands[..., chunk])
                budget[chunk] -= (costs & (remaining[chunk] > COLUMNS)).sum(
                    axis=0, dtype=np.int8
                )
            remaining = np.maximum(remaining - len(COLUMNS), 0)
            rows, columns = rows + len(COLUMNS), columns + len(COLUMNS)


class _DigitTable:
    """Lookup table for one digit of each character id, with a position bitmap per digit value."""

    def __init__(self, digits: np.ndarray) -> None:
        digits = np.pad(digits, (MARGIN, MARGIN + -len(digits) % 8))
        bitmaps = np.empty((digits.max() + 1, len(digits) // 8), np.uint8)
        for value, bitmap in enumerate(bitmaps):
            bitmap[:] = np.packbits(digits == value, bitorder="little")
        self._size = np.int64(len(digits))
        self._digits = _sliding_uint64(digits)
        self._places = _sliding_uint64(bitmaps)

    def matches(
        self, rows: np.ndarray, columns: np.ndarray, n_limbs: int
    ) -> np.ndarray:
        """Return bitmasks of the band rows that match each column's digit for one round.

        The result is indexed by (column, limb, pair).
        """
        values = self._digits[columns].view(np.uint8).reshape(-1, len(COLUMNS)).T
        offsets = np.multiply(values, self._size, order="C")
        offsets += rows
        offsets += COLUMNS
        masks = self._places[
            (offsets >> 3)[:, None] + LIMB_BITS // 8 * np.arange(n_limbs)[:, None]
        ]
        masks >>= (offsets & 7).view(np.uint64)[:, None]
        return masks


def _advance(
    matches: np.ndarray, vp: np.ndarray, vn: np.ndarray, last_diagonal: np.ndarray
) -> np.ndarray:
    """Advance the bands in place and return a (column, pair) mask of edits on the last diagonal."""
    for d0 in matches:
        total = (d0 & vp) + vp
        for limb in range(1, len(total)):
            total[limb] += total[limb - 1] >> LIMB_BITS
        d0 |= total ^ vp | vn
        d0 &= FULL_LIMB
        hp, d0_shifted = vn | ~(d0 | vp), d0 >> 1
        if len(d0) > 1:
            d0_shifted[:-1] |= (d0[1:] & 1) << LIMB_BITS - 1
        np.bitwise_and(d0_shifted, hp, out=vn)
        np.bitwise_and(d0 & vp | ~(d0_shifted | hp), FULL_LIMB, out=vp)
    return np.bitwise_or.reduce(matches & last_diagonal, axis=1) == 0


def _low_bit_masks(counts: np.ndarray, n_limbs: int) -> np.ndarray:
    """Return band masks with the lowest ``counts`` bits set, with one row per limb."""
    bits_per_limb = np.clip(
        counts - LIMB_BITS * np.arange(n_limbs)[:, None], 0, LIMB_BITS
    )
    return ((1 << bits_per_limb) - 1).view(np.uint64)


def _sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return a view of the overlapping uint64 words starting at each byte offset of ``data``."""
    return np.ndarray(data.size - 7, "<u8", data, strides=(1,))


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _slices(count: int, size: int) -> list[slice]:
    return [slice(start, start + size) for start in range(0, count, size)]
