"""Levenshtein similarity of two strings, optimized for likely near-duplicates.

Bit vectors follow the usual notation for Myers's algorithm: ``vp``/``vn`` and ``hp``/``hn`` mark
vertical and horizontal deltas of +1/-1, ``d0`` marks diagonal deltas of 0, and ``xv``/``xh`` are
the auxiliary vectors for the vertical and horizontal updates.
"""

from __future__ import annotations

import os
from itertools import product, repeat

import numpy as np

# The distance matrix is computed in strips of this many rows to bound memory for any input length.
STRIP_CHARACTERS = 2**15
# (left, right) word offsets to try when realigning after a mismatch, smallest total first.
SKIPS = sorted(product(range(5), repeat=2), key=sum)[1:]


def max_edit_distance(length: int | np.ndarray, threshold: float) -> float | np.ndarray:
    """Return the maximum distance allowed by ``threshold`` given the longer string's ``length``."""
    return ((1 - threshold) * length + 5e-7) // 1


def are_similar(left: str, right: str, threshold: float) -> bool:
    """Return whether the similarity ``1 - distance / longer length`` is at least ``threshold``.

    The distance is measured in code points. It is only computed exactly when the lower and upper
    bounds are inconclusive.
    """
    max_edits = max_edit_distance(max(len(left), len(right)), threshold)
    if abs(len(left) - len(right)) > max_edits:
        return False
    return (
        word_distance_upper_bound(left, right) <= max_edits
        or edit_distance(left, right) <= max_edits
    )


def word_distance_upper_bound(left: str, right: str) -> int:
    """Compute an upper bound on the edit distance in linear time by replacing whole words."""
    left_words = left.split(" ")
    right_words = right.split(" ")
    i = j = cost = 0
    while i < len(left_words) or j < len(right_words):
        if left_words[i : i + 1] == right_words[j : j + 1]:
            i, j = i + 1, j + 1
            continue
        for skip_i, skip_j in SKIPS:
            if (
                left_words[i + skip_i : i + skip_i + 2]
                == right_words[j + skip_j : j + skip_j + 2]
            ):
                break
        skipped = left_words[i : i + skip_i], right_words[j : j + skip_j]
        cost += max(len(words) + sum(map(len, words)) for words in skipped)
        i, j = i + skip_i, j + skip_j
    return cost


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance with Myers's bit-parallel algorithm."""
    for _ in ("beginning", "end"):
        prefix_len = len(os.path.commonprefix([left, right]))
        left = left[prefix_len:][::-1]
        right = right[prefix_len:][::-1]
    left, right = sorted((left, right), key=len, reverse=True)
    if len(left) <= STRIP_CHARACTERS:
        return _single_strip_distance(left, right)
    deltas = [1] * len(right)
    for start in range(0, len(left), STRIP_CHARACTERS):
        _advance_strip(left[start : start + STRIP_CHARACTERS], right, deltas)
    return len(left) + sum(deltas)


def _places(strip: str) -> dict[str, int]:
    """Map each character to a bitmask of its positions in ``strip``."""
    codes = np.frombuffer(strip.encode("utf-32-le"), "<u4")
    return {
        character: int.from_bytes(
            np.packbits(codes == ord(character), bitorder="little"), "little"
        )
        for character in set(strip)
    }


def _single_strip_distance(strip: str, text: str) -> int:
    """Compute the distance from the matrix's last column, with no deltas carried between strips."""
    vp = row_mask = (1 << len(strip)) - 1
    vn = 0
    for matches in map(_places(strip).get, text, repeat(0)):
        d0 = (((matches & vp) + vp) ^ vp) | matches | vn
        hp = (vn | (d0 | vp) ^ row_mask) << 1 | 1
        vn = hp & d0
        vp = ((vp & d0) << 1 | (hp | d0) ^ row_mask) & row_mask
    return len(text) + vp.bit_count() - (vn & row_mask).bit_count()


def _advance_strip(strip: str, text: str, deltas: list[int]) -> None:
    """Advance the horizontal ``deltas`` in place from the row above ``strip`` to its last row."""
    match_masks = _places(strip)
    last_row = len(strip) - 1
    vp = row_mask = (1 << len(strip)) - 1
    vn = 0
    for column, character in enumerate(text):
        matches = match_masks.get(character, 0)
        delta = deltas[column]
        xv = matches | vn
        matches |= delta < 0
        xh = (((matches & vp) + vp) ^ vp) | matches
        hp, hn = (vn | ~(xh | vp)) & row_mask, vp & xh
        deltas[column] = (hp >> last_row) - (hn >> last_row)
        hp = hp << 1 | (delta > 0)
        hn = hn << 1 | (delta < 0)
        vp, vn = (hn | ~(xv | hp)) & row_mask, hp & xv
