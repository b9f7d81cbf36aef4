"""Vectorized word splitting and 64-bit word and n-gram hashing for batches of texts."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tunelode.llm.batches import (
    binary_array,
    sizes_to_bounds,
    list_array,
    concat_ranges,
    raw_bytes,
)

# The multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

SPACE = ord(" ")
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
LONG_WORD_BYTES = 32
PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

# Non-ASCII quotes, dashes and spaces, and their UTF-8 lead bytes.
UNICODE_PUNCTUATION_PATTERN = (
    r"[\x{A0}\x{A1}\x{AB}\x{BB}\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
)
UNICODE_PUNCTUATION_LEAD_BYTES = (b"\xc2", b"\xe2", b"\xe3")
# Scripts written without spaces, and the UTF-8 lead bytes of their common characters.
CJK_CHARACTER_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])"
CJK_LEAD_BYTES = tuple(bytes([lead]) for lead in range(0xE3, 0xEA))


class WordSpans(NamedTuple):
    """Byte offsets of the words in ``data``, a buffer of newline-terminated UTF-8 texts.

    Text ``i`` contains the words from ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace without normalizing them. Null texts have no words."""
    return _find_word_spans(*_to_newline_terminated_bytes(texts))


def fold_words(texts: pa.Array) -> WordSpans:
    """Split texts into lowercase words, treating punctuation as whitespace.

    Each Chinese or Japanese character counts as one word.
    """
    texts = pc.utf8_lower(texts)
    data, bounds = _to_newline_terminated_bytes(texts)
    content = data.tobytes()
    for pattern, lead_bytes, replacement in (
        (UNICODE_PUNCTUATION_PATTERN, UNICODE_PUNCTUATION_LEAD_BYTES, " "),
        (CJK_CHARACTER_PATTERN, CJK_LEAD_BYTES, r" \1 "),
    ):
        if any(lead in content for lead in lead_bytes):
            texts = pc.replace_substring_regex(texts, pattern, replacement)
            data, bounds = _to_newline_terminated_bytes(texts)
            content = data.tobytes()
    return _find_word_spans(
        np.frombuffer(content.translate(PUNCTUATION_TO_SPACE), np.uint8), bounds
    )


def take_words(words: WordSpans, indices: np.ndarray) -> pa.Array:
    """Return the words at ``indices`` as an Arrow string array."""
    offsets = np.append(np.column_stack([words.starts, words.ends]), len(words.data))
    return binary_array(words.data, offsets).view(pa.string()).take(2 * indices)


def join_words(words: WordSpans, indices: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Join the words selected by each row of the ragged array ``indices`` with single spaces."""
    return pc.binary_join(list_array(take_words(words, indices), bounds), " ")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def hash_words(words: WordSpans) -> np.ndarray:
    """Hash each word in full, in 8-byte chunks vectorized across all words."""
    data, starts, ends, _ = words
    sizes = ends - starts
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    first_chunks = windows[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    hashes = mix64(first_chunks + sizes.astype(np.uint64) * GOLDEN_GAMMA)
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, LONG_WORD_BYTES, 8):
        remaining_bytes = sizes[pending] - offset
        chunks = (
            windows[starts[pending] + offset]
            & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] + chunks)
        pending = pending[remaining_bytes > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] : ends[index]])
    return hashes


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the ``n`` words starting at each position, ignoring text boundaries."""
    window_size = 1
    while window_size < n:
        step = min(window_size, n - window_size)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        window_size += step
    return hashes


def ngram_starts(bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of the n-grams within each text as a ragged array."""
    counts = np.maximum(np.diff(bounds) - n + 1, 0)
    return concat_ranges(bounds[:-1], counts), sizes_to_bounds(counts)


def hash_sequences(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return one order-sensitive hash per row of a ragged array of hashes."""
    positions = concat_ranges(
        np.zeros(len(bounds) - 1, np.int64), np.diff(bounds)
    ).astype(np.uint64)
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(mix64(hashes + positions * GOLDEN_GAMMA))]
    )
    return np.diff(prefix_sums[bounds])


def _to_newline_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.string()).fill_null("")
    return raw_bytes(pc.binary_join_element_wise(texts, "", "\n"))


def _find_word_spans(data: np.ndarray, byte_bounds: np.ndarray) -> WordSpans:
    in_word = (data != SPACE) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t"))
    offsets = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = offsets[0::2].copy()
    ends = offsets[1::2].copy()
    return WordSpans(data, starts, ends, np.searchsorted(starts, byte_bounds))
