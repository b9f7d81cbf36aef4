"""Encode text as token ids using a ``tokenizers`` or ``sentencepiece`` vocabulary file."""

from __future__ import annotations

import hashlib
import importlib
import importlib.metadata
import json
import os
import re
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tunelode.llm.batches import binary_array, sizes_to_bounds, raw_bytes, text_slices
from tunelode.llm.words import WordSpans, hash_words

ID = np.dtype("<u4")
FOLDER_VARIABLE = "TOKENIZER_DIR"
LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}

ENCODING_SLICE_BYTES = 2**20
# Per-worker memory budget for the word cache: about 700,000 typical words.
MEMORY_BYTES = 40 * 2**20
LIBRARY_CALL_BYTES = 2**13

# Tokenizer pipeline steps that never cross a word boundary.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
WORD_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
    *WORD_SPLITTERS,
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to vocabulary file ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ[FOLDER_VARIABLE], name)


class WordTokenCache:
    """Caches token ids per word until full. Frequent words appear early, so nothing is evicted."""

    def __init__(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        # Lookup index: sorted word hashes and their corresponding row numbers.
        self._hashes = np.zeros(0, np.uint64)
        self._rows = np.zeros(0, np.int32)

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return token ids for distinct ``words``, passing only cache misses to ``encode``."""
        data, bounds = raw_bytes(words)
        hashes = hash_words(WordSpans(data, bounds[:-1], bounds[1:], bounds))
        order = np.argsort(hashes)
        positions = self._hashes.searchsorted(hashes[order])
        rows = pa.array(self._rows).take(
            pa.array(positions, mask=positions == len(self._rows))
        )
        is_hit = pc.equal(self._words.take(rows), words.take(order)).fill_null(False)
        is_miss = ~is_hit.to_numpy(zero_copy_only=False)
        new_words = words.take(order[is_miss])
        new_ids = encode(new_words)
        ids = pc.replace_with_mask(self._ids.take(rows), pa.array(is_miss), new_ids)
        if self._words.nbytes + self._ids.nbytes + 12 * len(self._rows) < MEMORY_BYTES:
            new_rows = len(self._rows) + np.arange(len(new_words))
            self._rows = np.insert(self._rows, positions[is_miss], new_rows)
            self._hashes = np.insert(
                self._hashes, positions[is_miss], hashes[order[is_miss]]
            )
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return ids.take(np.argsort(order))


class Encoder:
    """Encodes whole texts as token ids, without adding special tokens, truncating or padding.

    The vocabulary file is read on the driver and serialized with the encoder. If the tokenizer
    handles words independently, each distinct word is encoded once, which is several times faster
    and produces the same ids.
    """

    def __init__(self, path: str) -> None:
        if Path(path).suffix not in LIBRARIES:
            raise ValueError(f"{path} should end in one of {', '.join(LIBRARIES)}")
        self._library = LIBRARIES[Path(path).suffix]
        self._file = Path(path).read_bytes()
        self._by_word = self._library == "tokenizers" and _supports_per_word_encoding(
            json.loads(self._file)
        )
        self._encode_texts = None
        self._memory = WordTokenCache()

    @property
    def version(self) -> str:
        """A digest of the vocabulary file and the tokenizer library's name and version."""
        library_version = (
            f"{self._library} {importlib.metadata.version(self._library)}\n"
        )
        return hashlib.sha256(library_version.encode() + self._file).hexdigest()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token ids as a ragged array. ``texts`` must not contain nulls."""
        if self._by_word:
            words, bounds = _split_at_word_boundaries(texts)
            indexed = words.dictionary_encode()
            ids = self._memory.ids_of(indexed.dictionary, self._ask_library).take(
                indexed.indices
            )
        else:
            ids = self._ask_library(texts)
            bounds = np.arange(len(texts) + 1)
        data, byte_bounds = raw_bytes(ids)
        return data.view(ID), byte_bounds[bounds] // ID.itemsize

    def _ask_library(self, texts: pa.Array) -> pa.Array:
        """Encode with the tokenizer library, packing each text's ids into one binary value."""
        self._encode_texts = self._encode_texts or self._load()
        ids, sizes = [np.zeros(0, ID)], []
        for batch in text_slices(texts, LIBRARY_CALL_BYTES):
            encoded = self._encode_texts(batch.to_pylist())
            sizes += map(len, encoded)
            ids.append(np.fromiter(chain.from_iterable(encoded), ID))
        return binary_array(
            np.concatenate(ids), sizes_to_bounds(np.array(sizes, np.int64))
        )

    def _load(self) -> Callable[[list[str]], list[list[int]]]:
        library = importlib.import_module(self._library)
        if self._library == "sentencepiece":
            processor = library.SentencePieceProcessor(model_proto=self._file)
            return lambda texts: processor.encode(texts, num_threads=1)
        # Default to a single thread, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = library.Tokenizer.from_buffer(self._file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly at unambiguous word ends: before a space, newline, period or comma."""
    data, text_bounds = raw_bytes(texts)
    second_last = data[:-2]
    last = data[1:-1]
    following = data[2:]
    # Visible ASCII characters and two-byte characters from U+00C0 up are never whitespace.
    is_non_space = (last > ord(" ")) & (last <= ord("~"))
    is_non_space |= (second_last >= 0xC3) & (second_last <= 0xDF)
    is_letter = (last >= ord("a")) & (last <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = is_non_space & (
        (following == ord(" ")) | (following == ord("\n"))
    )
    is_boundary[2:-1] |= is_letter & ((following == ord(".")) | (following == ord(",")))
    is_boundary[text_bounds] = True
    offsets = np.flatnonzero(is_boundary)
    return binary_array(data, offsets).view(pa.string()), np.searchsorted(
        offsets, text_bounds
    )


def _supports_per_word_encoding(config: dict) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the whole text."""
    steps = [
        *_get_stage_components(config["normalizer"]),
        *_get_stage_components(config["pre_tokenizer"]),
    ]

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    return (
        all(matches_any(step, WORD_LOCAL_STEPS) for step in steps)
        and any(
            matches_any(step, WORD_SPLITTERS)
            for step in _get_stage_components(config["pre_tokenizer"])[:1]
        )
        and not config["model"].get("dropout")
        and not any(
            re.search(r"[\s.,]", token["content"])
            or any(token[option] for option in ("lstrip", "rstrip", "single_word"))
            for token in config["added_tokens"]
        )
    )


def _get_stage_components(stage: dict | None) -> list[dict]:
    if stage is None:
        return []
    return stage.get("normalizers") or stage.get("pretokenizers") or [stage]
