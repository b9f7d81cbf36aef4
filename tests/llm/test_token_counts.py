"""Test the encoder and the token count cache against the underlying tokenizer libraries."""

from __future__ import annotations

import json
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import documents, edge_case_documents, generate_text
from tests.support import assert_rows_equal, get_file_mtimes
from tunelode.llm import tokenizer
from tunelode.llm.token_counts import count_tokens
from tunelode.llm.tokenizer import Encoder, tokenizer_path

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000.,'!7aZséΣİж漢\u0301\x00\U0001f3b5",
    *("  ", " the", "'re", "<|endoftext|>", "<|startoftext|>", "<|end"),
]


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def encoder(name: str) -> Encoder:
    return Encoder(tokenizer_path(name))


def encode_texts(text_encoder: Encoder, texts: list[str]) -> list[list[int]]:
    token_ids, offsets = text_encoder.encode(pa.array(texts, pa.string()))
    return [token_ids[start:end].tolist() for start, end in pairwise(offsets)]


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(deadline=None, max_examples=300, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=8
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert encode_texts(encoder(name), texts) == [
        reference_token_ids(name, text) for text in texts
    ]


def test_full_word_cache_does_not_affect_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "MEMORY_BYTES", 3000)
    small_cache_encoder = Encoder(tokenizer_path(WORDS))
    for text in (
        "7q" * 200,
        generate_text(1, 50),
        generate_text(2, 50),
        generate_text(1, 50),
    ):
        assert encode_texts(small_cache_encoder, [text]) == [
            reference_token_ids(WORDS, text)
        ]


def test_other_tokenizers_fall_back_to_full_text_encoding(tmp_path):
    texts = ["a b\nc.  d", ""]
    sp_processor = SentencePieceProcessor(model_file=tokenizer_path(PIECES))
    assert encode_texts(encoder(PIECES), texts) == sp_processor.encode(texts)

    tokenizer_config = json.loads(Path(tokenizer_path(BYTES)).read_text())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(tokenizer_config))
    assert encode_texts(Encoder(str(path)), texts) == [
        reference_token_ids(str(path), text) for text in texts
    ]


def test_each_distinct_text_is_encoded_once_per_tokenizer(spark, tmp_path):
    def assert_token_counts(
        rows: list[tuple], name: str, cached_texts: set[str]
    ) -> None:
        counts_df = count_tokens(
            documents(spark, rows), tokenizer_path(name), str(tmp_path)
        )
        texts = [(doc_id, text or "") for doc_id, text in rows]
        expected = [
            (i, len(t.encode()), len(reference_token_ids(name, t)), t in cached_texts)
            for i, t in texts
        ]
        assert_rows_equal(counts_df, expected)

    rows = edge_case_documents()
    cached_texts = {text or "" for _, text in rows}
    assert_token_counts(rows, BYTES, set())
    assert_token_counts(
        [*rows, (5, "new"), (30, "new"), (31, "newer")], BYTES, cached_texts
    )
    assert spark.read.parquet(str(tmp_path)).count() == len(cached_texts) + 2

    mtimes_before = get_file_mtimes(tmp_path)
    assert_token_counts(rows, BYTES, cached_texts)
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert_token_counts(rows[:8], WORDS, set())
