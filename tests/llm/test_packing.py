"""Test sequence packing for token preservation, efficiency and an optimal least-squares fit."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import documents, edge_case_documents
from tests.support import assert_rows_equal
from tunelode.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from tunelode.llm.packing_plan import (
    enumerate_patterns,
    fit_layouts,
    fit_repeats,
    plan_sequences,
)
from tunelode.llm.queries import PACKING_TOKENIZER, sequence_packing
from tunelode.llm.tokenizer import tokenizer_path


@pytest.mark.parametrize("seed", range(4))
def test_least_squares_fit_is_optimal(seed):
    rng = np.random.default_rng(seed)
    patterns = enumerate_patterns(40)
    demand = np.append(0, rng.integers(0, 1000, 40) * (rng.random(40) < 0.7)).astype(
        float
    )
    pattern_matrix = np.array(
        [np.bincount(pattern, minlength=41)[1:] for pattern in patterns]
    )
    repeats = fit_repeats(patterns, demand)
    neg_gradient = pattern_matrix @ (demand[1:] - repeats @ pattern_matrix)
    assert repeats.min() >= 0
    assert neg_gradient.max() < 1e-4
    assert np.abs(neg_gradient[repeats > 0]).max() < 1e-4


@settings(deadline=None, max_examples=40, database=None)
@given(data=st.data(), capacity=st.sampled_from([1, 7, 64, 515, 1027]))
def test_plan_has_exactly_one_slot_per_piece(data, capacity):
    counts = st.integers(1, 9) | st.integers(1, 10**12)
    histogram = data.draw(
        st.dictionaries(st.integers(1, capacity), counts, max_size=12)
    )
    slot_counts = Counter()
    for slots, repeats in plan_sequences(histogram, capacity):
        assert repeats > 0
        assert sum(length * count for length, count in slots) <= capacity
        for length, count in slots:
            slot_counts[length] += count * repeats
    assert slot_counts == histogram


def test_fitted_patterns_pack_most_of_large_histogram_efficiently():
    lengths = (
        np.random.default_rng(0).lognormal(6.6, 1.0, 500_000).astype(int) % 2048 + 1
    )
    histogram = Counter(lengths.tolist())
    residuals = histogram.copy()
    fit_layouts(residuals, 2048)
    assert residuals.total() < 0.05 * len(lengths)
    num_sequences = sum(layout.repeats for layout in plan_sequences(histogram, 2048))
    assert num_sequences < 1.004 * lengths.sum() / 2048


def test_sequences_contain_exactly_the_document_pieces(spark):
    rows = edge_case_documents()
    path = tokenizer_path(PACKING_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), 256)):
            piece = ids[start : start + 256]
            expected.append((doc_id, piece_index, start, len(piece), piece.tobytes()))
    pieces = tokenize_into_pieces(documents(spark, rows), path, capacity=256)
    conflicting_columns = {
        name: F.lit("extra") for name in ("offset", "position", "row", "serial")
    }
    packed = pack_pieces(pieces.withColumns(conflicting_columns), capacity=256)
    assert_rows_equal(packed.select(pieces.columns), expected)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 4 * 256
    for row in packed.collect():
        assert sequences[row.sequence_id][4 * row.offset :][: 4 * row.length] == row.ids


def test_rejects_empty_and_oversized_pieces(spark):
    pieces = spark.range(3).selectExpr("id AS doc_id", "0 AS piece", "5 * id AS length")
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces, capacity=8)


def test_job_sequence_count_is_near_lower_bound(spark, sample_dir):
    packed = (
        sequence_packing(spark, sample_dir)
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    end_offsets = packed.groupby("sequence_id").length.cumsum()
    assert (end_offsets - packed.length == packed.offset).all()
    assert end_offsets.max() == 2048
    assert packed.sequence_id.nunique() <= 1.01 * math.ceil(packed.length.sum() / 2048)
