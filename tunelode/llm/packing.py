"""Packs tokenized documents into fixed-capacity sequences, splitting only those that don't fit.

Only the length histogram is collected to the driver. The packing plan built from it maps the n-th
piece of each length to a slot, so assigning a piece only requires its row number.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelode.llm.batches import (
    CachedBroadcast,
    batch_slices,
    binary_array,
    limit_batch_bytes,
    concat_ranges,
)
from tunelode.llm.corpus import doc_id, text_or_empty
from tunelode.llm.packing_plan import Layout, plan_sequences
from tunelode.llm.tokenizer import ENCODING_SLICE_BYTES, Encoder
from tunelode.operators.ordering import add_row_numbers
from tunelode.session import materialize, create_small_dataframe

SEQUENCE_CAPACITY = 2048
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
SLOT_SCHEMA = (
    "length long, first_position long, end_position long, "
    "first_sequence long, first_offset long, per_sequence long"
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_CAPACITY,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split into pieces of up to ``capacity``.

    Returns ``(doc_id, piece, start, length, ids)``, where ``ids`` holds little-endian uint32 token
    ids. Null or empty text yields one piece containing only ``eos_token_id``. Every row gets its
    own pieces, even if its id is null or duplicated. Other columns are ignored.
    """
    limit_batch_bytes(docs.sparkSession)
    encoder = CachedBroadcast(docs.sparkSession, Encoder(tokenizer_file))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches, ENCODING_SLICE_BYTES):
            token_ids, bounds = encoder.value.encode(batch["text"])
            token_ids = np.insert(token_ids, bounds[1:], eos_token_id)
            bounds = bounds + np.arange(len(bounds))
            piece_counts = -(-np.diff(bounds) // capacity)
            row_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            piece_bounds = np.append(
                bounds[row_indices] + piece_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_bounds),
                    "ids": binary_array(token_ids, piece_bounds),
                }
            )

    return docs.select(doc_id(), text_or_empty().alias("text")).mapInArrow(
        tokenize, PIECE_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Add ``sequence_id`` (consecutive from 0) and ``offset`` to ``tokenize_into_pieces`` rows.

    Pieces of equal length are assigned in ``doc_id`` and ``piece`` order. Other columns pass
    through, but existing ``sequence_id`` and ``offset`` columns are replaced. Empty input produces
    no sequences.
    """
    pieces = materialize(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("row"),
            "length",
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces don't have a length from 1 to {capacity}"
        )
    # Safe to broadcast: the plan has a few slots per length and layout, regardless of piece count.
    slots = _slot_rows(plan_sequences(histogram, capacity))
    slots = F.broadcast(create_small_dataframe(pieces.sparkSession, slots, SLOT_SCHEMA))
    numbered = add_row_numbers(
        pieces, ["row.doc_id", "row.piece", "serial"], within=["length"]
    )
    return (
        numbered.join(slots, "length")
        .filter("position >= first_position AND position < end_position")
        .selectExpr(
            "row.*",
            "first_sequence + (position - first_position) DIV per_sequence AS sequence_id",
            "first_offset + (position - first_position) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Build ``(sequence_id, ids, doc_ids, lengths)`` from packed pieces, which must have ``ids``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _slot_rows(layouts: list[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield ``SLOT_SCHEMA`` rows that map row number ranges of each piece length to layouts."""
    assigned, sequence_id = Counter(), 0
    for slots, repeats in layouts:
        offset = 0
        for length, count in slots:
            yield length, assigned[length], assigned[
                length
            ] + count * repeats, sequence_id, offset, count
            assigned[length] += count * repeats
            offset += count * length
        sequence_id += repeats
