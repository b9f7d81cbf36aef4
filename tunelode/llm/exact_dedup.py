"""Exact deduplication by progressive refinement, using only built-in DataFrame functions.

Texts are duplicates if they are identical after removing all ASCII whitespace. Rows are grouped by
normalized text length, then by a prefix hash, and only the remaining duplicate candidates are read
again to compute the full SHA-256. Each duplicate group keeps the row with the most code points,
with ties broken by the smallest id.

Null text is treated as empty, and null ids sort last. Rows with the same id and text are
deduplicated to exactly one. Empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelode.llm.corpus import (
    IdFilter,
    doc_id,
    first_per_key,
    skew_aware_join,
    text_or_empty,
)
from tunelode.session import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
PREFIX_CHARACTERS = 64


def normalized_text() -> Column:
    """Return the ``text`` column with all ASCII whitespace removed."""
    text = text_or_empty()
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character))
    return text


def text_digest() -> Column:
    """Return the hex-encoded SHA-256 digest of the normalized text."""
    return F.sha2(normalized_text(), 256)


def mark_exact_duplicates(
    docs: DataFrame,
    extra_cols: Sequence[Column] = (),
    prefix_characters: int = PREFIX_CHARACTERS,
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept)`` for every row, followed by ``extra_cols``.

    ``extra_cols`` are named expressions over ``docs``. Other columns are ignored, and no text is
    shuffled.
    """
    candidates_df, unique_df = split_duplicate_candidates(docs, prefix_characters)
    extras = F.struct(*extra_cols).alias("extras")
    sort_key = F.struct(
        *_dedup_order(), F.monotonically_increasing_id().alias("serial")
    )
    hashed_df = materialize(
        candidates_df.select(
            doc_id(), text_digest().alias("digest"), sort_key.alias("claim"), extras
        )
    )
    groups_df = hashed_df.groupBy("digest").agg(
        F.min("claim").alias("best"), F.count("*").alias("group_size")
    )
    marked_candidates_df = skew_aware_join(hashed_df, groups_df, "digest").select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("claim.serial") == F.col("best.serial")).alias("kept"),
        "extras.*",
    )
    marked_unique_df = unique_df.select(
        doc_id(),
        doc_id().alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        *extra_cols,
    )
    return marked_candidates_df.union(marked_unique_df)


def drop_exact_duplicates(
    docs: DataFrame, prefix_characters: int = PREFIX_CHARACTERS
) -> DataFrame:
    """Drop exact duplicates, preserving all columns.

    Rows identified as unique by length or prefix are not shuffled.
    """
    candidates_df, unique_df = split_duplicate_candidates(docs, prefix_characters)
    return unique_df.union(first_per_key(candidates_df, text_digest(), _dedup_order()))


def split_duplicate_candidates(
    docs: DataFrame, prefix_characters: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into candidates that need a full hash and rows unique by length or prefix."""
    length = F.octet_length("text")
    fingerprints_df = docs.select(doc_id(), normalized_text().alias("text")).select(
        "doc_id",
        length.alias("length"),
        # Use a separate key so the prefix step does not reuse the skewed partitioning by length.
        F.xxhash64(length, F.substring("text", 1, prefix_characters)).alias("prefix"),
    )
    candidates_df = materialize(fingerprints_df)
    for key in ("length", "prefix"):
        duplicate_keys_df = (
            candidates_df.groupBy(key).count().filter(F.col("count") > 1)
        )
        candidates_df = skew_aware_join(
            candidates_df, duplicate_keys_df.select(key), key, "left_semi"
        )
    return IdFilter(candidates_df).split(docs)


def _dedup_order() -> list[Column]:
    return [
        (-F.length(text_or_empty())).alias("brevity"),
        F.isnull("doc_id").alias("anonymous"),
        doc_id(),
    ]
