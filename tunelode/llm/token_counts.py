"""Cached token counting, so that no text is encoded twice with the same tokenizer.

The cache is an append-only Parquet table of ``(digest, n_tokens)``, partitioned by the tokenizer's
version digest. Text is normalized only to its UTF-8 bytes, with null treated as empty; any further
normalization, such as trimming, could change a count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelode.llm.batches import CachedBroadcast, batch_slices, limit_batch_bytes
from tunelode.llm.corpus import (
    IdFilter,
    doc_id,
    first_per_key,
    skew_aware_join,
    text_or_empty,
)
from tunelode.llm.tokenizer import ENCODING_SLICE_BYTES, Encoder
from tunelode.session import materialize
from tunelode.sources.filesystem import exists
from tunelode.sources.tables import read_parquet

CACHE_SCHEMA = "digest binary, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_dir: str) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens, cached)`` per row and append new counts to the cache.

    ``cached`` is true if the count was cached before this call. Texts are never truncated, and null
    or empty texts have zero tokens. Null and duplicate ids are preserved, other columns are
    ignored, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    limit_batch_bytes(spark)
    encoder = Encoder(tokenizer_file)
    partition_dir = f"{cache_dir}/tokenizer={encoder.version}"
    n_bytes = F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    digests = materialize(docs.select(doc_id(), _digest().alias("digest"), n_bytes))
    digest_stats = materialize(
        digests.groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        .join(_read_cached_counts(spark, partition_dir), "digest", "left")
    )
    misses = _find_uncached_texts(docs, digests, digest_stats)
    new_counts = materialize(_encode_and_count(misses, CachedBroadcast(spark, encoder)))
    if not new_counts.isEmpty():
        new_counts.hint("rebalance").write.mode("append").parquet(partition_dir)
    hits = digest_stats.filter(F.isnotnull("n_tokens"))
    counts = hits.select("digest", "n_tokens", F.lit(True).alias("cached")).union(
        new_counts.withColumn("cached", F.lit(False))
    )
    return digests.join(counts, "digest").select(
        "doc_id", "n_bytes", "n_tokens", "cached"
    )


def _digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _read_cached_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read one count per digest, deduplicating entries appended by concurrent runs."""
    cached_counts = read_parquet(
        spark, [path] if exists(spark, path) else [], CACHE_SCHEMA
    )
    return cached_counts.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def _find_uncached_texts(
    docs: DataFrame, digests: DataFrame, digest_stats: DataFrame
) -> DataFrame:
    """Return one ``(digest, text)`` row per distinct text with no cached count.

    Most are new texts without duplicates, and are encoded without a shuffle. Only rows that may be
    cached or duplicated need to be joined against the cache misses.
    """
    is_miss = F.isnull("n_tokens")
    cached_or_duplicated = digest_stats.filter(~is_miss | (F.col("copies") > 1)).select(
        "digest"
    )
    candidate_filter = IdFilter(
        digests.join(cached_or_duplicated, "digest", "left_semi")
    )
    candidates, unique_uncached = candidate_filter.split(docs.select(doc_id(), "text"))
    misses, _ = candidate_filter.split(digest_stats.filter(is_miss))
    candidates, _ = IdFilter(misses).split(candidates)
    columns = (_digest().alias("digest"), text_or_empty().alias("text"))
    deduplicated = first_per_key(candidates.select(*columns), F.col("digest"))
    other_uncached = skew_aware_join(
        deduplicated, misses.select("digest"), "digest", "left_semi"
    )
    return unique_uncached.select(*columns).union(other_uncached)


def _encode_and_count(texts: DataFrame, encoder: CachedBroadcast) -> DataFrame:
    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches, ENCODING_SLICE_BYTES):
            _, bounds = encoder.value.encode(batch["text"])
            yield pa.record_batch(
                {"digest": batch["digest"], "n_tokens": np.diff(bounds)}
            )

    return texts.mapInArrow(count_partition_tokens, CACHE_SCHEMA)
