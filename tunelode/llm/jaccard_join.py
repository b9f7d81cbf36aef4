"""Near-duplicate document detection: a Jaccard self-join on word n-grams using MinHash LSH banding.

Text is lowercased and split on ASCII whitespace. Documents with identical n-gram sets are collapsed
into one node before the join. Nodes are candidates if they share a band hash, and are linked if the
similarity of their full sets reaches the threshold. A cluster (``class`` in column names) is a
connected component of linked documents.

A text with fewer than n words uses its whole word sequence as its only n-gram, so null, empty and
blank texts are duplicates of each other. Null ids sort last. Repeated rows are treated like any
other duplicates, and empty input gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelode.llm import linking
from tunelode.llm.batches import (
    batch_slices,
    binary_array,
    sizes_to_bounds,
    limit_batch_bytes,
    list_array,
    chunk_by_size,
    concat_ranges,
    run_bounds,
    text_slices,
)
from tunelode.llm.corpus import (
    DOCUMENT_KEY,
    IdFilter,
    doc_id,
    first_per_key,
    with_document_key,
    text_or_empty,
    join_texts,
)
from tunelode.llm.minhash import (
    Banding,
    to_sorted_sets,
    hash_shingles,
    compute_signatures,
)
from tunelode.llm.words import hash_sequences, hash_words, split_words
from tunelode.session import materialize

# N-grams shared by more than this fraction of a tile's pairs are counted by matrix multiplication.
DENSE_FRACTION = 1 / 500
DENSE_COLUMNS = 1024
SPARSE_PAIRS = 2**19


@dataclass(frozen=True)
class JoinSettings:
    """Join parameters. ``recall`` is the probability that a pair at ``threshold`` is a candidate."""

    ngram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    block_bytes: int = linking.BLOCK_BYTES


def jaccard_join(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Return ``(doc_id, class_id, class_size, n_links)`` for every row, ignoring other columns.

    ``class_id`` is the smallest id in the cluster. ``n_links`` counts the other rows that meet the
    similarity threshold with this row, including its exact duplicates.
    """
    sketches, clusters = _cluster_documents(docs, settings, count_links=True)
    return sketches.join(clusters, "digest", "left").select(
        "place.doc_id",
        F.coalesce("class_first.doc_id", "place.doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, preserving all columns."""
    sketches, clusters = _cluster_documents(docs, settings, count_links=False)
    is_first = (F.col("place") == F.col("class_first")).alias("is_first")
    cluster_members = materialize(
        sketches.join(clusters, "digest").select("place.*", is_first)
    )
    candidates, unique_docs = IdFilter(cluster_members).split(docs)
    document_key = F.struct(doc_id(), F.xxhash64(text_or_empty()).alias("variant"))
    duplicate_keys = cluster_members.filter(~F.col("is_first")).select(
        F.struct(*DOCUMENT_KEY).alias("document")
    )
    deduplicated = (
        first_per_key(candidates, document_key)
        .select(F.struct("*").alias("row"), document_key.alias("document"))
        .join(duplicate_keys.distinct(), "document", "left_anti")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted set of n-gram hashes as a ragged array. Sets are never empty."""
    words = split_words(pc.utf8_lower(texts))
    hashes = hash_words(words)
    ngrams, bounds = hash_shingles(hashes, words.bounds, n)
    word_counts = np.diff(words.bounds)
    is_short = word_counts < n
    short_text_words = hashes[
        concat_ranges(words.bounds[:-1][is_short], word_counts[is_short])
    ]
    short_text_hashes = hash_sequences(
        short_text_words, sizes_to_bounds(word_counts[is_short])
    )
    return to_sorted_sets(
        np.insert(ngrams, bounds[:-1][is_short], short_text_hashes),
        bounds + sizes_to_bounds(is_short),
    )


def _cluster_documents(
    docs: DataFrame, settings: JoinSettings, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Return every row's ``(digest, place)`` and the non-singleton clusters, keyed by digest."""
    limit_batch_bytes(docs.sparkSession)
    n = settings.ngram_words
    banding = Banding.for_recall(settings.threshold, settings.recall)

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches):
            ngrams, bounds = ngram_sets(batch["text"], n)
            digests = [
                xxhash.xxh3_128_digest(ngrams[a:b])
                for a, b in pairwise(bounds.tolist())
            ]
            keys = banding.keys(
                compute_signatures(ngrams, bounds, banding.permutations)
            )
            bands = list_array(
                keys.T.ravel().view(np.int64), np.arange(len(bounds)) * len(keys)
            )
            columns = {name: batch[name] for name in DOCUMENT_KEY}
            yield pa.record_batch({**columns, "digest": digests, "bands": bands})

    @F.arrow_udf("binary")
    def encode_ngram_sets(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [binary_array(*ngram_sets(chunk, n)) for chunk in text_slices(texts)]
        )

    sketches = materialize(
        with_document_key(docs)
        .mapInArrow(
            compute_sketches,
            "doc_id long, variant long, digest binary, bands array<long>",
        )
        .select("digest", "bands", linking.corpus_position().alias("place"))
    )
    nodes = linking.distinct_nodes(sketches, "bands")
    members = linking.shared_buckets(
        nodes.select(F.explode("bands").alias("bucket"), "node")
    )
    candidates = linking.candidate_nodes(nodes, members).select(
        "first.doc_id", "first.variant", "node", "copies", "home", "centrality"
    )
    texts = first_per_key(join_texts(materialize(candidates), docs), F.col("node"))
    linked = linking.link_candidates(
        texts.withColumn("payload", encode_ngram_sets("text")),
        members,
        linking.SimilarityMeasure(
            _is_similar, _jaccard_links, settings.threshold, _majority_ngrams
        ),
        count_links,
        settings.block_bytes,
    )
    return sketches, linking.summarize_clusters(nodes, linked)


def _is_similar(left: bytes, right: bytes, threshold: float) -> bool:
    merged = np.sort(np.frombuffer(left + right, np.uint64))
    overlap = np.count_nonzero(merged[1:] == merged[:-1])
    return overlap / (len(merged) - overlap) >= threshold


def _majority_ngrams(sets: Sequence[bytes]) -> bytes:
    """Return the n-grams in at least half of the sets, as a centroid for near-duplicates."""
    ngrams, counts = np.unique(
        np.frombuffer(b"".join(sets), np.uint64), return_counts=True
    )
    return ngrams[2 * counts >= len(sets)].tobytes()


def _jaccard_links(
    left: Sequence[bytes], right: Sequence[bytes], asked: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the ``asked`` pairs that meet the threshold, using shared n-gram postings."""
    left_ngrams, left_bounds, left_postings = _build_inverted_index(left)
    right_ngrams, right_bounds, right_postings = _build_inverted_index(right)
    _, left_indices, right_indices = np.intersect1d(
        left_ngrams, right_ngrams, True, return_indices=True
    )
    left_starts = left_bounds[left_indices]
    left_counts = np.diff(left_bounds)[left_indices]
    right_starts = right_bounds[right_indices]
    right_counts = np.diff(right_bounds)[right_indices]
    overlaps = np.zeros((len(left), len(right)))
    pair_counts = left_counts * right_counts
    is_dense = pair_counts > max(DENSE_FRACTION * overlaps.size, 4)

    dense = np.flatnonzero(is_dense)
    for start in range(0, len(dense), DENSE_COLUMNS):
        chunk = dense[start : start + DENSE_COLUMNS]
        left_matrix = _incidence_matrix(
            left_postings, left_starts[chunk], left_counts[chunk], len(left)
        )
        right_matrix = _incidence_matrix(
            right_postings, right_starts[chunk], right_counts[chunk], len(right)
        )
        overlaps += left_matrix @ right_matrix.T

    sparse = np.flatnonzero(~is_dense)
    for chunk in (
        sparse[span] for span in chunk_by_size(pair_counts[sparse], SPARSE_PAIRS)
    ):
        ngram_ids = np.repeat(chunk, left_counts[chunk])
        rows = left_postings[
            concat_ranges(left_starts[chunk], left_counts[chunk])
        ].repeat(right_counts[ngram_ids])
        columns = right_postings[
            concat_ranges(right_starts[ngram_ids], right_counts[ngram_ids])
        ]
        np.add.at(overlaps.reshape(-1), rows * len(right) + columns, 1.0)

    size_sums = np.bincount(left_postings)[:, None] + np.bincount(right_postings)
    return asked & (overlaps / (size_sums - overlaps) >= threshold)


def _build_inverted_index(
    sets: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, their posting list bounds, and the postings (set indices)."""
    ngrams = np.frombuffer(b"".join(sets), np.uint64)
    set_ids = np.repeat(
        np.arange(len(sets)), [len(encoded) // ngrams.itemsize for encoded in sets]
    )
    order = np.argsort(ngrams)
    bounds = run_bounds(ngrams[order])
    return ngrams[order[bounds[:-1]]], bounds, set_ids[order]


def _incidence_matrix(
    postings: np.ndarray, starts: np.ndarray, counts: np.ndarray, sets: int
) -> np.ndarray:
    matrix = np.zeros((sets, len(starts)), np.float32)
    matrix[
        postings[concat_ranges(starts, counts)],
        np.repeat(np.arange(len(starts)), counts),
    ] = 1
    return matrix
