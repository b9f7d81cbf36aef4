"""Removes exact and near-duplicate lines across the corpus.

Each line is normalized to lowercase words without punctuation. Distinct normalized lines are
candidates if their SimHash fingerprints share a pigeonhole bucket or they share a ``gram_search``
bucket, and are linked if their edit similarity meets the threshold. Only the first occurrence in
each connected component is kept, ordered by ``doc_id`` and then by line number.

Lines are delimited by ``\\n``. Lines without words, such as blank lines or horizontal rules, are
always kept. Null text is treated as empty and has no lines, and null ids sort last. Rows with the
same id and text count as one document and get the same result. Empty input gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelode.llm import linking
from tunelode.llm.batches import (
    batch_slices,
    binary_array,
    limit_batch_bytes,
    parent_indices,
    text_slices,
)
from tunelode.llm.corpus import (
    DOCUMENT_KEY,
    IdFilter,
    materialize_and_free_shuffles,
    first_per_key,
    with_document_key,
    join_annotations,
    join_texts,
)
from tunelode.llm.edit_distance import max_edit_distance, are_similar
from tunelode.llm.gram_search import GramSearch
from tunelode.llm.line_links import connect_lines
from tunelode.llm.minhash import permutation_multipliers
from tunelode.llm.simhash import (
    FINGERPRINT_BYTES,
    ENTRIES_PER_GROUP,
    compute_fingerprints,
    pigeonhole_buckets,
)
from tunelode.llm.words import fold_words, hash_sequences, hash_words, join_words
from tunelode.session import materialize

MIN_SIMILARITY = 0.85
# Edit distance is expensive, so each side of a tile is limited to about 2,000 lines.
BLOCK_BYTES = 2**19
# N-gram size and maximum bitmap size for the filters that prune pairs before edit distance.
BOUND_GRAM, BOUND_BITS = 4, 2**18
BOUND_FACTORS = permutation_multipliers(BOUND_GRAM).astype(np.int64)
LOST_GRAM = re.compile(b"\0" + b"." * (BOUND_GRAM - 1))


def dedup_lines(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    entries_per_group: int = ENTRIES_PER_GROUP,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Deduplicate lines and return ``(doc_id, n_lines, n_removed, text)`` for every input row.

    Retained lines are unchanged, and other input columns are ignored. ``entries_per_group`` and
    ``block_bytes`` limit the work per task.
    """
    limit_batch_bytes(docs.sparkSession)
    search = GramSearch.for_similarity(min_similarity)
    texts = with_document_key(docs).select("text")
    sketches = texts.mapInArrow(
        partial(_sketch_lines, search), "hash binary, sketches binary"
    )
    ngram_members = search.buckets(
        sketches.withColumn("node", F.xxhash64("hash")), entries_per_group
    )
    occurrences = materialize_and_free_shuffles(
        with_document_key(docs)
        .mapInArrow(_digest_lines, "doc_id long, variant long, line int, digest binary")
        .select("digest", linking.corpus_position("line").alias("place"))
    )
    nodes = linking.distinct_nodes(occurrences).withColumn(
        "fingerprint", F.substring("digest", 1, FINGERPRINT_BYTES)
    )
    members = linking.shared_buckets(
        pigeonhole_buckets(nodes, entries_per_group).union(
            _resolve_member_nodes(ngram_members, nodes)
        )
    )
    # Most lines have no exact duplicate and no candidate match, so they skip the remaining shuffles.
    candidates, non_candidates = IdFilter(members, "node").split(nodes)
    possible_duplicates = materialize(
        candidates.union(non_candidates.filter(F.col("copies") > 1))
    )
    linked_nodes = connect_lines(
        _with_payloads(possible_duplicates.join(members, "node", "left_semi"), docs),
        members,
        linking.SimilarityMeasure(_is_similar, _spanning_links, min_similarity),
        block_bytes,
    ).withColumn("links", F.lit(None).cast("long"))
    removals = (
        _prefilter_occurrences(possible_duplicates, occurrences)
        .join(linking.summarize_clusters(possible_duplicates, linked_nodes), "digest")
        .filter(F.col("place") != F.col("class_first"))
        .groupBy("place.doc_id", "place.variant")
        .agg(F.collect_set("place.line").alias("removed"))
    )
    return _remove_marked_lines(
        join_annotations(docs, materialize_and_free_shuffles(removals))
    )


def _sketch_lines(
    search: GramSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the hash (the digest's suffix) and the sketches of each line that contains words."""
    for batch in batch_slices(batches):
        for lines in text_slices(pc.split_pattern(batch["text"], "\n").flatten()):
            words = fold_words(lines)
            if (has_words := np.diff(words.bounds) > 0).any():
                line_hashes = hash_sequences(hash_words(words), words.bounds)[has_words]
                normalized = join_words(
                    words, np.arange(len(words.starts)), words.bounds
                )
                hash_array = binary_array(line_hashes, np.arange(len(line_hashes) + 1))
                sketches = search.sketches(normalized.filter(has_words))
                yield pa.record_batch({"hash": hash_array, "sketches": sketches})


def _resolve_member_nodes(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Map bucket members keyed by line hash to node ids, returning ``(bucket, node)``."""
    members = members.withColumnRenamed("node", "key")
    join_key = F.xxhash64(F.substring("digest", FINGERPRINT_BYTES + 1, 8)).alias("key")
    filtered_nodes, _ = IdFilter(members, "key").split(nodes.select("node", join_key))
    return materialize(members.join(filtered_nodes, "key").select("bucket", "node"))


def _digest_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a digest for each line with words: its fingerprint, then its normalized text's hash."""
    for lines in batch_slices(map(_split_lines, batch_slices(batches))):
        words = fold_words(lines["text"])
        word_hashes = hash_words(words)
        has_words = np.diff(words.bounds) > 0
        line_hashes = hash_sequences(word_hashes, words.bounds)[has_words]
        digests = np.column_stack(
            [compute_fingerprints(words, word_hashes), line_hashes]
        )
        digest_array = binary_array(
            digests.ravel(), np.arange(len(digests) + 1) * digests.shape[1]
        )
        yield lines.drop_columns("text").filter(has_words).append_column(
            "digest", digest_array
        )


def _split_lines(batch: pa.RecordBatch) -> pa.RecordBatch:
    lines = pc.split_pattern(batch["text"], "\n")
    bounds = lines.offsets.to_numpy()
    row_indices = parent_indices(bounds)
    line_numbers = (np.arange(len(row_indices)) - bounds[row_indices]).astype(np.int32)
    key_columns = {name: batch[name].take(row_indices) for name in DOCUMENT_KEY}
    return pa.record_batch(
        {**key_columns, "line": line_numbers, "text": lines.flatten()}
    )


def _prefilter_occurrences(nodes: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return ``(digest, place)`` for every occurrence of ``nodes``, without a shuffle.

    The result may include a few false positives.
    """
    key = F.xxhash64("digest").alias("key")
    duplicate_filter = IdFilter(nodes.filter(F.col("copies") > 1).select(key), "key")
    duplicates, _ = duplicate_filter.split(occurrences.select("*", key))
    return duplicates.drop("key").union(
        nodes.filter(F.col("copies") == 1).select("digest", "first")
    )


def _with_payloads(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    """Return ``(node, payload)`` with the normalized text of each candidate's first occurrence."""

    @F.arrow_udf("binary")
    def normalize_lines(lines: pa.Array) -> pa.Array:
        folded = map(fold_words, text_slices(lines))
        joined = [
            join_words(words, np.arange(len(words.starts)), words.bounds)
            for words in folded
        ]
        return pa.concat_arrays(joined).cast(pa.binary())

    entry = F.struct("first.line", "node")
    entries_by_doc = candidates.groupBy("first.doc_id", "first.variant").agg(
        F.collect_list(entry).alias("entries")
    )
    candidate_docs = join_texts(materialize_and_free_shuffles(entries_by_doc), docs)
    # The outer lambda ensures the text is split once per document rather than once per entry.
    selected_lines = F.transform(
        F.array(F.split("text", "\n")),
        lambda lines: F.transform(
            "entries",
            lambda x: F.struct(x.alias("entry"), lines[x["line"]].alias("text")),
        ),
    )[0]
    # Deduplicate repeated documents on the selected lines, which are far smaller than the full text.
    lines = first_per_key(
        candidate_docs.select(F.inline_outer(selected_lines)), F.col("entry.node")
    )
    return lines.select("entry.*", normalize_lines("text").alias("payload"))


def _is_similar(left: bytes, right: bytes, threshold: float) -> bool:
    left_text = left.decode()
    right_text = right.decode()
    return _passes_ngram_filter(left_text, right_text, threshold) and are_similar(
        left_text, right_text, threshold
    )


def _passes_ngram_filter(left: str, right: str, threshold: float) -> bool:
    """Return whether a pair passes the positional n-gram filter.

    All similar pairs pass, and most others of up to several thousand characters are rejected.

    An unedited n-gram also appears in the other line, within the maximum shift the edits allow.
    Each non-overlapping n-gram without such a match therefore requires a separate edit.
    """
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) < BOUND_GRAM:
        return True
    max_edits = int(max_edit_distance(len(longer), threshold))
    length_diff = len(longer) - len(shorter)
    ngram_keys = _hash_ngrams(longer + shorter, 2**30) << 32
    ngram_keys |= np.arange(len(ngram_keys))
    long_keys = np.sort(ngram_keys[: len(longer) - BOUND_GRAM + 1])
    short_keys = np.sort(ngram_keys[len(longer) :]) - len(longer)
    # Any shift beyond the length difference must be reversed, so it costs twice the edits.
    slack = (max_edits - length_diff) // 2
    has_match = short_keys.searchsorted(
        long_keys - length_diff - slack
    ) < short_keys.searchsorted(long_keys + slack + 1)
    match_mask = np.ones(len(longer), bool)
    match_mask[long_keys & 2**32 - 1] = has_match
    return len(LOST_GRAM.findall(match_mask.tobytes())) <= max_edits


def _spanning_links(
    left: Sequence[bytes], right: Sequence[bytes], asked: np.ndarray, threshold: float
) -> np.ndarray:
    """Verify the pairs in ``asked``, skipping those that are already connected or can't be similar.

    Pruning relies on each edit changing the length by at most one and removing at most n n-grams.
    """
    line_ids = {payload: line_id for line_id, payload in enumerate({*left, *right})}
    lines = [payload.decode() for payload in line_ids]
    lengths = np.array([len(line) for line in lines])
    max_edits = max_edit_distance(lengths, threshold)
    num_bits = min(8 * int(lengths.max()), BOUND_BITS)
    get_bitmap = cache(lambda line_id: _ngram_bitmap(lines[line_id], num_bits))
    right_ids = np.array([line_ids[payload] for payload in right])
    roots = np.arange(len(line_ids))
    linked = np.zeros_like(asked)
    for row, payload in enumerate(left):
        left_id = line_ids[payload]
        edit_limits = np.maximum(max_edits[right_ids], max_edits[left_id])
        length_mask = np.abs(lengths[right_ids] - lengths[left_id]) <= edit_limits
        for col in np.flatnonzero(
            asked[row] & length_mask & (roots[right_ids] != roots[left_id])
        ):
            right_id = right_ids[col]
            if (
                roots[right_id] != roots[left_id]
                and (get_bitmap(left_id) ^ get_bitmap(right_id)).bit_count()
                <= 2 * BOUND_GRAM * edit_limits[col]
                and _passes_ngram_filter(lines[left_id], lines[right_id], threshold)
                and are_similar(lines[left_id], lines[right_id], threshold)
            ):
                linked[row, col] = True
                roots[roots == roots[right_id]] = roots[left_id]
    return linked


def _ngram_bitmap(line: str, num_bits: int) -> int:
    bitmap = np.zeros(num_bits, bool)
    bitmap[_hash_ngrams(line, num_bits)] = True
    return int.from_bytes(np.packbits(bitmap))


def _hash_ngrams(line: str, num_buckets: int) -> np.ndarray:
    """Hash each n-gram of the line into ``[0, num_buckets)``, preserving order."""
    code_points = np.frombuffer(line.encode("utf-32-le"), "<u4").astype(np.int64)
    if len(code_points) < BOUND_GRAM:
        return code_points[:0]
    return (np.correlate(code_points, BOUND_FACTORS) & 2**32 - 1) * num_buckets >> 32


def _remove_marked_lines(annotated_docs: DataFrame) -> DataFrame:
    """Drop the lines listed in ``removed``, splitting only the texts that have lines to remove."""
    split_docs = annotated_docs.select(
        "doc_id",
        F.when(F.isnull("removed"), F.col("text")).alias("untouched"),
        F.when(F.isnotnull("removed"), F.split("text", "\n")).alias("lines"),
        F.coalesce("removed", F.array()).alias("removed"),
    )
    retained_indices = F.array_except(F.transform("lines", lambda _, i: i), "removed")
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
    )
    n_bytes = F.octet_length("untouched")
    n_newlines = n_bytes - F.octet_length(F.replace("untouched", F.lit("\n")))
    n_lines = F.coalesce(n_newlines + (n_bytes > 0).cast("int"), F.size("lines"))
    return split_docs.select(
        "doc_id",
        n_lines.cast("long").alias("n_lines"),
        F.size("removed").cast("long").alias("n_removed"),
        F.coalesce("untouched", deduped_text).alias("text"),
    )
