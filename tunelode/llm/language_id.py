"""Language identification that models every document as a mixture of languages.

Each language is a distribution over the byte n-grams of words, which gives a per-language
likelihood for every word. Expectation-maximisation (EM) estimates the proportion of a document's
words in each language. Languages are added greedily, largest first, if they improve the
log-likelihood by more than a penalty, so a few names or shared words don't make it multilingual.

Prediction uses the full text and nothing else. Null texts and texts without letters get ``und`` with
score 0, as do all texts if the model has no languages. Ties go to the language that sorts first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelode.llm.batches import (
    SLICE_BYTES,
    CachedBroadcast,
    sizes_to_bounds,
    limit_batch_bytes,
    list_array,
    concat_ranges,
    raw_bytes,
    text_slices,
)
from tunelode.llm.corpus import doc_id, first_per_key, text_or_empty
from tunelode.llm.words import fold_words, take_words
from tunelode.operators.joins import broadcast_if_small
from tunelode.operators.ordering import top_rows_per_key
from tunelode.session import materialize

UNDETERMINED = "und"
LETTER = r"\p{L}"
MAX_TRAINING_DOCUMENTS = 5000
# Low enough to keep a short text that is half boilerplate in another language.
MIN_SCORE = 0.3

NGRAM_BYTES = (2, 3, 4)
FIBONACCI_MULTIPLIER = np.uint32(0x9E3779B1)
BUCKET_BITS = 18
# With many languages, each gets fewer hash buckets to bound the size of the broadcast model.
MODEL_CELL_BITS = 24
# Unseen n-grams are equally likely in all languages, so they provide no evidence for any.
SMOOTHING_WEIGHT = 0.05
# Any word may be a name or a loanword, so cap the per-word likelihood ratio at 1,000.
MIN_WORD_LIKELIHOOD = 1e-3

EM_STEPS = 8
# Log-likelihood penalty for each additional language, per word and per unit of log(words).
PENALTY_PER_WORD = 0.04
PENALTY_PER_LOG_WORD = 2.0

PREDICTION_TYPE = (
    "struct<lang_pred: string, score: double, "
    "mixture: array<struct<lang: string, proportion: double>>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log-probabilities, with one row per hash bucket and one column per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return a ``PREDICTION_TYPE`` struct for each text."""
        proportions = np.zeros((len(texts), len(self.languages)))
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, LETTER).fill_null(False)
        valid_rows = np.flatnonzero(has_letter)
        if self.languages and len(valid_rows):
            likelihoods, word_counts, coverage = self._word_likelihoods(
                texts.filter(has_letter)
            )
            all_allowed = np.ones((len(self.languages), len(word_counts)), bool)
            weights, full_loglik = estimate_mixtures(
                likelihoods, word_counts, all_allowed
            )
            proportions[valid_rows] = select_languages(
                likelihoods, word_counts, weights, full_loglik
            ).T
            top_languages = proportions[valid_rows].argmax(axis=1)
            scores[valid_rows] = (
                coverage * weights[top_languages, np.arange(len(valid_rows))]
            )
        rows, language_ids = np.nonzero(proportions)
        language_ids = language_ids[
            np.lexsort((-proportions[rows, language_ids], rows))
        ]
        bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
        labels = pa.array(self.languages, pa.string()).take(language_ids)
        top_labels = labels.take(pa.array(bounds[:-1], mask=np.diff(bounds) == 0))
        mixture_fields = [labels, proportions[rows, language_ids]]
        components = pa.StructArray.from_arrays(mixture_fields, ["lang", "proportion"])
        return pa.StructArray.from_arrays(
            [
                top_labels.fill_null(UNDETERMINED),
                scores.clip(0, 1),
                list_array(components, bounds),
            ],
            ["lang_pred", "score", "mixture"],
        )

    def _word_likelihoods(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute each word's likelihood relative to its likeliest language, one row per language.

        Also returns each text's word count and coverage: the fraction of its words that score above
        the uniform baseline in some language. Words with a digit are equally likely in all languages.
        """
        vocabulary, word_ids, bounds = _dictionary_encode_words(texts)
        buckets, ngram_bounds = _ngram_buckets(vocabulary, len(self.log_probabilities))
        ngram_loglik = sum(self.log_probabilities.take(row, axis=0) for row in buckets)
        # Each byte ends one n-gram of every length, so average to avoid overcounting evidence.
        word_loglik = np.add.reduceat(ngram_loglik, ngram_bounds[:-1]).T.copy() / len(
            NGRAM_BYTES
        )
        word_loglik[
            :, np.flatnonzero(pc.match_substring_regex(vocabulary, "[0-9]"))
        ] = 0
        max_loglik = word_loglik.max(axis=0)
        word_counts = np.diff(bounds)
        is_covered = max_loglik > -np.log(len(self.log_probabilities)) * np.diff(
            ngram_bounds
        )
        coverage = np.diff(sizes_to_bounds(is_covered[word_ids])[bounds]) / word_counts
        likelihood_ratios = np.exp(word_loglik - max_loglik).clip(MIN_WORD_LIKELIHOOD)
        return likelihood_ratios.take(word_ids, axis=1), word_counts, coverage


def fit_language_model(
    labelled: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> LanguageModel:
    """Train on the ``(text, lang)`` rows that have a label and at least one letter.

    Samples up to ``max_documents`` distinct texts per language by hash, so rare languages keep all
    of their texts.
    """
    limit_batch_bytes(labelled.sparkSession)
    valid_docs = labelled.filter(
        F.isnotnull("lang") & F.col("text").rlike(LETTER)
    ).select(F.col("lang").cast("string"), "text", F.xxhash64("text").alias("lot"))
    text_hashes = materialize(valid_docs.drop("text").distinct())
    cutoffs = materialize(_sample_cutoffs(text_hashes, max_documents))
    num_buckets = 2 ** max(
        min(BUCKET_BITS, MODEL_CELL_BITS - cutoffs.count().bit_length()), 1
    )
    sampled_docs = valid_docs.join(broadcast_if_small(cutoffs), "lang").filter(
        F.col("lot") <= F.col("cutoff")
    )
    training_docs = first_per_key(sampled_docs, F.struct("lang", "lot"))

    def count_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                counts = sum(
                    _count_ngrams(chunk, num_buckets) for chunk in text_slices(texts)
                )
                bucket_ids = np.flatnonzero(counts)
                labels = pa.repeat(language, len(bucket_ids))
                yield pa.record_batch(
                    {"lang": labels, "bucket": bucket_ids, "n": counts[bucket_ids]}
                )

    partial_counts = training_docs.select("lang", "text").mapInArrow(
        count_by_language, "lang string, bucket long, n double"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = totals["lang"].unique().sort()
    counts = np.zeros((num_buckets, len(languages)), np.float32)
    columns = pc.index_in(totals["lang"], languages).to_numpy()
    counts[totals["bucket"].to_numpy(), columns] = totals["n"].to_numpy()
    frequencies = counts / counts.sum(axis=0, dtype=float)
    smoothed = (1 - SMOOTHING_WEIGHT) * frequencies + SMOOTHING_WEIGHT / num_buckets
    return LanguageModel(
        tuple(languages.to_pylist()), np.log(smoothed, dtype=np.float32)
    )


def predict_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Return a ``(lang_pred, score, mixture)`` struct column for ``text``.

    ``mixture`` lists the selected languages with their proportions, largest first, and ``lang_pred``
    is the top one. ``score`` is its weight in the mixture over all languages, times the fraction of
    words the model covers. It is low for mixed-language texts and for unknown scripts.
    """
    limit_batch_bytes(spark)
    broadcast_model = CachedBroadcast(spark, model)
    slice_bytes = max(8 * SLICE_BYTES // max(len(model.languages), 4), 1)

    @F.arrow_udf(PREDICTION_TYPE)
    def identify(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_model.value.identify(chunk)
                for chunk in text_slices(texts, slice_bytes)
            ]
        )

    return identify(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score, mixture)`` per row, regardless of id or other columns."""
    prediction = predict_language(docs.sparkSession, model, text_or_empty())
    return docs.select(doc_id(), prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows whose top language scores at least ``min_score``, preserving all columns.

    A model with no languages cannot score texts, so it only drops those without letters.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(LETTER))
    return docs.filter(
        predict_language(docs.sparkSession, model, text_or_empty())["score"]
        >= min_score
    )


def estimate_mixtures(
    likelihoods: np.ndarray, word_counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM and return each document's ``allowed`` language proportions and log-likelihood.

    All matrices have one row per language. ``likelihoods`` has one column per word, and document
    ``i`` spans the next ``word_counts[i]`` columns.
    """
    starts = sizes_to_bounds(word_counts)[:-1]
    proportions = allowed / allowed.sum(axis=0)
    for _ in range(EM_STEPS):
        joint = np.repeat(proportions.astype(np.float32), word_counts, axis=1)
        joint *= likelihoods
        marginals = joint.sum(axis=0)
        joint /= marginals
        proportions = np.add.reduceat(joint, starts, axis=1) / word_counts
    return proportions, np.add.reduceat(np.log(marginals), starts)


def select_languages(
    likelihoods: np.ndarray,
    word_counts: np.ndarray,
    weights: np.ndarray,
    full_loglik: np.ndarray,
) -> np.ndarray:
    """Return language proportions after penalised forward selection by descending ``weights``.

    ``full_loglik`` is the log-likelihood with all languages. Once a document is within one penalty
    of it, no additional language can gain more than the penalty, so selection stops early.
    """
    ranked = np.argsort(-weights, axis=0, kind="stable")
    doc_indices = np.arange(len(word_counts))
    starts = sizes_to_bounds(word_counts)[:-1]
    penalty = PENALTY_PER_WORD * word_counts + PENALTY_PER_LOG_WORD * np.log1p(
        word_counts
    )
    mixtures = np.zeros_like(weights)
    mixtures[ranked[0], doc_indices] = 1
    top_likelihoods = likelihoods[
        np.repeat(ranked[0], word_counts), np.arange(word_counts.sum())
    ]
    loglik = np.add.reduceat(np.log(top_likelihoods), starts)
    for next_language in ranked[1:]:
        active = np.flatnonzero(full_loglik - loglik > penalty)
        if not len(active):
            break
        allowed = mixtures[:, active] > 0
        allowed[next_language[active], np.arange(len(active))] = True
        active_likelihoods = likelihoods.take(
            concat_ranges(starts[active], word_counts[active]), axis=1
        )
        proportions, trial_loglik = estimate_mixtures(
            active_likelihoods, word_counts[active], allowed
        )
        accepted = trial_loglik - loglik[active] > penalty[active]
        mixtures[:, active[accepted]], loglik[active[accepted]] = (
            proportions[:, accepted],
            trial_loglik[accepted],
        )
    return mixtures


def _sample_cutoffs(text_hashes: DataFrame, max_documents: int) -> DataFrame:
    """Return each language's sampling cutoff: the largest of its ``max_documents`` smallest hashes.

    Hashes are uniform, so an approximate prefilter on the language's count leaves few rows to rank.
    """
    counts = broadcast_if_small(materialize(text_hashes.groupBy("lang").count()))
    quantile = F.col("lot") / 2.0**64 + 0.5
    prefiltered = text_hashes.join(counts, "lang").filter(
        quantile * F.col("count") <= 2 * max_documents + 30
    )
    smallest_hashes = top_rows_per_key(prefiltered, "lang", ["lot"], max_documents)
    return smallest_hashes.groupBy("lang").agg(F.max("lot").alias("cutoff"))


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary and a ragged array of each text's word ids."""
    words = fold_words(texts)
    encoded = take_words(words, np.arange(len(words.starts))).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), words.bounds


def _ngram_buckets(
    vocabulary: pa.Array, num_buckets: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Hash the n-grams ending in each word or its trailing space, one ragged array per length."""
    data, bounds = raw_bytes(pc.binary_join_element_wise("   ", vocabulary, " ", ""))
    counts = np.diff(bounds) - 3
    windows = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))[
        concat_ranges(bounds[:-1], counts)
    ]
    hashes = (
        ((windows >> 8 * (4 - length)) * (2 * length + 1) + length)
        * FIBONACCI_MULTIPLIER
        for length in NGRAM_BYTES
    )
    return [
        values >> 33 - num_buckets.bit_length() for values in hashes
    ], sizes_to_bounds(counts)


def _count_ngrams(texts: pa.Array, num_buckets: int) -> np.ndarray:
    vocabulary, word_ids, _ = _dictionary_encode_words(texts)
    buckets, bounds = _ngram_buckets(vocabulary, num_buckets)
    weights = np.repeat(np.bincount(word_ids), np.diff(bounds))
    return sum(np.bincount(row, weights, num_buckets) for row in buckets)
