"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. The first four only filter rows and preserve all columns.
Null ids, labels and sources, duplicate rows, extra columns and empty input are all supported; see
each operator's documentation for how they are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelode.llm.corpus import read_corpus_table
from tunelode.llm.decontamination import drop_contaminated
from tunelode.llm.exact_dedup import drop_exact_duplicates
from tunelode.llm.jaccard_join import drop_near_duplicates
from tunelode.llm.language_id import fit_language_model, filter_by_language_score
from tunelode.llm.queries import packing_manifest
from tunelode.session import scratch_path
from tunelode.sources.tables import read_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit on the language labels; drop texts that are null or lack letters or a main language."""
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace; keep the longest, breaking ties by lowest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each cluster connected by 5-gram Jaccard similarity >= 0.8."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of the shingles of any ``benchmark`` item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and assign each of its pieces a position in a 2,048-token sequence."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_copies),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output.

    Each stage's output is written as Parquet to a new directory under ``output_dir`` (by default
    in the cluster's shared scratch directory) and read back as the next stage's input.
    """
    base_dir = output_dir or scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{base_dir}/{name}")
        docs = read_parquet(spark, [f"{base_dir}/{name}"], result.schema)
    return docs
