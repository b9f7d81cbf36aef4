"""Corpus jobs. Each applies one operator to a whole table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelode.llm.capture_index import add_capture_history
from tunelode.llm.corpus import read_corpus_table
from tunelode.llm.decontamination import find_leaks
from tunelode.llm.exact_dedup import mark_exact_duplicates, text_digest
from tunelode.llm.jaccard_join import jaccard_join
from tunelode.llm.language_id import fit_language_model, identify_languages
from tunelode.llm.line_dedup import dedup_lines
from tunelode.llm.packing import tokenize_into_pieces, pack_pieces
from tunelode.llm.secret_scan import (
    RULES,
    RandomnessModel,
    build_training_samples,
    scan_secrets,
)
from tunelode.llm.substring_dedup import dedup_substrings
from tunelode.llm.token_counts import count_tokens
from tunelode.llm.tokenizer import tokenizer_path
from tunelode.llm.warc import read_archives, write_archives
from tunelode.session import scratch_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 1024


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every passage of 50 or more words that also occurs in an earlier document."""
    deduped = dedup_substrings(read_corpus_table(spark, data_dir, "documents"))
    kept_sha256 = F.sha2("text", 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", kept_sha256)


SUBSTRING_DEDUP_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS MATERIALIZED (
    SELECT serial, doc_id, len(words) AS n_words, unnest(words) AS word,
        unnest(range(len(words))) AS place
    FROM split
), windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER (
        PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    )) AS content
    FROM placed
), judged AS (
    SELECT *, place + 50 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY content) AS repeats
    FROM windows
), kept AS (
    SELECT serial, place, word FROM judged
    QUALIFY bool_or(repeats) OVER (PARTITION BY serial ORDER BY place ROWS 49 PRECEDING) IS NOT TRUE
), joined AS (
    SELECT serial, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM kept GROUP BY serial
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN joined USING (serial)
"""


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language ID model on 80% of the documents and run it on all of them."""
    docs = read_corpus_table(spark, data_dir, "documents")
    # Rows with a null doc_id have no fold and are also excluded from training.
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    held_out = F.coalesce(fold == 0, F.lit(True))
    return identify_languages(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.array_join("mixture.lang", ",").alias("languages"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items have leaked into each document."""
    doc_leaks = find_leaks(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return doc_leaks.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.coalesce(F.array_max("leaks.containment"), F.lit(0.0)).alias("containment"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's position in the packed sequences and a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        docs, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences, approximately minimizing their number."""
    return packing_manifest(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates, ignoring whitespace, and report the copy to keep for each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mark_exact_duplicates(docs, [text_digest().alias("text_sha256")])


EXACT_DEDUP_SQL = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id,
    count(*) OVER (PARTITION BY text_sha256) AS group_size,
    row_number() OVER ranked = 1 AS kept, text_sha256
FROM hashed
WINDOW ranked AS (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id NULLS LAST)
"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate and near-duplicate lines, keeping the first occurrence."""
    return dedup_lines(read_corpus_table(spark, data_dir, "documents"))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count tokens per document and flag counts over 1,024. Uses an empty cache by default."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
        cache_dir or scratch_path(spark, "token-counts"),
    )
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate secret assignments, access keys, hexadecimal keys and other random strings."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scanned = scan_secrets(
        docs, RandomnessModel.fit(build_training_samples(docs)), whole_matches=True
    )
    rule_kinds = [rule.kind for rule in RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        F.sha2(format_spans(filter_spans(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in a new directory, read them back, and index the captures."""
    archive_dir = output_dir or scratch_path(spark, "warc")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return add_capture_history(read_archives(spark, archive_dir)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "capture_number",
        "n_captures",
    )
