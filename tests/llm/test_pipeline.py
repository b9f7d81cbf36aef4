"""Test each corpus pipeline stage in sequence, and every job on empty input tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import documents, replace_words, generate_text
from tests.support import assert_rows_equal
from tunelode.llm import queries
from tunelode.session import create_small_dataframe

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
JOBS = [
    queries.substring_dedup,
    queries.language_id,
    queries.benchmark_decontamination,
    queries.ngram_jaccard_join,
    queries.sequence_packing,
    queries.exact_dedup,
    queries.line_dedup,
    queries.token_counts,
    queries.secret_scan,
    queries.warc_round_trip,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for table_name, schema in SCHEMAS.items():
        create_small_dataframe(spark, [], schema).write.parquet(
            f"{corpus_dir}/{table_name}.parquet"
        )
    return str(corpus_dir)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


def test_each_stage_filters_expected_documents(spark, tmp_path):
    text = generate_text("text", 200)
    benchmark_text = generate_text("item", 25)
    clean_rows = [
        (1, text),
        (2, generate_text("long", 9000)),
        (None, generate_text("anonymous", 40)),
        (3, "kakito"),
    ]
    rows_to_drop_by_stage = {
        "language_id": [(10, None), (11, ""), (12, "12 + 34"), (None, None)],
        "exact_dedup": [(20, text), (1, text), (0, text.replace(" ", "", 1))],
        "ngram_jaccard_join": [(30, replace_words(text, 50)), (None, text.upper())],
        "benchmark_decontamination": [
            (40, f"{generate_text(40, 900)} {benchmark_text} {generate_text(41, 30)}")
        ],
    }
    docs_df = documents(
        spark, sum(rows_to_drop_by_stage.values(), clean_rows)
    ).withColumns(
        {
            "lang": F.when(F.col("doc_id") != 3, "ka"),
            "source": F.lit(None).cast("string"),
        }
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = create_small_dataframe(
        spark, [(1, benchmark_text), (None, None)], SCHEMAS["benchmark"]
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")
    for stage_name, _ in corpus_pipeline.STAGES[:-1]:
        del rows_to_drop_by_stage[stage_name]
        stage_df = spark.read.parquet(f"{tmp_path}/stages/{stage_name}")
        assert stage_df.dtypes == docs_df.dtypes
        assert_rows_equal(
            stage_df.select("doc_id", "text"),
            sum(rows_to_drop_by_stage.values(), clean_rows),
        )
    assert_rows_equal(
        packed_df.filter("piece = 0").select("doc_id"), [row[:1] for row in clean_rows]
    )
