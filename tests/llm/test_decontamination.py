"""Test the containment search against a brute-force comparison of all item-document pairs."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    documents,
    replace_words,
    id_sort_key,
    edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, get_physical_plan, sorted_rows
from tunelode.llm import queries
from tunelode.llm.decontamination import SearchSettings, drop_contaminated, find_leaks
from tunelode.session import create_small_dataframe

ITEM_SCHEMA = "item_id long, text string"
ITEM_SIZES = (5, 6, 12, 13, 40, 69, 300, 2000)
ITEMS = [(size, generate_text(("item", size), size, "or")) for size in ITEM_SIZES]
EDGE_CASE_ITEMS = [
    (1, None),
    (2, ""),
    (3, "two words"),
    (None, generate_text("common", 30)),
    ITEMS[2],
]


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def brute_force_leaks(rows: list[tuple], items: list[tuple]) -> list[list[tuple]]:
    item_ngrams = [
        (item_id, ngrams) for item_id, text in set(items) if (ngrams := shingles(text))
    ]
    item_ngrams.sort(key=lambda item: (item[0] is not None, id_sort_key(item[0])))
    containment_scores = (
        [
            (item_id, len(ngrams & doc_ngrams) / len(ngrams))
            for item_id, ngrams in item_ngrams
        ]
        for doc_ngrams in (shingles(text) for _, text in rows)
    )
    return [[leak for leak in leaks if leak[1] >= 0.8] for leaks in containment_scores]


def contaminated_rows() -> list[tuple]:
    texts = []
    for size, item in ITEMS:
        words = item.split()
        texts += [
            item,
            f"{generate_text(size, 5000 + size)} {item.upper().replace(' ', ', ')} {generate_text(-size, 900)}",
            f"{generate_text(size, 33)} {replace_words(item, size // 2)}",
            f"{' '.join(words[: size // 2])} {generate_text(size, 400)} {' '.join(words[size // 2 :])}",
            f"{' '.join(words[: size * 2 // 3])} {generate_text(size, 40)}",
        ]
    return [*edge_case_documents(), *enumerate(texts, 100)]


@pytest.mark.parametrize(
    "block_bytes", [2**26, 20_000], ids=["one block", "several blocks"]
)
def test_finds_leaks_across_item_and_document_sizes(spark, block_bytes):
    rows = contaminated_rows()
    settings = SearchSettings(block_bytes=block_bytes)
    expected = brute_force_leaks(rows, ITEMS + EDGE_CASE_ITEMS)
    docs = documents(spark, rows)
    benchmark = create_small_dataframe(spark, ITEMS + EDGE_CASE_ITEMS, ITEM_SCHEMA)
    actual = find_leaks(docs, benchmark, settings).collect()
    assert_rows_equal(
        actual, [(row[0], leaks) for row, leaks in zip(rows, expected, strict=True)]
    )

    clean_docs = drop_contaminated(docs, benchmark, settings)
    assert clean_docs.dtypes == docs.dtypes
    expected_clean = [
        row for row, leaks in zip(rows, expected, strict=True) if not leaks
    ]
    assert_rows_equal(clean_docs.select("doc_id", "text"), expected_clean)


@pytest.mark.parametrize(
    "items", [[], EDGE_CASE_ITEMS[:3]], ids=["no items", "no shingles"]
)
def test_benchmark_without_shingles_yields_no_leaks(spark, items):
    actual = find_leaks(
        documents(spark, [(1, "two words")]),
        create_small_dataframe(spark, items, ITEM_SCHEMA),
    )
    assert_rows_equal(actual, [(1, [])])


def test_job_matches_brute_force_without_shuffle(spark, sample_dir):
    rows = sorted_rows(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = brute_force_leaks(
        rows, sorted_rows(pq.read_table(f"{sample_dir}/benchmark.parquet"))
    )
    assert any(expected)
    expected_items = [
        ",".join(str(item_id) for item_id, _ in leaks) for leaks in expected
    ]
    result = queries.benchmark_decontamination(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result)
    doc_ids = [doc_id for doc_id, _ in rows]
    assert_rows_equal(
        result.select("doc_id", "items"), zip(doc_ids, expected_items, strict=True)
    )
