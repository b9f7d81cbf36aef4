"""Test substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import random
from itertools import groupby

import pytest

from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_text,
    run_sql_on_documents,
    split_on_whitespace,
)
from tests.support import assert_rows_equal
from tunelode.llm import queries
from tunelode.llm.substring_dedup import dedup_substrings


def brute_force_dedup(rows: list[tuple], window: int) -> list[tuple]:
    tokenized_docs = [
        (doc_id, tuple(split_on_whitespace(text))) for doc_id, text in rows
    ]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_by_ngram.setdefault(words[start : start + window], doc_id)
    results = []
    for doc_id, words in tokenized_docs:
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if (
                doc_id is not None
                and first_doc_by_ngram[words[start : start + window]] < doc_id
            ):
                removed_positions.update(range(start, start + window))
        runs = groupby(range(len(words)), removed_positions.__contains__)
        removed_runs = [list(run) for is_removed, run in runs if is_removed]
        deduped_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                deduped_text,
                [(r[0], r[-1] + 1) for r in removed_runs],
            )
        )
    return results


@pytest.mark.parametrize(
    "group_suffixes", [400_000, 40], ids=["short prefixes", "crowded nodes"]
)
def test_edge_cases_and_frequent_passage_match_brute_force(spark, group_suffixes):
    shared_words = generate_text("shared", 80).split()
    rows = edge_case_documents() + [
        (
            100 + n,
            " ".join(
                [
                    generate_text(n, n % 7),
                    *shared_words[n % 5 :][: 47 + n],
                    generate_text(-n, n % 3),
                ]
            ),
        )
        for n in range(30)
    ]
    result_df = dedup_substrings(documents(spark, rows), group_suffixes=group_suffixes)
    assert_rows_equal(result_df.collect(), brute_force_dedup(rows, 50))


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(("window", "group_suffixes"), [(1, 100), (7, 60), (12, 400)])
def test_overlapping_duplicates_match_brute_force(spark, window, group_suffixes):
    rng = random.Random(window)
    rows = [
        (rng.randrange(50), " ".join(rng.choices("aab", k=rng.randrange(70))))
        for _ in range(60)
    ]
    result_df = dedup_substrings(documents(spark, rows), window, group_suffixes)
    assert_rows_equal(result_df.collect(), brute_force_dedup(rows, window))


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_sql_on_documents(queries.SUBSTRING_DEDUP_SQL, sample_dir)
    assert_rows_equal(queries.substring_dedup(spark, sample_dir), expected)
