"""Test exact deduplication against Python and SQL reference implementations."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tests.llm.corpora import (
    assert_no_python_udfs,
    documents,
    id_sort_key,
    edge_case_documents,
    run_sql_on_documents,
    split_on_whitespace,
)
from tests.support import assert_rows_equal
from tunelode.llm import corpus, queries
from tunelode.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    split_duplicate_candidates,
)

ROWS = [
    *edge_case_documents(),
    (20, "a" * 80 + "b"),
    (21, "a" * 80 + "c"),
    (22, "ab c"),
    (23, "a bc"),
]


def group_duplicates(rows: list[tuple]) -> list[list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (-len(row[1] or ""), id_sort_key(row[0]))):
        groups["".join(split_on_whitespace(row[1]))].append(row)
    return list(groups.values())


@pytest.mark.parametrize(
    "filter_bits", [corpus.ID_FILTER_BITS, 8], ids=["roomy", "saturated"]
)
def test_marks_every_row_with_its_duplicate_group(spark, monkeypatch, filter_bits):
    monkeypatch.setattr(corpus, "ID_FILTER_BITS", filter_bits)
    expected = [
        (row[0], group[0][0], len(group), rank == 0)
        for group in group_duplicates(ROWS)
        for rank, row in enumerate(group)
    ]
    assert_rows_equal(mark_exact_duplicates(documents(spark, ROWS)), expected)


def test_drop_exact_duplicates_preserves_all_columns(spark):
    docs = documents(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert_no_python_udfs(deduplicated)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated.select("doc_id", "text"),
        [group[0] for group in group_duplicates(ROWS)],
    )


def test_only_rows_with_same_length_and_prefix_are_fully_hashed(spark):
    rows = [(1, "abcd1"), (2, "ab cd2"), (3, "xbcd1"), (4, "abcd12")]
    candidates, unique = split_duplicate_candidates(
        documents(spark, rows), prefix_characters=4
    )
    assert_rows_equal(candidates.select("doc_id"), [(1,), (2,)])
    assert_rows_equal(unique.select("doc_id"), [(3,), (4,)])


def test_job_matches_reference_sql(spark, sample_dir):
    result = queries.exact_dedup(spark, sample_dir)
    assert_no_python_udfs(result)
    assert_rows_equal(result, run_sql_on_documents(queries.EXACT_DEDUP_SQL, sample_dir))
