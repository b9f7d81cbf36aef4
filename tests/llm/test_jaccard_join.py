"""Test the similarity join and connected components against an all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tests.llm.corpora import (
    component_labels,
    documents,
    replace_words,
    id_sort_key,
    edge_case_documents,
    generate_text,
    run_sql_on_documents,
    split_on_whitespace,
)
from tests.support import assert_rows_equal, sorted_rows
from tunelode.llm import queries
from tunelode.llm.components import connected_components
from tunelode.llm.jaccard_join import JoinSettings, drop_near_duplicates, jaccard_join
from tunelode.llm.minhash import Banding
from tunelode.session import create_small_dataframe

SMALL_BLOCKS = JoinSettings(block_bytes=20_000)


def brute_force_join(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Return the expected join rows and the documents retained after deduplication."""
    rows = sorted(rows, key=lambda row: id_sort_key(row[0]))
    tokenized = [split_on_whitespace((text or "").lower()) for _, text in rows]
    ngrams = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} for w in tokenized
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if 0.79 < len(ngrams[a]) / len(ngrams[b]) < 1.26
        and (overlap := len(ngrams[a] & ngrams[b]))
        / (len(ngrams[a]) + len(ngrams[b]) - overlap)
        >= 0.8
    ]
    labels = component_labels(len(rows), edges)
    endpoints = [node for edge in edges for node in edge]
    joined = [
        (row[0], rows[label][0], labels.count(label), endpoints.count(node))
        for node, (row, label) in enumerate(zip(rows, labels, strict=True))
    ]
    return joined, [rows[label] for label in set(labels)]


def near_duplicate_rows() -> list[tuple]:
    """Return edge cases, a large cluster and a chain of near duplicates, and partial overlaps."""
    rng = random.Random(3)
    base = generate_text("base", 200)
    chain = generate_text("chain", 150)
    texts = [
        replace_words(base, *rng.sample(range(200), rng.randrange(7)))
        for _ in range(90)
    ]
    texts += [replace_words(chain, *range(0, 14 * step, 7)) for step in range(10)]
    texts += [
        f"{generate_text('notice', 80)} {generate_text(seed, 30)}" for seed in range(25)
    ]
    return [*edge_case_documents(), *enumerate(texts, 100)]


@pytest.mark.parametrize(
    ("similarity", "recall"), [(0.8, 0.9999), (0.5, 0.95), (0.05, 0.999), (1, 0.9)]
)
def test_banding_meets_target_recall_with_minimum_bands(similarity, recall):
    bands, rows = Banding.for_recall(similarity, recall)
    band_miss_prob = 1 - similarity**rows
    assert band_miss_prob**bands <= 1 - recall < band_miss_prob ** (bands - 1)


@pytest.mark.usefixtures("no_broadcasts")
def test_clusters_and_edge_counts_are_exact_when_groups_span_many_tiles(spark):
    rows = near_duplicate_rows()
    assert_rows_equal(
        jaccard_join(documents(spark, rows), SMALL_BLOCKS), brute_force_join(rows)[0]
    )


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("a tile was verified")

    monkeypatch.setattr("tunelode.llm.jaccard_join._jaccard_links", fail_if_called)
    base = generate_text("base", 120)
    rows = [
        (n, replace_words(base, 4 + n % 110).replace("edit", f"own{n}"))
        for n in range(3000)
    ]
    assert_rows_equal(
        jaccard_join(documents(spark, rows)), [(n, 0, 3000, 2999) for n in range(3000)]
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rows = near_duplicate_rows()
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs, SMALL_BLOCKS)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows_equal(deduplicated.select("doc_id", "text"), brute_force_join(rows)[1])


def test_job_matches_brute_force(spark, sample_dir):
    rows = sorted_rows(
        run_sql_on_documents("SELECT doc_id, text FROM documents", sample_dir)
    )
    assert_rows_equal(
        queries.ngram_jaccard_join(spark, sample_dir), brute_force_join(rows)[0]
    )


def test_connected_components_spanning_many_tasks(spark):
    rng = random.Random(4)
    path = rng.sample(range(24), 24)
    star = [(59, node) for node in range(30, 59)]
    edges = [*zip(path, path[1:], strict=False), *star, (61, 60), (62, 62)]
    labels = component_labels(63, edges)
    actual = connected_components(
        create_small_dataframe(spark, edges, "node long, root long"), task_edges=20
    )
    assert_rows_equal(
        actual, [(node, root) for node, root in enumerate(labels) if node != root]
    )
