"""Tests that the recommender learns user preferences and its top-k search matches brute force."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import DataFrame
from tests.support import run_sql
from tunelode.functions.kernels import top_k_dot_products
from tunelode.plans.listening import POPULAR_SONGS_BASELINE_SQL
from tunelode.plans.ratings import UNSPLIT_RATINGS_SQL
from tunelode.sources.tables import read_table


@pytest.fixture(scope="module")
def ratings(learnable_dir) -> pd.DataFrame:
    return run_sql(UNSPLIT_RATINGS_SQL, learnable_dir).to_pandas()


def rmse(errors: pd.Series) -> float:
    return np.sqrt((errors**2).mean())


def random_vectors(count: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.normal(size=(count, 4)) * rng.uniform(0.1, 2, size=(count, 1))


def ridge_solution(song_factors: np.ndarray, ratings: np.ndarray) -> np.ndarray:
    return np.linalg.solve(
        song_factors.T @ song_factors + 0.1 * len(song_factors) * np.eye(10),
        song_factors.T @ ratings,
    )


def ranking_quality(scored: pd.DataFrame) -> np.ndarray:
    """Return pooled precision@5, pooled NDCG@10 and standard MAP@5."""
    ranks = scored.groupby("user_id").prediction.rank(method="min", ascending=False)
    precision = (scored[(ranks <= 5) & (scored.prediction >= 1.5)].rating >= 1.5).mean()
    ordered = scored.sort_values(
        ["prediction", "song_id", "rating"], ascending=[False, True, False]
    )
    dcg, idcg, average_precisions = 0, 0, []
    for _, user_ratings in ordered.groupby("user_id").rating:
        top_ratings, is_relevant = (
            user_ratings.to_numpy()[:10],
            user_ratings.to_numpy() >= 1.5,
        )
        discounts = 1 / np.log2(np.arange(len(top_ratings)) + 2)
        dcg = dcg + top_ratings @ discounts
        idcg = idcg + np.sort(top_ratings)[::-1] @ discounts
        precisions = [
            is_relevant[: index + 1].mean() for index in np.flatnonzero(is_relevant[:5])
        ]
        average_precisions.append(sum(precisions) / np.clip(is_relevant.sum(), 1, 5))
    return np.array([precision, dcg / idcg, np.mean(average_precisions)])


@pytest.mark.parametrize(
    ("items", "k"), [(1, 3), (5, 5), (3000, 1), (3000, 10), (3000, 300)]
)
def test_top_k_dot_products_match_brute_force(items, k):
    queries = random_vectors(1500, seed=1)
    vectors = random_vectors(items, seed=2)
    queries[0] = 0
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
    dot_products = queries @ vectors.T
    indices, scores = top_k_dot_products(queries, vectors, k)
    assert_allclose(scores, -np.sort(-dot_products, axis=1)[:, :k], atol=1e-12)
    assert_allclose(
        np.take_along_axis(dot_products, indices, axis=1), scores, atol=1e-12
    )
    assert all(len(set(row)) == len(row) for row in indices)
