"""Tests comparing correlations and PCA results with NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.ml import PipelineModel

from tests.odd_tables import track, write_tables
from tests.support import assert_rows_equal, run_sql, session_settings
from tunelode.models.features import transform_features
from tunelode.operators.correlation import correlation_matrix, high_pairs
from tunelode.plans.audio import (
    STANDARDIZED_FEATURES_SQL,
    pca_explained_variance,
    pca_projection,
)
from tunelode.plans.base import read_examples
from tunelode.session import create_small_dataframe


def standardized_examples(data_dir: str) -> np.ndarray:
    return np.array(
        run_sql(STANDARDIZED_FEATURES_SQL, data_dir)["features"].to_pylist()
    )


def test_merged_moments_are_numerically_stable_with_large_offsets(spark):
    matrix = np.random.default_rng(0).normal(size=(500, 4)) @ np.triu(np.ones((4, 4)))
    shifted = matrix * [1, 1e-12, 1e6, 1] + [0, 0, 0, 1e8]
    vectors = create_small_dataframe(
        spark, zip(shifted.tolist()), "features array<double>"
    ).repartition(5)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_allclose(
            correlation_matrix(vectors, 4), np.corrcoef(matrix.T), atol=1e-7
        )


def test_high_pairs_bounds_are_exclusive(spark):
    values = [0.7, 0.7 + 1e-12, 0.8, 1 - 1e-12, 1.0, -0.9, None]
    schema = "feature_a string, feature_b string, correlation double"
    pairs = create_small_dataframe(
        spark, [("a", "b", value) for value in values], schema
    )
    assert_rows_equal(high_pairs(pairs), [("a", "b", 0.8)])
    assert_rows_equal(
        high_pairs(pairs, absolute=True), [("a", "b", 0.8), ("a", "b", -0.9)]
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_explained_variance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    eigenvalues = np.linalg.eigvalsh(np.cov(standardized_examples(data_dir).T))[::-1]
    variance_ratios = eigenvalues / eigenvalues.sum()
    expected = zip(range(1, 61), variance_ratios, variance_ratios.cumsum(), strict=True)
    assert_rows_equal(pca_explained_variance(spark, data_dir), expected)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_projection(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    examples = standardized_examples(data_dir)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(examples.T))

    result = pca_projection(spark, data_dir, str(tmp_path)).toPandas()
    coordinates = result.filter(like="pc_").to_numpy()
    assert_allclose(coordinates.mean(axis=0), 0, atol=1e-9)
    assert_allclose(np.cov(coordinates.T), np.diag(eigenvalues[:-31:-1]), atol=1e-8)
    norms = np.linalg.norm(examples @ eigenvectors[:, -30:], axis=1)
    assert_allclose(np.sort(result.kept_length), np.sort(norms))

    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    transformed = transform_features(read_examples(spark, data_dir), loaded_model)
    assert_rows_equal(transformed.select("features"), zip(coordinates.tolist()))


def test_pca_returns_empty_result_for_single_example(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        audio_features=[(f"'{track(1)}'", *[1.0] * 60)],
        track_genres=[(track(1), "Folk")],
    )
    assert pca_explained_variance(spark, data_dir).isEmpty()
    assert pca_projection(spark, data_dir).isEmpty()
