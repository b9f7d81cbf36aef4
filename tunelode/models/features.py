"""Standardization and PCA for the ``features`` array column."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from tunelode.operators.correlation import correlation_matrix
from tunelode.session import create_small_dataframe

# Intermediate vector columns passed between pipeline stages.
RAW = "_raw"
SCALED = "_scaled"
PROJECTED = "_projected"

DEFAULT_PCA_COMPONENTS = 30
VARIANCE_RATIO_EPSILON = 1e-12


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Add a copy of ``features`` as the ML vector column that the pipeline reads."""
    return df.withColumn(RAW, array_to_vector("features"))


def build_scaler() -> Estimator:
    """Build a scaler to zero mean and unit sample standard deviation; constant features become 0."""
    return StandardScaler(inputCol=RAW, outputCol=SCALED, withMean=True, withStd=True)


def build_pca(num_components: int = DEFAULT_PCA_COMPONENTS) -> Estimator:
    """Build a PCA stage that projects the scaled features onto their top principal components."""
    return PCA(k=num_components, inputCol=SCALED, outputCol=PROJECTED)


def fit_scaler(df: DataFrame) -> PipelineModel:
    """Fit a scaling pipeline that can be saved or passed to ``transform_features``."""
    return Pipeline(stages=[build_scaler()]).fit(with_feature_vector(df))


def fit_pca(
    df: DataFrame, num_components: int = DEFAULT_PCA_COMPONENTS
) -> PipelineModel:
    """Fit a scaling and PCA pipeline. ``df`` must have at least two rows."""
    return Pipeline(stages=[build_scaler(), build_pca(num_components)]).fit(
        with_feature_vector(df)
    )


def transform_features(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Replace ``features`` with the model's output: scaled values or their PCA projection."""
    output = vector_to_array(model.stages[-1].getOutputCol())
    return (
        model.transform(with_feature_vector(df))
        .withColumn("features", output)
        .select(df.columns)
    )


def explained_variance(df: DataFrame, num_features: int) -> DataFrame:
    """Return ``(pc, variance_share, cumulative_share)`` for the standardized features.

    The result is empty if all features are constant. The covariance of standardized features
    equals their correlation, so no separate scaling pass is needed.
    """
    covariance = np.nan_to_num(correlation_matrix(df, num_features))
    variance_ratios = np.empty(0)
    if covariance.any():
        variance_ratios = np.linalg.eigvalsh(covariance)[::-1] / np.trace(covariance)
        variance_ratios[variance_ratios < VARIANCE_RATIO_EPSILON] = 0
    return create_small_dataframe(
        df.sparkSession,
        zip(
            range(1, len(variance_ratios) + 1),
            variance_ratios,
            np.cumsum(variance_ratios),
            strict=True,
        ),
        "pc int, variance_share double, cumulative_share double",
    )
