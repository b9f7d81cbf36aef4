"""Streaming inference on audio measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunelode.models.detectors import BinaryClassifier
from tunelode.operators.examples import assemble_features
from tunelode.streaming.runner import start_append_query, get_table_path

SCORES_SCHEMA = "instance_name string, complete boolean, score double, prediction int"


def score_measurements(
    measurements_df: DataFrame, classifier: BinaryClassifier | None
) -> DataFrame:
    """Return one row per measurement, with null ``score`` and ``prediction`` unless ``complete``.

    Without a classifier, both are 0 for complete rows, matching a model trained with no positives.
    """
    features_df = assemble_features(measurements_df)
    is_complete = F.col("complete")
    if classifier is None:
        scored_df = features_df.withColumns(
            {"score": F.lit(0.0), "prediction": F.lit(0)}
        )
    else:
        # The model rejects missing values. Zero-fill and discard those scores to avoid a second scan.
        zeros = F.array_repeat(F.lit(0.0), F.size("features"))
        features = F.when(is_complete, F.col("features")).otherwise(zeros)
        scored_df = classifier.score(features_df.withColumn("features", features))
    return scored_df.select(
        "instance_name",
        "complete",
        F.when(is_complete, F.col("score")).alias("score"),
        F.when(is_complete, F.col("prediction")).alias("prediction"),
    )


def start_scoring(
    measurements_df: DataFrame,
    model_path: str | None,
    job_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that scores measurements with the model at ``model_path`` and appends the results."""
    classifier = None if model_path is None else BinaryClassifier.load(model_path)
    return start_append_query(
        score_measurements(measurements_df, classifier), job_dir, trigger_interval
    )


def read_scores(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the scores written by ``start_scoring``."""
    return spark.read.schema(SCORES_SCHEMA).parquet(get_table_path(job_dir))
