"""Jobs that evaluate external genre tagging services from their audited predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelode.operators.classification_metrics import (
    binary_metrics,
    class_metrics,
    confusion_matrix,
    multiclass_metrics,
    count_tracks_per_prediction,
)
from tunelode.operators.examples import binary_label
from tunelode.plans.base import job
from tunelode.sources.tables import read_table

TRUTH, PREDICTED = "true_genre", "predicted_genre"
PER_TAGGER = ("tagger",)

_CONFUSION_CELLS_CTE = """cells AS (
    SELECT tagger, true_genre, predicted_genre, count(*) AS row_count FROM genre_audits
    WHERE true_genre IS NOT NULL AND predicted_genre IS NOT NULL GROUP BY ALL
)"""


@job
def prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracks per tagger and predicted genre."""
    return count_tracks_per_prediction(
        _read_audits(spark, data_dir), PREDICTED, PER_TAGGER
    )


PREDICTION_COUNTS_SQL = """
SELECT tagger, predicted_genre, count(track_id) AS tracks
FROM genre_audits WHERE predicted_genre IS NOT NULL GROUP BY ALL
"""


@job
def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the genre confusion matrix for each tagger."""
    return confusion_matrix(_read_audits(spark, data_dir), TRUTH, PREDICTED, PER_TAGGER)


CONFUSION_COUNTS_SQL = f"""
WITH {_CONFUSION_CELLS_CTE}
SELECT *, row_count / sum(row_count) OVER (PARTITION BY tagger, true_genre) AS share_of_true
FROM cells
"""


@job
def electronic_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Electronic-vs-rest metrics per tagger, treating null genres as negatives."""
    labels = {"label": binary_label(TRUTH), "prediction": binary_label(PREDICTED)}
    return binary_metrics(_read_audits(spark, data_dir).withColumns(labels), PER_TAGGER)


ELECTRONIC_METRICS_SQL = """
WITH answers AS (
    SELECT tagger, true_genre IS NOT DISTINCT FROM 'Electronic' AS positive,
        predicted_genre IS NOT DISTINCT FROM 'Electronic' AS flagged
    FROM genre_audits
)
SELECT tagger,
    count(*) FILTER (positive AND flagged) AS tp,
    count(*) FILTER (NOT positive AND flagged) AS fp,
    count(*) FILTER (positive AND NOT flagged) AS fn,
    count(*) FILTER (NOT positive AND NOT flagged) AS tn,
    (tp + tn) / count(*) AS accuracy,
    ((tp + fn) * tp / greatest(tp + fp, 1) + (tn + fp) * tn / greatest(tn + fn, 1)) / count(*)
        AS weighted_precision,
    accuracy AS weighted_recall
FROM answers GROUP BY tagger
"""


@job
def per_genre_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and the most common misclassification per tagger and genre."""
    metrics = class_metrics(_read_audits(spark, data_dir), TRUTH, PREDICTED, PER_TAGGER)
    return metrics.withColumnsRenamed(
        {"class": "genre", "precision": "genre_precision", "recall": "genre_recall"}
    )


PER_GENRE_METRICS_SQL = f"""
WITH {_CONFUSION_CELLS_CTE}, as_truth AS (
    SELECT tagger, true_genre AS genre, sum(row_count) AS truths,
        sum(row_count) FILTER (true_genre = predicted_genre) AS hits,
        first(predicted_genre ORDER BY row_count DESC, predicted_genre)
            FILTER (true_genre <> predicted_genre) AS mistaken_for
    FROM cells GROUP BY ALL
), as_prediction AS (
    SELECT tagger, predicted_genre AS genre, sum(row_count) AS predictions FROM cells GROUP BY ALL
)
SELECT tagger, genre, coalesce(truths, 0)::BIGINT AS true_rows,
    coalesce(predictions, 0)::BIGINT AS predicted_rows, coalesce(hits, 0)::BIGINT AS correct,
    coalesce(hits / predictions, 0) AS genre_precision, coalesce(hits / truths, 0) AS genre_recall,
    mistaken_for
FROM as_truth FULL JOIN as_prediction USING (tagger, genre)
"""


@job
def genre_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute multiclass accuracy, weighted precision and weighted recall per tagger."""
    return multiclass_metrics(
        _read_audits(spark, data_dir), TRUTH, PREDICTED, PER_TAGGER
    )


GENRE_METRICS_SQL = f"""
SELECT tagger, sum(true_rows)::BIGINT AS row_count, sum(correct)::BIGINT AS correct,
    sum(correct) / sum(true_rows) AS accuracy,
    sum(true_rows * genre_precision) / sum(true_rows) AS weighted_precision,
    sum(true_rows * genre_recall) / sum(true_rows) AS weighted_recall
FROM ({PER_GENRE_METRICS_SQL}) GROUP BY tagger
"""


def _read_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "genre_audits")
