"""Tests comparing metrics with hand-computed values and Spark's built-in evaluators."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from tests.support import assert_rows_equal
from tunelode.operators.classification_metrics import (
    binary_metrics,
    multiclass_metrics,
    threshold_curve,
)
from tunelode.operators.ranking import (
    build_ranked_lists,
    top_with_ties,
    filter_valid_scores,
)
from tunelode.session import create_small_dataframe
from tunelode.sources.tables import SCHEMAS, read_table


def single_user_scores(spark, *rating_prediction_pairs):
    rows = [("u", f"s{i}", *pair) for i, pair in enumerate(rating_prediction_pairs)]
    return filter_valid_scores(
        create_small_dataframe(spark, rows, SCHEMAS["trial_scores"])
    )


def test_multiclass_metrics_match_spark_evaluator(spark):
    df = spark.range(200).selectExpr(
        "double(id % 4) AS label", "double(id * id % 5) prediction"
    )
    actual = multiclass_metrics(df, "label", "prediction").first()
    for column, metric in [
        ("accuracy", "accuracy"),
        ("weighted_precision", "weightedPrecision"),
        ("weighted_recall", "weightedRecall"),
    ]:
        evaluator = MulticlassClassificationEvaluator(metricName=metric)
        assert actual[column] == pytest.approx(evaluator.evaluate(df))


def test_precision_is_zero_for_class_with_no_predictions(spark):
    df = create_small_dataframe(
        spark, [(0, 0), (0, 0), (0, 0), (1, 0)], "label int, prediction int"
    )
    assert_rows_equal(binary_metrics(df), [(0, 0, 1, 3, 0.75, 0.5625, 0.75)])


def test_score_equal_to_threshold_is_classified_as_negative(spark):
    df = create_small_dataframe(
        spark, [(0, 0.0), (0, 0.6), (1, 0.5), (1, 1.0)], "label int, score double"
    )
    assert_rows_equal(
        threshold_curve(df, 2), [(0, 2, 1, 0, 2 / 3, 1), (0.5, 1, 1, 1, 0.5, 0.5)]
    )


def test_ties_share_rank_and_nan_is_excluded(spark):
    scored = single_user_scores(
        spark, (1, 3), (1, 2), (1, 2), (1, float("nan")), (1, 1)
    )
    assert_rows_equal(
        top_with_ties(scored, 2).select("prediction", "rank"), [(3, 1), (2, 2), (2, 2)]
    )
