"""Tuning of a binary classifier's penalty using k-fold cross-validation grouped by track."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelode.models.detectors import BinaryClassifier, logistic
from tunelode.operators.classification_metrics import area_under_roc
from tunelode.operators.joins import skew_aware_join
from tunelode.operators.ordering import add_row_numbers
from tunelode.session import materialize, run_concurrently

FOLDS = 5
PENALTIES = (0.001, 0.01, 0.1)


class FoldResult(NamedTuple):
    """Result for one penalty and fold. ``auc`` is None if the test or training set lacks a class."""

    penalty: float
    fold: int
    test_rows: int
    positives: int
    auc: float | None = None


def add_folds(examples: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Add a 1-based ``fold`` column, assigning tracks round-robin in ``track_id`` order."""
    tracks_df = add_row_numbers(examples.select("track_id").distinct(), ["track_id"])
    folds_df = tracks_df.select(
        "track_id", (F.col("position") % num_folds + 1).cast("int").alias("fold")
    )
    return skew_aware_join(examples, materialize(folds_df), ["track_id"], "left")


def cross_validate(
    examples: DataFrame, penalties: Sequence[float] = PENALTIES, num_folds: int = FOLDS
) -> list[FoldResult]:
    """Score each non-empty fold with a scaler and logistic regression fitted on the other folds."""
    examples = materialize(add_folds(examples, num_folds))
    fold_counts = sorted(
        examples.groupBy("fold").agg(F.count("*"), F.sum("label")).collect()
    )
    total_rows, total_positives = (
        sum(counts[column] for counts in fold_counts) for column in (1, 2)
    )
    trials = [
        FoldResult(penalty, *counts) for penalty in penalties for counts in fold_counts
    ]

    def fit_and_score(trial_index: int, trial: FoldResult) -> DataFrame:
        is_test = F.col("fold") == trial.fold
        classifier = BinaryClassifier.fit(
            logistic(penalty=trial.penalty), examples.filter(~is_test)
        )
        scored_df = classifier.score(examples.filter(is_test))
        return scored_df.select(F.lit(trial_index).alias("trial"), "label", "score")

    fit_jobs = [
        partial(fit_and_score, trial_index, trial)
        for trial_index, trial in enumerate(trials)
        if 0 < trial.positives < trial.test_rows
        and 0 < total_positives - trial.positives < total_rows - trial.test_rows
    ]
    if fit_jobs:
        scored_df = reduce(
            DataFrame.union, run_concurrently(examples.sparkSession, fit_jobs)
        )
        for trial_index, auc in area_under_roc(scored_df, "trial").collect():
            trials[trial_index] = trials[trial_index]._replace(auc=auc)
    return trials


def select_best_penalty(trials: Sequence[FoldResult]) -> float:
    """Return the penalty with the highest mean AUC; the smallest on ties or if no AUC is defined."""

    def mean_auc(penalty: float) -> float:
        return fmean(
            [t.auc for t in trials if t.penalty == penalty and t.auc is not None] or [0]
        )

    return max(sorted({trial.penalty for trial in trials}), key=mean_auc)
