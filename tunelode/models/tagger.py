"""Multiclass genre classification using one-vs-rest linear support vector classifiers.

``pyspark.ml``'s ``OneVsRest`` scans the training data a dozen times or more for each genre. Here one
scan per iteration trains a whole block of genres and evaluates every step length of their line
searches. The driver holds only one block at a time, so its memory does not limit the number of
genres.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelode.functions.kernels import Moments, hinge_sums, to_matrix
from tunelode.operators.correlation import collect_moments
from tunelode.session import materialize, run_concurrently, create_small_dataframe
from tunelode.sources.tables import read_parquet

GENRES_PER_BLOCK = 512
STEP_LENGTHS = np.array([0, 1 / 64, 1 / 16, 1 / 4, 1 / 2, 1, 2, 4])

# The weights apply to unscaled features; the last element is the intercept.
CLASSIFIER_SCHEMA = "block int, genre string, weights array<double>"


@dataclass(frozen=True)
class GenreTagger:
    """One-vs-rest genre classifier, stored as one ``CLASSIFIER_SCHEMA`` row per genre."""

    classifiers: DataFrame

    @classmethod
    def fit(
        cls, examples: DataFrame, iterations: int = 5, penalty: float = 0.1
    ) -> GenreTagger:
        """Minimize the mean hinge loss plus an L2 ``penalty`` on the standardized ``features``.

        ``examples`` is read in every iteration, so materialize it first.
        """
        spark, examples = examples.sparkSession, examples.select("genre", "features")
        if not (first_row := examples.first()):
            raise ValueError("there are no examples to train on")
        genres_df, moments = run_concurrently(
            spark,
            [
                lambda: materialize(examples.select("genre").distinct()),
                lambda: collect_moments(examples, len(first_row.features)),
            ],
        )
        num_blocks = math.ceil(genres_df.count() / GENRES_PER_BLOCK)

        def fit_block(block_id: int) -> DataFrame:
            block_genres_df = genres_df.filter(
                F.pmod(F.hash("genre"), F.lit(num_blocks)) == block_id
            )
            genre_names = sorted(row.genre for row in block_genres_df.collect())
            weights = _fit_genre_weights(
                examples, genre_names, moments, iterations, penalty
            ).tolist()
            rows = [
                (block_id, *classifier)
                for classifier in zip(genre_names, weights, strict=True)
            ]
            return materialize(
                create_small_dataframe(spark, rows, CLASSIFIER_SCHEMA).coalesce(1)
            )

        return cls(reduce(DataFrame.union, map(fit_block, range(num_blocks))))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> GenreTagger:
        """Load the tagger saved at ``path``."""
        return cls(read_parquet(spark, [path], CLASSIFIER_SCHEMA))

    def save(self, path: str) -> None:
        """Write the classifiers as Parquet. ``path`` must not already exist."""
        self.classifiers.write.parquet(path)

    def tag(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_genre``, the genre whose classifier gives the largest margin."""
        tagged_df = df.withColumn("_best", self._best_of_block(0))
        for block_id in range(self.classifiers.agg(F.max("block")).first()[0]):
            best_prediction = F.greatest("_best", self._best_of_block(block_id + 1))
            tagged_df = materialize(tagged_df).withColumn("_best", best_prediction)
        return tagged_df.select(
            *df.columns, F.col("_best.genre").alias("predicted_genre")
        )

    def _best_of_block(self, block_id: int) -> Column:
        classifiers = (
            self.classifiers.filter(F.col("block") == block_id)
            .toArrow()
            .sort_by("genre")
        )
        genres = classifiers["genre"].combine_chunks()
        weights = to_matrix(classifiers["weights"])

        @F.arrow_udf("margin double, genre string")
        def predict_genre(features: pa.Array) -> pa.Array:
            margins = to_matrix(features) @ weights[:, :-1].T + weights[:, -1]
            # Round so that floating-point error in the matrix product can't break ties.
            margins = margins.round(9)
            predictions = [margins.max(axis=1), genres.take(margins.argmax(axis=1))]
            return pa.StructArray.from_arrays(predictions, ["margin", "genre"])

        return predict_genre("features")


def _fit_genre_weights(
    examples: DataFrame,
    genres: list[str],
    moments: Moments,
    iterations: int,
    penalty: float,
) -> np.ndarray:
    """Fit one weight vector per genre, in the original feature scale. Constant features get 0."""
    stddevs = np.sqrt(np.diag(moments.products) / max(moments.rows - 1, 1))
    scales = 1 / np.where(moments.low < moments.high, stddevs, np.inf)
    objective_fn = partial(
        _compute_loss_and_gradients, examples, genres, moments.mean, scales, penalty
    )
    scaled_weights = _minimize_lbfgs(
        objective_fn, np.zeros((len(genres), len(scales) + 1)), iterations
    )
    weights = scaled_weights[:, :-1] * scales
    return np.column_stack([weights, scaled_weights[:, -1] - weights @ moments.mean])


def _compute_loss_and_gradients(
    examples: DataFrame,
    genres: list[str],
    means: np.ndarray,
    scales: np.ndarray,
    penalty: float,
    trials: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute losses and gradients in one scan for candidate weights indexed by trial and genre."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((*trials.shape[:2], trials.shape[2] + 2))
        for batch in filter(len, batches):
            label_indices = pc.index_in(
                batch["genre"], pa.array(genres, pa.string())
            ).fill_null(-1)
            scaled_features = (to_matrix(batch["features"]) - means) * scales
            totals += hinge_sums(scaled_features, label_indices.to_numpy(), trials)
        yield pa.record_batch({"cell": np.arange(totals.size), "total": totals.ravel()})

    partial_sums_df = examples.mapInArrow(
        aggregate_partition, "cell long, total double"
    )
    cell_sums = (
        partial_sums_df.groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    totals = cell_sums["total"].to_numpy().reshape(*trials.shape[:2], -1)
    averages = totals[..., :-1] / totals[..., -1:]
    penalized_weights = trials.copy()
    penalized_weights[..., -1] = 0
    losses = averages[..., -1] + penalty / 2 * np.vecdot(
        penalized_weights, penalized_weights
    )
    return losses, averages[..., :-1] + penalty * penalized_weights


def _minimize_lbfgs(
    objective_fn: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    weights: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Run L-BFGS independently per row of ``weights``, with a line search over ``STEP_LENGTHS``."""
    (_, (gradients,)), history, row_indices = (
        objective_fn(weights[None]),
        [],
        np.arange(len(weights)),
    )
    for _ in range(iterations):
        trials = weights - STEP_LENGTHS[:, None, None] * _compute_lbfgs_directions(
            gradients, history
        )
        losses, trial_gradients = objective_fn(trials)
        best_idx = losses.argmin(axis=0), row_indices
        history.append(
            (trials[best_idx] - weights, trial_gradients[best_idx] - gradients)
        )
        weights = trials[best_idx]
        gradients = trial_gradients[best_idx]
    return weights


def _compute_lbfgs_directions(
    gradients: np.ndarray, history: list[tuple[np.ndarray, ...]]
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion over the history of weight and gradient deltas."""

    def safe_ratio(
        numerator: np.ndarray, denominator: np.ndarray, default: float = 0
    ) -> np.ndarray:
        quotients = np.full(len(numerator), default, float)
        return np.divide(numerator, denominator, quotients, where=denominator > 0)[
            :, None
        ]

    directions, alphas = gradients, []
    for weight_delta, grad_delta in reversed(history):
        alphas.append(
            safe_ratio(
                np.vecdot(weight_delta, directions), np.vecdot(weight_delta, grad_delta)
            )
        )
        directions = directions - alphas[-1] * grad_delta
    for weight_delta, grad_delta in history[-1:]:
        directions = directions * safe_ratio(
            np.vecdot(weight_delta, grad_delta),
            np.vecdot(grad_delta, grad_delta),
            default=1,
        )
    for weight_delta, grad_delta in history:
        correction = alphas.pop() - safe_ratio(
            np.vecdot(grad_delta, directions), np.vecdot(weight_delta, grad_delta)
        )
        directions = directions + correction * weight_delta
    return directions
