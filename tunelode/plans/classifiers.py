"""Genre classification from audio features. Jobs return no rows if there are no examples."""

from __future__ import annotations

from functools import partial

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tunelode.functions.numbers import all_not_null
from tunelode.models.detectors import BinaryClassifier, forest, logistic, svm
from tunelode.models.features import DEFAULT_PCA_COMPONENTS
from tunelode.models.tagger import GenreTagger
from tunelode.models.tuning import select_best_penalty, cross_validate
from tunelode.operators.classification_metrics import (
    binary_metrics,
    class_metrics,
    multiclass_metrics,
    threshold_curve,
)
from tunelode.operators.examples import (
    binary_label,
    index_genres,
    get_unlabelled_vectors,
)
from tunelode.operators.joins import skew_aware_join
from tunelode.operators.splitting import (
    TRAIN,
    get_test_rows,
    split_tracks,
    get_train_rows,
)
from tunelode.plans.base import Output, job, read_examples, read_vectors
from tunelode.session import materialize, run_concurrently, create_small_dataframe
from tunelode.sources.tables import read_table

DETECTIONS_SCHEMA = "track_id string, genre string, label int, split string, score double, prediction int"
COMPARISON_SCHEMA = (
    "classifier string, examples bigint, train_rows bigint, tp bigint, fp bigint, tn bigint, "
    "fn bigint, accuracy double, weighted_precision double, weighted_recall double"
)
CLASSIFIED_SCHEMA = "track_id string, genre string, genre_index int, split string, predicted_genre string"
GENRE_PREDICTIONS_SCHEMA = "track_id string, predicted_genre string"
TUNING_SCHEMA = "penalty double, fold int, test_rows bigint, positives bigint, auc double, chosen boolean"


@job
def stratified_genre_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split tracks roughly 70/30 into training and test sets, stratified by genre."""
    genres = read_table(spark, data_dir, "track_genres")
    return split_tracks(genres.filter(all_not_null("track_id", "genre")))


@job
def logistic_electronic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each example's probability of being Electronic using logistic regression."""
    return _detect_electronic(spark, data_dir, output_dir, logistic())


@job
def electronic_threshold_curve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute test set precision and recall for logistic regression at 20 thresholds."""
    return threshold_curve(
        get_test_rows(logistic_electronic(spark, data_dir, output_dir))
    )


@job
def forest_electronic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect Electronic tracks with a random forest on unscaled features."""
    return _detect_electronic(spark, data_dir, output_dir, forest())


@job
def svm_electronic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect Electronic tracks with a linear SVM on scaled features."""
    return _detect_electronic(spark, data_dir, output_dir, svm())


@job
def svm_electronic_on_pca(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect Electronic tracks with a linear SVM on 30 principal components."""
    return _detect_electronic(
        spark, data_dir, output_dir, svm(components=DEFAULT_PCA_COMPONENTS)
    )


@job
def compare_electronic_classifiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and evaluate three Electronic classifiers on the same train/test split."""
    output = Output(spark, output_dir)
    examples = _split_examples(spark, data_dir)
    if examples.isEmpty():
        return create_small_dataframe(spark, [], COMPARISON_SCHEMA)
    train = get_train_rows(examples)
    test = get_test_rows(examples)
    pipelines = {"logistic": logistic(), "forest": forest(), "svm": svm()}

    def evaluate(pipeline: Pipeline) -> Row:
        return binary_metrics(BinaryClassifier.fit(pipeline, train).score(test)).first()

    *results, train_count = run_concurrently(
        spark,
        [
            *(partial(evaluate, pipeline) for pipeline in pipelines.values()),
            train.count,
        ],
    )
    rows, predicted_counts = [], {}
    for name, result in zip(pipelines, results, strict=True):
        counts = (result.tp, result.fp, result.tn, result.fn)
        metrics = (result.accuracy, result.weighted_precision, result.weighted_recall)
        rows.append((name, train_count + sum(counts), train_count, *counts, *metrics))
        predicted_counts[name] = {
            "electronic": result.tp + result.fp,
            "other": result.tn + result.fn,
        }
    output.report(test_tracks_per_predicted_class=predicted_counts)
    return create_small_dataframe(spark, rows, COMPARISON_SCHEMA)


@job
def tune_electronic_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the logistic regression penalty with 5-fold cross-validation and save the best model.

    The best model is refitted on all examples and saved to ``model``. Load it with
    ``BinaryClassifier.load`` to score tracks.
    """
    output = Output(spark, output_dir)
    examples = materialize(read_examples(spark, data_dir)).withColumn(
        "label", binary_label()
    )
    if not (trials := cross_validate(examples)):
        return create_small_dataframe(spark, [], TUNING_SCHEMA)
    best_penalty = select_best_penalty(trials)
    BinaryClassifier.fit(logistic(penalty=best_penalty), examples).save(
        output.path("model")
    )
    output.report(penalty=best_penalty)
    rows = [(*trial, trial.penalty == best_penalty) for trial in trials]
    return create_small_dataframe(spark, rows, TUNING_SCHEMA)


@job
def classify_genres_one_vs_rest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a one-vs-rest genre classifier, classify all examples and report test metrics."""
    output = Output(spark, output_dir)
    examples = _split_examples(spark, data_dir)
    if examples.isEmpty():
        return create_small_dataframe(spark, [], CLASSIFIED_SCHEMA)
    genre_counts = examples.groupBy("genre").agg(F.count("*").alias("examples"))
    tagger, genres = run_concurrently(
        spark,
        [
            lambda: GenreTagger.fit(get_train_rows(examples)),
            lambda: index_genres(genre_counts),
        ],
    )
    predictions = materialize(tagger.tag(examples).drop("features"))
    metrics = multiclass_metrics(
        get_test_rows(predictions), "genre", "predicted_genre"
    ).first()
    output.report(test=metrics.asDict())
    return skew_aware_join(predictions, genres, ["genre"], "left").select(
        "track_id", "genre", "genre_index", "split", "predicted_genre"
    )


@job
def genre_classifier_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute test set precision, recall and the most common misclassification per genre."""
    test = get_test_rows(classify_genres_one_vs_rest(spark, data_dir, output_dir))
    return class_metrics(test, "genre", "predicted_genre").withColumnRenamed(
        "class", "genre"
    )


@job
def tag_unlabelled_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all examples and predict genres for unlabelled tracks with complete features."""
    examples = materialize(read_examples(spark, data_dir))
    if examples.isEmpty():
        return create_small_dataframe(spark, [], GENRE_PREDICTIONS_SCHEMA)
    genres = read_table(spark, data_dir, "track_genres")
    unlabelled = get_unlabelled_vectors(read_vectors(spark, data_dir), genres)
    return GenreTagger.fit(examples).tag(unlabelled).drop("features")


def _split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and split the examples, using all for training if the training set would be empty."""
    examples = materialize(read_examples(spark, data_dir))
    split_df = split_tracks(examples.withColumn("label", binary_label()))
    return (
        split_df.withColumn("split", F.lit(TRAIN))
        if get_train_rows(split_df).isEmpty()
        else split_df
    )


def _detect_electronic(
    spark: SparkSession, data_dir: str, output_dir: str | None, pipeline: Pipeline
) -> DataFrame:
    """Fit ``pipeline`` on the training set only, score all examples and report test metrics."""
    output = Output(spark, output_dir)
    examples = _split_examples(spark, data_dir)
    if examples.isEmpty():
        return create_small_dataframe(spark, [], DETECTIONS_SCHEMA)
    scored = (
        BinaryClassifier.fit(pipeline, get_train_rows(examples))
        .score(examples)
        .drop("features")
    )
    output.report(test=binary_metrics(get_test_rows(scored)).first().asDict())
    return scored
