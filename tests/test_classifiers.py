"""Tests that the genre classifiers are predictive and fitted on training data only."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.odd_tables import edge_case_tables, track, write_tables
from tests.support import (
    assert_rows_equal,
    get_file_mtimes,
    read_report,
    sorted_rows,
    run_sql,
)
from tunelode.models.detectors import BinaryClassifier, forest, logistic, svm
from tunelode.models.tagger import GenreTagger
from tunelode.operators import classification_metrics
from tunelode.plans.audio import (
    FEATURE_VECTORS_SQL,
    GENRE_INDEX_SQL,
    LABELLED_EXAMPLES_SQL,
)
from tunelode.plans.classifiers import (
    classify_genres_one_vs_rest,
    compare_electronic_classifiers,
    electronic_threshold_curve,
    forest_electronic,
    genre_classifier_report,
    logistic_electronic,
    svm_electronic,
    svm_electronic_on_pca,
    tag_unlabelled_tracks,
    tune_electronic_classifier,
)
from tunelode.plans.incremental import stream_score_tracks
from tunelode.session import create_small_dataframe


@pytest.fixture(scope="module")
def examples(learnable_dir) -> pd.DataFrame:
    return run_sql(LABELLED_EXAMPLES_SQL, learnable_dir).to_pandas()


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = (
        scores.rank()[labels == 1].sum() - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / (num_positives * (len(labels) - num_positives))


@pytest.mark.parametrize(
    ("job", "threshold", "least_area"),
    [
        (logistic_electronic, 0.3, 0.8),
        (forest_electronic, 0.5, 0.75),
        (svm_electronic, 0.3, 0.8),
        (svm_electronic_on_pca, 0.3, 0.75),
    ],
)
def test_electronic_classifier_meets_min_auc_and_reports_metrics(
    spark, learnable_dir, examples, tmp_path, job, threshold, least_area
):
    result = job(spark, learnable_dir, str(tmp_path)).toPandas()
    columns = ["track_id", "genre", "label"]
    assert_rows_equal(result[columns].to_numpy(), examples[columns].to_numpy())
    assert (result.prediction == (result.score > threshold)).all()
    assert result.groupby("track_id").split.nunique().max() == 1

    test_pdf = result[result.split == "test"]
    assert area_under_roc(test_pdf.label, test_pdf.score) >= least_area
    accuracy = (test_pdf.label == test_pdf.prediction).mean()
    precisions = (
        (test_pdf.label == test_pdf.prediction).groupby(test_pdf.prediction).mean()
    )
    metrics = read_report(tmp_path)["test"]
    assert metrics["accuracy"] == pytest.approx(accuracy)
    assert metrics["weighted_recall"] == pytest.approx(accuracy)
    weighted_precision = test_pdf.label.map(precisions).fillna(0).mean()
    assert metrics["weighted_precision"] == pytest.approx(weighted_precision)


def test_held_out_tracks_do_not_leak_into_training(spark, odd_dir, tmp_path):
    baseline_rows = svm_electronic_on_pca(spark, odd_dir).collect()
    train_rows = [row for row in baseline_rows if row.split == "train"]
    assert 0 < len(train_rows) < len(baseline_rows)
    train_track_ids = {row.track_id for row in train_rows}
    tables = edge_case_tables()
    tables["track_genres"] = [
        row for row in tables["track_genres"] if row[0] in train_track_ids
    ]
    assert_rows_equal(
        svm_electronic_on_pca(spark, write_tables(tmp_path, **tables)), train_rows, 1e-6
    )


def test_threshold_curve_matches_reported_confusion_counts(spark, odd_dir, tmp_path):
    curve = sorted_rows(electronic_threshold_curve(spark, odd_dir, str(tmp_path)))
    metrics = read_report(tmp_path)["test"]
    assert len(curve) == 20
    assert curve[6][:4] == (0.3, metrics["tp"], metrics["fp"], metrics["fn"])


def test_compared_classifiers_share_train_test_split(
    spark, learnable_dir, examples, tmp_path
):
    rows = compare_electronic_classifiers(spark, learnable_dir, str(tmp_path)).collect()
    predicted_counts = read_report(tmp_path)["test_tracks_per_predicted_class"]
    assert [row.classifier for row in rows] == ["logistic", "forest", "svm"]
    assert len({(row.train_rows, row.tp + row.fn) for row in rows}) == 1
    for row in rows:
        assert row.examples == len(examples)
        assert row.accuracy > 0.85
        assert row.classifier == "forest" or row.tp > 0.25 * (row.tp + row.fn)
        assert predicted_counts[row.classifier]["electronic"] == row.tp + row.fp


@pytest.mark.parametrize("recipe", [logistic, forest, svm])
def test_training_without_positives_predicts_only_negatives(spark, recipe):
    negatives = [([0.0, 1.0], 0), ([2.0, 1.0], 0)]
    df = create_small_dataframe(spark, negatives, "features array<double>, label int")
    assert sorted_rows(
        BinaryClassifier.fit(recipe(), df).score(df).select("prediction")
    ) == [(0,), (0,)]


def test_genre_classifier_beats_majority_class_baseline(
    spark, learnable_dir, examples, tmp_path
):
    result = classify_genres_one_vs_rest(spark, learnable_dir, str(tmp_path)).toPandas()
    indexed_examples = examples.merge(
        run_sql(GENRE_INDEX_SQL, learnable_dir).to_pandas()
    )
    columns = ["track_id", "genre", "genre_index"]
    assert_rows_equal(result[columns].to_numpy(), indexed_examples[columns].to_numpy())
    assert set(result.predicted_genre) <= set(result[result.split == "train"].genre)

    test_pdf = result[result.split == "test"]
    num_correct = (test_pdf.genre == test_pdf.predicted_genre).sum()
    assert num_correct > test_pdf.genre.value_counts().max()
    assert read_report(tmp_path)["test"]["correct"] == num_correct


def test_per_genre_counts_sum_to_overall_totals(spark, odd_dir, tmp_path):
    genre_metrics = genre_classifier_report(spark, odd_dir, str(tmp_path)).toPandas()
    totals = read_report(tmp_path)["test"]
    assert (
        genre_metrics.true_rows.sum()
        == genre_metrics.predicted_rows.sum()
        == totals["row_count"]
        > 0
    )
    assert genre_metrics.correct.sum() == totals["correct"]


def test_minority_genre_predictions_overlap_with_nearest_centroid(
    spark, learnable_dir, examples
):
    predictions = tag_unlabelled_tracks(spark, learnable_dir).toPandas()
    vectors = run_sql(FEATURE_VECTORS_SQL, learnable_dir).to_pandas()
    predictions = predictions.merge(vectors.drop_duplicates("track_id", keep=False))
    minority_pdf = predictions[predictions.predicted_genre != examples.genre.mode()[0]]

    features = pd.DataFrame(np.stack(examples.features))
    centroids = features.groupby(examples.genre).mean()
    scaled_diffs = (
        np.stack(minority_pdf.features)[:, None] - centroids.to_numpy()
    ) / features.std().to_numpy()
    nearest_genres = centroids.index[
        np.linalg.norm(scaled_diffs, axis=2).argmin(axis=1)
    ]
    assert predictions.predicted_genre.nunique() >= 3
    assert (minority_pdf.predicted_genre == nearest_genres).mean() >= 0.25


@pytest.mark.usefixtures("no_broadcasts")
def test_tags_exactly_the_unlabelled_tracks_with_non_null_ids(spark, odd_dir):
    labelled_ids = {
        track_id
        for track_id, genre in edge_case_tables()["track_genres"]
        if genre is not None
    }
    track_ids = run_sql(FEATURE_VECTORS_SQL, odd_dir)["track_id"].to_pylist()
    expected = [
        track_id
        for track_id in track_ids
        if track_id is not None and track_id not in labelled_ids
    ]
    assert track(52) in expected
    assert_rows_equal(
        tag_unlabelled_tracks(spark, odd_dir).dropna().select("track_id"), zip(expected)
    )


def test_tagger_save_load_round_trip_preserves_genres(spark, tmp_path):
    centroids = {"a,b": [9.0, 0.0], "é": [0.0, 9.0], "": [-9.0, -9.0]}
    df = create_small_dataframe(
        spark, [*centroids.items()] * 3, "genre string, features array<double>"
    )
    GenreTagger.fit(df).save(str(tmp_path / "tagger"))
    tagged_df = GenreTagger.load(spark, str(tmp_path / "tagger")).tag(df)
    assert all(row.predicted_genre == row.genre for row in tagged_df.collect())


def test_tagger_predicts_common_genres_despite_many_rare_labels(spark):
    rng = np.random.default_rng(0)
    centroids = {"left": [-5.0, 0.0], "right": [5.0, 0.0]}
    rows = [*centroids.items()] * 1500 + [
        (f"typo {n}", rng.normal(size=2)) for n in range(1100)
    ]
    examples = create_small_dataframe(
        spark, rows, "genre string, features array<double>"
    )
    tagger = GenreTagger.fit(examples)
    assert tagger.classifiers.count() == 1102
    tagged_pdf = tagger.tag(examples).toPandas()
    common_pdf = tagged_pdf[tagged_pdf.genre.isin(centroids)]
    assert (common_pdf.predicted_genre == common_pdf.genre).all()
    assert tagged_pdf.predicted_genre.isin(tagged_pdf.genre).all()


def test_single_example_is_used_for_training_even_if_assigned_to_test(
    spark, odd_dir, tmp_path
):
    held_out_id = (
        logistic_electronic(spark, odd_dir).where("split = 'test'").first().track_id
    )
    data_dir = write_tables(
        tmp_path,
        audio_features=[(f"'{held_out_id}", *[1.0] * 60)],
        track_genres=[(held_out_id, "Pop")],
    )
    classified_df = classify_genres_one_vs_rest(spark, data_dir)
    assert_rows_equal(classified_df, [(held_out_id, "Pop", 0, "train", "Pop")])
    assert_rows_equal(
        logistic_electronic(spark, data_dir), [(held_out_id, "Pop", 0, "train", 0.0, 0)]
    )
    expected_tuning_rows = [
        (penalty, 1, 1, 0, None, penalty == 0.001) for penalty in (0.001, 0.01, 0.1)
    ]
    assert_rows_equal(tune_electronic_classifier(spark, data_dir), expected_tuning_rows)


def test_auc_counts_tied_scores_as_half(spark):
    rows = [(1, 1, 0.9), (1, 1, 0.5), (1, 0, 0.5), (1, 0, 0.1), (2, 1, 0.5)]
    scored_df = create_small_dataframe(
        spark, rows, "trial int, label int, score double"
    )
    assert_rows_equal(
        classification_metrics.area_under_roc(scored_df, "trial"),
        [(1, 3.5 / 4), (2, None)],
    )


def test_tuning_assigns_folds_round_robin_and_saves_best_model(
    spark, sample_dir, tmp_path
):
    examples = run_sql(LABELLED_EXAMPLES_SQL, sample_dir).to_pandas()
    folds = examples.label.groupby((examples.track_id.rank(method="dense") - 1) % 5 + 1)
    result = tune_electronic_classifier(spark, sample_dir, str(tmp_path)).toPandas()
    fold_counts = [(fold, len(labels), labels.sum()) for fold, labels in folds]
    assert_rows_equal(
        result[["fold", "test_rows", "positives"]].to_numpy(), fold_counts * 3
    )
    mean_auc = result.groupby("penalty").auc.mean()
    assert result.auc.min() > 0.7
    assert mean_auc.max() > 0.85
    assert (result.chosen == (result.penalty == mean_auc.idxmax())).all()
    assert (
        BinaryClassifier.load(str(tmp_path / "model")).model.stages[-1].getRegParam()
        == mean_auc.idxmax()
    )


def test_stream_scoring_without_training_examples_predicts_no_positives(
    spark, odd_dir, tmp_path
):
    data_dir = write_tables(
        tmp_path, audio_features=[("a", *[1.0] * 60), ("b", *[None] * 60)]
    )
    expected = [("a", True, 0.0, 0), ("b", False, None, None)]
    assert_rows_equal(
        stream_score_tracks(spark, data_dir, str(tmp_path / "job")), expected
    )
    model_mtimes = get_file_mtimes(tmp_path / "job" / "model")
    assert_rows_equal(
        stream_score_tracks(spark, odd_dir, str(tmp_path / "job")), expected
    )
    assert get_file_mtimes(tmp_path / "job" / "model") == model_mtimes


def test_stream_scores_rows_with_complete_features(spark, learnable_dir, examples):
    result = stream_score_tracks(spark, learnable_dir).toPandas()
    assert len(result) == len(run_sql("FROM audio_features", learnable_dir))
    assert result.complete.sum() == len(run_sql(FEATURE_VECTORS_SQL, learnable_dir))
    assert (result.score.notna() == result.complete).all()
    assert (result.prediction.notna() == result.complete).all()

    scored_pdf = (
        result[result.complete]
        .assign(track_id=result.instance_name.str[1:19])
        .merge(examples)
    )
    assert (scored_pdf.prediction == (scored_pdf.score > 0.3)).all()
    assert area_under_roc(scored_pdf.label, scored_pdf.score) >= 0.85
