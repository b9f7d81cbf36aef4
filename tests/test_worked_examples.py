"""Job tests on small tables with hand-computed expected values."""

from __future__ import annotations

import math

import pytest

from tests.odd_tables import song, track, write_tables
from tests.support import assert_rows_equal, read_report
from tunelode.cli import all_jobs
from tunelode.sources.delimited import read_delimited

JOBS = all_jobs()
S1, S2, S3, S4, S5 = map(song, range(1, 6))
T1, T2, T3, T4, T5, T6 = map(track, range(1, 7))

# S1 is mismatched, S2 is mismatched but accepted, and S3 is only in the accepted list.
FLAGGED_PLAYS = [("ann", S1, 6), ("ann", S2, 2), ("bob", S3, 5)]
OTHER_PLAYS = [
    ("ann", S4, 1),
    ("ann", S4, 1),
    ("bob", S4, 3),
    ("cy", S5, 0),
    (None, S5, 4),
    ("cy", None, None),
]


def measurement(track_id: str, *leading_features: float | None) -> tuple:
    return (f"'{track_id}'", *leading_features, *[0.0] * 57)


def entries(*pairs: tuple) -> list[dict]:
    return [{"song_id": song_id, "score": score} for song_id, score in pairs]


TABLES = {
    "plays": FLAGGED_PLAYS + OTHER_PLAYS,
    "mismatch_lines": [
        (1, f"........{S1} {T1}"),
        (2, f"........{S2} {T2} x"),
        (3, "........SO"),
    ],
    "accepted_lines": [
        (1, f"..........{S2} {T2}"),
        (2, f"..........{S3} {T3}"),
        (3, None),
    ],
    "play_feed": [
        (number, None, None, text)
        for number, text in enumerate(
            ["u\ts\t007", " u\t\t-1\tx", "u\ts\t2.5", "u", " \t", None]
        )
    ],
    "track_genres": [
        (T1, "Rock"),
        (T3, "Electronic"),
        (T3, "electronic"),
        (T4, "Rock"),
        (T6, None),
        (None, "Rock"),
    ],
    "audio_features": [
        measurement(T3, 1.0, 1.0, 5.0),
        measurement(T4, 2.0, 1.0, 3.0),
        measurement(T4, 6.0, 4.0, 4.0),
        measurement(T5, None, 9.0, 9.0),
    ],
    "genre_audits": [
        *[(T1, "a", "Pop", "Rock")] * 2,
        (None, "a", "Pop", "Pop"),
        (T2, "b", None, "Rock"),
        (T3, "b", "Pop", None),
    ],
    "trial_scores": [
        ("ann", S1, 4.0, 1.0),
        ("ann", S2, 4.0, 8.0),
        ("ann", S3, 5.0, math.nan),
        ("dee", S1, 10.0, 8.0),
        ("dee", "new", 1.0, None),
        (None, S1, 5.0, 5.0),
    ],
    "trial_lists": [
        ("ann", entries((S4, 1.0), (None, 9.0), (S3, 2.0), ("new", 1.0))),
        ("bob", entries((S4, 0.5), (S1, math.nan))),
        ("cy", None),
    ],
    "archive_files": [
        ("a/b/x", b"123"),
        ("a/y", b"45"),
        ("z", b"6"),
        ("a/_t/x", b"7"),
        ("e/x", b""),
    ],
}

EXPECTED = {
    "folder_sizes": [(".", 0, 3, 6), ("a", 1, 2, 5), ("a/b", 2, 1, 3)],
    "load_play_lines": [
        ("u", "s", 7),
        (" u", None, -1),
        ("u", "s", None),
        ("u", None, None),
    ],
    "parse_mismatch_lists": [
        ("mismatch", 1, S1, T1, True),
        ("mismatch", 2, S2, T2, True),
        ("mismatch", 3, "SO", "", False),
        ("accepted", 1, S2, T2, True),
        ("accepted", 2, S3, T3, True),
        ("accepted", 3, None, None, False),
    ],
    "remove_flagged_songs": OTHER_PLAYS,
    "remove_unaccepted_mismatches": FLAGGED_PLAYS[1:] + OTHER_PLAYS,
    "cleaning_row_counts": [
        ("plays", 9, 0),
        ("plays_matched", 7, 2),
        ("plays_unflagged", 6, 3),
        ("genres", 6, 0),
        ("genres_matched", 5, 1),
    ],
    "matched_genre_tracks": [(T3,), (T4,), (T6,), (None,)],
    "mismatch_impact_by_user": [("ann", 4, 2, 10, 8, 0.8)],
    "distinct_users_and_songs": [(9, 4, 6)],
    "user_activity": [
        ("ann", 10, 3, 1, 1),
        ("bob", 8, 2, 2, 2),
        (None, 4, 1, 3, 3),
        ("cy", 0, 1, 4, 3),
    ],
    "top_songs_after_cleaning": [(1, S3, 5), (2, S4, 5), (3, S5, 4)],
    "activity_distributions": [
        ("user_plays", 0, 1, 1 / 3),
        ("user_plays", 8, 1, 2 / 3),
        ("user_plays", 10, 1, 1.0),
        ("user_songs", 1, 1, 1 / 3),
        ("user_songs", 2, 1, 2 / 3),
        ("user_songs", 3, 1, 1.0),
        ("song_plays", 0, 1, 0.2),
        ("song_plays", 2, 1, 0.4),
        ("song_plays", 5, 2, 0.8),
        ("song_plays", 6, 1, 1.0),
    ],
    "popular_songs_baseline": [
        ("ann", 1, S3, 5),
        ("ann", 2, S5, 0),
        ("bob", 1, S5, 0),
        ("cy", 1, S3, 5),
        ("cy", 2, S4, 5),
    ],
    "genre_index": [
        ("Rock", 2, 0.5, 0),
        ("Electronic", 1, 0.25, 1),
        ("electronic", 1, 0.25, 2),
    ],
    "label_coverage": [
        ("none", "one", True, 1),
        ("complete", "several", False, 1),
        ("complete", "one", False, 1),
        ("incomplete", "none", False, 1),
        ("none", "none", False, 1),
    ],
    "electronic_class_balance": [(0, 3, 2, 0.75), (1, 1, 1, 0.25)],
    "prediction_counts": [("a", "Rock", 2), ("a", "Pop", 0), ("b", "Rock", 1)],
    "top_rated_scores": [
        (1, "dee", S1, 10.0, 8.0),
        (2, "ann", S1, 4.0, 1.0),
        (3, "ann", S2, 4.0, 8.0),
    ],
    "rank_recommendations": [
        ("ann", 1, S3, 2.0),
        ("ann", 2, S4, 1.0),
        ("ann", 3, "new", 1.0),
        ("bob", 1, S4, 0.5),
    ],
    "ranked_song_pages": [
        ("ann", 1, 2, [S2, S1], [4.0, 4.0]),
        ("dee", 1, 1, [S1], [10.0]),
    ],
    "cold_start_report": [
        (True, True, 3, 1, math.sqrt((3**2 + 4**2) / 2)),
        (False, True, 1, 0, 2.0),
        (False, False, 1, 1, None),
    ],
    "recommendation_exposure": [
        (S3, 1, 1, 0, 5),
        (S4, 2, 1, 2, 5),
        ("new", 1, 3, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, worked_dir, name):
    assert_rows_equal(JOBS[name](spark, worked_dir), EXPECTED[name])


def test_rank_correlations(spark, worked_dir):
    # The ranks of the first three features are (1, 2, 3), (1.5, 1.5, 3) and (3, 1, 2).
    pairs = (
        JOBS["spearman_correlations"](spark, worked_dir)
        .dropna()
        .filter("feature_a < feature_b")
    )
    expected = [(1, 2, math.sqrt(3) / 2), (1, 3, -0.5), (2, 3, 0.0)]
    assert_rows_equal(
        pairs, [(f"component_{a}", f"component_{b}", value) for a, b, value in expected]
    )


def test_feature_profiles_per_genre(spark, worked_dir):
    profile = JOBS["genre_feature_profile"](spark, worked_dir).filter(
        "feature = 'component_1'"
    )
    singletons = [
        (genre, 1, 1.0, None, 1.0, 1.0) for genre in ("Electronic", "electronic")
    ]
    assert_rows_equal(
        profile.drop("feature"), [("Rock", 2, 4.0, math.sqrt(8), 2.0, 6.0), *singletons]
    )


def test_feature_profile_returns_stats_and_writes_correlations(
    spark, worked_dir, tmp_path
):
    profile = JOBS["profile_audio_features"](spark, worked_dir, str(tmp_path))
    assert_rows_equal(
        profile.filter("feature IN ('component_1', 'component_4')").drop("feature"),
        [(3, 1, 3.0, math.sqrt(7), 1.0, 6.0, 1), (4, 0, 0.0, 0.0, 0.0, 0.0, 0)],
    )
    schema = "feature_a string, feature_b string, correlation double"
    matrix, high_pairs = (
        read_delimited(spark, str(tmp_path / name), schema, header=True)
        for name in ("correlations", "high_pairs")
    )
    assert (matrix.count(), matrix.dropna().count()) == (60 * 60, 3 * 3)
    correlation = 9 / math.sqrt(14 * 6)
    a, b = "component_1", "component_2"
    assert_rows_equal(high_pairs, [(a, b, correlation), (b, a, correlation)])


def test_pruning_reports_its_cutoffs(spark, worked_dir, tmp_path):
    # Users have 1, 1, 2 and 3 songs, and songs have 2, 4, 5, 5 and 6 plays.
    active_plays = JOBS["prune_inactive_plays"](spark, worked_dir, str(tmp_path))
    assert_rows_equal(active_plays, [("ann", S1, 6), ("bob", S3, 5), *OTHER_PLAYS[:3]])
    assert read_report(tmp_path) == {"user_cutoff": 1, "song_cutoff": 4, "rows_left": 5}
