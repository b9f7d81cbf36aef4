"""Incremental batch and streaming jobs that keep persisted tables up to date.

These jobs replay a source table through ``tunelode.streaming`` in several batches. When rerun with
the same ``output_dir``, each job resumes where it stopped.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tunelode.models.detectors import BinaryClassifier, logistic
from tunelode.operators.examples import binary_label
from tunelode.plans.base import Output, job, read_examples, read_mismatches
from tunelode.plans.ratings import INDEX_USERS_AND_SONGS_SQL
from tunelode.plans.shared_sql import COMPLETE_PLAYS_CTE, MISMATCHES_CTE, VALID_FEED_CTE
from tunelode.session import materialize, run_concurrently
from tunelode.sources.commits import CommitLog
from tunelode.sources.filesystem import exists
from tunelode.sources.tables import read_table
from tunelode.streaming.deliveries import IdRegistry, PlayTotals, split_feed_by_date
from tunelode.streaming.feed import (
    get_daily_plays_table,
    read_ingested_plays,
    read_quarantine,
    start_daily_plays,
    start_ingest,
)
from tunelode.streaming.plays import (
    get_song_totals_table,
    start_song_totals,
    start_user_activity,
    get_user_activity_table,
)
from tunelode.streaming.runner import replay_as_stream
from tunelode.streaming.scoring import read_scores, start_scoring

logger = logging.getLogger(__name__)

FEED_DELIVERIES = 4


@job
def merge_play_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed, one batch at a time, into the play totals per user and song."""
    totals = PlayTotals(spark, Output(spark, output_dir).folder)
    totals.create(read_table(spark, data_dir, "plays"))
    for batch in split_feed_by_date(
        read_table(spark, data_dir, "play_feed"), FEED_DELIVERIES
    ):
        totals.apply(batch)
    return totals.read()


MERGE_PLAY_FEED_SQL = f"""
WITH {COMPLETE_PLAYS_CTE}, {VALID_FEED_CTE}, both_sources AS (
    SELECT user_id, song_id, play_count, false AS fed FROM complete_plays
    UNION ALL SELECT user_id, song_id, play_count, true FROM valid_feed
)
SELECT user_id, song_id, sum(play_count)::BIGINT AS play_count,
    CASE WHEN bool_and(fed) THEN 'inserted' WHEN bool_or(fed) THEN 'updated' ELSE 'unchanged' END
        AS merge_action
FROM both_sources GROUP BY user_id, song_id
"""


@job
def extend_id_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the feed's new users and songs to the stored ID mapping, preserving existing indices."""
    registry = IdRegistry(spark, Output(spark, output_dir).path("id_mapping"))
    registry.create(read_table(spark, data_dir, "plays"))
    registry.extend(read_table(spark, data_dir, "play_feed"))
    return registry.read()


EXTEND_ID_INDEX_SQL = f"""
WITH {VALID_FEED_CTE}, stored AS ({INDEX_USERS_AND_SONGS_SQL}), fed(kind, id, lines) AS (
    SELECT 'user', user_id, count(*) FROM valid_feed GROUP BY user_id
    UNION ALL SELECT 'song', song_id, count(*) FROM valid_feed GROUP BY song_id
)
SELECT kind, id, row_number() OVER in_order::INTEGER - 1 AS id_index, row_count IS NULL AS is_new
FROM stored FULL JOIN fed USING (kind, id)
WINDOW in_order AS (PARTITION BY kind ORDER BY stored.id_index NULLS LAST, lines DESC, id)
"""


@job
def stream_ingest_plays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and deduplicate incoming lines, quarantine invalid records and write the valid ones."""
    output = Output(spark, output_dir)
    feed = _replay_table(spark, data_dir, "play_feed", output)
    start_ingest(
        feed, read_mismatches(spark, data_dir), output.folder
    ).awaitTermination()
    columns = ["line_id", "outcome", "user_id", "song_id", "play_count"]
    valid_plays = read_ingested_plays(spark, output.folder).select(columns)
    return valid_plays.unionByName(
        read_quarantine(spark, output.folder).select(columns)
    )


STREAM_INGEST_PLAYS_SQL = f"""
WITH {MISMATCHES_CTE}, {VALID_FEED_CTE}
SELECT line_id, CASE
    WHEN song_id IS NULL THEN 'malformed'
    WHEN song_id IN (SELECT song_id FROM mismatches) THEN 'mismatched'
    ELSE 'kept' END AS outcome, user_id, song_id, play_count
FROM (SELECT DISTINCT line_id FROM play_feed) LEFT JOIN valid_feed USING (line_id)
"""


@job
def stream_daily_song_plays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily play totals per song by event date, including late-arriving records."""
    output = Output(spark, output_dir)
    feed = _replay_table(spark, data_dir, "play_feed", output)
    start_daily_plays(feed, output.folder).awaitTermination()
    return get_daily_plays_table(spark, output.folder).read()


STREAM_DAILY_SONG_PLAYS_SQL = f"""
WITH {VALID_FEED_CTE}
SELECT played_at::DATE AS play_date, song_id, count(*) AS line_count,
    sum(play_count)::BIGINT AS total_plays,
    count(*) FILTER (received_at > played_at + INTERVAL 24 HOURS) AS late_lines
FROM valid_feed WHERE played_at IS NOT NULL GROUP BY ALL
"""


@job
def stream_song_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain total plays per song as play files arrive, excluding mismatched songs."""
    output = Output(spark, output_dir)
    plays = _replay_table(spark, data_dir, "plays", output)
    start_song_totals(
        plays, read_mismatches(spark, data_dir), output.folder
    ).awaitTermination()
    return get_song_totals_table(spark, output.folder).read()


STREAM_SONG_TOTALS_SQL = f"""
WITH {MISMATCHES_CTE}
SELECT song_id, count(*) AS row_count, sum(play_count)::BIGINT AS total_plays
FROM plays ANTI JOIN mismatches USING (song_id)
WHERE song_id IS NOT NULL AND play_count IS NOT NULL GROUP BY song_id
"""


@job
def stream_user_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track total plays and distinct songs per user as files arrive, and flag active users."""
    output = Output(spark, output_dir)
    plays = _replay_table(spark, data_dir, "plays", output)
    start_user_activity(plays, output.folder).awaitTermination()
    return get_user_activity_table(spark, output.folder).read()


STREAM_USER_ACTIVITY_SQL = f"""
WITH {COMPLETE_PLAYS_CTE}
SELECT user_id, sum(play_count)::BIGINT AS total_plays, count(DISTINCT song_id) AS distinct_songs,
    distinct_songs > 16 AS active
FROM complete_plays GROUP BY user_id
"""


@job
def stream_score_tracks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score a stream of audio features with a saved classifier for the Electronic genre.

    The first run trains the model on all examples and saves it under ``model``; restarts reuse it.
    Without training examples, no model is fitted and no track is classified as Electronic.
    """
    output = Output(spark, output_dir)
    model_path, audio_features = run_concurrently(
        spark,
        [
            lambda: _get_classifier_path(spark, data_dir, output),
            lambda: _replay_table(spark, data_dir, "audio_features", output),
        ],
    )
    start_scoring(audio_features, model_path, output.folder).awaitTermination()
    return read_scores(spark, output.folder)


def _get_classifier_path(
    spark: SparkSession, data_dir: str, output: Output
) -> str | None:
    """Return the model path, training on the first run, or None if there were no examples.

    The absence of a model is also committed, so scores stay consistent across restarts.
    """

    def fit_and_save(commit_dir: str) -> None:
        examples = materialize(read_examples(spark, data_dir)).withColumn(
            "label", binary_label()
        )
        if examples.isEmpty():
            logger.warning(
                "%s has no examples to train on, so every score will be 0", data_dir
            )
        else:
            BinaryClassifier.fit(logistic(), examples).save(f"{commit_dir}/detector")

    path = f"{CommitLog(spark, output.path('model')).commit(0, fit_and_save)}/detector"
    return path if exists(spark, path) else None


def _replay_table(
    spark: SparkSession, data_dir: str, name: str, output: Output
) -> DataFrame:
    return replay_as_stream(read_table(spark, data_dir, name), output.path("inbox"))
