"""Listening history statistics: user activity, song popularity and their distributions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelode.functions.ids import KINDS
from tunelode.functions.numbers import all_not_null
from tunelode.operators.activity import (
    MEASURES,
    aggregate_activity,
    distinct_counts,
    estimate_distinct_counts,
    estimate_listeners,
    rank_users,
    total_plays,
)
from tunelode.operators.cleaning import complete_plays, remove_songs
from tunelode.operators.ordering import top_rows
from tunelode.operators.popularity import most_played_first, most_played_unheard
from tunelode.operators.pruning import PRUNING_MEASURES
from tunelode.operators.quantiles import approximate_quantiles, cumulative_histogram
from tunelode.operators.ratings import play_count_amounts
from tunelode.plans.base import Output, job, read_mismatches
from tunelode.plans.shared_sql import COMPLETE_PLAYS_CTE, MISMATCHES_CTE
from tunelode.session import run_concurrently
from tunelode.sources.delimited import export_csv
from tunelode.sources.filesystem import require_paths_absent
from tunelode.sources.tables import read_table

TOP_SONGS = 5


@job
def distinct_users_and_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct users and distinct songs, treating null as a distinct value."""
    return distinct_counts(read_table(spark, data_dir, "plays"))


DISTINCT_USERS_AND_SONGS_SQL = """
SELECT count(*) AS row_count, count(DISTINCT [user_id]) AS users, count(DISTINCT [song_id]) AS songs
FROM plays
"""


@job
def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by total plays and by the number of distinct songs played."""
    return rank_users(read_table(spark, data_dir, "plays"))


USER_ACTIVITY_SQL = """
WITH users AS (
    SELECT user_id, sum(play_count)::BIGINT AS total_plays,
        count(DISTINCT song_id) AS distinct_songs
    FROM plays GROUP BY user_id
)
SELECT *, rank() OVER (ORDER BY total_plays DESC NULLS LAST) AS plays_rank,
    rank() OVER (ORDER BY distinct_songs DESC) AS songs_rank
FROM users
"""


@job
def top_songs_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played songs, excluding mismatched songs."""
    plays = read_table(spark, data_dir, "plays").filter(
        all_not_null("song_id", "play_count")
    )
    # Aggregate first so the anti join only processes one row per song.
    mismatched_songs = read_mismatches(spark, data_dir).select("song_id").distinct()
    totals = total_plays(plays, "song_id").join(
        mismatched_songs, "song_id", "left_anti"
    )
    return top_rows(totals, most_played_first(), TOP_SONGS)


TOP_SONGS_AFTER_CLEANING_SQL = f"""
WITH {MISMATCHES_CTE}, totals AS (
    SELECT song_id, sum(play_count)::BIGINT AS total_plays
    FROM plays ANTI JOIN mismatches USING (song_id)
    WHERE song_id IS NOT NULL AND play_count IS NOT NULL GROUP BY song_id
)
SELECT row_number() OVER (ORDER BY total_plays DESC, song_id)::INTEGER AS rank, *
FROM totals QUALIFY rank <= 5
"""


@job
def export_listening_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export total plays per user and per song in descending order.

    Writes headerless CSV to the ``user_totals`` and ``song_totals`` directories. If either already
    exists, nothing is written.
    """
    output = Output(spark, output_dir)
    paths = {kind: output.path(f"{kind}_totals") for kind in KINDS}
    require_paths_absent(spark, *paths.values())
    plays = read_table(spark, data_dir, "plays")

    def export_totals(kind: str) -> DataFrame:
        key = f"{kind}_id"
        # Use the ID as a secondary sort key so the many rows with equal totals can span files.
        totals = total_plays(plays, key).orderBy(F.desc_nulls_last("total_plays"), key)
        exported = export_csv(totals, paths[kind])
        return exported.select(
            F.lit(kind).alias("kind"), F.col(key).alias("id"), "total_plays"
        )

    users, songs = run_concurrently(
        spark, [partial(export_totals, kind) for kind in KINDS]
    )
    return users.unionByName(songs)


EXPORT_LISTENING_ACTIVITY_SQL = """
SELECT 'user' AS kind, user_id AS id, sum(play_count)::BIGINT AS total_plays FROM plays GROUP BY ALL
UNION ALL SELECT 'song', song_id, sum(play_count)::BIGINT FROM plays GROUP BY song_id
"""


@job
def activity_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distributions of user activity and song popularity for plotting."""
    plays = complete_plays(read_table(spark, data_dir, "plays"))
    activity = aggregate_activity(plays, list(MEASURES))
    cumulative_share = F.col("running") / F.col("total")
    return cumulative_histogram(activity).select(
        "measure", "amount", "population", cumulative_share.alias("cumulative_share")
    )


ACTIVITY_DISTRIBUTIONS_SQL = f"""
WITH {COMPLETE_PLAYS_CTE}, amounts(measure, amount) AS (
    SELECT 'user_plays', sum(play_count)::BIGINT FROM complete_plays GROUP BY user_id
    UNION ALL SELECT 'user_songs', count(DISTINCT song_id) FROM complete_plays GROUP BY user_id
    UNION ALL SELECT 'song_plays', sum(play_count)::BIGINT FROM complete_plays GROUP BY song_id
)
SELECT DISTINCT measure, amount, count(*) OVER (PARTITION BY measure, amount) AS population,
    cume_dist() OVER (PARTITION BY measure ORDER BY amount) AS cumulative_share
FROM amounts
"""


@job
def popular_songs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the ten most popular songs each user hasn't played, as a baseline for models."""
    valid_plays = complete_plays(read_table(spark, data_dir, "plays"))
    return most_played_unheard(
        remove_songs(valid_plays, read_mismatches(spark, data_dir))
    )


POPULAR_SONGS_BASELINE_SQL = f"""
WITH {MISMATCHES_CTE}, {COMPLETE_PLAYS_CTE},
matched AS (SELECT * FROM complete_plays ANTI JOIN mismatches USING (song_id)),
chart AS (
    SELECT song_id, sum(play_count)::BIGINT AS total_plays,
        row_number() OVER (ORDER BY total_plays DESC, song_id) AS place
    FROM matched GROUP BY song_id
), candidates AS (
    SELECT user_id, unnest(generate_series(1, count(DISTINCT song_id) + 10)) AS place
    FROM matched GROUP BY user_id
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY place)::INTEGER AS rank,
    song_id, total_plays
FROM candidates JOIN chart USING (place) ANTI JOIN matched USING (user_id, song_id)
QUALIFY rank <= 10
"""


@job
def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, songs and user-song pairs in one pass, without shuffling plays."""
    return estimate_distinct_counts(read_table(spark, data_dir, "plays"))


@job
def approx_song_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listeners per song with a sketch that stays small for popular songs."""
    return estimate_listeners(read_table(spark, data_dir, "plays"))


@job
def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 12-quantiles of the measures used for pruning cutoffs and rating buckets."""
    plays = complete_plays(read_table(spark, data_dir, "plays"))
    activity = aggregate_activity(plays, PRUNING_MEASURES).drop("id")
    quantiles = approximate_quantiles(
        activity.unionByName(play_count_amounts(plays)), parts=12
    )
    return quantiles.withColumnRenamed("part", "twelfth")
