"""Jobs that convert raw plays to ratings, as individual steps and as an end-to-end pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelode.operators.activity import aggregate_activity
from tunelode.operators.indexing import add_indices, index_ids
from tunelode.operators.pruning import (
    PRUNING_MEASURES,
    find_active,
    find_cutoffs,
    stable_core,
)
from tunelode.operators.ratings import (
    Ratings,
    add_rating,
    bucket_boundaries,
    build_ratings,
)
from tunelode.operators.splitting import (
    flag_singletons,
    split_keeping_singletons,
    split_plays,
)
from tunelode.plans.base import Output, job, read_mismatches
from tunelode.plans.shared_sql import COMPLETE_PLAYS_CTE, MISMATCHES_CTE
from tunelode.session import materialize, run_concurrently, create_small_dataframe
from tunelode.sources.tables import read_table

# These two fragments require a preceding CTE named `source`.
_AMOUNTS_CTE = """amounts(measure, id, amount) AS (
    SELECT 'user_songs', user_id, count(DISTINCT song_id) FROM source GROUP BY user_id
    UNION ALL SELECT 'song_plays', song_id, sum(play_count)::BIGINT FROM source GROUP BY song_id
), compared AS (
    SELECT *, quantile_disc(amount, 0.25) OVER (PARTITION BY measure) AS cutoff FROM amounts
)"""
_PRUNED_PLAYS_CTE = f"""{_AMOUNTS_CTE}, kept AS (
    SELECT * FROM source
    WHERE user_id IN (SELECT id FROM compared WHERE measure = 'user_songs' AND amount > cutoff)
        AND song_id IN (SELECT id FROM compared WHERE measure = 'song_plays' AND amount > cutoff)
)"""

# Requires a preceding CTE named `kept`.
_RATED_CTE = """placed AS (
    SELECT play_count, row_number() OVER (ORDER BY play_count) AS place, count(*) OVER () AS n
    FROM kept WHERE play_count IS NOT NULL
), boundaries AS (
    SELECT DISTINCT play_count AS boundary FROM placed
    WHERE list_contains([(i * n + 5) // 6 FOR i IN range(1, 6)], place)
), rated AS (
    SELECT *, if(play_count IS NULL, NULL,
        (SELECT count(*) FROM boundaries WHERE boundary <= play_count))::INTEGER AS rating
    FROM kept
)"""


def read_ratings(spark: SparkSession, data_dir: str) -> Ratings:
    """Build ratings from the plays in ``data_dir``."""
    return build_ratings(
        read_table(spark, data_dir, "plays"), read_mismatches(spark, data_dir)
    )


@job
def activity_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact lower quartiles of songs per user and plays per song."""
    activity = materialize(
        aggregate_activity(read_table(spark, data_dir, "plays"), PRUNING_MEASURES)
    )
    return create_small_dataframe(
        spark,
        [
            (measure, q.population, q.value, q.above)
            for measure, q in find_cutoffs(activity).items()
        ],
        "measure string, population bigint, cutoff bigint, above_cutoff bigint",
    )


ACTIVITY_CUTOFFS_SQL = f"""
WITH source AS (FROM plays), {_AMOUNTS_CTE}
SELECT measure, count(amount) AS population, max(cutoff) AS cutoff,
    count(*) FILTER (amount > cutoff) AS above_cutoff
FROM (VALUES ('user_songs'), ('song_plays')) measures(measure) LEFT JOIN compared USING (measure)
GROUP BY measure
"""


@job
def prune_inactive_plays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop plays whose user or song is in the bottom quartile of activity."""
    output = Output(spark, output_dir)
    plays = read_table(spark, data_dir, "plays")
    active = find_active(plays)
    pruned = active.keep(plays)
    output.report(
        user_cutoff=active.user_cutoff,
        song_cutoff=active.song_cutoff,
        rows_left=pruned.count(),
    )
    return pruned


PRUNE_INACTIVE_PLAYS_SQL = (
    f"WITH source AS (FROM plays), {_PRUNED_PLAYS_CTE} SELECT * FROM kept"
)


@job
def prune_to_stable_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune until every remaining user has over 16 songs and every remaining song over 8 plays."""
    return stable_core(read_table(spark, data_dir, "plays"))


@job
def singleton_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag plays whose user or song appears in exactly one row."""
    return flag_singletons(read_table(spark, data_dir, "plays"))


SINGLETON_FLAGS_SQL = """
SELECT *, (count(user_id) OVER (PARTITION BY user_id) = 1)::INTEGER AS single_user,
    (count(song_id) OVER (PARTITION BY song_id) = 1)::INTEGER AS single_song
FROM plays
"""


@job
def index_users_and_songs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each user and song a dense integer index in descending order of frequency.

    Writes the mapping to ``id_mapping`` and the plays with both indices to ``indexed_plays``.
    """
    output = Output(spark, output_dir)
    plays = read_table(spark, data_dir, "plays")
    mapping = materialize(index_ids(plays))
    run_concurrently(
        spark,
        [
            lambda: mapping.write.parquet(output.path("id_mapping")),
            lambda: add_indices(plays, mapping).write.parquet(
                output.path("indexed_plays")
            ),
        ],
    )
    return mapping


INDEX_USERS_AND_SONGS_SQL = """
WITH ids(kind, id, row_count) AS (
    SELECT 'user', user_id, count(*) FROM plays GROUP BY user_id
    UNION ALL SELECT 'song', song_id, count(*) FROM plays GROUP BY song_id
)
SELECT *, row_number() OVER (PARTITION BY kind ORDER BY row_count DESC, id)::INTEGER - 1 AS id_index
FROM ids WHERE id IS NOT NULL
"""


@job
def rating_buckets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bucket play counts into up to six ordinal ratings by quantile and report the boundaries."""
    output = Output(spark, output_dir)
    plays = read_table(spark, data_dir, "plays")
    boundaries = bucket_boundaries(plays)
    output.report(boundaries=boundaries)
    return add_rating(plays, boundaries)


RATING_BUCKETS_SQL = f"WITH kept AS (FROM plays), {_RATED_CTE} SELECT * FROM rated"


@job
def random_play_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a reproducible 80/20 train/test split of the user-song pairs."""
    return split_plays(read_table(spark, data_dir, "plays"))


@job
def singleton_safe_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split plays 80/20, keeping users and songs that appear only once in the training set."""
    return split_keeping_singletons(read_table(spark, data_dir, "plays"))


@job
def prepare_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert raw plays to pruned, indexed and bucketed ratings with a train/test split.

    Writes the user and song mappings to ``id_mapping`` and reports cutoffs and bucket boundaries.
    """
    output = Output(spark, output_dir)
    ratings = read_ratings(spark, data_dir)
    ratings.mapping.write.parquet(output.path("id_mapping"))
    output.report(
        user_cutoff=ratings.user_cutoff,
        song_cutoff=ratings.song_cutoff,
        rows_left=ratings.row_count,
        boundaries=ratings.boundaries,
    )
    return ratings.rows


# All columns of `prepare_ratings` except the randomly assigned `split`.
UNSPLIT_RATINGS_SQL = f"""
WITH {MISMATCHES_CTE}, {COMPLETE_PLAYS_CTE},
source AS (SELECT * FROM complete_plays ANTI JOIN mismatches USING (song_id)), {_PRUNED_PLAYS_CTE}, {_RATED_CTE},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS user_rows,
        count(*) OVER (PARTITION BY song_id) AS song_rows
    FROM rated
)
SELECT user_id, song_id, play_count,
    dense_rank() OVER (ORDER BY user_rows DESC, user_id)::INTEGER - 1 AS user_index,
    dense_rank() OVER (ORDER BY song_rows DESC, song_id)::INTEGER - 1 AS song_index, rating
FROM counted
"""
