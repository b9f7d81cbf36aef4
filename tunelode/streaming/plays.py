"""Running totals over a stream of ``(user_id, song_id, play_count)`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunelode.functions.numbers import all_not_null
from tunelode.operators.cleaning import complete_plays, remove_songs
from tunelode.operators.pruning import USER_SONG_LIMIT
from tunelode.sources.commits import KeyedTable
from tunelode.streaming.runner import (
    deduplicate_stream,
    start_upsert_query,
    get_table_path,
)


def get_song_totals_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of ``start_song_totals``."""
    schema = "song_id string, row_count bigint, total_plays bigint"
    return KeyedTable(spark, get_table_path(folder), schema, ["song_id"])


def start_song_totals(
    plays: DataFrame, mismatches: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Count rows and sum plays per song, excluding mismatched songs."""
    non_null = plays.select("song_id", "play_count").filter(
        all_not_null("song_id", "play_count")
    )
    totals = (
        remove_songs(non_null, mismatches)
        .groupBy("song_id")
        .agg(F.count("*").alias("row_count"), F.sum("play_count").alias("total_plays"))
    )
    return start_upsert_query(
        totals, get_song_totals_table(plays.sparkSession, folder), folder, interval
    )


def get_user_activity_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of ``start_user_activity``."""
    schema = "user_id string, total_plays bigint, distinct_songs bigint, active boolean"
    return KeyedTable(spark, get_table_path(folder), schema, ["user_id"])


def start_user_activity(
    plays: DataFrame,
    folder: str,
    interval: str | None = None,
    song_limit: int = USER_SONG_LIMIT,
) -> StreamingQuery:
    """Maintain each user's total plays and exact distinct song count.

    Users with more than ``song_limit`` distinct songs are ``active``. State is keyed by user and
    song rather than held as a set per user, so a hot key such as a shared account is distributed
    across all tasks and each batch touches only the pairs it contains.
    """
    complete = complete_plays(plays)
    dedup_keys = ["user_id", "song_id"]
    distinct_pairs = deduplicate_stream(complete.select(dedup_keys), dedup_keys)
    activity = (
        complete.select("user_id", "play_count")
        .unionByName(distinct_pairs, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            F.sum("play_count").alias("total_plays"),
            F.count("song_id").alias("distinct_songs"),
        )
        .withColumn("active", F.col("distinct_songs") > song_limit)
    )
    return start_upsert_query(
        activity, get_user_activity_table(plays.sparkSession, folder), folder, interval
    )
