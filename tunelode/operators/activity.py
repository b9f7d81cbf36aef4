"""Listening activity metrics per user and per song.

Everything here uses map-side partial aggregation, so a hot key such as a hit song or a shared
account reaches the shuffle as one row per partition. Null ids form their own group unless a
function documents otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelode.functions.ids import SONG, USER, explode_kind_and_id
from tunelode.functions.numbers import merge_group_key, null_to_zero, all_not_null
from tunelode.operators.joins import aggregate_pairs, skew_aware_join
from tunelode.operators.quantiles import cumulative_histogram
from tunelode.session import materialize, create_small_dataframe

USER_PLAYS = "user_plays"
USER_SONGS = "user_songs"
SONG_PLAYS = "song_plays"

# Grouping key and aggregate expression per measure. USER_SONGS is computed on deduplicated pairs.
MEASURES = {
    USER_PLAYS: ("user_id", "sum(play_count)"),
    USER_SONGS: ("user_id", "count(song_id)"),
    SONG_PLAYS: ("song_id", "sum(play_count)"),
}

MIN_LONG = -(2**63)

# An HLL sketch with 2^bits registers has a standard error of 1.04 / sqrt(2^bits): 0.6% and 1.1%.
TABLE_SKETCH_BITS = 15
SONG_SKETCH_BITS = 13


def total_plays(plays_df: DataFrame, key: str) -> DataFrame:
    """Return ``total_plays`` per ``key``; the total is null if all of its play counts are null."""
    return plays_df.groupBy(key).agg(F.sum("play_count").alias("total_plays"))


def count_rows_per_id(plays_df: DataFrame) -> DataFrame:
    """Return ``(kind, id, row_count)`` for every user and every song."""
    return (
        plays_df.select(explode_kind_and_id())
        .groupBy("kind", "id")
        .agg(F.count("*").alias("row_count"))
    )


def aggregate_activity(plays_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return ``(measure, id, amount)`` for each of the requested ``MEASURES``."""

    def aggregate_measure(measure: str) -> DataFrame:
        key, agg_expr = MEASURES[measure]
        source_df = (
            aggregate_pairs(plays_df, F.count("*"))
            if measure == USER_SONGS
            else plays_df
        )
        per_id_df = source_df.groupBy(F.col(key).alias("id")).agg(
            F.expr(agg_expr).alias("amount")
        )
        return per_id_df.select(F.lit(measure).alias("measure"), "id", "amount")

    return reduce(DataFrame.unionByName, map(aggregate_measure, measures))


def distinct_counts(plays_df: DataFrame) -> DataFrame:
    """Return one row with ``row_count`` and the distinct counts of ``users`` and ``songs``."""
    is_user = F.col("kind") == USER
    return count_rows_per_id(plays_df).agg(
        null_to_zero(F.sum(F.when(is_user, F.col("row_count")))).alias("row_count"),
        F.count_if(is_user).alias("users"),
        F.count_if(F.col("kind") == SONG).alias("songs"),
    )


def rank_users(plays_df: DataFrame) -> DataFrame:
    """Return each user's ``total_plays`` and ``distinct_songs``, with a descending rank for each.

    As with SQL ``RANK``, ties share a rank and leave gaps; null totals rank last. Ranks are looked
    up in a cumulative histogram to avoid a global sort of the users.
    """
    users_df = materialize(
        plays_df.groupBy("user_id").agg(
            F.sum("play_count").alias("total_plays"),
            F.count_distinct("song_id").alias("distinct_songs"),
        )
    )
    rank_keys = {
        "plays_rank": F.coalesce("total_plays", F.lit(MIN_LONG)),
        "songs_rank": F.col("distinct_songs"),
    }
    amounts_df = users_df.withColumns(rank_keys).unpivot(
        [], list(rank_keys), "measure", "amount"
    )
    histogram_df = materialize(cumulative_histogram(amounts_df))
    ranked_df = users_df
    for rank_col, amount in rank_keys.items():
        ranks_df = histogram_df.filter(F.col("measure") == rank_col).select(
            "amount", (F.col("total") - F.col("running") + 1).alias(rank_col)
        )
        ranked_df = skew_aware_join(
            ranked_df.withColumn("amount", amount), ranks_df, ["amount"], "left"
        )
    return ranked_df.drop("amount")


def estimate_distinct_counts(plays_df: DataFrame) -> DataFrame:
    """Return ``(measure, row_count, estimate)`` for non-null users, songs and pairs in one pass."""
    hash_exprs = {
        "users": _hash_ids("user_id"),
        "songs": _hash_ids("song_id"),
        "pairs": _hash_ids("user_id", "song_id"),
    }
    sketches_df = (
        plays_df.withColumns({**hash_exprs, "group": merge_group_key()})
        .groupBy("group")
        .agg(F.array(*map(_build_hll_sketch, hash_exprs)).alias("sketches"))
        .select(F.inline("sketches"))
    )
    estimates_df = sketches_df.groupBy("measure").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate"),
    )
    measures_df = create_small_dataframe(
        plays_df.sparkSession, zip(hash_exprs), "measure string"
    )
    return measures_df.join(estimates_df, "measure", "left").fillna(0)


def estimate_listeners(plays_df: DataFrame) -> DataFrame:
    """Estimate distinct listeners as ``(song_id, row_count, listeners)``, ignoring null ids."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("listener", SONG_SKETCH_BITS))
    return (
        plays_df.filter(all_not_null("user_id", "song_id"))
        .withColumn("listener", _hash_ids("user_id"))
        .groupBy("song_id")
        .agg(
            F.count("*").alias("row_count"),
            F.least(estimate, F.count("*")).alias("listeners"),
        )
    )


def _hash_ids(*id_cols: str) -> Column:
    """Hash the ids, or return null if any is null. Unhashed, HLL sketches skip empty strings."""
    return F.when(all_not_null(*id_cols), F.xxhash64(*id_cols))


def _build_hll_sketch(measure: str) -> Column:
    return F.struct(
        F.lit(measure).alias("measure"),
        F.count(measure).alias("row_count"),
        F.hll_sketch_agg(measure, TABLE_SKETCH_BITS).alias("sketch"),
    )
