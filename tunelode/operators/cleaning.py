"""Removal of incorrectly matched songs and tracks.

The inputs are two fixed-width lists: suspected mismatches and manually accepted pairs. Ids are
compared exactly, and null join keys never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelode.functions.ids import extract_id
from tunelode.functions.numbers import null_to_zero, all_not_null
from tunelode.operators.joins import skew_aware_join

# 1-based start position of each id in the fixed-width lines of each list.
MISMATCH_LAYOUT = {"song_id": 9, "track_id": 28}
ACCEPTED_LAYOUT = {"song_id": 11, "track_id": 30}


def parse_fixed_width(lines_df: DataFrame, layout: dict[str, int]) -> DataFrame:
    """Replace ``line_text`` with the ids parsed from it. Short lines yield truncated ids."""
    id_exprs = {name: extract_id("line_text", start) for name, start in layout.items()}
    return lines_df.withColumns(id_exprs).drop("line_text")


def get_unaccepted_mismatches(
    mismatches_df: DataFrame, accepted_df: DataFrame
) -> DataFrame:
    """Return the distinct mismatched ``(song_id, track_id)`` pairs not in ``accepted_df``."""
    key_cols = ["song_id", "track_id"]
    return set_difference(mismatches_df.select(key_cols), accepted_df.select(key_cols))


def complete_plays(plays_df: DataFrame) -> DataFrame:
    """Drop plays with a null ``user_id``, ``song_id`` or ``play_count``."""
    return plays_df.filter(all_not_null("user_id", "song_id", "play_count"))


def remove_songs(
    plays_df: DataFrame, excluded_df: DataFrame, *, few_match: bool = False
) -> DataFrame:
    """Drop plays of songs in ``excluded_df``, without deduplicating; see ``skew_aware_join``."""
    return skew_aware_join(
        plays_df, excluded_df, ["song_id"], "left_anti", few_match=few_match
    )


def remove_tracks(genres_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop genre labels of tracks in ``excluded_df``, without deduplicating."""
    return skew_aware_join(genres_df, excluded_df, ["track_id"], "left_anti")


def flag_songs(plays_df: DataFrame, mismatches_df: DataFrame) -> DataFrame:
    """Add ``mismatched``: true if the ``song_id`` is in ``mismatches_df``, false otherwise."""
    flags_df = (
        mismatches_df.select("song_id").distinct().withColumn("mismatched", F.lit(True))
    )
    return skew_aware_join(plays_df, flags_df, ["song_id"], "left").fillna(
        {"mismatched": False}
    )


def set_difference(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``left_df`` not in ``right_df``, using null-safe equality.

    ``subtract`` joins before it deduplicates. Grouping combines duplicates before the shuffle.
    """
    marked_df = left_df.withColumn("_removed", F.lit(False)).unionByName(
        right_df.withColumn("_removed", F.lit(True))
    )
    distinct_df = marked_df.groupBy(left_df.columns).agg(
        F.max("_removed").alias("_removed")
    )
    return distinct_df.filter(~F.col("_removed")).drop("_removed")


def rows_left(
    df: DataFrame, initial_stage: str, join_key: str, rules: dict[str, DataFrame]
) -> DataFrame:
    """Return ``(stage, row_count, removed)`` for the input (``initial_stage``) and after each rule.

    Rules are cumulative: each removes the rows whose ``join_key`` it lists. The input is scanned
    once and pre-aggregated to a count per key before any join.
    """
    counts_df = df.groupBy(join_key).count()
    remaining_counts = {initial_stage: F.sum("count")}
    is_retained = F.lit(True)
    for stage, excluded_df in rules.items():
        counts_df = counts_df.join(
            excluded_df.select(join_key, F.lit(True).alias(stage)).distinct(),
            join_key,
            "left",
        )
        is_retained &= F.col(stage).isNull()
        remaining_counts[stage] = F.sum(F.when(is_retained, F.col("count")))
    totals_df = counts_df.agg(
        *(null_to_zero(count).alias(stage) for stage, count in remaining_counts.items())
    )
    return (
        totals_df.withColumn("_all", F.col(initial_stage))
        .unpivot("_all", list(remaining_counts), "stage", "row_count")
        .select(
            "stage", "row_count", (F.col("_all") - F.col("row_count")).alias("removed")
        )
    )


def compute_removal_impact(plays_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Count the rows and plays each affected user would lose if the excluded songs were removed."""
    is_mismatched = F.col("mismatched")
    return (
        flag_songs(plays_df.filter(all_not_null("user_id")), excluded_df)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_mismatched).alias("removed_rows"),
            null_to_zero(F.sum("play_count")).alias("total_plays"),
            null_to_zero(F.sum(F.when(is_mismatched, F.col("play_count")))).alias(
                "removed_plays"
            ),
        )
        .filter(F.col("removed_rows") > 0)
        .withColumn("removed_share", F.try_divide("removed_plays", "total_plays"))
    )
