"""Deterministic train/test splits.

A row's split depends only on its key and the seed. Unlike ``randomSplit`` and ``sampleBy``, this is
stable across repartitioning and task retries and keeps duplicates together. No shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelode.functions.numbers import null_to_zero, deterministic_uniform
from tunelode.operators.activity import count_rows_per_id
from tunelode.operators.joins import join_users_and_songs
from tunelode.session import materialize

TRAIN, TEST = "train", "test"

TRACK_TRAIN_SHARE, TRACK_SEED = 0.7, 1
PLAY_TRAIN_SHARE, PLAY_SEED = 0.8, 6


def random_split_column(
    keys: Sequence[str], train_fraction: Column | float, seed: int
) -> Column:
    """Map each key deterministically to ``'train'`` or ``'test'``, split by ``train_fraction``."""
    return F.when(deterministic_uniform(keys, seed) < train_fraction, TRAIN).otherwise(
        TEST
    )


def get_train_rows(df: DataFrame) -> DataFrame:
    """Return the rows whose ``split`` is ``'train'``."""
    return df.filter(F.col("split") == TRAIN)


def get_test_rows(df: DataFrame) -> DataFrame:
    """Return the rows whose ``split`` is ``'test'``."""
    return df.filter(F.col("split") == TEST)


def split_tracks(
    tracks: DataFrame,
    train_fraction: float = TRACK_TRAIN_SHARE,
    seed: int = TRACK_SEED,
    genre_fractions: Mapping[str, float] | None = None,
) -> DataFrame:
    """Add ``split``, assigning about ``train_fraction`` of each genre's tracks to the training set.

    All rows of a track get the same split. ``genre_fractions`` overrides the fraction per genre, in
    which case a track whose genres have different fractions may appear in both splits.
    """
    fraction = F.lit(train_fraction)
    for genre, genre_fraction in (genre_fractions or {}).items():
        fraction = F.when(F.col("genre") == genre, genre_fraction).otherwise(fraction)
    return tracks.withColumn("split", random_split_column(["track_id"], fraction, seed))


def split_plays(
    plays: DataFrame,
    train_fraction: float = PLAY_TRAIN_SHARE,
    seed: int = PLAY_SEED,
    forced: Column | None = None,
) -> DataFrame:
    """Add ``split`` by user-song pair. Rows matching ``forced`` always go to the training set."""
    split = random_split_column(["user_id", "song_id"], train_fraction, seed)
    if forced is not None:
        split = F.when(forced, TRAIN).otherwise(split)
    return plays.withColumn("split", split)


def flag_singletons(plays: DataFrame) -> DataFrame:
    """Add ``single_user`` and ``single_song``: 1 if the ID is non-null and occurs once, else 0.

    IDs are counted first and only the singletons are joined back, because a window partitioned by
    song would shuffle every play of a popular song to one task.
    """
    singletons = count_rows_per_id(plays).filter(F.col("row_count") == 1)
    flags = materialize(singletons.select("kind", "id", F.lit(1).alias("single")))
    return join_users_and_songs(plays, flags, "left").select(
        *plays.columns,
        null_to_zero("user_single").alias("single_user"),
        null_to_zero("song_single").alias("single_song"),
    )


def split_keeping_singletons(
    plays: DataFrame, train_fraction: float = PLAY_TRAIN_SHARE, seed: int = PLAY_SEED
) -> DataFrame:
    """Add ``forced`` and ``split``, forcing singleton users and songs into the training set."""
    is_singleton = (F.col("single_user") == 1) | (F.col("single_song") == 1)
    flagged = flag_singletons(plays).select(
        *plays.columns, is_singleton.alias("forced")
    )
    return split_plays(flagged, train_fraction, seed, forced=F.col("forced"))
