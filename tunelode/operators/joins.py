"""Skew-aware equi-joins that keep partitions balanced when there are hot keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from tunelode.functions.ids import KINDS
from tunelode.functions.numbers import quoted
from tunelode.session import materialize

BROADCAST_BYTES = 64 * 2**20

# Several salt buckets (slices) per shuffle partition smooth out uneven hash partitioning.
SLICES_PER_PARTITION = 4

# Streams can't be counted in advance, so every key is salted into this many buckets.
STREAM_SLICES = 32

# Maximum size of a broadcast Bloom filter in 64-bit words, regardless of the number of keys.
FILTER_WORDS = 2**21
KEYS_PER_WORD, BITS_PER_KEY = 4, 4

# Target rows per block when joining to both users and songs in a single shuffle.
BLOCK_ROWS = 1_000_000

FILTERING_JOINS = ("left_semi", "left_anti")
JOIN_TYPES = ("inner", "left", *FILTERING_JOINS)


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to check whether it fits the session's broadcast threshold (default 64 MB)."""
    spark = df.sparkSession
    threshold = BROADCAST_BYTES
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is not None:
        threshold = (
            spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
        )
    if threshold < 0:
        return False
    row_bytes = " + ".join(["16L", *map(_field_size_expr, df.schema)])
    return (df.selectExpr(f"sum({row_bytes})").first()[0] or 0) <= threshold


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the threshold. Intended for joins on unique keys."""
    return F.broadcast(df) if fits_broadcast(df) else df


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    skew_like: DataFrame | None = None,
    few_match: bool = False,
) -> DataFrame:
    """Compute ``left.join(right, keys, how)`` without sending all rows of a hot key to one task.

    A small ``right`` is broadcast, so ``left`` isn't shuffled. Otherwise each hot key is salted,
    and the other side's matching rows are replicated once per salt bucket. ``right`` is read more
    than once, so materialize it first if it is expensive to compute.

    Hot keys are detected by counting ``left``, or ``skew_like`` if given, which should be a cheaper
    table with the same hot keys. The result has the columns of ``left`` in order, then ``right``.

    Set ``few_match`` if most rows of ``left`` have no match; ``left`` must not be streaming. Only
    rows that pass a Bloom filter built from ``right`` are then shuffled. The result is unchanged.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"join type must be one of {JOIN_TYPES}, not {how!r}")
    keys = list(keys)
    if how in FILTERING_JOINS:
        right = right.select(keys)
    columns = [*left.columns, *(name for name in right.columns if name not in keys)]
    if fits_broadcast(right):
        joined = left.join(F.broadcast(right), keys, how)
    elif few_match:
        candidates, unmatched = split_by_bloom_filter(left, right, keys)
        candidates = materialize(candidates)
        joined = _salted_join(candidates, right, keys, how, candidates)
        if how in ("left", "left_anti"):
            joined = joined.unionByName(unmatched, allowMissingColumns=True)
    else:
        joined = _salted_join(
            left, right, keys, how, left if skew_like is None else skew_like
        )
    return joined.selectExpr(*map(quoted, columns))


def join_users_and_songs(
    plays: DataFrame,
    lookup: DataFrame,
    how: str,
    *,
    known_small: bool = False,
    few_match: bool = False,
) -> DataFrame:
    """Join plays to a ``(kind, id, ...)`` lookup table twice, by user and by song.

    Each additional lookup column ``x`` is returned as ``user_x`` and ``song_x``. Set
    ``known_small`` if the table has already passed ``fits_broadcast``.
    """
    both_fit = known_small or fits_broadcast(lookup)
    dims = {}
    for kind in KINDS:
        dim = lookup.filter(F.col("kind") == kind).drop("kind")
        dims[f"{kind}_id"] = dim.toDF(*(f"{kind}_{name}" for name in dim.columns))
    broadcast_keys = [
        key for key, dim in dims.items() if both_fit or fits_broadcast(dim)
    ]
    joined = plays
    # Run broadcast joins first, so rows and IDs that are no longer needed aren't shuffled.
    for key in broadcast_keys:
        joined = joined.join(F.broadcast(dims[key]), key, how)
    shuffle_keys = [key for key in dims if key not in broadcast_keys]
    if how == "left" and not (broadcast_keys or few_match or plays.isStreaming):
        joined = _join_in_blocks(plays, *dims.values())
        shuffle_keys = []
    for key in shuffle_keys:
        joined = skew_aware_join(
            joined, dims[key], [key], how, skew_like=plays, few_match=few_match
        )
    added_columns = [
        name for key, dim in dims.items() for name in dim.columns if name != key
    ]
    return joined.select(
        *plays.columns, *([] if how in FILTERING_JOINS else added_columns)
    )


def aggregate_pairs(
    plays: DataFrame, *aggregates: Column, by: str = "song_id"
) -> DataFrame:
    """Compute ``plays.groupBy("user_id", by).agg(*aggregates)``, co-locating each user's rows.

    Co-location greatly reduces shuffle and storage size. Hot users are also partitioned on ``by``.
    """
    regular, hot = _split_hot_users(plays, _find_hot_keys(plays, ["user_id"]))
    regular, hot_aggregated = (
        df.groupBy("user_id", by).agg(*aggregates)
        for df in (regular.repartition("user_id"), hot)
    )
    return regular.union(hot_aggregated)


def split_by_bloom_filter(
    rows: DataFrame, build_side: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible key matches in ``build_side`` and definite non-matches."""
    num_words = min(build_side.count() // KEYS_PER_WORD + 1, FILTER_WORDS)
    # Cast to string so that equal integers of different widths hash to the same value.
    key_hash = F.xxhash64(*(F.col(quoted(key)).cast("string") for key in keys))
    word_index = F.pmod(F.shiftright("_hash", 6 * BITS_PER_KEY), F.lit(num_words))
    bit_offsets = (f"int(shiftright(_hash, {6 * i}) & 63)" for i in range(BITS_PER_KEY))
    bitmask = F.expr(" | ".join(f"shiftleft(1L, {offset})" for offset in bit_offsets))
    bloom = build_side.select(key_hash.alias("_hash")).groupBy(
        word_index.alias("_word")
    )
    bloom = F.broadcast(materialize(bloom.agg(F.bit_or(bitmask).alias("_bits"))))
    probed = rows.withColumn("_hash", key_hash).join(
        bloom, word_index == F.col("_word"), "left"
    )
    might_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    temp_cols = "_hash", "_word", "_bits"
    return probed.filter(might_match).drop(*temp_cols), probed.filter(
        ~might_match
    ).drop(*temp_cols)


def _split_hot_users(
    plays: DataFrame, hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``plays`` into rows for regular users and rows for hot users."""
    broadcast_keys = F.broadcast(hot_keys)
    is_hot = F.xxhash64("user_id") == F.col("_key")
    return plays.join(broadcast_keys, is_hot, "left_anti"), plays.join(
        broadcast_keys, is_hot, "left_semi"
    )


def _join_in_blocks(plays: DataFrame, users: DataFrame, songs: DataFrame) -> DataFrame:
    """Left join ``plays`` to two large tables, shuffling it only once, by user.

    Sequential joins would carry the user columns through a second shuffle. Instead, each song is
    replicated once per user block that references it. Only hot users' rows are joined sequentially.
    """
    parallelism = plays.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(plays.count() / BLOCK_ROWS), parallelism)
    block_id = F.pmod(F.hash(F.col("user_id").cast("string")), F.lit(num_blocks))
    hot_keys = _find_hot_keys(plays, ["user_id"])
    regular, hot = _split_hot_users(plays, hot_keys)
    regular = regular.withColumn("_block", block_id)
    block_songs = regular.select("_block", "song_id").distinct().join(songs, "song_id")
    # Tables co-partitioned by block can be joined on block and ID without another shuffle.
    joined = regular.repartitionById(num_blocks, "_block")
    for key, dim in (
        ("song_id", block_songs),
        ("user_id", users.withColumn("_block", block_id)),
    ):
        joined = joined.join(
            dim.repartitionById(num_blocks, "_block"), ["_block", key], "left"
        )
    joined = joined.drop("_block")
    if hot_keys.isEmpty():
        return joined
    hot_with_songs = skew_aware_join(
        hot, split_by_bloom_filter(songs, hot, ["song_id"])[0], ["song_id"], "left"
    )
    hot_users = F.broadcast(_split_hot_users(users, hot_keys)[1])
    return joined.unionByName(hot_with_songs.join(hot_users, "user_id", "left"))


def _field_size_expr(field: StructField) -> str:
    name = quoted(field.name)
    data_type = field.dataType
    if isinstance(data_type, StringType | BinaryType):
        return f"16 + coalesce(octet_length({name}), 0)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"24 + 8L * coalesce(array_size({name}), 0)"
    if isinstance(data_type, AtomicType):
        return "8"
    raise TypeError(
        f"can't measure column {field.name} of type {data_type.simpleString()}"
    )


def _salted_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, skew_like: DataFrame
) -> DataFrame:
    if how in FILTERING_JOINS:
        right = right.distinct()
    salt_cols = ["_left_slice"]
    if how == "inner":
        right, left = _add_salt(right, left, keys, right, "_right_slice")
        salt_cols.append("_right_slice")
    left, right = _add_salt(left, right, keys, skew_like, "_left_slice")
    return left.join(right, keys + salt_cols, how)


def _add_salt(
    skewed: DataFrame,
    replicated: DataFrame,
    keys: list[str],
    skew_like: DataFrame,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt each ``skewed`` row, and copy each ``replicated`` row once per salt value of its key."""
    # Hashing the partition ID spreads even identical rows. Unlike a random salt, it is
    # deterministic across task retries.
    scalar_cols = [
        quoted(f.name) for f in skewed.schema if isinstance(f.dataType, AtomicType)
    ]
    row_hash = F.hash(F.spark_partition_id(), *scalar_cols)
    if skew_like.isStreaming:
        num_salts = F.lit(STREAM_SLICES)
    else:
        hot_keys = F.broadcast(_find_hot_keys(skew_like, keys))
        is_hot = F.xxhash64(*keys) == F.col("_key")
        skewed, replicated = (
            side.join(hot_keys, is_hot, "left") for side in (skewed, replicated)
        )
        num_salts = F.coalesce("_slices", F.lit(1))
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        skewed.withColumn(salt_col, F.pmod(row_hash, num_salts)).drop(
            "_key", "_slices"
        ),
        replicated.withColumn(salt_col, all_salts).drop("_key", "_slices"),
    )


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return ``(_key, _slices)`` for keys whose row count exceeds the target salt bucket size.

    There are fewer hot keys than buckets, so the result is small for any input.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = materialize(df.groupBy(F.xxhash64(*keys).alias("_key")).count())
    total_rows = counts.agg(F.sum("count")).first()[0] or 0
    bucket_size = max(total_rows / (num_partitions * SLICES_PER_PARTITION), 1)
    hot = counts.filter(F.col("count") > bucket_size)
    return hot.select(
        "_key", F.ceil(F.col("count") / bucket_size).cast("int").alias("_slices")
    )
