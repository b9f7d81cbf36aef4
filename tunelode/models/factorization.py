"""Matrix factorization of explicit ratings using alternating least squares (ALS).

The ratings are partitioned into blocks twice, by user and by song. In each half-step, every block
on one side solves for its factors and sends them to the blocks on the other side that need them.

Most ids are needed by many blocks, so replicating factors per block would exhaust disk space.
Instead a *region*, a bounded group of blocks, shares one stored copy. Each block scans that copy
and keeps what it needs, so the ratings are not reshuffled. Only each side's latest factors are kept.

``pyspark.ml``'s ALS processes all ratings of an id in one task, which a hot song would overload,
and seeds its factors per block. Here a hot id is salted across blocks, which send partial normal
equations instead of factors. Apart from floating-point rounding, the result is independent of the
partitioning and the number of cores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations_with_replacement

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelode.functions.ids import KINDS, SONG, USER
from tunelode.functions.kernels import to_lists, to_matrix
from tunelode.functions.least_squares import (
    BLOCK_SCHEMA,
    MESSAGE_SCHEMA,
    OWN_RATINGS,
    PARCEL_SCHEMA,
    lay_out,
    pack,
    settle,
    solve,
    solve_block,
)
from tunelode.operators.joins import join_users_and_songs
from tunelode.operators.ratings import Ratings
from tunelode.session import (
    IterationCheckpoint,
    default_setting,
    materialize,
    run_concurrently,
    create_small_dataframe,
)

# Below this many ratings per block, the overhead of another block outweighs the added parallelism.
MIN_BLOCK_RATINGS = 100_000
# An id is salted across blocks once its ratings exceed this fraction of a block.
SLICE_SHARE = 1 / 2
# Sentinel region id under which the final factors are stored.
COLLECTED = -1
# Keep Arrow batches small so Python workers receive only a few messages at a time.
ARROW_BATCH_SIZE_CONF = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


@dataclass(frozen=True)
class FactorSettings:
    """ALS settings. ``block_ratings`` and ``region_blocks`` only affect task sizing."""

    rank: int = 10
    iterations: int = 10
    penalty: float = 0.1
    seed: int = 1
    block_ratings: int = 2_000_000
    region_blocks: int = 64

    def __post_init__(self) -> None:
        sizes = self.block_ratings, self.region_blocks
        if min(self.rank, self.iterations, self.penalty, *sizes) <= 0:
            raise ValueError(
                "rank, iterations, penalty and block size must be positive"
            )


def factorize(
    ratings: Ratings, train_df: DataFrame, settings: FactorSettings
) -> DataFrame:
    """Run ALS and return ``(kind, id_index, factors)`` for each user and song in ``train_df``.

    ``train_df`` must be a subset of ``ratings.rows``. User factors are initialized from a hash of
    the user id and the seed, and are solved last.
    """
    spark = train_df.sparkSession
    parallelism = min(
        ratings.row_count / MIN_BLOCK_RATINGS, spark.sparkContext.defaultParallelism
    )
    blocks = math.ceil(max(ratings.row_count / settings.block_ratings, parallelism, 1))
    blocked_df = materialize(_assign_blocks(ratings, train_df, blocks, settings.seed))
    user_regions, song_regions = run_concurrently(
        spark,
        [
            partial(_build_block_partitions, blocked_df, blocks, settings, *sides)
            for sides in (KINDS, KINDS[::-1])
        ],
    )
    user_checkpoint = IterationCheckpoint()
    song_checkpoint = IterationCheckpoint()
    user_messages = create_small_dataframe(spark, [], f"{MESSAGE_SCHEMA}, region int")
    with default_setting(spark, *ARROW_BATCH_SIZE_CONF):
        for iteration in range(1, settings.iterations + 1):
            collectors = blocks if iteration == settings.iterations else 0
            song_messages = song_checkpoint.replace(
                _run_als_half_step(song_regions, user_messages, settings, collectors),
                "region",
            )
            outgoing_df = _run_als_half_step(
                user_regions, song_messages, settings, collectors
            )
            if collectors:
                outgoing_df = outgoing_df.filter(F.col("region") == COLLECTED)
            user_messages = user_checkpoint.replace(outgoing_df, "region")
    return _extract_factors(user_messages, USER, settings).union(
        _extract_factors(song_messages, SONG, settings)
    )


def fit_user_factors(ratings_df: DataFrame, settings: FactorSettings) -> DataFrame:
    """Fit ``(id, factors)`` per user from ``(user_id, rating, factors)`` with fixed song factors."""
    rank, penalty = settings.rank, settings.penalty

    @F.arrow_udf("array<double>")
    def solve_normal_equations(sums: pa.Array) -> pa.Array:
        return to_lists(solve(to_matrix(sums), rank, penalty))

    index_pairs = combinations_with_replacement(range(rank), 2)
    terms = [f"factors[{i}] * factors[{j}]" for i, j in index_pairs]
    terms += [*(f"factors[{i}] * rating" for i in range(rank)), "1d"]
    sums = F.expr(f"array({', '.join(f'sum({term})' for term in terms)})")
    sums_df = ratings_df.groupBy(F.col("user_id").alias("id")).agg(sums.alias("sums"))
    return sums_df.select("id", solve_normal_equations("sums").alias("factors"))


def _assign_blocks(
    ratings: Ratings, df: DataFrame, blocks: int, seed: int
) -> DataFrame:
    """Assign each rating a user and a song block. Each side has under ``2 * blocks`` hot ids."""
    num_slices = F.ceil(
        F.col("row_count") / max(SLICE_SHARE * ratings.row_count / blocks, 1)
    )
    # Use integer indices from here on to avoid shuffling the string ids.
    hot_ids_df = ratings.mapping.filter(num_slices > 1).select(
        "kind", F.col("id_index").alias("id"), num_slices.alias("slices")
    )
    df = df.select(
        *(F.col(f"{kind}_index").alias(f"{kind}_id") for kind in KINDS),
        F.col("rating").cast("double"),
        F.xxhash64(F.lit(seed), "user_id").alias("seed"),
    )
    columns = [F.col("rating"), F.col("seed")]
    for kind in KINDS:
        index = F.col(f"{kind}_id")
        num_slices = F.col(f"{kind}_slices")
        salt = F.coalesce(
            F.pmod(F.hash(F.monotonically_increasing_id()), num_slices), F.lit(0)
        )
        assignment = F.struct(
            index.alias("id"),
            F.pmod(F.hash(index) + salt, F.lit(blocks)).cast("int").alias("block"),
            num_slices.isNotNull().alias("is_split"),
        )
        columns.append(assignment.alias(kind))
    return join_users_and_songs(df, hot_ids_df, "left", known_small=True).select(
        columns
    )


def _build_block_partitions(
    placed: DataFrame, blocks: int, settings: FactorSettings, own: str, other: str
) -> list[DataFrame]:
    """Return one DataFrame per region of the ``own`` side, with one block per partition."""
    region_size = settings.region_blocks
    ratings_df = placed.select(
        f"{own}.*",
        "rating",
        F.col(f"{other}.id").alias("partner"),
        F.col(f"{other}.block").alias("partner_block"),
        # Only users have initial factors.
        (F.col("seed") if other == USER else F.lit(0)).alias("partner_seed"),
    )

    def build_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            yield from lay_out(pa.Table.from_batches(batch_list), blocks, region_size)

    def build_region(first_block: int) -> DataFrame:
        region_df = ratings_df.filter(
            F.col("block").between(first_block, first_block + region_size - 1)
        )
        # Sort by user so that repeated seeds fall within the compression window.
        pack_fn = partial(pack, sort_by="id" if own == USER else "partner")
        packed_df = region_df.mapInArrow(pack_fn, PARCEL_SCHEMA)
        partitioned_df = packed_df.repartitionById(
            min(region_size, blocks - first_block), F.col("block") - first_block
        )
        return materialize(partitioned_df.mapInArrow(build_block, BLOCK_SCHEMA))

    return [build_region(first_block) for first_block in range(0, blocks, region_size)]


def _run_als_half_step(
    regions: list[DataFrame],
    messages_df: DataFrame,
    settings: FactorSettings,
    collectors: int,
) -> DataFrame:
    """Solve one side's ``regions`` from the other side's messages and return outgoing messages."""
    solve_fn = partial(
        solve_block, rank=settings.rank, penalty=settings.penalty, collectors=collectors
    )
    sentinel_df = create_small_dataframe(
        messages_df.sparkSession, [(OWN_RATINGS,)], "sender int"
    )

    def solve_region(region_id: int, blocks: DataFrame) -> DataFrame:
        region_messages = messages_df.filter(F.col("region") == region_id).drop(
            "region", "address"
        )
        incoming_df = sentinel_df.unionByName(region_messages, allowMissingColumns=True)
        # This join runs a task per pair of partitions, so coalesce(1) gives one task per block.
        joined_df = incoming_df.coalesce(1).join(
            blocks.hint("shuffle_replicate_nl"), "sender"
        )
        return joined_df.mapInArrow(solve_fn, MESSAGE_SCHEMA)

    outgoing_df = reduce(
        DataFrame.union, (solve_region(*region) for region in enumerate(regions))
    )
    return outgoing_df.withColumn("region", F.greatest("address", F.lit(COLLECTED)))


def _extract_factors(
    messages_df: DataFrame, kind: str, settings: FactorSettings
) -> DataFrame:
    rank, penalty = settings.rank, settings.penalty

    def to_factor_table(messages: pa.Table) -> pa.Table:
        ids, factors = settle(messages, rank, penalty)
        return pa.table({"id_index": ids, "factors": to_lists(factors)})

    grouped_messages = messages_df.filter(F.col("region") == COLLECTED).groupBy(
        "address"
    )
    factors_df = grouped_messages.applyInArrow(
        to_factor_table, "id_index int, factors array<double>"
    )
    return factors_df.select(F.lit(kind).alias("kind"), "*")
