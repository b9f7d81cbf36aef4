"""Tests for the shuffle cost of predicting and evaluating held-out ratings without broadcasts."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    generate_plays,
    session_settings,
    measure_retained_shuffle_bytes,
)
from tunelode.functions.ids import KINDS, explode_kind_and_id
from tunelode.operators.joins import join_users_and_songs
from tunelode.operators.ranking import join_true_ratings
from tunelode.session import materialize

pytestmark = pytest.mark.usefixtures("no_broadcasts")


def assert_halves_shuffle_bytes(
    build_optimized: Callable[[], DataFrame], baseline: DataFrame
) -> None:
    spark, results = baseline.sparkSession, []
    baseline_bytes = measure_retained_shuffle_bytes(
        spark, lambda: results.append(baseline.toArrow())
    )
    optimized_bytes = measure_retained_shuffle_bytes(
        spark, lambda: results.append(build_optimized().toArrow())
    )
    assert_rows_equal(*results)
    assert optimized_bytes < baseline_bytes / 2


def test_factor_join_avoids_shuffling_vectors_per_row(spark):
    pairs = spark.range(30_000, numPartitions=2).selectExpr(
        "if(id < 2000, '1', string(nullif(pmod(hash(id, 1), 1500), 0))) AS user_id",
        "string(nullif(pmod(hash(id, 2), 300), 0)) AS song_id",
    )
    vector = F.expr("transform(sequence(1, 10), n -> sin(hash(kind, id, n)))")
    known_ids = pairs.select(explode_kind_and_id()).distinct().filter("id != '2'")
    factors = materialize(known_ids.withColumn("factors", vector))
    baseline = pairs
    for kind in KINDS:
        kind_factors = factors.filter(F.col("kind") == kind).drop("kind")
        baseline = baseline.join(
            kind_factors.toDF(f"{kind}_id", f"{kind}_factors"), f"{kind}_id", "left"
        )
    baseline = baseline.select("user_id", "song_id", "user_factors", "song_factors")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert_halves_shuffle_bytes(
            lambda: join_users_and_songs(pairs, factors, "left"), baseline
        )


def test_join_true_ratings_shuffles_only_candidate_matches(spark):
    ratings = generate_plays(spark).selectExpr(
        "user_id", "song_id", "pmod(hash(song_id), 5) AS rating"
    )
    ratings = ratings.union(ratings.withColumn("rating", F.lit(2)))
    recommendations = spark.range(30_000, numPartitions=2).selectExpr(
        "md5(string(id div 100)) AS user_id",
        "int(id % 100 + 1) AS rank",
        "sha1(string(nullif(id % 100 + 299, 350))) AS song_id",
        "sqrt(id) AS score",
    )
    baseline = join_true_ratings(recommendations, ratings)
    assert_halves_shuffle_bytes(
        lambda: join_true_ratings(recommendations, ratings, few_match=True), baseline
    )
    assert baseline.filter("rated").count() == 300
