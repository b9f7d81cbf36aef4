"""Tests that skew-aware joins match standard joins and distribute hot keys across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, get_physical_plan, session_settings
from tunelode.operators import joins
from tunelode.operators.joins import JOIN_TYPES, skew_aware_join, fits_broadcast

FIXED_PARTITIONS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def largest_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("how", JOIN_TYPES)
def test_salted_join_matches_standard_join(spark, how):
    left_rows = [("hot", 1)] * 50 + [(None, 2)] * 20 + [("a", 3), ("b", 4), ("", 5)]
    right_rows = [("hot", "x")] * 30 + [
        (None, "y"),
        ("a", "z"),
        ("a", "z"),
        ("c", "w"),
        ("", "v"),
    ]
    left = spark.createDataFrame(left_rows, "key string, `a.number` int")
    right = spark.createDataFrame(right_rows, "key string, text string")
    assert_rows_equal(
        skew_aware_join(left, right, ["key"], how), left.join(right, "key", how)
    )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_duplicate_hot_key_rows_are_distributed_across_partitions(spark, hot_side):
    skewed = spark.range(60_000, numPartitions=60).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    uniform = spark.range(60_000).selectExpr("id AS key")
    left, right = (skewed, uniform) if hot_side == "left" else (uniform, skewed)
    with session_settings(spark, FIXED_PARTITIONS):
        assert largest_partition_fraction(left.join(right, "key")) > 1 / 3
        assert largest_partition_fraction(skew_aware_join(left, right, ["key"])) < 1 / 7


def test_broadcasts_only_when_measured_size_is_within_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    small_df = spark.range(100).selectExpr("id", "'x' AS text")
    large_df = spark.range(100).selectExpr("id", "repeat('x', 200) AS text")
    assert fits_broadcast(small_df)
    assert not fits_broadcast(large_df)
    assert "_left_slice" not in get_physical_plan(
        skew_aware_join(spark.range(9), small_df, ["id"])
    )
    assert "_left_slice" in get_physical_plan(
        skew_aware_join(spark.range(9), large_df, ["id"])
    )


def test_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="join type"):
        skew_aware_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("words", [1, joins.FILTER_WORDS], ids=["full", "roomy"])
@pytest.mark.parametrize("how", JOIN_TYPES)
def test_bloom_filtered_join_matches_standard_join(spark, monkeypatch, how, words):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    left = spark.range(2000).selectExpr("nullif(id % 1000, 7) AS key", "id")
    right = spark.range(400).selectExpr(
        "int(nullif(id % 300 * 5, 10)) AS key", "id AS other"
    )
    joined = skew_aware_join(left, right, ["key"], how, few_match=True)
    assert_rows_equal(joined, left.join(right, "key", how))
