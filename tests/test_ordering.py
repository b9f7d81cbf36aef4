"""Tests comparing distributed row numbering and quantiles with results computed in Python."""

from __future__ import annotations

import math
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, get_physical_plan, session_settings
from tunelode.operators.ordering import (
    range_partition,
    add_row_numbers,
    add_running_total,
    top_rows_per_key,
)
from tunelode.operators.quantiles import Quantile, exact_quantiles
from tunelode.session import create_small_dataframe
from tunelode.sources.tables import read_table

MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}
TWELFTHS = [Fraction(numerator, 12) for numerator in range(1, 13)]


def test_row_numbers_are_contiguous_across_partitions(spark):
    df = spark.range(1000).selectExpr("id % 2 AS side", "id")
    with session_settings(spark, MULTI_PARTITION_CONF):
        numbered = add_row_numbers(df, [F.desc("id")], within=["side"])
    assert_rows_equal(numbered, [(i % 2, i, (999 - i) // 2) for i in range(1000)])


def test_running_total_accumulates_across_range_partitions(spark):
    df = spark.range(200).selectExpr("id % 2 AS side", "id", "3 AS weight")
    with session_settings(spark, MULTI_PARTITION_CONF):
        totals = add_running_total(
            range_partition(df, ["side", "id"]), "side", "id", "weight"
        )
    expected = [(i, 3 * (i // 2 + 1), 300) for i in range(200)]
    assert_rows_equal(totals.select("id", "running", "total"), expected)


def test_top_rows_per_key_applies_limit_before_shuffle(spark):
    top_rows = top_rows_per_key(
        spark.range(100).selectExpr("id % 2 AS key", "id"), "key", ["id"], 2
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top_rows)
    assert_rows_equal(top_rows, [(0, 0, 1), (0, 2, 2), (1, 1, 1), (1, 3, 2)])


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(-5, 5) | st.integers(-(2**62), 2**62), min_size=1, max_size=30)
)
@example([1, 2, 3, 4])
@example([1, 2, 3, 4, 5])
@example([2**60 + offset for offset in (0, 1, 1, 10**6, 10**6 + 1)])
def test_exact_quantiles_match_nearest_rank_values(spark, values):
    rows = [("m", value) for value in [*values, None]]
    actual = exact_quantiles(
        create_small_dataframe(spark, rows, "measure string, amount bigint"), TWELFTHS
    )
    expected = [
        sorted(values)[math.ceil(probability * len(values)) - 1]
        for probability in TWELFTHS
    ]
    assert actual == {
        "m": [Quantile(len(values), q, sum(v > q for v in values)) for q in expected]
    }
