"""Shuffle cost tests for finding active users and their top songs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    session_settings,
    measure_retained_shuffle_bytes,
)
from tunelode.operators.activity import USER_SONGS, aggregate_activity

pytestmark = pytest.mark.usefixtures("no_broadcasts")


def test_aggregate_activity_shuffles_less_than_count_distinct(spark):
    plays = spark.range(60_000, numPartitions=2).selectExpr(
        "if(id < 9000, NULL, md5(string(id div 60))) AS user_id",
        "if(id % 600 < 70, NULL, string(id % 50)) AS song_id",
    )
    expected = plays.groupBy("user_id").agg(F.count_distinct("song_id"))
    results = []

    def aggregate() -> None:
        results.append(
            aggregate_activity(plays, [USER_SONGS]).drop("measure").toArrow()
        )

    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        actual_bytes, baseline_bytes = (
            measure_retained_shuffle_bytes(spark, run)
            for run in (aggregate, expected.toArrow)
        )
    assert actual_bytes < 0.6 * baseline_bytes
    assert_rows_equal(results[0], expected)
