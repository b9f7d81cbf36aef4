"""Tests for shuffle size and memory usage with broadcast joins disabled."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    generate_plays,
    measure_retained_shuffle_bytes,
)
from tunelode.operators.joins import aggregate_pairs
from tunelode.session import create_small_dataframe
from tunelode.sources.commits import LAYERS_FILE, KeyedTable

pytestmark = pytest.mark.usefixtures("no_broadcasts")

PAIR_KEY = ["user_id", "song_id"]
PLAYS_SCHEMA = "user_id string, song_id string, play_count int"


@pytest.fixture(scope="module")
def one_shuffle(spark) -> int:
    """Return the baseline shuffle size in bytes for repartitioning all plays by user."""
    return measure_retained_shuffle_bytes(
        spark, generate_plays(spark).repartition("user_id").toArrow
    )


def test_aggregate_pairs_keeps_each_non_skewed_user_in_one_partition(spark):
    hot_user_plays = spark.range(30_000).selectExpr("'hot'", "string(id % 50)", "2")
    plays = generate_plays(spark).union(hot_user_plays)
    total = F.sum("play_count")
    aggregated = (
        aggregate_pairs(plays, total)
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )
    assert_rows_equal(
        aggregated.drop_columns("task"), plays.groupBy(PAIR_KEY).agg(total)
    )
    assert (
        aggregated.to_pandas().groupby("user_id").task.nunique().drop("hot").max() == 1
    )


def test_keyed_table_reads_unchanged_rows_without_shuffle(spark, tmp_path, one_shuffle):
    table = KeyedTable(spark, str(tmp_path), PLAYS_SCHEMA, PAIR_KEY)
    table.create(generate_plays(spark))
    user, song, _ = generate_plays(spark).first()
    updates = create_small_dataframe(spark, [(user, song, 5)], PLAYS_SCHEMA)
    table.upsert(updates, 1)

    def read_and_verify() -> None:
        assert_rows_equal(table.read(only_keys=updates), updates)
        assert len(table.read().toArrow()) == 90_100

    assert measure_retained_shuffle_bytes(spark, read_and_verify) < one_shuffle / 2


def test_manifest_without_bucket_columns_preserves_existing_bucketing(spark, tmp_path):
    df = create_small_dataframe(
        spark, [("user", str(song), 1) for song in range(20)], PLAYS_SCHEMA
    )
    KeyedTable(spark, str(tmp_path), PLAYS_SCHEMA, PAIR_KEY, buckets=4).create(df)
    [manifest] = tmp_path.rglob(LAYERS_FILE)
    manifest.write_text(
        manifest.read_text().replace('[4, ["user_id", "song_id"]]', "4")
    )
    manifest.with_name(f".{LAYERS_FILE}.crc").unlink(missing_ok=True)
    reopened = KeyedTable(
        spark, str(tmp_path), PLAYS_SCHEMA, PAIR_KEY, bucket_by=["user_id"]
    )
    assert_rows_equal(reopened.read(only_keys=df), df)
