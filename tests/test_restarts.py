"""Tests that tables, incremental loads and streams recover without losing or duplicating rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_file_mtimes,
    sorted_rows,
    run_sql,
)
from tunelode.plans import incremental
from tunelode.plans.preparation import (
    RUN_DATA_PREPARATION_SQL,
    read_stage,
    run_data_preparation,
)
from tunelode.session import create_small_dataframe
from tunelode.sources import commits
from tunelode.sources.commits import KeyedTable
from tunelode.sources.filesystem import create_file, list_names
from tunelode.sources.tables import SCHEMAS, InvalidInputError, read_table
from tunelode.streaming.deliveries import IdRegistry, PlayTotals
from tunelode.streaming.feed import read_quarantine
from tunelode.streaming.plays import start_user_activity, get_user_activity_table
from tunelode.streaming.runner import STATE_STORE_CONFIG, read_parquet_stream


@contextmanager
def stop_before_commit(of_folder: str) -> Iterator[None]:
    """Inject a failure between the data write and the commit marker, and expect it to be raised."""

    def create_file_or_fail(spark, path, text=""):
        if of_folder in path and path.endswith(commits.MARKER):
            raise OSError("stopped for the test")
        create_file(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the"
    ):
        patch.setattr(commits, "create_file", create_file_or_fail)
        yield


def remove_last_commit(job_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between sink write and commit."""
    commit_files = sorted((job_dir / "checkpoint" / "commits").glob("[0-9]*"))
    assert len(commit_files) > 1
    commit_files[-1].unlink()
    commit_files[-1].with_name(f".{commit_files[-1].name}.crc").unlink(missing_ok=True)


def test_keyed_table_upserts_across_compactions(spark, tmp_path):
    schema = "key int, value string"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], buckets=2, max_layers=2)
    expected = {}
    for version in range(5):
        updates = {
            version: "new",
            version // 2: None if version == 3 else f"v{version}",
        }
        assert table.upsert(
            create_small_dataframe(spark, updates.items(), schema), version
        )
        expected |= updates
        assert_rows_equal(table.read(), expected.items())
    assert not table.upsert(create_small_dataframe(spark, [(0, "replayed")], schema), 3)

    superseded = table.superseded_paths()
    active_files = table.read().inputFiles()
    assert (
        len(superseded) + len(active_files)
        == len(list(tmp_path.rglob("*.parquet")))
        > len(active_files)
    )
    assert not any(path in file for path in superseded for file in active_files)
    reopened = KeyedTable(spark, str(tmp_path), schema, ["key"], buckets=7)
    assert_rows_equal(
        reopened.read(only_keys=create_small_dataframe(spark, [(2,), (9,)], "key int")),
        [(2, "v4")],
    )


def test_single_key_upserts_write_one_partition_with_constant_listing_cost(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(
        spark, str(tmp_path), "id long, value long", ["id"], buckets=4, max_layers=2
    )
    table.create(spark.range(40_000).withColumn("value", F.xxhash64("id")))
    single_key = spark.range(1)
    assert len(table.read(only_keys=single_key).inputFiles()) == 1

    listing_costs = []

    def list_and_count(spark, folder):
        names = list_names(spark, folder)
        listing_costs[-1] += 1 + len(names)
        return names

    monkeypatch.setattr(commits, "list_names", list_and_count)
    initial_files = set(tmp_path.rglob("*.parquet"))
    for version in range(1, 7):
        listing_costs.append(0)
        table.upsert(
            single_key.withColumn("value", F.lit(version).cast("long")), version
        )
    assert len(set(listing_costs[1:])) == 1
    new_files = set(tmp_path.rglob("*.parquet")) - initial_files
    assert len({file.parent.name for file in new_files}) == 1
    assert {pq.read_metadata(file).num_rows for file in new_files} == {1}
    assert_rows_equal(table.read(only_keys=single_key), [(0, 6)])


def test_preparation_reruns_only_uncommitted_stages(spark, odd_dir, tmp_path):
    with stop_before_commit("/clean_genres/"):
        run_data_preparation(spark, odd_dir, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        read_stage(spark, str(tmp_path), "clean_genres")
    mtimes_before = get_file_mtimes(tmp_path / "clean_plays")
    assert mtimes_before

    counts = run_data_preparation(spark, odd_dir, str(tmp_path))
    assert_matches_sql(counts, RUN_DATA_PREPARATION_SQL, odd_dir)
    assert get_file_mtimes(tmp_path / "clean_plays") == mtimes_before


def test_preparation_writes_nothing_for_invalid_inputs(spark, tmp_path):
    plays = spark.range(1).selectExpr("'u' AS user_id", "'3' AS play_count")
    plays.write.parquet(str(tmp_path / "raw" / "plays.parquet"))
    with pytest.raises(InvalidInputError) as error:
        run_data_preparation(spark, str(tmp_path / "raw"), str(tmp_path / "prepared"))
    assert "plays.song_id should be string but is missing" in str(error.value)
    assert "plays.play_count should be int but is string" in str(error.value)
    assert "track_genres can't be read" in str(error.value)
    assert not (tmp_path / "prepared").exists()


def test_merge_recovers_from_failure_at_each_commit_point(spark, odd_dir, tmp_path):
    for commit_path in ("/totals/00000000", "/journal/00000002", "/totals/00000003"):
        with stop_before_commit(commit_path):
            incremental.merge_play_feed(spark, odd_dir, str(tmp_path))
    merged = incremental.merge_play_feed(spark, odd_dir, str(tmp_path))
    assert_matches_sql(merged, incremental.MERGE_PLAY_FEED_SQL, odd_dir)


def test_overlapping_and_replayed_batches_are_deduplicated(spark, odd_dir, tmp_path):
    feed = read_table(spark, odd_dir, "play_feed")
    totals = PlayTotals(spark, str(tmp_path))
    totals.create(read_table(spark, odd_dir, "plays"))
    totals.apply(feed.filter("line_id >= 60"))
    totals.apply(feed.filter("line_id < 160"))
    mtimes_before = get_file_mtimes(tmp_path)
    totals.apply(feed)
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert_matches_sql(totals.read(), incremental.MERGE_PLAY_FEED_SQL, odd_dir)

    outcomes = sorted_rows(run_sql(incremental.STREAM_INGEST_PLAYS_SQL, odd_dir))
    malformed = [row[:1] for row in outcomes if row[1] == "malformed"]
    assert_rows_equal(totals.read_quarantine().select("line_id"), malformed)


def test_id_registry_extend_is_idempotent(spark, odd_dir, tmp_path):
    feed = read_table(spark, odd_dir, "play_feed")
    registry = IdRegistry(spark, str(tmp_path))
    registry.create(read_table(spark, odd_dir, "plays"))
    with stop_before_commit("/00000001"):
        registry.extend(feed)
    assert registry.extend(feed) > 0
    mtimes_before = get_file_mtimes(tmp_path)
    assert registry.extend(feed) == 0
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert_matches_sql(registry.read(), incremental.EXTEND_ID_INDEX_SQL, odd_dir)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (incremental.stream_song_totals, incremental.STREAM_SONG_TOTALS_SQL),
        (incremental.stream_user_activity, incremental.STREAM_USER_ACTIVITY_SQL),
        (incremental.stream_daily_song_plays, incremental.STREAM_DAILY_SONG_PLAYS_SQL),
    ],
    ids=["songs", "users", "days"],
)
def test_streaming_aggregations_recover_from_failures(
    spark, odd_dir, tmp_path, job, statement
):
    with stop_before_commit("/table/00000001"):
        job(spark, odd_dir, str(tmp_path))
    job(spark, odd_dir, str(tmp_path))
    remove_last_commit(tmp_path)
    assert_matches_sql(job(spark, odd_dir, str(tmp_path)), statement, odd_dir)


def test_ingest_recovers_from_failure_and_preserves_quarantined_text(
    spark, odd_dir, tmp_path
):
    incremental.stream_ingest_plays(spark, odd_dir, str(tmp_path))
    remove_last_commit(tmp_path)
    ingested = incremental.stream_ingest_plays(spark, odd_dir, str(tmp_path))
    assert_matches_sql(ingested, incremental.STREAM_INGEST_PLAYS_SQL, odd_dir)

    text_by_line_id = dict(
        sorted_rows(run_sql("SELECT line_id, line_text FROM play_feed", odd_dir))
    )
    quarantine = read_quarantine(spark, str(tmp_path)).collect()
    assert {row.outcome for row in quarantine} == {"malformed", "mismatched"}
    assert all(row.line_text == text_by_line_id[row.line_id] for row in quarantine)


def test_scoring_resumes_with_the_same_model(spark, odd_dir, tmp_path):
    scores = sorted_rows(incremental.stream_score_tracks(spark, odd_dir, str(tmp_path)))
    names = run_sql("SELECT instance_name FROM audio_features", odd_dir)
    assert_rows_equal([row[:1] for row in scores], names)
    model_mtimes = get_file_mtimes(tmp_path / "model")
    remove_last_commit(tmp_path)
    assert_rows_equal(
        incremental.stream_score_tracks(spark, odd_dir, str(tmp_path)), scores
    )
    assert get_file_mtimes(tmp_path / "model") == model_mtimes


def test_running_stream_updates_table_as_files_arrive(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    job_dir = str(tmp_path / "job")

    def append_plays(*plays: tuple) -> None:
        create_small_dataframe(spark, plays, SCHEMAS["plays"]).coalesce(
            1
        ).write.parquet(input_dir, mode="append")

    append_plays(("u", "x", 2), ("v", "x", 1))
    plays = read_parquet_stream(spark, input_dir, SCHEMAS["plays"], files_per_batch=1)
    query = start_user_activity(
        plays, job_dir, interval="100 milliseconds", song_limit=1
    )
    try:
        assert all(spark.conf.get(name, None) is None for name in STATE_STORE_CONFIG)
        table = get_user_activity_table(spark, job_dir)
        query.processAllAvailable()
        assert_rows_equal(table.read(), [("u", 2, 1, False), ("v", 1, 1, False)])
        append_plays(("u", "x", 3), ("u", "y", 0))
        query.processAllAvailable()
        assert_rows_equal(table.read().filter(F.col("active")), [("u", 5, 2, True)])
    finally:
        query.stop()
