"""Streaming jobs over raw play lines ``(line_id, received_at, played_at, line_text)``.

The feed redelivers lines and devices report days late, with no guaranteed bound on either. A
watermark would drop lines, so these jobs set none and keep every line id in on-disk state instead.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunelode.functions.numbers import all_not_null
from tunelode.operators.cleaning import flag_songs
from tunelode.operators.play_lines import parse_strictly, valid_plays
from tunelode.sources.commits import KeyedTable
from tunelode.sources.tables import SCHEMAS
from tunelode.streaming.runner import (
    deduplicate_stream,
    start_append_query,
    start_upsert_query,
    get_table_path,
)

KEPT = "kept"
MALFORMED = "malformed"
MISMATCHED = "mismatched"
INGESTED_SCHEMA = f"{SCHEMAS['play_feed']}, {SCHEMAS['plays']}, outcome string"

LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)


def start_ingest(
    feed: DataFrame, mismatches: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Ingest each line once: as a play, or into quarantine with its raw text and rejection reason.

    Plays and quarantine are partitions of one table, so each batch commits to both atomically.
    """
    lines = flag_songs(
        parse_strictly(deduplicate_stream(feed, ["line_id"])), mismatches
    )
    outcome = (
        F.when(~F.col("valid"), MALFORMED)
        .when(F.col("mismatched"), MISMATCHED)
        .otherwise(KEPT)
    )
    classified_lines = (
        lines.withColumn("outcome", outcome)
        .withColumn("line_text", F.when(F.col("outcome") != KEPT, F.col("line_text")))
        .drop("valid", "mismatched")
    )
    return start_append_query(
        classified_lines, folder, interval, partition_by="outcome"
    )


def read_ingested_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Read the plays accepted by ``start_ingest``."""
    return (
        _read_ingested(spark, folder).filter(F.col("outcome") == KEPT).drop("line_text")
    )


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines quarantined by ``start_ingest``; ``outcome`` gives the reason."""
    return _read_ingested(spark, folder).filter(F.col("outcome") != KEPT)


def get_daily_plays_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of ``start_daily_plays``."""
    schema = "play_date date, song_id string, line_count bigint, total_plays bigint, late_lines bigint"
    keys = ["play_date", "song_id"]
    return KeyedTable(
        spark, get_table_path(folder), schema, keys, partition_by=F.col("play_date")
    )


def start_daily_plays(
    feed: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Aggregate valid lines by play date and song. Late arrivals update their original date."""
    plays = valid_plays(feed.filter(all_not_null("played_at"))).select(
        "line_id",
        F.col("played_at").cast("date").alias("play_date"),
        "song_id",
        "play_count",
        (
            F.col("received_at") > F.col("played_at") + F.lit(LATE_ARRIVAL_THRESHOLD)
        ).alias("late"),
    )
    totals = (
        deduplicate_stream(plays, ["line_id"])
        .groupBy("play_date", "song_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("play_count").alias("total_plays"),
            F.count_if("late").alias("late_lines"),
        )
    )
    return start_upsert_query(
        totals, get_daily_plays_table(feed.sparkSession, folder), folder, interval
    )


def _read_ingested(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INGESTED_SCHEMA).parquet(get_table_path(folder))
