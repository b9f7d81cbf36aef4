"""Tables loaded incrementally from the play feed, one delivery per run of a scheduled batch job."""

from __future__ import annotations

import math
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelode.functions.numbers import null_to_zero
from tunelode.operators.cleaning import complete_plays
from tunelode.operators.indexing import index_ids, index_new_ids
from tunelode.operators.joins import aggregate_pairs
from tunelode.operators.play_lines import parse_strictly, valid_plays
from tunelode.session import materialize, run_concurrently
from tunelode.sources.commits import CommitLog, KeyedTable

UNCHANGED = "unchanged"
UPDATED = "updated"
INSERTED = "inserted"

USER_SONG_KEY = ["user_id", "song_id"]
TOTALS_SCHEMA = "user_id string, song_id string, play_count bigint, merge_action string"
LINES_SCHEMA = "line_id bigint, received_at timestamp_ntz, line_text string"
MAPPING_SCHEMA = "kind string, id string, id_index int, is_new boolean"


def split_feed_by_date(feed: DataFrame, max_deliveries: int) -> list[DataFrame]:
    """Split the feed into up to ``max_deliveries`` ``received_at`` date ranges, oldest first."""
    earliest, latest = _get_received_at_range(feed)
    if earliest is None:
        return []
    num_days = (latest.date() - earliest.date()).days + 1
    step_days = math.ceil(num_days / max_deliveries)
    midnight = datetime.combine(earliest.date(), time())
    starts = [
        midnight + timedelta(days=offset) for offset in range(0, num_days, step_days)
    ]
    span = timedelta(days=step_days) - timedelta.resolution
    return [feed.filter(_is_received_between(start, start + span)) for start in starts]


class PlayTotals:
    """Total plays per user and song, with each feed line counted exactly once.

    A delivery's new lines are first committed to a write-ahead journal. Invalid lines are then
    quarantined and valid ones merged into the totals, under the same version. If the job stops in
    between, the next call first replays the pending delivery from the journal.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        # Bucketing by user co-locates each user's rows, so the user id is stored only once.
        self.table = KeyedTable(
            spark,
            f"{folder}/totals",
            TOTALS_SCHEMA,
            USER_SONG_KEY,
            bucket_by=["user_id"],
        )
        # Duplicates keep their `received_at`, so deduplication scans only the delivery's own dates.
        self.journal = KeyedTable(
            spark,
            f"{folder}/journal",
            LINES_SCHEMA,
            ["line_id"],
            partition_by=F.col("received_at"),
        )
        self.quarantine = CommitLog(spark, f"{folder}/quarantine")

    def create(self, plays: DataFrame) -> None:
        """Initialize the totals from the complete rows of ``plays``, unless the table exists."""
        if self.table.version() < 0:
            totals = aggregate_pairs(
                complete_plays(plays), F.sum("play_count").alias("play_count")
            )
            self.table.create(totals.withColumn("merge_action", F.lit(UNCHANGED)))

    def apply(self, delivery: DataFrame) -> None:
        """Deduplicate against earlier deliveries, merge valid lines and quarantine invalid ones."""
        if self.table.version() < 0:
            raise RuntimeError("create the totals before applying a delivery")
        self._catch_up()
        lines = materialize(
            delivery.select("line_id", "received_at", "line_text").distinct()
        )
        unseen = materialize(
            lines.join(self.journal.read(only_keys=lines), "line_id", "left_anti")
        )
        if not unseen.isEmpty():
            self.journal.upsert(unseen, self.table.version() + 1)
            self._catch_up()

    def read(self) -> DataFrame:
        """Read the totals; ``merge_action`` shows whether the feed inserted or updated a row."""
        return self.table.read()

    def read_quarantine(self) -> DataFrame:
        """Read the deduplicated invalid lines from all deliveries."""
        return self.quarantine.read(LINES_SCHEMA)

    def _catch_up(self) -> None:
        if (version := self.journal.version()) > self.table.version():
            self._merge(version, self.journal.changes(version))

    def _merge(self, version: int, lines: DataFrame) -> None:
        invalid = parse_strictly(lines).filter(~F.col("valid")).select(lines.columns)
        sums = (
            valid_plays(lines)
            .groupBy(USER_SONG_KEY)
            .agg(F.sum("play_count").alias("added"))
        )
        increments, _ = run_concurrently(
            lines.sparkSession,
            [
                lambda: materialize(sums),
                lambda: self.quarantine.commit(version, invalid.write.parquet),
            ],
        )
        existing = self.table.read(only_keys=increments.select(USER_SONG_KEY))
        in_initial_load = F.col("merge_action") != INSERTED
        merged = increments.join(existing, USER_SONG_KEY, "left").select(
            *USER_SONG_KEY,
            (null_to_zero("play_count") + F.col("added")).alias("play_count"),
            F.when(in_initial_load, UPDATED).otherwise(INSERTED).alias("merge_action"),
        )
        self.table.upsert(merged, version)


class IdRegistry:
    """The persisted id-to-index mapping. It is append-only, so trained models stay valid."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.log = CommitLog(spark, folder)

    def create(self, plays: DataFrame) -> None:
        """Initialize the mapping from the users and songs in ``plays``, unless it exists."""
        self.log.commit(
            0, lambda path: _entries(index_ids(plays), False).write.parquet(path)
        )

    def extend(self, delivery: DataFrame) -> int:
        """Assign the next available indices to new ids in valid lines; return the number added."""
        if self.log.latest() < 0:
            raise RuntimeError("create the mapping before extending it")
        plays = valid_plays(delivery.select("line_id", "line_text").distinct())
        entries = materialize(_entries(index_new_ids(plays, self.read()), True))
        num_added = entries.count()
        if num_added:
            self.log.commit(self.log.latest() + 1, entries.write.parquet)
        return num_added

    def read(self) -> DataFrame:
        """Read ``(kind, id, id_index, is_new)`` rows; ``is_new`` flags ids added by deliveries."""
        return self.log.read(MAPPING_SCHEMA)


def _entries(mapping: DataFrame, is_new: bool) -> DataFrame:
    return mapping.select("kind", "id", "id_index", F.lit(is_new).alias("is_new"))


def _get_received_at_range(lines: DataFrame) -> tuple[datetime | None, datetime | None]:
    return tuple(lines.agg(F.min("received_at"), F.max("received_at")).first())


def _is_received_between(start: datetime | None, end: datetime | None) -> Column:
    """Build an inclusive range predicate on ``received_at``.

    Bounds are passed as strings because a datetime literal would be shifted by the local time zone.
    """
    if start is None or end is None:
        return F.lit(False)
    bounds = (F.lit(bound.isoformat()).cast("timestamp_ntz") for bound in (start, end))
    return F.col("received_at").between(*bounds)
