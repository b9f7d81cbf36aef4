"""Helpers for reading file streams and starting checkpointed streaming queries.

Each job writes its checkpoint to ``<folder>/checkpoint`` and its output to ``<folder>/table``.
Without a trigger interval such as ``"1 minute"``, it processes all available files and then stops.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tunelode.session import is_local_mode
from tunelode.sources.commits import CommitLog, KeyedTable
from tunelode.sources.filesystem import literal_path

REPLAY_BATCHES = 3
MAX_BATCH_FILES = 2000

# State grows over time, so store it on disk in RocksDB and checkpoint only each batch's changelog.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = MAX_BATCH_FILES,
) -> DataFrame:
    """Read the Parquet files in ``path`` as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(literal_path(path))


def replay_as_stream(
    df: DataFrame, staging_dir: str, min_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay historical data as a stream of at least ``min_batches`` micro-batches.

    The rows are written to ``staging_dir`` once; subsequent calls reuse the same files.
    """
    spark = df.sparkSession

    def write_staging_files(path: str) -> None:
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / min_batches)
        ).parquet(path)

    commit_log = CommitLog(spark, staging_dir)
    path = commit_log.commit(0, write_staging_files)
    num_files = len(commit_log.read(df.schema).inputFiles())
    return read_parquet_stream(
        spark, path, df.schema, min(num_files // min_batches or 1, MAX_BATCH_FILES)
    )


def deduplicate_stream(stream_df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate a stream on ``keys`` without a watermark, keeping the first row per key.

    Streaming deduplication shuffles every duplicate to the task that holds its key's state. Exact
    duplicates are dropped within each Arrow batch first, so a hot key can't overload that task.
    """

    def drop_exact_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream_df.mapInArrow(drop_exact_duplicates, stream_df.schema).dropDuplicates(
        keys
    )


def get_table_path(job_dir: str) -> str:
    """Return the output table path for the job in ``job_dir``."""
    return f"{job_dir}/table"


def start_append_query(
    stream_df: DataFrame,
    job_dir: str,
    trigger_interval: str | None = None,
    partition_by: str | None = None,
) -> StreamingQuery:
    """Append ``stream_df`` to a Parquet table. The sink's metadata log hides uncommitted files."""
    writer = stream_df.writeStream.format("parquet").option(
        "path", get_table_path(job_dir)
    )
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return _start(stream_df.sparkSession, writer, job_dir, trigger_interval)


def start_upsert_query(
    aggregated_df: DataFrame,
    table: KeyedTable,
    job_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregate's updated rows into ``table``, one version per micro-batch."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_df, batch_id):
            # The batch was committed before a restart, but must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()

    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return _start(aggregated_df.sparkSession, writer, job_dir, trigger_interval)


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    job_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with _use_state_store_defaults(spark):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{job_dir}/checkpoint"
        )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them at startup."""
    defaults = dict(STATE_STORE_CONFIG)
    if is_local_mode(spark):
        # Each shuffle partition opens a state store, and by default there are 200.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
