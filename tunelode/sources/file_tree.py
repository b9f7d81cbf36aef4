"""Delivered directory trees of compressed and plain text files, grouped into datasets.

A data file is non-empty and has no path segment that starts with ``_`` or ``.``. Its dataset is the
first segment of its path relative to the root. Only ``.gz`` files are treated as compressed. Lines
end with LF, CRLF or CR; blank lines count, and so does an unterminated last line.

Listing and reading run on the executors. Spark's file sources would hold the whole listing in one
process, and silently skip empty, hidden and partially copied files.
"""

from __future__ import annotations

import codecs
import io
import re
import sys
import uuid
from collections import deque
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelode.session import materialize, create_small_dataframe
from tunelode.sources.filesystem import (
    exists,
    make_folder,
    qualify_path,
    require_paths_absent,
)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE = "file"
FOLDER = "folder"
UNLISTED = "unlisted"
ENTRY_SCHEMA = "file_path string, kind string, bytes bigint"
HIDDEN_PATH_PATTERN = r"(^|/)[_.]"

# After listing this many entries, a task returns its pending subdirectories for redistribution.
ENTRIES_PER_TASK = 5000
# Uncompressed files are split into byte ranges of this size, each read by its own task.
RANGE_BYTES = 64 * 2**20
READ_BYTES = 4 * 2**20


def restore_tree(files: DataFrame, root: str) -> None:
    """Write each ``(file_path, payload)`` row as a file under the new directory ``root``.

    Executors write each file to a temporary path and then rename it, so tasks are safe to retry.
    """
    spark = files.sparkSession
    require_paths_absent(spark, root)
    make_folder(spark, root)
    root_uri = _to_uri(spark, root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = FileSystem.from_uri(root_uri)
        for batch in batches:
            for path, payload in zip(
                batch["file_path"].to_pylist(), batch["payload"], strict=True
            ):
                if {"", ".", ".."} & set(path.split("/")):
                    raise ValueError(f"{path!r} is not a path inside the tree")
                folder = f"{base}/{path}".rpartition("/")[0]
                temp_path = f"{folder}/.{uuid.uuid4().hex}"
                fs.create_dir(folder)
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(payload.as_py())
                fs.move(temp_path, f"{base}/{path}")
            yield batch.select(["file_path"])

    written = files.select("file_path", "payload").mapInArrow(
        write_files, "file_path string"
    )
    written.write.format("noop").mode("append").save()


def walk_tree(
    spark: SparkSession, root: str, task_entries: int = ENTRIES_PER_TASK
) -> DataFrame:
    """Return one ``(file_path, kind, bytes)`` row for each file and directory under ``root``."""
    if not exists(spark, root):
        raise FileNotFoundError(f"{root} doesn't exist")
    root_uri = _to_uri(spark, root)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = FileSystem.from_uri(root_uri)
        queue = deque(
            path for batch in batches for path in batch["file_path"].to_pylist()
        )
        inputs_left, num_listed = len(queue), 0
        while queue and (inputs_left > 0 or num_listed < task_entries):
            folder, entries = queue.popleft(), []
            for info in fs.get_file_info(FileSelector(f"{base}/{folder}")):
                path = f"{folder}/{info.base_name}".lstrip("/")
                kind = FOLDER if info.type == FileType.Directory else FILE
                entries.append(
                    {"file_path": path, "kind": kind, "bytes": info.size or 0}
                )
            queue.extend(
                entry["file_path"] for entry in entries if entry["kind"] == FOLDER
            )
            inputs_left = inputs_left - 1
            num_listed = num_listed + len(entries)
            yield from pa.Table.from_pylist(entries).to_batches()
        deferred = [{"file_path": path, "kind": UNLISTED, "bytes": 0} for path in queue]
        yield from pa.Table.from_pylist(deferred).to_batches()

    listings = []
    pending = create_small_dataframe(spark, [("",)], "file_path string")
    count = 1
    while count:
        repartitioned = pending.repartition(
            min(count, 4 * spark.sparkContext.defaultParallelism)
        )
        listings.append(
            materialize(repartitioned.mapInArrow(list_folders, ENTRY_SCHEMA))
        )
        pending = listings[-1].filter(F.col("kind") == UNLISTED)
        count = pending.count()
    return reduce(DataFrame.union, listings).filter(F.col("kind") != UNLISTED)


def list_data_files(spark: SparkSession, root: str) -> DataFrame:
    """Return ``(file_path, dataset, depth, bytes)`` for each data file, without opening it."""
    is_data = (F.col("kind") == FILE) & (F.col("bytes") > 0)
    return (
        walk_tree(spark, root)
        .filter(is_data & ~F.col("file_path").rlike(HIDDEN_PATH_PATTERN))
        .select(
            "file_path",
            F.substring_index("file_path", "/", 1).alias("dataset"),
            F.size(F.split("file_path", "/")).alias("depth"),
            "bytes",
        )
    )


def build_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """List the data files under ``root`` with their ``line_count``."""
    return count_lines(list_data_files(spark, root), root)


def count_lines(
    files: DataFrame, root: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Add ``line_count`` to a file listing. It is null for files that fail to decompress."""
    root_uri = _to_uri(files.sparkSession, root)

    def count_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = FileSystem.from_uri(root_uri)
        for batch in batches:
            line_counts = [_count_lines(fs, base, split) for split in batch.to_pylist()]
            yield batch.append_column("lines", pa.array(line_counts, pa.int64()))

    splits = _split_into_byte_ranges(files, range_bytes)
    counts = splits.mapInArrow(
        count_splits, f"{splits.schema.toNullable().toDDL()}, lines bigint"
    )
    return counts.groupBy(files.columns).agg(F.sum("lines").alias("line_count"))


def read_delivered_lines(
    spark: SparkSession, root: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read all data files as ``(file_path, line_text)`` rows, stripping each file's leading BOM."""
    root_uri = _to_uri(spark, root)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = FileSystem.from_uri(root_uri)
        for split in (split for batch in batches for split in batch.to_pylist()):
            bom = b"" if split["start"] else codecs.BOM_UTF8
            for block in _read_line_blocks(fs, base, split):
                lines = pa.array(block.removeprefix(bom).splitlines(), pa.binary())
                bom = b""
                paths = pa.repeat(split["file_path"], len(lines))
                yield pa.record_batch({"file_path": paths, "line_text": lines})

    splits = _split_into_byte_ranges(list_data_files(spark, root), range_bytes)
    lines = splits.mapInArrow(read_splits, "file_path string, line_text binary")
    return lines.withColumn(
        "line_text", F.make_valid_utf8(F.col("line_text").cast("string"))
    )


def _to_uri(spark: SparkSession, root: str) -> str:
    return quote(re.sub("^s3[an]:", "s3:", qualify_path(spark, root)), safe="/:@")


def _split_into_byte_ranges(files: DataFrame, range_bytes: int) -> DataFrame:
    """Explode ``files`` into ``(start, end)`` ranges and repartition. Gzip files aren't split."""
    size = F.col("bytes")
    is_gzip = F.col("file_path").endswith(".gz")
    last_start = F.when(is_gzip | (size == 0), 0).otherwise(size - 1)
    starts = F.sequence(
        F.lit(0).cast("long"), last_start, F.lit(range_bytes).cast("long")
    )
    total = files.agg(F.sum(size)).first()[0] or 0
    return (
        files.withColumn("start", F.explode(starts))
        .withColumn(
            "end", F.when(is_gzip, sys.maxsize).otherwise(F.col("start") + range_bytes)
        )
        .repartition(
            max(
                total // range_bytes, files.sparkSession.sparkContext.defaultParallelism
            )
        )
    )


def _read_line_blocks(fs: FileSystem, base: str, split: dict) -> Iterator[bytes]:
    """Yield blocks of whole lines starting in ``(start, end]``, or ``[0, end]`` if start is 0."""
    if not split["bytes"]:
        return
    path = f"{base}/{split['file_path']}"
    offset = split["start"]
    if path.endswith(".gz"):
        stream = fs.open_input_stream(path, compression="gzip")
    else:
        stream = fs.open_input_file(path)
        stream.seek(offset)
    # Latin-1 maps each byte to one character, and the wrapper recognizes LF, CRLF and CR.
    with io.TextIOWrapper(stream, "latin-1", newline="") as reader:
        offset += len(reader.readline()) if offset else 0
        while offset <= split["end"]:
            block = (
                reader.read(min(READ_BYTES, split["end"] - offset)) + reader.readline()
            )
            if not block:
                return
            offset += len(block)
            yield block.encode("latin-1")


def _count_lines(fs: FileSystem, base: str, split: dict) -> int | None:
    try:
        return sum(
            len(block.splitlines()) for block in _read_line_blocks(fs, base, split)
        )
    except OSError as error:
        # Arrow raises the same exception type for corrupt data and for file access failures.
        if not re.search("zlib|Truncated compressed", str(error)):
            raise
        return None
